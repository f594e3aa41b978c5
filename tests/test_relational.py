"""Paging and first-row-per-key against brute force on generated rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sunfleet.operators import relational


def rows(n=300, seed=11):
    rng = random.Random(seed)
    return [(i, rng.choice([None, "a", "b", "c", "B"]), rng.randint(0, 20)) for i in range(1, n + 1)]


def test_pages_partition_the_ordered_table(spark):
    data = rows()
    df = spark.createDataFrame(data, "id bigint, k string, v int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    seen = []
    for offset in range(0, 320, 40):
        page = relational.paginate(df, order, offset, 40).collect()
        seen += [(r.pos, r.id) for r in page]
    expected = sorted(data, key=lambda r: (-r[2], r[0]))
    assert seen == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_deep_pages_equal_those_of_the_whole_sorted_table(spark):
    data = [(i, k, None if i % 9 == 0 else v) for i, k, v in rows(500)]
    df = spark.createDataFrame(data, "id bigint, k string, v int").repartition(7)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    expected = sorted(data, key=lambda r: (r[2] is not None, -(r[2] or 0), r[0]))
    for offset, size in ((0, 500), (0, 1), (137, 90), (499, 10), (500, 10), (20, 0)):
        page = relational.paginate(df, order, offset, size, near_rows=-1)
        assert page.columns == [*df.columns, "pos"]
        assert [(r.pos, r.id, r.k, r.v) for r in page.collect()] == [
            (offset + i + 1, *r) for i, r in enumerate(expected[offset:offset + size])]
    assert relational.paginate(df.limit(0), order, 5, 5, near_rows=-1).count() == 0


def test_a_deep_page_sends_only_its_own_rows_on(spark):
    df = spark.range(60_000).withColumn("v", F.col("id") % 7)
    page = relational.paginate_with_total(df, [F.col("v").asc(), F.col("id").asc()], 50_000, 20)
    found = page.collect()
    assert [r.pos for r in found] == list(range(50_001, 50_021)) and {r.total for r in found} == {60_000}
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "Limit" not in plan.replace("WindowGroupLimit", "") and "TakeOrdered" not in plan


def test_latest_per_key_matches_brute_force(spark):
    data = rows()
    df = spark.createDataFrame(data, "id bigint, k string, v int").repartition(5)
    got = {r.k: r.id for r in relational.latest_per_key(
        df, ["k"], [F.col("v").desc(), F.col("id").desc()]).collect()}
    want = {}
    for r in data:
        best = want.get(r[1])
        if best is None or (r[2], r[0]) > (best[2], best[0]):
            want[r[1]] = r
    assert got == {k: r[0] for k, r in want.items()}


def test_first_non_empty_per_key(spark):
    a = spark.createDataFrame([(1, 10), (1, 11), (None, 5)], "user_id bigint, site_id bigint")
    b = spark.createDataFrame([(1, 99), (2, 20), (None, 6)], "user_id bigint, site_id bigint")
    out = sorted(((r.user_id or 0), r.site_id, r.source) for r in
                 relational.first_non_empty(a, b, ["user_id"]).collect())
    assert out == [(0, 5, "a"), (1, 10, "a"), (1, 11, "a"), (2, 20, "b")]
