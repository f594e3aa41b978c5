"""Upserts, keyed updates, appends and deletes, checked against a row-by-row model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sunfleet.operators import relational

TABLE = "id bigint, msg string, n int"
PATCHES = "seq bigint, id bigint, msg string, n int, set_cols array<string>"


def model(table, patches):
    """Inserts first under max + 1, ...; then per column the latest supplied value."""
    rows = {r[0]: {"msg": r[1], "n": r[2]} for r in table}
    top = max(rows, default=0)
    for p in sorted(patches):
        if p[1] in (None, 0):
            top += 1
            rows[top] = {c: (p[2] if c == "msg" else p[3]) if c in p[4] else None for c in ("msg", "n")}
    for p in sorted(patches):
        if p[1] not in (None, 0) and p[1] in rows:
            for c in p[4]:
                rows[p[1]][c] = p[2] if c == "msg" else p[3]
    return sorted((k, v["msg"], v["n"]) for k, v in rows.items())


def test_assign_ids_are_contiguous_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k")).repartition(5)
    out = relational.assign_ids(df, ["k"], 100).collect()
    assert sorted((r.k, r.id) for r in out) == [(k, 101 + k) for k in range(5000)]
