"""Site access and search on small hand-made tables."""

from __future__ import annotations

import decimal
from collections import Counter

from pyspark.sql import functions as F

from sunfleet import schemas
from sunfleet.operators import access


def tables(spark):
    sites = spark.createDataFrame([
        (1, "Alpha 光電", 1, 2, 1, 3, decimal.Decimal("1.0")),
        (2, "Beta", 1, 2, 2, 3, None),
        (3, "Gamma", 2, 3, 1, 3, None),
        (4, "Orphan", 9, 2, 1, 3, None),
    ], schemas.SITES)
    location = spark.createDataFrame([
        (1, "100", "A", "x", 1.0, 2.0, "南區"), (2, None, "B", "y", None, None, None)], schemas.LOCATION)
    company = spark.createDataFrame([(1, "One Co"), (2, "Two 光電"), (3, "Three")], schemas.COMPANY)
    users = spark.createDataFrame([(1, "staff", 1), (2, "mgr", 2), (3, "maint", 4), (4, "none", None)],
                                  schemas.USERS)
    grants = spark.createDataFrame([(2, 1), (2, 1), (4, 2), (77, 3)], schemas.USER_SITE_ACCESS)
    members = spark.createDataFrame([(2, 1), (3, 2), (4, 2), (4, None)], schemas.COMPANY_USERS)
    return users, grants, members, sites, location, company


def pairs(df):
    return sorted((r.user_id, r.site_id) for r in df.collect())


def test_cards_need_both_parents(spark):
    _, _, _, sites, location, company = tables(spark)
    assert sorted(r.site_id for r in access.site_cards(sites, location, company).collect()) == [1, 2, 3]


def test_direct_and_company_grant_give_one_row(spark):
    users, grants, members, sites, location, company = tables(spark)
    out = access.granted_sites(grants, members, sites, location, company)
    assert pairs(out) == [(2, 1), (2, 2), (3, 3), (4, 2), (4, 3), (77, 3)]


def test_roles_scope(spark):
    t = tables(spark)
    visible = pairs(access.visible_sites(*t))
    assert visible == [(2, 1), (2, 2), (3, 1), (3, 2), (4, 2), (4, 3)]
    scope = pairs(access.user_site_scope(*t))
    assert scope == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2), (4, 2), (4, 3)]


def test_search_is_scoped_and_counts_match_pages(spark):
    t = tables(spark)
    pred = access.site_search(word="光電")
    page = access.search_sites(*t, pred, 0, 10)
    assert pairs(page) == [(1, 1), (1, 3), (2, 1), (3, 1), (4, 3)]
    counts = {r.user_id: r.site_count for r in access.count_sites(*t, pred).collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 1}
    assert all(counts[u] == n for u, n in Counter(r.user_id for r in page.collect()).items())


def test_city_list_is_not_trimmed_and_empty_argument_matches_non_null(spark):
    t = tables(spark)
    assert pairs(access.search_sites(*t, access.site_search(city="A, B"), 0, 10)) == [
        (1, 1), (1, 3), (2, 1), (3, 1), (4, 3)]
    everyone = access.search_sites(*t, access.site_search(company=""), 0, 10)
    assert len(pairs(everyone)) == 9


def test_fallback_is_decided_after_matching(spark):
    t = tables(spark)
    out = access.search_sites_fallback(*t, access.site_search(word="Gamma"))
    assert sorted((r.user_id, r.site_id, r.source) for r in out.collect()) == [
        (3, 3, "company"), (4, 3, "company")]


def test_paging_per_user(spark):
    t = tables(spark)
    everything = access.search_sites(*t, access.site_search(), 0, 10).collect()
    pages = [access.search_sites(*t, access.site_search(), o, 1).collect() for o in range(3)]
    flat = sorted((r.user_id, r.site_id, r.pos) for p in pages for r in p)
    assert flat == sorted((r.user_id, r.site_id, r.pos) for r in everything)


def test_a_large_company_is_paired_by_several_tasks(spark):
    """Made-up company with 2,500 members and as many sites: 6.25 million pairs."""
    ids = spark.range(2_500)
    members = ids.select(F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("company_id"))
    sites = ids.select("id", F.lit(1).cast("bigint").alias("investment_company_id"))
    found = access.company_pairs(members, sites, "investment_company_id")
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2_500 ** 2
    assert max(sizes) < sum(sizes) * 0.7


def test_companies_with_few_sites_are_paired_by_several_tasks(spark):
    members = spark.range(40_000).select(F.col("id").alias("user_id"), (F.col("id") % 20).alias("company_id"))
    sites = spark.range(100).select("id", (F.col("id") % 20).alias("investment_company_id"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "100k")  # only the sites are small enough to be sent to every task
    try:
        found = access.company_pairs(members, sites, "investment_company_id")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(threshold)
    assert sum(sizes) == 200_000
    assert max(sizes) < 50_000
