"""Reports on the whole fleet: installed capacity, and ids that lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = "decimal(22,2)"


def capacity_report(sites: DataFrame, company: DataFrame, equipment: DataFrame) -> DataFrame:
    """Nodes, devices and installed capacity of each site, each investing company and the fleet.

    Every level is summed from the sites, so the levels always agree.  Sites
    without a known company add up under their company id, null included.
    """
    nodes = equipment.filter(F.col("kind") == "node").select("site_id", F.col("id").alias("node_id"))
    devices = (equipment.filter(F.col("kind") == "device").groupBy(F.col("parent_id").alias("node_id"))
               .agg(F.count("*").alias("devices"), F.sum("installed_capacity").cast(CAPACITY).alias("capacity")))
    per_site = (nodes.join(devices, "node_id", "left").groupBy("site_id")
                .agg(F.count("*").alias("node_count"), F.sum("devices").alias("device_count"),
                     F.sum("capacity").alias("installed_capacity")))
    counts = ["site_count", "node_count", "device_count"]
    held = (sites.select(F.col("investment_company_id").alias("company_id"), F.col("id").alias("site_id"), "name")
            .join(per_site, "site_id", "left").withColumn("site_count", F.lit(1).cast("long"))
            .fillna(0, counts).withColumn("installed_capacity", F.coalesce("installed_capacity", F.lit(0)).cast(CAPACITY)))
    sums = [F.sum(c).cast("long").alias(c) for c in counts] + [F.sum("installed_capacity").cast(CAPACITY).alias("installed_capacity")]
    names = company.select(F.col("id").alias("company_id"), "name")
    nothing: Column = F.lit(None)
    by_company = (held.groupBy("company_id").agg(*sums).join(names, "company_id", "left")
                  .withColumn("site_id", nothing.cast("long")))
    fleet = held.agg(*sums).withColumns({"company_id": nothing.cast("long"), "site_id": nothing.cast("long"),
                                         "name": nothing.cast("string")})
    columns = ["company_id", "site_id", "name", *counts, "installed_capacity"]
    levels = [df.select(F.lit(level).alias("level"), *columns)
              for level, df in (("site", held), ("company", by_company), ("fleet", fleet))]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def orphans(links: Mapping[str, tuple[DataFrame, str, DataFrame]]) -> DataFrame:
    """Ids that name no row: for each named link (rows, their column, rows with the ``id`` meant).

    Returns the ``link``, the ``missing_id`` and how many rows hold it.  Values
    are counted before they are compared, so a frequent one meets the other
    table once.
    """
    out = None
    for name, (rows, column, target) in links.items():
        held = (rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("id"))
                .agg(F.count("*").alias("row_count")))
        missing = held.join(target.select("id"), "id", "left_anti").select(
            F.lit(name).alias("link"), F.col("id").alias("missing_id"), "row_count")
        out = missing if out is None else out.unionByName(missing)
    return out
