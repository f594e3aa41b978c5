"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Large and small stars in turn hang every node on a smaller one until all
    hang on the least.  The number of rounds grows with the logarithm of the
    graph's size.  Loops and repeated edges are harmless; null ends are ignored.
    """
    def stars(links: DataFrame, small: bool) -> DataFrame:
        """``links`` are (a, b) with a > b: hang the larger (or smaller) neighbours on the least one."""
        ends = links if small else links.union(links.select("b", "a"))
        least = ends.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = ends.join(least, "a")
        if small:
            out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
        else:
            out = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        return out.filter(F.col("a") != F.col("b")).distinct()

    links = stored(edges.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
        if state == before:
            break
        before = state
        links = stored(stars(stars(links, small=False), small=True), "edges")
    return links.toDF("node", "component").union(links.select("b", "b").distinct())
