"""Generic relational building blocks: one row per key, pages, fallbacks and ids.

They are written so that a hot key cannot pin its whole group on one task:
"first row per key" filters on ``row_number() == 1``, which Spark turns into
a partial per-group limit before the shuffle.  Early pages keep at most
``offset + size`` rows per partition before the final merge, and deep ones sort
only the range of the table that holds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.session import checkpoint_root

# The last position of pages that one task forms from the first rows of every partition.
NEAR_ROWS = 10_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy per-row work.

    Only an input read as fewer partitions than the cluster's parallelism
    (a few large files, say) is redistributed, round-robin; an input that
    already spans the cluster is left as it is, so no shuffle is added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each distinct key value, the first row under ``order``.

    All-null keys form one group.  Text keys compare exactly.  ``order``
    should be total (end it with a unique column) for a repeatable answer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def paginate(df: DataFrame, order: Sequence[Column], offset: int, size: int,
             pos_col: str = "pos", near_rows: int = NEAR_ROWS) -> DataFrame:
    """Rows at positions ``offset + 1`` to ``offset + size`` under a total order.

    For a page that ends within ``near_rows``, each partition keeps its own
    first ``offset + size`` rows and one task merges them, so the work does not
    depend on the table size beyond one scan.  Any deeper page is cut out of
    the range partitions that hold it.  ``pos`` is the 1-based position in the
    whole ordered table.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    if offset + size > near_rows:
        return _deep_page(df, order, offset, size, pos_col)
    page = df.orderBy(*order).offset(offset).limit(size)
    return page.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
                           .cast("bigint"))


def _deep_page(df: DataFrame, order: Sequence[Column], offset: int, size: int,
               pos_col: str) -> DataFrame:
    """A page found by the row counts of range partitions.

    The partitions are checkpointed, so that counts and rows agree.  Those
    before and after the page are counted but never sorted, and no row outside
    the page leaves the partition that sorts it.
    """
    checkpoint_root(df.sparkSession)
    parts = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
               .checkpoint(eager=True))
    # One row per partition, so the running sum and its broadcast stay small.
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    holding = (sizes.withColumn("_before", before)
                    .filter((F.col("_before") < offset + size) & (F.col("_before") + F.col("_n") > offset))
                    .drop("_n"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (parts.join(F.broadcast(holding), "_part")
                 .withColumn(pos_col, (F.col("_before") + place).cast("bigint"))
                 .filter(F.col(pos_col).between(offset + 1, offset + size))
                 .drop("_part", "_before")
                 .orderBy(pos_col))


def with_total(page: DataFrame, whole: DataFrame, size: int) -> DataFrame:
    """Add ``total`` (rows of ``whole``) and ``page_total`` to every page row.

    The total is a one-row aggregate, so joining it to every row is a
    broadcast of one row.
    """
    totals = whole.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("page_total"))
    return page.crossJoin(F.broadcast(totals))


def paginate_with_total(df: DataFrame, order: Sequence[Column], offset: int, size: int) -> DataFrame:
    """One page plus the total row count and number of pages on every row."""
    if size <= 0:
        raise ValueError("size must be positive")
    return with_total(paginate(df, order, offset, size), df, size)


def page_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], offset: int,
                   size: int, pos_col: str = "pos") -> DataFrame:
    """One page per key: positions ``offset + 1`` to ``offset + size`` within each group.

    The filter on the row number lets Spark cut each group to its first
    ``offset + size`` rows inside every partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(pos_col, F.row_number().over(w))
              .filter((F.col(pos_col) <= offset + size) & (F.col(pos_col) > offset)))


def first_non_empty(a: DataFrame, b: DataFrame, keys: Sequence[str],
                    source_col: str = "source", labels: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Per key, the rows of ``a`` when it has any for that key, else those of ``b``.

    Decided by an anti-join on the keys of ``a``, never by a driver-side
    count.  A null key is a key like any other.
    """
    first = a.withColumn(source_col, F.lit(labels[0]))
    taken = a.select(*[F.col(k).alias(f"_a_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = b[k].eqNullSafe(taken[f"_a_{k}"])
        cond = c if cond is None else cond & c
    second = b.join(taken, cond, "left_anti").withColumn(source_col, F.lit(labels[1]))
    return first.unionByName(second)


def assign_ids(df: DataFrame, order: Sequence[str | Column], start: int,
               id_col: str = "id") -> DataFrame:
    """Number rows ``start + 1``, ``start + 2``, ... without gaps, in ``order``.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-sorted across partitions and checkpointed, so partition
    contents are fixed; each partition's row count gives, through a running
    sum over one row per partition, the offset of its first row; and a row's
    id is that offset plus its place inside the partition.
    ``start`` is the id before the first new one.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*_cols(order))
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    offsets = offsets.fillna(0, subset=["_before"])
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                .withColumn(id_col, (F.lit(start) + F.col("_before") + local_index + 1).cast("bigint")))
    return numbered.drop("_part", "_mono", "_before")


def max_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """A one-row frame holding the highest id, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_max_id"))


def assign_ids_after(df: DataFrame, table: DataFrame, order: Sequence[str | Column],
                     id_col: str = "id") -> DataFrame:
    """Ids that follow the highest id of ``table`` (1 when it is empty)."""
    top = max_id(table, id_col)
    numbered = assign_ids(df.drop(id_col) if id_col in df.columns else df, order, 0, "_rank")
    return (numbered.crossJoin(F.broadcast(top))
                    .withColumn(id_col, (F.col("_max_id") + F.col("_rank")).cast("bigint"))
                    .drop("_max_id", "_rank"))
