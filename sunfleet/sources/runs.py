"""Tables that grow by runs, where a run may be repeated.

Every run has a name and writes into partitions of its own (``run=<name>``).
Spark's dynamic partition overwrite replaces exactly those, so a run that is
repeated after a failure neither doubles nor loses rows.  Numbered tables also
keep the highest id of each run, so an append never scans the table for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunfleet.operators.relational import assign_ids

# The run that holds the rows a table began with.
FIRST_RUN = "first"
MARKS = T.StructType([T.StructField("before", T.LongType()), T.StructField("top", T.LongType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows``, replacing the partitions they fall into and no others."""
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def write_run(rows: DataFrame, path: str, run: str, *by: str) -> None:
    """Store the rows of one run, in place of what an earlier attempt of it stored."""
    replace_partitions(rows.withColumn("run", F.lit(run)), path, "run", *by)


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All runs' rows with the name of their ``run``; none if nothing is stored yet."""
    whole = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(path)


def append(rows: DataFrame, path: str, run: str, schema: T.StructType, *by: str) -> None:
    """Append ``rows`` to a stored table; columns they lack are null, unknown ones an error."""
    unknown = [c for c in rows.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    write_run(rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in schema.fields]), path, run, *by)


def _mark(spark: SparkSession, path: str, run: str, before: int, top: int) -> None:
    row = spark.range(1).select(F.lit(before).cast("long").alias("before"), F.lit(top).cast("long").alias("top"))
    write_run(row, f"{path}-marks", run)


def has_run(spark: SparkSession, path: str, run: str) -> bool:
    """Whether a numbered table has given ids to this run."""
    return not read_runs(spark, f"{path}-marks", MARKS).filter(F.col("run") == run).isEmpty()


def create_numbered(rows: DataFrame, path: str, *by: str, id_col: str = "id") -> None:
    """Begin a table with numbered ``rows``."""
    top = rows.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    write_run(rows, path, FIRST_RUN, *by)
    _mark(rows.sparkSession, path, FIRST_RUN, 0, top)


def append_numbered(rows: DataFrame, path: str, run: str, order: Sequence[str | Column], columns: Sequence[str | Column],
                    *by: str, id_col: str = "id") -> DataFrame:
    """Append ``rows`` under the ids after the highest one, without gaps, in ``order``.

    Returns the rows as stored.  The ids a run takes are kept before its rows
    are, so a repeated run takes the same ones and no other run ever does.
    """
    spark = rows.sparkSession
    own, top = read_runs(spark, f"{path}-marks", MARKS).agg(
        F.max(F.when(F.col("run") == run, F.col("before"))), F.coalesce(F.max("top"), F.lit(0))).first()
    before = top if own is None else own
    numbered = assign_ids(rows, order, before, id_col).select(*columns)
    _mark(spark, path, run, before, before + numbered.count())
    write_run(numbered, path, run, *by)
    return numbered
