"""Report files taken in as they land in a folder, each of them once.

Files lie in the landing folder as ``<upload id>/<file name>``.  Spark's
checkpoint remembers which files were taken in, so a run reads only new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sunfleet.operators.catalog import MAX_UPLOAD_BYTES
from sunfleet.sources.runs import read_runs, write_run
from sunfleet.streaming.batches import start_batches

FILE = "path string, modificationTime timestamp, length bigint, content binary"
LANDED = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("status", T.StringType()),
])
# The run that holds the empty files.
EMPTY_RUN = "empty"


def _path(store: str) -> str:
    return f"{store.rstrip('/')}/landed"


def _judged(files: DataFrame) -> DataFrame:
    """Each file with its status; the content is kept for accepted ones only."""
    parts = F.split("path", "/")
    name = F.element_at(parts, -1)
    status = (F.when(~F.lower(name).endswith(".pdf"), "bad_type")
              .when(F.col("length") > MAX_UPLOAD_BYTES, "too_large").otherwise("accepted"))
    return files.select(
        F.element_at(parts, -2).cast("bigint").alias("upload_id"), name.alias("filename"), "path",
        F.col("length").alias("size_bytes"), F.when(status == "accepted", F.col("content")).alias("content"),
        status.alias("status"))


def start_landing(spark: SparkSession, folder: str, store: str, checkpoint: str, trigger: dict | None = None,
                  max_age: str = "3650d") -> StreamingQuery:
    """Store every new file of ``folder`` with its status.

    Files above the size limit are never opened.  Spark forgets files that are
    ``max_age`` older than the newest, and takes in none that old.
    """
    files = (spark.readStream.format("binaryFile").schema(FILE).option("recursiveFileLookup", "true")
             .option("maxFileAge", max_age).load(folder))
    small = files.filter(F.col("length") <= MAX_UPLOAD_BYTES)
    large = files.filter(F.col("length") > MAX_UPLOAD_BYTES).withColumn("content", F.lit(None).cast("binary"))
    return start_batches(_judged(small.unionByName(large)), checkpoint, trigger,
                         lambda batch, run: write_run(batch, _path(store), run, "status"))


def store_empty_files(spark: SparkSession, store: str, checkpoint: str) -> None:
    """Store the empty files too, which Spark takes in without giving a row for them.

    They are the files that the checkpoint lists and the store lacks.
    """
    listed = F.from_json("value", "path string")["path"]  # as a URL
    taken_in = (spark.read.text(f"{checkpoint.rstrip('/')}/sources/0").select(listed.alias("path"))
                .filter(F.col("path").isNotNull()).distinct()
                .withColumn("path", F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))))
    stored = read_runs(spark, _path(store), LANDED).filter(F.col("run") != EMPTY_RUN)
    # Local paths are written with one slash or with three.
    key = F.regexp_replace("path", "^file:/+", "file:/")
    empty = (taken_in.withColumn("_key", key).join(stored.select(key.alias("_key")), "_key", "left_anti")
             .select("path", F.lit(0).cast("bigint").alias("length"), F.lit("").cast("binary").alias("content")))
    write_run(_judged(empty), _path(store), EMPTY_RUN, "status")


def take_in_reports(spark: SparkSession, folder: str, store: str, checkpoint: str) -> None:
    """Take in all files that have landed since the last run."""
    start_landing(spark, folder, store, checkpoint).awaitTermination()
    store_empty_files(spark, store, checkpoint)


def landed_files(spark: SparkSession, store: str) -> DataFrame:
    """Every file taken in, with its status and, if accepted, its content."""
    return read_runs(spark, _path(store), LANDED)


def current_reports(spark: SparkSession, store: str) -> DataFrame:
    """Per file name, the latest accepted upload, its size and the number of versions."""
    return (landed_files(spark, store).filter(F.col("status") == "accepted").groupBy("filename")
            .agg(F.max("upload_id").alias("upload_id"), F.max_by("size_bytes", "upload_id").alias("size_bytes"),
                 F.count("*").alias("versions")))
