"""Uploaded report files landing in a folder, read with Spark's binaryFile source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.operators.relational import assign_ids

# Declared content types by file extension.
CONTENT_TYPES = {"pdf": "application/pdf", "png": "image/png", "jpg": "image/jpeg",
                 "jpeg": "image/jpeg", "txt": "text/plain"}


def scan_uploads(spark: SparkSession, landing_dir: str, files: DataFrame | None = None) -> DataFrame:
    """A manifest of the files in a landing folder and its subfolders: seq, path,
    filename, mime_type, size_bytes.  ``files`` is the folder's ``list_files``, if it was listed before.

    ``seq`` numbers uploads 1, 2, ... by modification time, then path.  Only
    file metadata is read.
    """
    files = list_files(spark, landing_dir) if files is None else files
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    types = F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    manifest = files.select(
        "modificationTime", "path", name.alias("filename"),
        F.coalesce(F.element_at(types, ext), F.lit("application/octet-stream")).alias("mime_type"),
        F.col("length").alias("size_bytes"))
    return assign_ids(manifest, ["modificationTime", "path"], 0, "seq").select(
        "seq", "path", "filename", "mime_type", "size_bytes")


def read_contents(files: DataFrame, max_bytes: int) -> DataFrame:
    """``path`` and ``content`` of the listed files of at most ``max_bytes``; larger ones are never opened."""
    return files.filter(F.col("length") <= max_bytes).select("path", "content")


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every file of a folder and its subfolders, as the binaryFile source describes it.

    Spark lists the folder once, over the cluster if it is large.  Its file
    sources give no row for an empty file, so these are looked up one by one.
    """
    filled = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
    empty = spark.createDataFrame(_empty_files(spark, filled), "path string, millis bigint")
    return filled.unionByName(empty.select(
        "path", F.timestamp_millis("millis").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"),
        F.lit("").cast("binary").alias("content")))


def _empty_files(spark: SparkSession, filled: DataFrame) -> list[tuple[str, int]]:
    """Path and modification time of the files that Spark has listed but gives no row for."""
    listed = spark.createDataFrame([(url,) for url in filled.inputFiles()], "url string")
    decoded = F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B")))
    # Local paths are written with one slash or with three.
    listed = listed.select(F.regexp_replace(decoded, "^file:/+", "file:/").alias("path"))
    hadoop, found = spark.sparkContext._jvm.org.apache.hadoop.fs, []
    for row in listed.join(filled.select("path"), "path", "left_anti").toLocalIterator():
        path = hadoop.Path(row.path)
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((status.getPath().toString(), status.getModificationTime()))
    return found
