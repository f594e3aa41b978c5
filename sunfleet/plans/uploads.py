"""Accepting a batch of uploaded reports into the catalog.

Uploads are judged one by one.  Accepted files are stored in the run's
store as a table of blobs, where the latest upload of a name supersedes the
earlier ones when read; their catalog rows are appended to the store's catalog
under the ids after its highest, so any number of batches can follow each other.  Rejected uploads are stored with their
status.  Stored files are never deleted by this job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunfleet import schemas
from sunfleet.operators import catalog
from sunfleet.sources.runs import FIRST_RUN, append_numbered, create_numbered, has_run, read_runs, write_run
from sunfleet.sources.tables import read_table
from sunfleet.sources.uploads import list_files, read_contents, scan_uploads


BLOB = T.StructType([
    T.StructField("catalog_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("file_path", T.StringType()),
])


def _path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def open_catalog(files: DataFrame, store: str) -> None:
    """Begin the store's catalog with the rows of ``files``, unless it has one."""
    if not has_run(files.sparkSession, _path(store, "files"), FIRST_RUN):
        create_numbered(files.select(*catalog.FILE_COLS), _path(store, "files"))


def stored_catalog(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, _path(store, "files"), schemas.FILES).drop("run")


def upload_reports(spark: SparkSession, uploads: DataFrame, files: DataFrame, store: str,
                   uploaded_at: dt.datetime, folder: str = "uploads",
                   contents: DataFrame | None = None, run: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate, store and catalog a batch of uploads.

    ``contents`` gives the ``content`` of each ``path`` of the uploads, and is
    read for accepted ones only.  A batch that is repeated under the same
    ``run`` name gets the same ids and replaces what it stored.  Returns the new
    catalog rows and every upload with its status and, when accepted, its
    ``catalog_id``.
    """
    run = run or uuid.uuid4().hex
    judged = catalog.validate_uploads(uploads).checkpoint(eager=True)
    open_catalog(files, store)
    new_rows = append_numbered(catalog.catalog_entries(judged, uploaded_at, folder), _path(store, "files"), run,
                               ["seq"], catalog.FILE_COLS)
    # One upload of each name is accepted in a batch, so names identify the new rows.
    ids = new_rows.select(F.col("filename").alias("_name"), F.col("id").alias("catalog_id"))
    accepted = F.col("status") == "accepted"
    report = judged.join(ids, accepted & F.col("filename").eqNullSafe(F.col("_name")), "left").drop("_name")
    blobs = report.filter(accepted)
    if contents is not None:
        blobs = blobs.join(contents, "path")
    content = [c for c in ("content",) if c in blobs.columns]
    write_run(blobs.select("catalog_id", "filename", "size_bytes", *content,
                           F.concat(F.lit(folder.rstrip("/") + "/"), F.col("filename")).alias("file_path")),
              _path(store, "blobs"), run)
    write_run(report.filter(~accepted).drop("content", "catalog_id"), _path(store, "rejected"), run)
    return new_rows, report


def stored_blobs(spark: SparkSession, store: str) -> DataFrame:
    """The stored files, the latest upload of each name winning."""
    blobs = read_runs(spark, _path(store, "blobs"), BLOB).drop("run")
    latest = blobs.groupBy("filename").agg(F.max("catalog_id").alias("catalog_id")).select("catalog_id")
    return blobs.join(latest, "catalog_id", "left_semi")


def upload_landing(spark: SparkSession, data_dir: str, landing_dir: str, store: str,
                   uploaded_at: dt.datetime, folder: str = "uploads", run: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Accept every file in a landing folder into the catalog of ``data_dir``.

    File names, declared types and sizes come from the folder itself; files too
    large to accept are never opened.  Returns the same as ``upload_reports``.
    """
    files = list_files(spark, landing_dir)
    contents = read_contents(files, catalog.MAX_UPLOAD_BYTES)
    return upload_reports(spark, scan_uploads(spark, landing_dir, files), read_table(spark, data_dir, "files"),
                          store, uploaded_at, folder, contents, run)
