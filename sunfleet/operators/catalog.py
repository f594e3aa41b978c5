"""The report catalog: listing, drop-down values, uploads and deletes.

Filters on type, year and month are optional: an absent, empty or zero
argument is skipped, and a given one must equal the row's value exactly, so
a null never matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.functions.times import ntz, utc_to_business_text
from sunfleet.operators.relational import paginate, with_total

FILE_COLS = ["id", "filename", "file_path", "uploaded_at", "year", "month", "type"]
MAX_UPLOAD_BYTES = 5 * 1024 * 1024
ACCEPTED_TYPE = "application/pdf"


def catalog_filter(type_: str | None = None, year: int | None = None,
                   month: int | None = None) -> Column:
    """AND of the given filters; skipped ones add nothing."""
    cond = F.lit(True)
    for name, value in (("type", type_), ("year", year), ("month", month)):
        if value in (None, "", 0):
            continue
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def list_files(files: DataFrame, type_: str | None = None, year: int | None = None,
               month: int | None = None, page: int = 1, size: int = 10) -> DataFrame:
    """One page of matching reports, newest period first, with totals.

    Order: year descending, month descending, nulls first in both, then id.
    Upload times are shown as business-zone text.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    matching = files.filter(catalog_filter(type_, year, month))
    order = [F.col("year").desc_nulls_first(), F.col("month").desc_nulls_first(), F.col("id").asc()]
    rows = paginate(matching, order, (page - 1) * size, size)
    rows = rows.withColumn("uploaded_at", utc_to_business_text(F.col("uploaded_at")))
    return with_total(rows, matching, size).select(*FILE_COLS, "pos", "total", "page_total")


def _distinct_values(files: DataFrame, column: str, type_, year, month) -> DataFrame:
    values = files.filter(catalog_filter(type_, year, month)).select(column).distinct()
    # The distinct values of one column are few; numbering them needs one small sort.
    w = Window.orderBy(F.col(column).asc_nulls_last())
    return values.withColumn("pos", F.row_number().over(w).cast("int"))


def file_months(files: DataFrame, type_: str | None = None, year: int | None = None,
                month: int | None = None) -> DataFrame:
    """Distinct months of matching reports, ascending, null last."""
    return _distinct_values(files, "month", type_, year, month)


def file_years(files: DataFrame, type_: str | None = None, year: int | None = None,
               month: int | None = None) -> DataFrame:
    """Distinct years of matching reports, ascending, null last."""
    return _distinct_values(files, "year", type_, year, month)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Judge each upload alone: ``bad_type``, ``too_large``, ``accepted`` or ``replaced``.

    Among accepted uploads with the same file name, all but the last (highest
    ``seq``) are replaced; uploads without a name count as one name.  The
    latest accepted ``seq`` per name is an aggregate, so a name uploaded very
    often is combined map-side.
    """
    judged = uploads.withColumn(
        "_status",
        F.when(F.col("mime_type").isNull() | (F.col("mime_type") != F.lit(ACCEPTED_TYPE)), "bad_type")
         .when(F.col("size_bytes") > F.lit(MAX_UPLOAD_BYTES), "too_large")
         .otherwise("accepted"))
    latest = (judged.filter(F.col("_status") == "accepted")
              .groupBy(F.col("filename").alias("_name")).agg(F.max("seq").alias("_last_seq")))
    out = judged.join(latest, judged["filename"].eqNullSafe(latest["_name"]), "left").drop("_name")
    status = (F.when((F.col("_status") == "accepted") & (F.col("seq") != F.col("_last_seq")), "replaced")
               .otherwise(F.col("_status")))
    return out.select("seq", "filename", status.alias("status"), *[
        c for c in uploads.columns if c not in ("seq", "filename")])


def catalog_entries(judged: DataFrame, uploaded_at: dt.datetime, folder: str = "uploads") -> DataFrame:
    """Catalog rows for accepted uploads, with their ``seq`` in place of an id."""
    return judged.filter(F.col("status") == "accepted").select(
        "seq", "filename",
        F.concat(F.lit(folder.rstrip("/") + "/"), F.col("filename")).alias("file_path"),
        ntz(uploaded_at).alias("uploaded_at"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("string").alias("type"))


def delete_files(files: DataFrame, ids: DataFrame, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Drop catalog rows by id.

    Returns the new catalog and the ``(id, file_path)`` rows whose stored
    files should be purged.  Ids matching no row are ignored.
    """
    keys = ids.select(F.col(id_col).alias("id")).distinct()
    remaining = files.join(keys, "id", "left_anti")
    purged = files.join(keys, "id", "left_semi").select("id", "file_path")
    return remaining, purged
