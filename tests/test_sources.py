"""Reading and writing: strict scans, bound SQL, the outbox, uploads and JDBC."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from sunfleet import schemas
from sunfleet.sources import  tables, uploads
from sunfleet.sources.sql import run_statement


def test_scan_rejects_columns_that_do_not_fit(spark):
    folder = tempfile.mkdtemp(prefix="sunfleet-scan-")
    spark.createDataFrame([(1, "x")], "id int, plant_no string").write.parquet(f"{folder}/warn.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, folder, "warn")


def test_scan_keeps_rows_unchanged(spark, small_dir):
    df = tables.read_table(spark, small_dir, "warn")
    assert df.schema == schemas.WARN
    assert df.count() == df.select("id").distinct().count()


def test_sql_parameters_are_bound_not_spliced(spark, small_dir):
    out = run_statement(spark, small_dir, "SELECT count(*) AS n FROM warn WHERE plant_no = :p",
                        {"p": "x' OR '1'='1"})
    assert out.first().n == 0


def test_landing_folder_manifest(spark):
    folder = tempfile.mkdtemp(prefix="sunfleet-landing-")
    with open(os.path.join(folder, "a.pdf"), "wb") as fh:
        fh.write(b"%PDF-1.4 made up for the test")
    with open(os.path.join(folder, "b.png"), "wb") as fh:
        fh.write(b"not really a png")
    rows = uploads.scan_uploads(spark, folder).collect()
    assert {r.filename: (r.mime_type, r.size_bytes) for r in rows} == {
        "a.pdf": ("application/pdf", 29), "b.png": ("image/png", 16)}
    assert sorted(r.seq for r in rows) == [1, 2]


def test_rewritten_table_is_checked_again(spark):
    folder = tempfile.mkdtemp(prefix="sunfleet-rescan-")
    good = spark.createDataFrame([(1, "u", None, None)], schemas.APP_USER)
    good.write.parquet(f"{folder}/app_user.parquet")
    assert tables.read_table(spark, folder, "app_user").count() == 1
    bad = spark.createDataFrame([(1, "u", 5)], "id bigint, user_name string, line_token int")
    bad.write.mode("overwrite").parquet(f"{folder}/app_user.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, folder, "app_user")
