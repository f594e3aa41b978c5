"""Uploading reports from a landing folder into the catalog."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from sunfleet import schemas
from sunfleet.plans import uploads
from sunfleet.sources import uploads as sources


def test_landing_folder_into_catalog(spark):
    data = tempfile.mkdtemp(prefix="sunfleet-catalog-")
    spark.createDataFrame([(41, "old.pdf", "p/old.pdf", None, 2024, 1, "月報")], schemas.FILES) \
        .write.parquet(f"{data}/files.parquet")
    landing = tempfile.mkdtemp(prefix="sunfleet-landing-")
    # Made-up files standing in for uploaded reports.
    for name, size in (("ok.pdf", 100), ("big.pdf", 5 * 1024 * 1024 + 1), ("pic.png", 10)):
        with open(os.path.join(landing, name), "wb") as fh:
            fh.write(b"x" * size)
    store = tempfile.mkdtemp(prefix="sunfleet-upload-store-") + "/store"
    when = dt.datetime(2025, 5, 1)
    added, report = uploads.upload_landing(spark, data, landing, store, when)
    assert [(r.id, r.filename, r.file_path, r.uploaded_at) for r in added.collect()] == [
        (42, "ok.pdf", "uploads/ok.pdf", when)]
    assert sorted((r.filename, r.status, r.catalog_id) for r in report.collect()) == [
        ("big.pdf", "too_large", None), ("ok.pdf", "accepted", 42), ("pic.png", "bad_type", None)]
    blobs = uploads.stored_blobs(spark, store).collect()
    assert [(b.filename, len(b.content)) for b in blobs] == [("ok.pdf", 100)]

    # A second folder goes on from the stored catalog and replaces the earlier file.
    landing = tempfile.mkdtemp(prefix="sunfleet-landing-")
    for name, size in (("ok.pdf", 7), ("PDF", 3), ("empty.PDF", 0)):
        with open(os.path.join(landing, name), "wb") as fh:
            fh.write(b"y" * size)
    added, report = uploads.upload_landing(spark, data, landing, store, when)
    assert sorted(r.id for r in added.collect()) == [43, 44]
    assert {r.filename: r.status for r in report.collect()} == {
        "ok.pdf": "accepted", "PDF": "bad_type", "empty.PDF": "accepted"}
    blobs = uploads.stored_blobs(spark, store).collect()
    assert sorted((b.filename, bytes(b.content)) for b in blobs) == [("empty.PDF", b""), ("ok.pdf", b"y" * 7)]


def test_repeated_batch_keeps_its_ids(spark):
    store = tempfile.mkdtemp(prefix="sunfleet-upload-store-") + "/store"
    files = spark.createDataFrame([(41, "old.pdf", "p/old.pdf", None, 2024, 1, "月報")], schemas.FILES)
    batch = spark.createDataFrame([(1, "a.pdf", "application/pdf", 5), (2, "b.png", "image/png", 5), (3, "c.pdf", "application/pdf", 5)],
                                  "seq long, filename string, mime_type string, size_bytes long")
    when = dt.datetime(2025, 5, 1)
    for run in ("first-batch", "first-batch", "second-batch"):
        added, _ = uploads.upload_reports(spark, batch, files, store, when, run=run)
    assert sorted(r.id for r in added.collect()) == [44, 45]
    assert sorted((r.id, r.filename) for r in uploads.stored_catalog(spark, store).collect()) == [
        (41, "old.pdf"), (42, "a.pdf"), (43, "c.pdf"), (44, "a.pdf"), (45, "c.pdf")]
    assert sorted(r.catalog_id for r in uploads.stored_blobs(spark, store).collect()) == [44, 45]
    assert spark.read.parquet(f"{store}/rejected").count() == 2


def test_a_landing_folder_is_listed_once(spark, small_dir, monkeypatch):
    """Made-up uploads, one of them empty, with signs in their names that URLs encode."""
    folder, store = (tempfile.mkdtemp(prefix="sunfleet-landing-") for _ in range(2))
    for name, content in (("a b%20+.pdf", b"x"), ("c+%d.pdf", b"")):
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)
    calls, once = [], sources._empty_files
    monkeypatch.setattr(sources, "_empty_files", lambda *args: calls.append(args) or once(*args))
    _, report = uploads.upload_landing(spark, small_dir, folder, store, dt.datetime(2025, 5, 1))
    assert {r.filename: r.size_bytes for r in report.collect()} == {"a b%20+.pdf": 1, "c+%d.pdf": 0}
    assert len(calls) == 1
