"""Report catalog listing, drop-downs and uploads."""

from __future__ import annotations

import datetime as dt

from sunfleet import schemas
from sunfleet.operators import catalog


def files(spark, n=21):
    rows = [(i, f"r{i}.pdf", f"p/{i}", dt.datetime(2023, 12, 31, 16, 0), 2024, (i % 12) + 1, "月報")
            for i in range(1, n + 1)]
    rows.append((100, "null-year.pdf", None, None, None, 5, "月報"))
    return spark.createDataFrame(rows, schemas.FILES)


def test_pages_partition_the_listing_with_totals(spark):
    df = files(spark)
    seen = []
    for page in (1, 2, 3):
        rows = catalog.list_files(df, page=page, size=10).collect()
        assert all(r.total == 22 and r.page_total == 3 for r in rows)
        seen += [r.id for r in rows]
    assert sorted(seen) == sorted(r.id for r in df.collect())
    first = catalog.list_files(df, page=1, size=10).collect()
    assert min(first, key=lambda r: r.pos).id == 100


def test_upload_time_shown_in_business_zone(spark):
    rows = catalog.list_files(files(spark), year=2024, page=1, size=1).collect()
    assert rows[0].uploaded_at == "2024-01-01 00:00:00"


def test_filters_skip_empty_and_zero(spark):
    df = files(spark)
    assert catalog.list_files(df, type_="", year=0, month=0, size=100).count() == 22
    months = catalog.file_months(df, type_="月報").collect()
    assert [r.month for r in sorted(months, key=lambda r: r.pos)] == list(range(1, 13))


def test_upload_limits_and_replacements(spark):
    uploads = spark.createDataFrame([
        (1, "a.pdf", "application/pdf", 5_242_880), (2, "b.pdf", "application/pdf", 5_242_881),
        (3, "c.png", "image/png", 10), (4, "a.pdf", "application/pdf", 100)],
        "seq bigint, filename string, mime_type string, size_bytes bigint")
    out = {r.seq: r.status for r in catalog.validate_uploads(uploads).collect()}
    assert out == {1: "replaced", 2: "too_large", 3: "bad_type", 4: "accepted"}


def test_delete_files_lists_paths_and_ignores_unknown_ids(spark):
    df = files(spark, 3)
    ids = spark.createDataFrame([(1,), (1,), (999,)], "id bigint")
    remaining, purged = catalog.delete_files(df, ids)
    assert [(r.id, r.file_path) for r in purged.collect()] == [(1, "p/1")]
    assert remaining.count() == 3
