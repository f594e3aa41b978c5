"""Streams survive crashes, restarts and new checkpoints without repeating or losing rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sunfleet import schemas
from sunfleet.streaming import warnings as streams

T = dt.datetime(2024, 1, 30, 9, 0)


def land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.WARN).coalesce(1).write.mode("append").parquet(folder)


def source(spark, folder):
    return spark.readStream.schema(schemas.WARN).option("maxFilesPerTrigger", 1).parquet(folder)


def forget_last_commit(checkpoint):
    """As if the process had died before Spark noted its last batch as done."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.rename(f"{checkpoint}/commits/{name}", f"{checkpoint}/lost-{name}-{len(os.listdir(checkpoint))}")


def test_first_alert_and_counts_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="sunfleet-stream-")
    first = [(1, "p1", "s", "m", T, None), (2, "p1", "s", "m", T, None), (3, None, "s", "m", T, None)]
    later = [(4, "p1", "s", "m", T, None), (5, "p2", "s", "m", T - dt.timedelta(days=3), None),
             (6, None, "s", "m", T, None)]
    for rows in (first, later):
        land(spark, rows, f"{work}/landing")
        for _ in range(2):  # the second time replays the last batch
            streams.start_first_alerts(source(spark, f"{work}/landing"), work, f"{work}/ckpt-first").awaitTermination()
            streams.start_daily_counts(source(spark, f"{work}/landing"), work, f"{work}/ckpt-counts").awaitTermination()
            forget_last_commit(f"{work}/ckpt-first")
            forget_last_commit(f"{work}/ckpt-counts")
    firsts = sorted((r.plant_no or "", str(r.day), r.warn_id) for r in streams.first_alerts(spark, work).collect())
    assert firsts == [("", "2024-01-30", 3), ("p1", "2024-01-30", 1), ("p2", "2024-01-27", 5)]
    counts = sorted(tuple(r) for r in streams.daily_counts(spark, work).select(
        "plant_no", F.col("day").cast("string"), "warn_count", "late_count").collect())
    assert counts == [("p1", "2024-01-30", 3, 0), ("p2", "2024-01-27", 1, 1)]


def test_a_new_checkpoint_adds_to_an_old_store(spark):
    work = tempfile.mkdtemp(prefix="sunfleet-stream-")
    for turn, many in enumerate((5, 2)):
        land(spark, [(10 * turn + k, "p1", "s", "m", T, None) for k in range(many)], f"{work}/landing-{turn}")
        src = source(spark, f"{work}/landing-{turn}")
        streams.start_first_alerts(src, work, f"{work}/ckpt-first-{turn}").awaitTermination()
        streams.start_daily_counts(src, work, f"{work}/ckpt-{turn}").awaitTermination()
    assert [r.warn_count for r in streams.daily_counts(spark, work).collect()] == [7]
    assert [r.warn_id for r in streams.first_alerts(spark, work).collect()] == [0]


@pytest.mark.parametrize("cuts", [(12,), (1, 2, 5, 9, 12), tuple(range(1, 13))])
def test_late_warnings_count_alike_for_any_cut_into_batches(spark, cuts):
    days = [0, 1, 4, 0, 1, 2, 9, 4, 6, 7, 0, 9]
    rows = [(k, "p1", "s", "m", T + dt.timedelta(days=d), None) for k, d in enumerate(days)]
    work, at = tempfile.mkdtemp(prefix="sunfleet-stream-"), 0
    for end in cuts:
        land(spark, rows[at:end], f"{work}/landing")
        at = end
        streams.start_daily_counts(source(spark, f"{work}/landing"), work, f"{work}/ckpt").awaitTermination()
    got = {(r.day - T.date()).days: (r.warn_count, r.late_count) for r in streams.daily_counts(spark, work).collect()}
    late = [k for k, d in enumerate(days) if any(e > d + 2 for e in days[:k])]
    assert got == {d: (days.count(d), sum(days[k] == d for k in late)) for d in set(days)}
