"""Structured Streaming jobs over arriving warnings and warning posts.

Every job writes through ``foreachBatch`` under a name made of the stream and
the number of the batch.  A batch that is replayed after a failure replaces its
own output (see ``sunfleet.sources.runs``), and a new checkpoint is a new
stream, whose output adds to what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sunfleet import schemas
from sunfleet.plans import cycles, ingest
from sunfleet.sources.runs import read_runs, write_run
from sunfleet.streaming.batches import start_batches

FIRST_ALERT = T.StructType([
    T.StructField("plant_no", T.StringType()),
    T.StructField("warn_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])
DAILY_COUNT = T.StructType([
    T.StructField("plant_no", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("warn_count", T.LongType()),
    T.StructField("late_count", T.LongType()),
])
NEWEST = T.StructType([T.StructField("newest", T.DateType())])


def _path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def start_first_alerts(warn_stream: DataFrame, store: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep one warning per plant and local day, the first to arrive (the lowest id).

    Each micro-batch reduces its rows to the lowest id per (plant, day), combined
    before the shuffle, and keeps only the keys that no other batch has emitted.
    These are stored by day, and a batch reads only the days it holds.  Null
    plants form their own group.
    """
    spark, path = warn_stream.sparkSession, _path(store, "first_alerts")

    def handle(batch: DataFrame, run: str) -> None:
        firsts = (batch.filter(F.col("created_at").isNotNull())
                  .groupBy("plant_no", F.to_date("created_at").alias("day"))
                  .agg(F.min_by(F.struct(F.col("id").alias("warn_id"), "created_at"), F.col("id")).alias("_w"))
                  .select("plant_no", "_w.*", "day").checkpoint(eager=True))
        days = [r.day for r in firsts.select("day").distinct().collect()]
        seen = read_runs(spark, path, FIRST_ALERT).filter(F.col("day").isin(days) & (F.col("run") != run))
        new = firsts.join(seen.select("plant_no", "day"), firsts["plant_no"].eqNullSafe(seen["plant_no"])
                          & (firsts["day"] == seen["day"]), "left_anti")
        write_run(new, path, run, "day")

    return start_batches(warn_stream, checkpoint, trigger, handle)


def first_alerts(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, _path(store, "first_alerts"), FIRST_ALERT).select("plant_no", "day", "warn_id", "created_at")


def start_daily_counts(warn_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                       open_days: int = 2) -> StreamingQuery:
    """Count warnings per plant and local day as they arrive, and how many of them came late.

    A day closes once a warning dated more than ``open_days`` after it has
    arrived; later warnings still count, and count as late.  Warnings arrive in
    the order of their ids.  Each micro-batch adds its own counts to the stored
    ones, so all that a batch needs of earlier ones is the newest day they had.
    """
    spark = warn_stream.sparkSession
    counts, newest = _path(store, "daily_counts"), _path(store, "newest_day")

    def handle(batch: DataFrame, run: str) -> None:
        dated = (batch.filter(F.col("created_at").isNotNull())
                 .select("id", "plant_no", F.to_date("created_at").alias("day")))
        before = read_runs(spark, newest, NEWEST).filter(F.col("run") != run).agg(F.max("newest")).first()[0]
        # Within the batch a day closes with the first id of any day far enough after it.
        after = Window.orderBy(F.unix_date("day")).rangeBetween(open_days + 1, Window.unboundedFollowing)
        closed = (dated.groupBy("day").agg(F.min("id").alias("_first"))
                  .select("day", F.min("_first").over(after).alias("_closed")))
        late = F.coalesce(F.col("id") > F.col("_closed"), F.lit(False))
        if before is not None:
            late = late | (F.date_add("day", open_days) < F.lit(before))
        added = (dated.filter(F.col("plant_no").isNotNull()).join(F.broadcast(closed), "day")
                 .groupBy("plant_no", "day").agg(F.count("*").alias("warn_count"), F.count_if(late).alias("late_count")))
        write_run(added, counts, run)
        write_run(dated.agg(F.max("day").alias("newest")), newest, run)

    return start_batches(warn_stream, checkpoint, trigger, handle)


def daily_counts(spark: SparkSession, store: str) -> DataFrame:
    """(plant_no, day, warn_count, late_count) over all that has arrived."""
    return (read_runs(spark, _path(store, "daily_counts"), DAILY_COUNT).groupBy("plant_no", "day")
            .agg(F.sum("warn_count").alias("warn_count"), F.sum("late_count").alias("late_count")))


def start_ingest(requests_stream: DataFrame, base_warn: DataFrame, store: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Apply warning posts as they arrive to the store, which begins with ``base_warn``.

    Each micro-batch is a run of ``ingest.take_in``: it writes only the rows it
    changes.  An update for an id that no row has yet waits for the insert that
    creates the row, as a single batch over all posts would apply it.
    """
    spark = requests_stream.sparkSession
    ingest.open_warnings(base_warn, store)
    return start_batches(requests_stream, checkpoint, trigger,
                         lambda batch, run: ingest.take_in(spark, batch, store, run, wait=True))


def start_alerts(warn_stream: DataFrame, links: DataFrame, users: DataFrame, store: str,
                 checkpoint: str, day: dt.date, trigger: dict | None = None,
                 poll_time: dt.datetime | None = None) -> StreamingQuery:
    """Run the alert poll as warnings arrive.

    Each micro-batch stores its warnings, then runs the alert cycle for
    ``day`` over every warning stored so far.  The store's ledger must exist
    (see ``cycles.open_store``).
    """
    spark, path = warn_stream.sparkSession, _path(store, "stream_warn")
    when = poll_time or dt.datetime.combine(day, dt.time(12, 0))

    def handle(batch: DataFrame, run: str) -> None:
        write_run(batch.withColumn("day", F.to_date("created_at")), path, run, "day")
        stored = read_runs(spark, path, schemas.with_day(schemas.WARN)).drop("run")
        cycles.run_alert_cycle(spark, stored, links, users, store, day, when, run)

    return start_batches(warn_stream, checkpoint, trigger, handle)


def alerts_sent(spark: SparkSession, store: str) -> DataFrame:
    """One row per (plant, user) that received a message: the one about the lowest warning id."""
    first = cycles.read_messages(spark, store).groupBy("plant_no", "user_id").agg(
        F.min_by(F.struct("line_token", "warn_id", "message"), F.struct("warn_id", "run")).alias("_m"))
    return first.select("plant_no", "user_id", "_m.line_token", "_m.warn_id", "_m.message")
