"""Taking warning posts into the stored warnings table.

The posts are parsed with a declared element schema (see
``sunfleet.operators.ingest``); rejected bodies and elements go to a quarantine
table with their reason; valid elements are applied to the warnings as sparse
upserts.  Warnings are stored by the local day of ``created_at``, so day-bounded
queries read only the days they need.

A run stores only the rows it changes or adds.  Readers take the latest version
of each row, and versions are merged into the days once there are many of them.

A store folder holds ``warn`` (by day), and by run: ``versions`` (of changed
and new rows, by day), ``quarantine``, ``waiting`` (updates of rows that don't exist
yet), ``runs`` (a run's report, written last: without it the run's changes don't
count) and ``merged`` (how far changes are part of ``warn``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunfleet import schemas
from sunfleet.operators import ingest, mutations
from sunfleet.session import new_workspace
from sunfleet.sources.runs import path_exists, read_runs, replace_partitions, write_run
from sunfleet.sources.tables import Tables

PATCH_ORDER = ["received_at", "request_id", "pos"]
QUARANTINE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("element", T.StringType()),
])
PATCH = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    *schemas.WARN.fields,
    T.StructField("set_cols", T.ArrayType(T.StringType())),
])
REPORT_COUNTS = ["requests", "rejected", "inserted", "updated", "unmatched", "stored_rows"]
REPORT = T.StructType([*[T.StructField(c, T.LongType()) for c in REPORT_COUNTS],
                       *[T.StructField(c, T.LongType()) for c in ("top_id", "place", "changed")]])
MERGED = T.StructType([T.StructField("place", T.LongType())])
CHANGE = T.StructType([*schemas.with_day(schemas.WARN).fields, T.StructField("place", T.LongType())])
# Changes are merged into the days when so many runs have left some, or when they are half as many as the stored rows.
MERGE_RUNS = 500
# Up to so many ids are sent to every task to find their rows; more are joined by a shuffle.
SENT_IDS = 1 << 20


def stored_day() -> dict[str, Column]:
    """The partition column of stored warnings, computed from the row."""
    return {"day": F.to_date("created_at")}


def write_warnings(warn: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store warnings partitioned by the local calendar day of ``created_at``.

    Writing over an existing table is an error unless the caller asks for it.
    """
    (warn.withColumn("day", F.to_date("created_at")).hint("rebalance", "day")
         .write.mode(mode).partitionBy("day").parquet(path))


def read_warnings(spark: SparkSession, path: str) -> DataFrame:
    """Stored warnings with their ``day`` partition column, for pruning by day.

    A day that all warnings have left keeps one row without an id, which is not returned.
    """
    return spark.read.schema(schemas.with_day(schemas.WARN)).parquet(path).filter(F.col("id").isNotNull())


def _changes(spark: SparkSession, store: str) -> DataFrame:
    """The versions of rows that are not merged yet, with the ``place`` of their run."""
    merged = read_runs(spark, f"{store}/merged", MERGED).agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    finished = run_reports(spark, store).filter(F.col("place") > merged).select("run", "place")
    # An attempt that stopped may have left rows under its run, but under another place.
    return read_runs(spark, f"{store}/versions", CHANGE).join(F.broadcast(finished), ["run", "place"]).drop("run")


def stored_warnings(spark: SparkSession, store: str, ids: DataFrame | None = None) -> DataFrame:
    """The latest version of every stored warning, or of those with one of the distinct ``ids``."""
    warn, changes = read_warnings(spark, f"{store}/warn"), _changes(spark, store)
    if ids is not None:
        warn, changes = warn.join(ids, "id", "left_semi"), changes.join(ids, "id", "left_semi")
    latest = changes.groupBy("id").agg(F.max("place").alias("place"))
    return (warn.join(latest, "id", "left_anti")
            .unionByName(changes.join(latest, ["id", "place"], "left_semi").drop("place")))


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The rejected bodies and elements of all runs."""
    return read_runs(spark, f"{store}/quarantine", QUARANTINE).select(*QUARANTINE.fieldNames())


def run_reports(spark: SparkSession, store: str) -> DataFrame:
    """What each finished run did, with its name as ``run``."""
    return read_runs(spark, f"{store}/runs", REPORT)


def open_warnings(warn: DataFrame, store: str) -> None:
    """Begin the store with the rows of ``warn``, unless it has warnings already."""
    if not path_exists(warn.sparkSession, f"{store}/warn/_SUCCESS"):
        write_warnings(warn.select(*schemas.WARN.fieldNames()), f"{store}/warn", "overwrite")


def _merge_changes(spark: SparkSession, store: str) -> None:
    """Write the days that changed rows have left or reached anew, once there are many changes.

    Until the end is noted the changes still count, so a merge that stopped
    halfway alters no result.  A day without warnings gets a row without an id.
    """
    merged = read_runs(spark, f"{store}/merged", MERGED).agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    place, run, rows, runs, changed = run_reports(spark, store).agg(
        F.max("place"), F.max_by("run", "place"), F.max_by("stored_rows", "place"), F.count_if(F.col("place") > merged),
        F.sum(F.when(F.col("place") > merged, F.col("changed")))).first()
    if not changed or (runs < MERGE_RUNS and 2 * changed < rows):
        return
    changes = _changes(spark, store)
    left = read_warnings(spark, f"{store}/warn").join(changes, "id", "left_semi").select("day")
    days = left.union(changes.select("day")).distinct().checkpoint(eager=True)
    touched = [r.day for r in days.collect()]
    of_days = F.col("day").isin([d for d in touched if d]) | (F.col("day").isNull() if None in touched else F.lit(False))
    whole = stored_warnings(spark, store).filter(of_days).checkpoint(eager=True)
    empty = days.join(whole.select(F.col("day").alias("_day")).distinct(), F.col("day").eqNullSafe(F.col("_day")), "left_anti")
    replace_partitions(whole.unionByName(empty, allowMissingColumns=True), f"{store}/warn", "day")
    write_run(spark.createDataFrame([(place,)], MERGED), f"{store}/merged", run)


def take_in(spark: SparkSession, requests: DataFrame, store: str, run: str, wait: bool = False) -> None:
    """Apply warning posts to the stored warnings as the run named ``run``.

    Only changed and new rows are written.  A finished run is not applied again,
    and one that stopped halfway has changed nothing until it is repeated.  With
    ``wait``, updates whose row doesn't exist are kept and applied by the run
    that inserts it; without, they change nothing.  Runs of one store must
    follow each other.
    """
    finished = run_reports(spark, store)
    last = finished.agg(F.max("place"), F.max("top_id"), F.max("stored_rows"), F.max_by("run", "place"),
                        F.count_if(F.col("run") == run)).first()
    if last[4]:
        return
    place, top, rows, before = last[:4]
    if place is None:
        place, (top, rows) = 0, stored_warnings(spark, store).agg(F.coalesce(F.max("id"), F.lit(0)), F.count("*")).first()

    parsed = ingest.parse_posts(requests).checkpoint(eager=True)
    write_run(ingest.quarantine(parsed), f"{store}/quarantine", run)
    patches = ingest.patches(parsed).select(*PATCH.fieldNames())
    if wait and before is not None:
        held = read_runs(spark, f"{store}/waiting", PATCH).filter(F.col("run") == before).drop("run")
        patches = patches.unionByName(held)
    patches = patches.checkpoint(eager=True)
    new = mutations.is_insert(F.col("id"))
    wanted = patches.filter(~new).select("id").distinct().checkpoint(eager=True)
    inserted = patches.filter(new).count()
    # Ids follow the order of arrival, so bounds on them may spare most of the stored files.
    low, high, named = wanted.agg(F.min("id"), F.max("id"), F.count("*")).first()

    part = stored_warnings(spark, store, F.broadcast(wanted) if named <= SENT_IDS else wanted)
    part = part.filter(F.col("id").between(F.lit(low).cast("long"), F.lit(high).cast("long")))
    changes = mutations.upsert(part, patches, PATCH_ORDER, derived=stored_day(), top=top)
    write_run(changes.withColumn("place", F.lit(place + 1)), f"{store}/versions", run, "place", "day")
    written = (read_runs(spark, f"{store}/versions", CHANGE)
               .filter((F.col("run") == run) & (F.col("place") == place + 1)).select("id"))
    changed = written.count()
    placed = patches.join(written.distinct().withColumn("_found", F.lit(True)), "id", "left")
    updated, unmatched = placed.agg(F.count_distinct(F.when(~new & F.col("_found"), F.col("id"))),
                                    F.count_if(~new & F.col("_found").isNull())).first()
    if wait:
        write_run(placed.filter(~new & F.col("_found").isNull()).select(*PATCH.fieldNames()), f"{store}/waiting", run)
    counts = [requests.count(), parsed.filter(F.col("reason").isNotNull()).count(), inserted, updated, unmatched,
              rows + inserted, top + inserted, place + 1, changed]
    write_run(spark.createDataFrame([tuple(counts)], REPORT), f"{store}/runs", run)
    _merge_changes(spark, store)


def ingest_warnings(spark: SparkSession, data_dir: str, store: str | None = None, run: str = "posts") -> DataFrame:
    """Apply every stored warning post of ``data_dir``; returns the quarantine.

    A new store begins with the folder's warnings.  The posts of further runs on
    the same store, each under a ``run`` name of its own, go on from there.
    """
    store = store or new_workspace(spark, "ingest-warnings")
    t = Tables(spark, data_dir)
    open_warnings(t.warn, store)
    take_in(spark, t.warn_requests, store, run)
    return quarantine(spark, store)


def ingest_daily_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Take in the posts of each day they were received on as a run of its own; returns the runs' reports."""
    store = store or new_workspace(spark, "ingest-daily-runs")
    t = Tables(spark, data_dir)
    open_warnings(t.warn, store)
    received = F.to_date("received_at")
    for (day,) in t.warn_requests.select(received).distinct().orderBy(received).collect():
        take_in(spark, t.warn_requests.filter(received == F.lit(day)), store, day.isoformat())
    return run_reports(spark, store).select(F.col("run").cast("date").alias("day"), *REPORT_COUNTS)
