"""Warnings of a plant joined into incidents.

A plant can hold a large share of all warnings, so every step first works
within one day of one plant and only then across its days, where few rows are
left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(spans: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Join the spans of each key that start at most ``gap`` after the one before ends."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    starts = F.col("started_at") > F.lag("ended_at").over(in_order) + F.lit(gap)
    return (spans.withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("int"))
            .withColumn("_number", F.sum("_starts").over(in_order))
            .groupBy(*keys, "_number")
            .agg(F.min_by("first_warn_id", "started_at").alias("first_warn_id"), F.sum("warn_count").alias("warn_count"),
                 F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
            .drop("_number"))


def _with_next(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add whatever follows each row within its key; an incident comes before a message of the same time."""
    in_order = Window.partitionBy(*keys).orderBy("at", "is_message")
    return rows.withColumn("_next", F.lead(F.struct("at", "is_message")).over(in_order))


def incident_history(warn: DataFrame, notification: DataFrame, gap: dt.timedelta) -> DataFrame:
    """One row per incident: its start, end and size, and when somebody was first told.

    A warning belongs to the incident before it if it comes at most ``gap``
    after that one's last warning.  A message counts for the latest incident
    that had started when it was sent.  Warnings without plant or time are left
    out.
    """
    moments = (warn.filter(F.col("plant_no").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("plant_no", F.col("created_at").alias("started_at"))
               .agg(F.count("*").alias("warn_count"), F.min("id").alias("first_warn_id"))
               .withColumns({"ended_at": F.col("started_at"), "day": F.to_date("started_at")}))
    incidents = _joined(_joined(moments, ["plant_no", "day"], gap), ["plant_no"], gap)

    details = F.struct("ended_at", "warn_count", "first_warn_id").alias("incident")
    started = incidents.select("plant_no", F.col("started_at").alias("at"), F.lit(False).alias("is_message"), details)
    sent = (notification.filter(F.col("plant_no").isNotNull() & F.col("sent_at").isNotNull())
            .select("plant_no", F.col("sent_at").alias("at"), F.lit(True).alias("is_message")).distinct())
    within_day = _with_next(started.unionByName(sent, allowMissingColumns=True).withColumn("day", F.to_date("at")),
                            ["plant_no", "day"])
    # Only the last row of a day has to look further, to the first row of the plant's next day.
    first_of_day = F.row_number().over(Window.partitionBy("plant_no", "day").orderBy("at", "is_message")) == 1
    edges = (within_day.withColumn("_first", first_of_day).filter(F.col("_first") | F.col("_next").isNull())
             .withColumn("_last", F.col("_next").isNull()))
    across_days = _with_next(edges, ["plant_no"]).filter("_last")
    found = (within_day.filter(F.col("_next").isNotNull()).unionByName(across_days.select(*within_day.columns))
             .filter(~F.col("is_message")))
    return found.select("plant_no", F.col("at").alias("started_at"), "incident.ended_at", "incident.warn_count",
                        "incident.first_warn_id", F.when(F.col("_next.is_message"), F.col("_next.at")).alias("told_at"))
