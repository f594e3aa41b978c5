"""Day boundaries and time formatting for wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunfleet.session import BUSINESS_UTC_OFFSET_HOURS

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, free of any session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def day_start(day: dt.date | str) -> Column:
    return ntz(as_date(day))


def next_day_start(day: dt.date | str) -> Column:
    return ntz(as_date(day) + dt.timedelta(days=1))


def day_partitions_from(df, day: dt.date | str) -> Column:
    """``day >= D`` when ``df`` is stored partitioned by day, so older folders are skipped."""
    if "day" in df.columns:
        return F.col("day") >= F.lit(as_date(day))
    return F.lit(True)


def day_partition_on(df, day: dt.date | str) -> Column:
    """``day = D`` when ``df`` is stored partitioned by day."""
    if "day" in df.columns:
        return F.col("day") == F.lit(as_date(day))
    return F.lit(True)


def on_day(ts: Column, day: dt.date | str) -> Column:
    """``ts`` falls on the calendar day, written as a range so that it can be
    pushed to the scan and to partition pruning."""
    return (ts >= day_start(day)) & (ts < next_day_start(day))


def since_midnight(ts: Column, day: dt.date | str) -> Column:
    """``ts`` at or after the day's midnight, with no upper bound."""
    return ts >= day_start(day)


def text_or_invalid(ts: Column) -> Column:
    """Format a time as ``yyyy-MM-dd HH:mm:ss``; a missing time reads ``Invalid date``."""
    return F.coalesce(F.date_format(ts, TEXT_FORMAT), F.lit("Invalid date"))


def utc_to_business_text(ts: Column, hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """A stored UTC time shown as business-zone text (a fixed offset, no daylight saving)."""
    return F.date_format(ts + F.make_dt_interval(F.lit(0), F.lit(hours)), TEXT_FORMAT)
