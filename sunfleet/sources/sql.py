"""Running a caller's Spark SQL over the stored tables, with bound parameters."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.sources.tables import Tables, stored_tables

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def bind_value(value):
    """Parameters bind as typed literals; a naive datetime binds as TIMESTAMP_NTZ,
    the type of the stored business times."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")
    return value


def run_statement(spark: SparkSession, data_dir: str, sql: str, params: dict | None = None,
                  tables: list[str] | None = None) -> DataFrame:
    """Register the stored tables as views and run ``sql`` with named parameters.

    Parameters are bound by Spark as values (``:name`` markers), never
    spliced into the text.  Only the tables the statement names are
    registered, so unrelated tables are not opened.
    """
    t = Tables(spark, data_dir)
    words = {w.lower() for w in _NAME.findall(sql)}  # SQL names have no case
    for name in tables or [n for n in stored_tables(spark, data_dir) if n.lower() in words]:
        t.register_views(name)
    args = {k: bind_value(v) for k, v in (params or {}).items()}
    return spark.sql(sql, args=args)
