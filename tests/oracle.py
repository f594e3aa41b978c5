"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os
from importlib import resources

import duckdb


def expected_sql(name: str) -> str:
    return (resources.files("sunfleet.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def normalize(value):
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_count, d_count = collections.Counter(s_rows), collections.Counter(d_rows)
    only_spark = list((s_count - d_count).elements())[:5]
    only_sql = list((d_count - s_count).elements())[:5]
    assert not only_spark and not only_sql, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
    return len(s_rows)
