"""Runs of warning posts on a stored table rewrite only the days they touch, and can be repeated."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

import pytest

from sunfleet import schemas
from sunfleet.operators import ingest as posts
from sunfleet.plans import ingest

T = dt.datetime(2025, 5, 1, 8, 0)


def day(n: int) -> str:
    return (T + dt.timedelta(days=n)).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def warn(spark):
    return spark.createDataFrame([(k + 1, f"p{k}", "s", "m", T + dt.timedelta(days=k), None) for k in range(4)]
                                 + [(9, "p9", "s", "m", None, None)], schemas.WARN)


@pytest.fixture(scope="module")
def requests(spark):
    # Made-up warning posts: a new warning, one that moves to another day, updates of missing rows, a broken body.
    bodies = [[{"plantNo": "new", "created_at": day(1)}, {"id": 11, "msg": "too early"}, {"id": 99, "msg": "never"}],
              [{"id": 3, "created_at": day(5)}, {"id": 9, "msg": "dated", "created_at": None}], None,
              [{"msg": "undated"}, {"id": 10, "msg": "again"}, {"id": 10, "SiteName": "x"}]]
    return spark.createDataFrame([(k, "/warnings", T + dt.timedelta(days=k // 2), json.dumps(b) if b else None)
                                  for k, b in enumerate(bodies)], schemas.WARN_REQUESTS)


def rows(df):
    return sorted((tuple(r) for r in df.select(*schemas.WARN.fieldNames()).collect()), key=str)


def test_a_run_writes_only_changed_rows(spark):
    store = tempfile.mkdtemp(prefix="sunfleet-ingest-")
    warn = spark.createDataFrame([(k, "p", "s", "m", T, None) for k in range(1, 41)] + [(7, "twin", "s", "m", T, None)],
                                 schemas.WARN)
    ingest.open_warnings(warn, store)
    for run, msg in (("a", "one"), ("b", "two")):
        # Made-up warning post: an id that two rows share.
        body = json.dumps([{"id": 7, "msg": msg}])
        ingest.take_in(spark, spark.createDataFrame([(1, "/warnings", T, body)], schemas.WARN_REQUESTS), store, run)
    written = sum(spark.read.parquet(f).count() for f in glob.glob(f"{store}/*/run=*/**/*.parquet", recursive=True)
                  if "/day=" in f)
    assert written == 4
    found = ingest.stored_warnings(spark, store).groupBy("msg").count().collect()
    assert {tuple(r) for r in found} == {("m", 39), ("two", 2)}
