"""Equipment topics, inverters, trees and contract expiry."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sunfleet import schemas
from sunfleet.operators import assets


def test_topics_render_nulls(spark):
    nodes = spark.createDataFrame([(1, 1, "GW1", "N1", 2), (2, 1, None, "N2", None)], schemas.NODES)
    out = {r.node_id: r.topic for r in assets.node_topics(nodes).collect()}
    assert out == {1: "G/GW1/N/N1PT2/Val", 2: "G/null/N/N2PTnull/Val"}


def test_tree_matches_nested_loops(spark):
    nodes = spark.createDataFrame([(2, 1, "GW2", "N2", 0), (1, 1, "GW1", "N1", 1), (3, 2, "GWX", "N3", 0)],
                                  schemas.NODES)
    devices = spark.createDataFrame([(10, 1, 1, None, 5), (11, 1, 2, None, 6), (12, 3, 1, None, 7)],
                                    schemas.DEVICES)
    mppts = spark.createDataFrame([(100, 10), (101, 10)], "id bigint, device_id bigint")
    ssc = spark.createDataFrame([(1000, 100)], "id bigint, mppt_id bigint")
    gateways = spark.createDataFrame([("GW1",), ("GW2",)], "gateway_sn string")
    tree = assets.device_tree(nodes, devices, mppts, ssc, gateways)
    rows = sorted(tree.select("site_id", "gateway_sn", "node_id", "device_id",
                              F.to_json("mppt").alias("mppt")).collect(), key=lambda r: (r.node_id, r.device_id or 0))
    assert [(r.site_id, r.gateway_sn, r.node_id, r.device_id) for r in rows] == [
        (1, "GW1", 1, 10), (1, "GW1", 1, 11), (1, "GW1", 2, None), (2, None, 3, 12)]
    assert json.loads(rows[0].mppt) == [{"id": 100, "ssc": [{"id": 1000}]}, {"id": 101}]
    assert json.loads(rows[1].mppt) == [] and rows[2].mppt is None


def test_contract_expiry_states(spark):
    sites = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    day = dt.date(2024, 1, 30)
    contracts = spark.createDataFrame([
        (1, 1, "C-1", day, 1), (2, 2, "C-2", day + dt.timedelta(days=1), 1), (3, 3, "C-3", None, 1),
        (4, 4, "C-4", day, 9)], "id bigint, site_id bigint, contract_number string, end_date date, status_id bigint")
    statuses = spark.createDataFrame([(1, "ok")], "id bigint, name string")
    out = {r.site_id: (r.status, r.message) for r in assets.contract_expiry(sites, contracts, statuses, day).collect()}
    assert out == {1: ("expired", "雲端合約編號:C-1，於 2024-01-30 到期"), 2: ("active", None),
                   3: ("active", None), 4: ("no_contract", None)}
