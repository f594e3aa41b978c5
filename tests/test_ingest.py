"""Parsing warning posts: quarantine reasons and patches."""

from __future__ import annotations

import datetime as dt
import json

from sunfleet import schemas
from sunfleet.operators import ingest

T0 = dt.datetime(2025, 5, 1, 8, 0)


def parse(spark, bodies):
    rows = [(i + 1, "/warnings", T0, b) for i, b in enumerate(bodies)]
    return ingest.parse_posts(spark.createDataFrame(rows, schemas.WARN_REQUESTS))


def test_reasons(spark):
    # Made-up warning posts, deliberately malformed.
    bodies = [
        None, "[]", '[{"plantNo": "1"', '{"plantNo": "1"}',
        json.dumps([5, "text", {"plantNo": "00000000001"}]),
        json.dumps([{"plantno": "1"}, {"plantNo": 123}, {"created_at": "N/A"},
                    {"created_at": "2025/05/01 06:40"}, {"id": 1.5}, {"id": 3, "msg": None},
                    {"created_at": "2025-02-30 10:00:00"}]),
    ]
    out = sorted(((r.request_id, r.pos, r.reason) for r in ingest.quarantine(parse(spark, bodies)).collect()),
                 key=str)
    assert out == sorted([(1, None, "bad_body"), (3, None, "bad_body"), (4, None, "bad_body"),
                          (5, 0, "not_object"), (5, 1, "not_object"),
                          (6, 0, "unknown_key"), (6, 1, "bad_value"), (6, 2, "bad_value"),
                          (6, 3, "bad_value"), (6, 4, "bad_value"), (6, 6, "bad_value")], key=str)


def test_patches_keep_explicit_nulls_apart_from_absent_keys(spark):
    # Made-up warning post.
    body = json.dumps([{"id": 3, "msg": None}, {"plantNo": "007", "SiteName": "旭", "created_at": "2025-05-01 06:40:00"}],
                      ensure_ascii=True)
    rows = sorted(ingest.patches(parse(spark, [body])).collect(), key=lambda r: r.pos)
    assert rows[0].id == 3 and rows[0].msg is None and rows[0].set_cols == ["id", "msg"]
    assert rows[1].id is None and rows[1].site_name == "旭" and rows[1].plant_no == "007"
    assert rows[1].created_at == dt.datetime(2025, 5, 1, 6, 40)
    assert rows[1].set_cols == ["created_at", "plant_no", "site_name"]


def test_odd_but_valid_elements_are_kept(spark):
    # Made-up posts: a repeated key, an id beyond 64 bits, a time that ends in a line feed.
    body = ('[{"msg":"a","msg":"b"},{"plantNo":"3"},{"id":123456789012345678901234567890},'
            '{"created_at":"2025-05-01 10:00:00\\n"}]')
    parsed = parse(spark, [body])
    assert [(r.pos, r.reason) for r in ingest.quarantine(parsed).collect()] == [(3, "bad_value")]
    kept = {r.pos: r for r in ingest.patches(parsed).collect()}
    assert kept[0].msg == "b" and kept[1].plant_no == "3" and kept[2].id == ingest.NO_ROW