"""Warning-post validation against a plain Python model of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sunfleet import schemas
from sunfleet.operators import ingest

KEYS = ["id", "plantNo", "SiteName", "msg", "created_at", "dreams_at"]
# Made-up post contents, many deliberately invalid.
VALUE = st.one_of(st.none(), st.integers(-3, 40), st.sampled_from([1.5, True]),
                  st.sampled_from(["00000000001", "旭", "", "N/A", "2025-05-01 06:40:00",
                                   "2025-02-30 10:00:00", "2025/05/01 06:40"]))
ELEMENT = st.one_of(
    st.dictionaries(st.sampled_from(KEYS + ["plantno", "inverterNo"]), VALUE, max_size=4),
    VALUE,
)
BODY = st.one_of(st.lists(ELEMENT, max_size=4).map(json.dumps),
                 st.sampled_from([None, "[", "{}", '"text"', "[]"]))


def time_ok(v) -> bool:
    if v is None:
        return True
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def reason(e):
    if not isinstance(e, dict):
        return "not_object"
    if any(k not in KEYS for k in e):
        return "unknown_key"
    if "id" in e and not (e["id"] is None or (isinstance(e["id"], int) and not isinstance(e["id"], bool))):
        return "bad_value"
    for k in ("plantNo", "SiteName", "msg"):
        if k in e and not (e[k] is None or isinstance(e[k], str)):
            return "bad_value"
    for k in ("created_at", "dreams_at"):
        if k in e and not time_ok(e[k]):
            return "bad_value"
    return None


def model(bodies):
    out = []
    for rid, body in enumerate(bodies, start=1):
        try:
            value = json.loads(body) if body is not None else None
        except ValueError:
            value = None
        if not isinstance(value, list):
            out.append((rid, None, "bad_body"))
            continue
        out += [(rid, pos, r) for pos, e in enumerate(value) if (r := reason(e))]
    return sorted(out, key=str)


@settings(max_examples=20, deadline=None)
@given(bodies=st.lists(BODY, min_size=1, max_size=5))
def test_quarantine_matches_the_model(spark, bodies):
    rows = [(i, "/warnings", dt.datetime(2025, 5, 1), b) for i, b in enumerate(bodies, start=1)]
    parsed = ingest.parse_posts(spark.createDataFrame(rows, schemas.WARN_REQUESTS))
    got = sorted(((r.request_id, r.pos, r.reason) for r in ingest.quarantine(parsed).collect()), key=str)
    assert got == model(bodies)
