"""Device-token lists against a plain JSON model, over generated documents."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from sunfleet import schemas
from sunfleet.operators import alerts

# Made-up tokens and documents, some deliberately malformed.
SCALAR = st.one_of(st.none(), st.integers(-5, 5), st.text(alphabet="ab光 ", max_size=3), st.booleans())
ENTRY = st.one_of(
    SCALAR,
    st.fixed_dictionaries({}, optional={"firebase_token": SCALAR, "other": SCALAR}),
    st.lists(SCALAR, max_size=2),
)
DOCUMENT = st.one_of(
    st.none(),
    st.lists(ENTRY, max_size=4).map(json.dumps),
    st.fixed_dictionaries({"firebase_token": SCALAR}).map(json.dumps),
    st.sampled_from(["", "[", '[{"firebase_token": "x"', "not json", "null", "[]", "[{}]"]),
)


def model(doc):
    try:
        value = json.loads(doc) if doc is not None else None
    except ValueError:
        return []
    if not isinstance(value, list):
        return []
    out = []
    for pos, entry in enumerate(value):
        token = entry.get("firebase_token") if isinstance(entry, dict) else None
        out.append((pos, token if isinstance(token, str) else None))
    return out


@settings(max_examples=20, deadline=None)
@given(docs=st.lists(DOCUMENT, min_size=1, max_size=6))
def test_device_tokens_match_the_model(spark, docs):
    users = spark.createDataFrame([(i, "u", None, d) for i, d in enumerate(docs)], schemas.APP_USER)
    got = sorted((r.user_id, r.pos, r.firebase_token) for r in alerts.device_tokens(users).collect())
    want = sorted((i, pos, tok) for i, d in enumerate(docs) for pos, tok in model(d))
    assert got == want
