"""Search containment: '%' and '_' are wildcards, a backslash is literal, case matters."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunfleet.functions.text import contains

ALPHABET = st.sampled_from(["a", "A", "b", "%", "_", "\\", "光", " "])
TEXT = st.lists(ALPHABET, max_size=6).map("".join)


def model(value: str | None, arg: str) -> bool:
    if value is None:
        return False
    pieces = [".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in arg]
    return re.fullmatch(".*" + "".join(pieces) + ".*", value, re.DOTALL) is not None


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=8), arg=TEXT)
def test_contains_matches_the_model(spark, values, arg):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: bool(r.m) for r in df.select("i", F.coalesce(contains(F.col("v"), arg), F.lit(False))
                                             .alias("m")).collect()}
    assert got == {i: model(v, arg) for i, v in enumerate(values)}
