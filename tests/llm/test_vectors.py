"""Vector searches against brute force, with odd and repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sunfleet.llm import neighbours, topk


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(2).normal(size=(300, 8))
    x[50:90] = x[50]  # made-up copies, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [None] * 8), (1005, [float("inf")] * 8), (1006, [1.0])]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")


def brute(rows, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-float((rows[q] * v).sum()), i) for i, v in rows.items() if i != q)
        out[q] = [i for _, i in scores[:k]]
    return out


def answers(df):
    out: dict = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def usable(vectors, zero):
    rows = {r.vec_id: np.array(r.embedding + [0.0] * (8 - len(r.embedding))) for r in vectors.collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    return {i: v for i, v in rows.items() if zero or v.any()}


def test_exact_top_k(vectors):
    found = answers(topk.search(topk.quantised(vectors), topk.quantised(vectors.filter("vec_id % 10 = 0")), k=5))
    rows = {i: np.floor(256 * v) for i, v in usable(vectors, zero=True).items()}
    assert found == brute(rows, [i for i in rows if i % 10 == 0], 5)


def test_neighbours_reach_the_wanted_recall(vectors):
    rows = usable(vectors, zero=False)
    found = answers(neighbours.search(vectors, vectors.filter("vec_id % 10 = 0"), k=5))
    want = brute(rows, [i for i in rows if i % 10 == 0], 5)
    assert found.keys() == want.keys()
    assert sum(len(set(found[q]) & set(w)) for q, w in want.items()) >= 0.9 * sum(map(len, want.values()))


def test_few_or_no_vectors(vectors):
    few = vectors.filter("vec_id < 4")
    assert all(len(x) == 3 for x in answers(neighbours.search(few, few, k=5)).values())
    none = vectors.filter("vec_id < 0")
    assert neighbours.search(none, none).count() == 0
    assert topk.search(topk.quantised(none), topk.quantised(none)).count() == 0
