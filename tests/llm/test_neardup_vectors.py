"""Links between near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sunfleet.llm import neardup_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component long"


def expected(rows, cosine=0.93):
    """(vec_id, n_links, component_id) of each row, comparing all."""
    vectors = []
    for _, v, label, _ in rows:
        ok = label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        vectors.append(np.array(v, np.float32).astype(float) if ok else None)
    links = [set() for _ in rows]
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[:i]):
            if (a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b)
                    and a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine):
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        ids = [rows[k][0] for k in seen if rows[k][0] is not None]
        out.append((rows[i][0], len(links[i]), min(ids, default=None)))
    return out


@pytest.mark.parametrize("noise", [0.02, 0.05, 0.09])
def test_links_match_a_comparison_of_all(spark, noise):
    """Crowds of near copies, some wider than a ball, pairs and single vectors."""
    draw = np.random.default_rng(int(noise * 100))
    rows = []
    for size in [1] * 60 + [2] * 20 + [9, 30, 150]:
        middle, label = draw.normal(size=24), int(draw.integers(2))
        for _ in range(size):
            rows.append((len(rows), (middle + draw.normal(size=24) * noise * 2).tolist(), label, 7))
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r)[:3] for r in neardup_vectors.near_duplicates(df).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1, 0), (1, [1.0, 0.0], 1, 0), (2, [2.0, 0.1], 1, 0), (3, [1.0, 0.0], None, 0), (4, None, 1, 0),
            (5, [], 1, 0), (6, [0.0, 0.0], 1, 0), (7, [1.0, None], 1, 0), (8, [1.0, float("nan")], 1, 0),
            (9, [1.0, 0.0, 0.0], 1, 0), (10, [1.0, 0.0], 2, 0), (None, [3e38, 0.0], 2, 0)]
    got = neardup_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    key = str
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=key) == sorted(expected(rows), key=key)
    assert sum(r.kept for r in got) == 10


def test_no_vectors(spark):
    assert neardup_vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
