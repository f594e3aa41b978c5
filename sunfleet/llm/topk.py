"""Exact top-k search by integer inner product, with MaxScore in every shard.

Each component is a term and each vector a document with a weight for it.
The most a term can add to any score of a shard bounds it.  Terms with large
bounds are essential: their postings are traversed for all vectors.  The others
are looked up only for vectors that can still reach the query's ``k`` best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.vectors import best, is_finite, matrix, ranked

# Vectors in a shard, and queries that one task answers.
SHARD = 8192
# Terms looked up before weak candidates are dropped again.
STEP = 8


def quantised(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """(vec_id, weights): floor(levels * x) of each component x; unusable vectors are left out."""
    rows = vectors.select("vec_id", "embedding").filter(is_finite(F.col("embedding")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * levels).cast("long"))
    return rows.select("vec_id", weights.alias("weights"))


def max_score(postings: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
              query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best vectors of a shard, ties to the smaller id.

    ``postings`` has a row for each term; ``low`` and ``high`` are its least and
    greatest weight.
    """
    a, b = query * low, query * high
    least, most = np.minimum(a, b), np.maximum(a, b)
    order = np.argsort(least - most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what the terms from here on add at most
    alive = np.flatnonzero(ids != own)
    if not len(alive):
        return alive, alive
    # A few vectors that do well in the strongest terms give a first score to beat.
    some = order[:STEP]
    score = (query[some] @ postings[some])[alive]
    top = alive[np.argsort(-score, kind="stable")[:k]]
    bar = np.sort(query @ postings[:, top])[0] if len(alive) > k else np.iinfo(np.int64).min
    # Essential terms: without them even the best of the others stays below the score to beat.
    spread = np.append(np.cumsum((most - least)[order][::-1])[::-1], 0)
    essential = max(STEP, int(np.searchsorted(-spread, -(bar - least.sum()))) if len(alive) > k else 0)
    score = score + (query[order[STEP:essential]] @ postings[order[STEP:essential]])[alive]
    for at in range(essential, len(order), STEP):
        fit = score + rest[at] >= bar
        alive, score = alive[fit], score[fit]
        terms = order[at:at + STEP]
        score = score + query[terms] @ postings[np.ix_(terms, alive)]
    kept = best(np.zeros(len(alive), np.int64), ids[alive], score, k)
    return alive[kept], score[kept]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products of each query with ``vectors``, both (vec_id, weights).

    Returns query_id, rank, vec_id and score, all of them exact while they fit
    64 bits; ties go to the smaller id, and a row with the query's own id is no
    candidate.  Shorter vectors count as filled up with zeros.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size("weights"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("weights"))).first()
    width = max(width or 0, query_width or 0)
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-asked // SHARD))

    def answer(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(wanted):
            ids = rows["vec_id"].to_numpy()
            postings = np.ascontiguousarray(matrix(rows["weights"], width, np.int64).T)
            low, high = postings.min(1), postings.max(1)
            for own, query in zip(wanted["vec_id"], matrix(wanted["weights"], width, np.int64), strict=True):
                at, score = max_score(postings, ids, low, high, query, own, k)
                out.append((np.full(len(at), own), ids[at], score))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Deal the rows over ``parts`` and let them meet each of the other side's ``copies`` parts."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    left = spread(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = spread(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInPandas(answer, "query_id long, vec_id long, score long")
    return ranked(found, k)
