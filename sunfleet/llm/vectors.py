"""Helpers for searches over tables of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector with components, none of them null, infinite or not a number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(column: pd.Series, width: int, dtype: type = np.float64) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width), dtype)
    for k, x in enumerate(column):
        out[k, :len(x)] = x
    return out


def best(query: np.ndarray, vector_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query; ties go to the smaller id."""
    order = np.lexsort((vector_id, -score, query))
    q = query[order]
    first = np.flatnonzero(np.append(True, q[1:] != q[:-1])) if len(q) else np.zeros(0, np.int64)
    place = np.arange(len(q)) - np.repeat(first, np.diff(np.append(first, len(q))))
    return order[place < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of (query_id, vec_id, score), found once or more often, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (found.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k)
            .dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score"))
