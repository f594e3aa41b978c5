"""Approximate nearest neighbours by largest inner product.

Vectors are lifted onto a sphere, where the largest inner product is the
smallest distance, and hashed by p-stable projections.  A query visits its own
bucket and the perturbed ones next to it in the order in which they are likely
to hold neighbours.  Candidates of all tables are ranked by their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import stored
from sunfleet.llm.vectors import best, is_finite, matrix, ranked

# Vectors, and queries, that one task compares at a time.
BLOCK = 8192


@dataclass(frozen=True)
class Hashing:
    """``hashes`` projections cut into steps of ``width`` in each of ``tables``; ``probes`` buckets visited."""
    hashes: int = 4
    width: float = 2.0
    tables: int = 2
    probes: int = 32
    seed: int = 1


def _projected(lifted: np.ndarray, table: int, h: Hashing) -> np.ndarray:
    random = np.random.default_rng([h.seed, table])
    directions, shift = random.normal(size=(lifted.shape[1], h.hashes)), random.uniform(0, h.width, h.hashes)
    return (lifted @ directions + shift) / h.width


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for the cells of all projections."""
    out = np.zeros(cells.shape[:-1], np.int64)
    for i in range(cells.shape[-1]):
        out = (out * 1_000_003 + cells[..., i].astype(np.int64)) & ((1 << 42) - 1)
    return out


def probed_buckets(lifted: np.ndarray, table: int, h: Hashing) -> np.ndarray:
    """The buckets each query visits, the most promising first: a step towards the nearer
    edge of a cell comes before one towards the farther edge."""
    place = _projected(lifted, table, h)
    cell = np.floor(place)
    within = place - cell
    steps = np.array(list(product((-1, 0, 1), repeat=h.hashes)), np.int64).reshape(-1, h.hashes)
    cost = np.zeros((len(lifted), len(steps)))
    for i in range(h.hashes):
        far = np.stack([within[:, i], np.zeros(len(lifted)), 1 - within[:, i]], axis=1) ** 2
        cost += far[:, steps[:, i] + 1]
    order = np.argsort(cost, axis=1, kind="stable")[:, :h.probes]
    return _bucket(cell[:, None, :] + steps[order])


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, hashing: Hashing | None = None) -> DataFrame:
    """The ``k`` nearest found among ``vectors`` for each of ``queries``, both (vec_id, embedding).

    Returns query_id, rank, vec_id and score, the inner product in double
    precision; ties go to the smaller id, and a row with the query's own id is
    no candidate.  Vectors that are null, empty, zero or not finite take no
    part; shorter ones count as filled up with zeros.  A query whose buckets
    hold fewer than ``k`` vectors is compared with every vector.  Repeated
    rows with one id count once.
    """
    h = hashing or Hashing()
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select("vec_id", "embedding").filter(is_finite(F.col("embedding")))
        return rows.withColumn("square", squares).filter(F.col("square") > 0)

    vectors, queries = usable(vectors), usable(queries)
    count, largest, width = vectors.agg(F.countDistinct("vec_id"), F.max("square"), F.max(F.size("embedding"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count or not asked:
        return ranked(queries.selectExpr("vec_id as query_id", "vec_id", "square as score").limit(0), k)
    width = max(width, query_width)
    found = stored(_compared(vectors, queries, k, h, count, asked, width, largest), "neighbours")
    wanted = found.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).filter(F.col("n") >= min(k, count - 1))
    short = queries.join(wanted.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if missing := short.count():
        everything = Hashing(hashes=0, tables=1, probes=1)
        found = found.unionByName(_compared(vectors, short, k, everything, count, missing, width, largest))
    return ranked(found, k)


def _compared(vectors: DataFrame, queries: DataFrame, k: int, h: Hashing, count: int, asked: int,
              width: int, largest: float) -> DataFrame:
    """The best ``k`` of every group of buckets that a query visits."""
    regions = -(-count // BLOCK) if h.hashes else 1
    query_blocks = -(-asked // BLOCK)

    def lifted(rows: pd.DataFrame, as_query: bool) -> np.ndarray:
        x = matrix(rows["embedding"], width)
        scale = np.sqrt(rows["square"].to_numpy() if as_query else largest)
        x = x / (scale[:, None] if as_query else scale)
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))])

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            at = lifted(rows, as_query=False)
            for table in range(h.tables):
                bucket = _bucket(np.floor(_projected(at, table, h)))
                yield pd.DataFrame({"side": table, "region": bucket % regions, "bucket": bucket,
                                    "vec_id": rows["vec_id"], "embedding": rows["embedding"]})

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            at = lifted(rows, as_query=True)
            for table in range(h.tables):
                buckets = probed_buckets(at, table, h)
                query = np.repeat(np.arange(len(rows)), buckets.shape[1])
                each = pd.DataFrame({"query": query, "bucket": buckets.ravel()}).drop_duplicates()
                each["region"] = each["bucket"] % regions
                visited = each.groupby(["query", "region"])["bucket"].agg(list).reset_index()
                own = rows.iloc[visited["query"]]
                yield pd.DataFrame({"side": table, "region": visited["region"], "buckets": visited["bucket"],
                                    "query_id": own["vec_id"].to_numpy(), "embedding": own["embedding"].to_numpy()})

    def compare(key: tuple, rows: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or visits.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("bucket", kind="stable")
        x, ids, bucket = matrix(rows["embedding"], width), rows["vec_id"].to_numpy(), rows["bucket"].to_numpy()
        q, names = matrix(visits["embedding"], width), visits["query_id"].to_numpy()
        lengths = visits["buckets"].map(len).to_numpy()
        asked_bucket = np.concatenate(visits["buckets"].to_list())
        order = np.argsort(asked_bucket, kind="stable")
        asked_query, asked_bucket = np.repeat(np.arange(len(visits)), lengths)[order], asked_bucket[order]
        parts = []
        for value in np.unique(bucket):
            a, b = np.searchsorted(bucket, [value, value + 1])
            c, d = np.searchsorted(asked_bucket, [value, value + 1])
            for e in range(c, d, 256):
                some = asked_query[e:min(d, e + 256)]
                rough = q[some] @ x[a:b].T
                rough[names[some][:, None] == ids[a:b]] = -np.inf
                least = np.partition(rough, -k, axis=1)[:, [-k]] if b - a > k else np.full((len(some), 1), -np.inf)
                i, j = np.nonzero(rough >= least - 1e-9 * np.abs(least))
                i, j = i[rough[i, j] > -np.inf], j[rough[i, j] > -np.inf]
                score = (q[some[i]] * x[a + j]).sum(1)  # row by row, so equal vectors get equal scores
                kept = best(i, ids[a + j], score, k)
                parts.append((some[i[kept]], ids[a + j[kept]], score[kept]))
        if not parts:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, found, score = (np.concatenate(p) for p in zip(*parts, strict=True))
        kept = best(query, found, score, k)
        return pd.DataFrame({"query_id": names[query[kept]], "vec_id": found[kept], "score": score[kept]})

    value = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInPandas(index, f"side int, region long, bucket long, vec_id long, embedding {value}")
    visits = queries.mapInPandas(visit, "side int, region long, buckets array<long>, query_id long, embedding "
                                 + queries.schema["embedding"].dataType.simpleString())
    # A region that holds very many vectors is dealt over several blocks, and its queries visit each.
    sizes = placed.groupBy("side", "region").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("blocks"))
    placed = (placed.join(F.broadcast(sizes), ["side", "region"])
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
              .withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    copies = sizes.select(F.col("side").alias("side"), F.col("region").alias("region"), F.col("blocks").alias("copies"))
    visits = (visits.join(F.broadcast(copies), ["side", "region"])
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
              .withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")))
    group = ["side", "region", "block", "queries"]
    placed, visits = placed.drop("blocks"), visits.drop("copies")
    return (placed.groupBy(*group).cogroup(visits.groupBy(*group))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))
