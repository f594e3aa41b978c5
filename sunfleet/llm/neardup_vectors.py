"""Near duplicates among vectors, linked by their cosine.

Very close vectors are first gathered into balls so narrow that all their
members are linked, however many they are; a ball then counts as one point.
The links between points come from NN-descent: lists of near neighbours start
from leaves of random projection trees and are refined by joining the
neighbours of each point with each other.  A list keeps every neighbour that can
be linked, so it grows where there are many.  A sample compared with all points
audits the recall, and more trees are grown while it is too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.llm.common import run_bounds, stored
from sunfleet.llm.components import components
from sunfleet.llm.vectors import is_finite

COSINE = 0.93
# Neighbours in a list beside those that can be linked; points in a leaf; trees grown at once.
NEIGHBOURS, LEAF, TREES = 6, 128, 8
# Vectors compared with this many possible centres of balls; members that make a ball.
BLOCK, CENTRES, BALL = 4096, 64, 8
# Points of the audit, and the share of their links that must have been found.
AUDITED, RECALL = 256, 0.99
# Search uses half precision; angles (in radians) may be off by so much.
SLACK = 0.05
ROWS = "row long, vec_id long, space string, unit binary, cell long"
PAIRS = "p long, q long, gap double"


def _matrix(column: pa.ChunkedArray, kind: str = "<f8") -> np.ndarray:
    """Vectors of one length, stored as bytes, as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _vectors(matrix: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in matrix], pa.binary())


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _codes(unit: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """On which side of ``bits`` random planes each vector lies."""
    planes = np.random.default_rng([seed, unit.shape[1]]).normal(size=(unit.shape[1], bits))
    return (unit @ planes > 0) @ (1 << np.arange(bits)[::-1])


def _blocks(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of one key and at most ``limit`` rows."""
    held: list[pa.RecordBatch] = []
    count, current = 0, None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        bounds = run_bounds(keys)
        for at, end in zip(bounds[:-1], bounds[1:], strict=True):
            while at < end:
                if held and (count == limit or keys[at] != current):
                    yield pa.Table.from_batches(held)
                    held, count = [], 0
                current = keys[at]
                taken = min(end - at, limit - count)
                held.append(batch.slice(at, taken))
                count, at = count + taken, at + taken
    if held:
        yield pa.Table.from_batches(held)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """The vectors that can be linked, with length 1, their space (label and size) and a rough place in it."""
    usable = vectors.filter(F.col("label").isNotNull() & is_finite(F.col("embedding"))
                            & F.exists("embedding", lambda x: x != 0))
    bits = int(usable.count() // BLOCK).bit_length()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "size", BLOCK):
            x = block.column("embedding").combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            columns = [block.column(c).combine_chunks() for c in ("row", "vec_id", "space")]
            yield pa.record_batch([*columns, _vectors(x), pa.array(_codes(x, bits, 0).astype(np.int64))],
                                  names=["row", "vec_id", "space", "unit", "cell"])

    return usable.select("row", "vec_id", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding")).alias("space"),
                         F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("size")
                         ).mapInArrow(work, ROWS)


def _balls(rows: DataFrame, most: float, least: int, split: bool) -> DataFrame:
    """(row, ball) for the rows within the angle ``most`` of a centre that ``least`` or more lie near.

    A ball is named by the row at its centre.  Rows are dealt by their place and
    then at random, so that a crowd fills blocks of its own and each block has
    some of it among its possible centres.  ``split`` deals one place to many
    tasks if need be.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "key", BLOCK):
            row, unit = block.column("row").to_numpy(), _matrix(block.column("unit"))
            near = unit @ unit[:CENTRES].T >= np.cos(most)
            ball = np.full(len(row), -1)
            while True:
                crowd = near.sum(axis=0)
                centre = int(np.argmax(crowd))
                if crowd[centre] < least:
                    break
                ball[near[:, centre]] = row[centre]
                near[near[:, centre]] = False
            inside = ball >= 0
            yield pa.record_batch([pa.array(row[inside]), pa.array(ball[inside])], names=["row", "ball"])

    key = F.concat_ws(":", "space", "cell")
    dealt = rows.select("row", "unit", key.alias("key"), F.xxhash64("row").alias("chance"))
    dealt = dealt.repartitionByRange("key", "chance") if split else dealt.repartition("key")
    return (dealt.sortWithinPartitions("key", "chance").drop("chance")
            .mapInArrow(work, "row long, ball long"))


def _with_angle(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Replace the unit vectors ``a`` and ``b`` by their ``cosine``, in double precision."""
    others = [f for f in pairs.schema.fields if f.name not in (a, b)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column(a).to_pylist(), batch.column(b).to_pylist()
            cosine = [float(np.frombuffer(i) @ np.frombuffer(j)) for i, j in zip(x, y, strict=True)]
            yield pa.record_batch([*(batch.column(f.name) for f in others), pa.array(cosine, pa.float64())],
                                  names=[*(f.name for f in others), "cosine"])

    ddl = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "cosine double"])
    return pairs.mapInArrow(work, ddl)


def _gathered(rows: DataFrame, cosine: float) -> DataFrame:
    """``rows`` with the ``ball`` of each, itself if it is alone, and its ``cosine`` to the centre."""
    most = np.arccos(cosine) / 2 - 1e-6
    units = rows.select(F.col("row").alias("ball"), F.col("unit").alias("centre"))
    first = stored(_balls(rows, most, BALL, split=True), "balls")
    # A crowd fills many blocks.  Its centres, one for thousands of rows, are gathered again, and
    # members move where they are near enough.
    centres = rows.join(first.select(F.col("ball").alias("row")).distinct(), "row", "left_semi")
    merged = stored(_balls(centres, most, 2, split=False), "balls").select(F.col("row").alias("ball"), F.col("ball").alias("_to"))
    moved = first.join(merged, "ball", "left").select("row", F.explode(F.array_distinct(F.array(
        "ball", F.coalesce("_to", "ball")))).alias("ball"), F.col("_to").alias("_to"))
    near = _with_angle(moved.join(rows.select("row", "unit"), "row").join(units, "ball"), "unit", "centre")
    fits = near.filter(F.col("cosine") >= float(np.cos(most)))
    chosen = fits.groupBy("row").agg(F.max_by(F.struct("ball", "cosine"), F.col("ball").eqNullSafe(F.col("_to"))).alias("_b"))
    return stored(rows.join(chosen, "row", "left").select(
        "row", "vec_id", "space", "unit", F.coalesce("_b.ball", "row").alias("ball"),
        F.coalesce("_b.cosine", F.lit(1.0)).alias("cosine")), "members")


def _near_in(p: np.ndarray, unit: np.ndarray, radius: np.ndarray, linked: float) -> pa.RecordBatch:
    """For each of some points, all that it can be linked to and its nearest others."""
    p, at = np.unique(p, return_index=True)
    unit, radius = unit[at].astype(np.float32), radius[at]
    gap = _angle(unit @ unit.T) - radius - radius[:, None]
    np.fill_diagonal(gap, np.inf)
    keep = gap <= linked + SLACK
    if len(p) > 1:
        nearest = np.argpartition(gap, min(NEIGHBOURS, len(p) - 1) - 1, axis=1)[:, :min(NEIGHBOURS, len(p) - 1)]
        np.put_along_axis(keep, nearest, True, axis=1)
    a, b = np.nonzero(keep)
    return pa.record_batch([pa.array(p[a]), pa.array(p[b]), pa.array(gap[a, b].astype(np.float64))], names=["p", "q", "gap"])


def _leaves(points: DataFrame, linked: float, seed: int) -> DataFrame:
    """Pairs that share a leaf in one of several random projection trees."""
    bits = 24

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "space", BLOCK):
            unit = _matrix(block.column("half"), "<f2").astype(np.float32)
            columns = [block.column(c).combine_chunks() for c in ("p", "space", "half", "radius")]
            for tree in range(TREES):
                code = _codes(unit, bits, seed * TREES + tree + 1).astype(np.int64)
                yield pa.record_batch([pa.array(np.full(len(code), tree)), pa.array(code), *columns],
                                      names=["tree", "code", "p", "space", "half", "radius"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "key", LEAF):
            yield _near_in(block.column("p").to_numpy(), _matrix(block.column("half"), "<f2"),
                           block.column("radius").to_numpy(), linked)

    placed = points.select("p", "space", "half", "radius").mapInArrow(
        codes, "tree long, code long, p long, space string, half binary, radius double")
    order = ["key", "code", "p"]
    return (placed.withColumn("key", F.concat_ws(":", "tree", "space")).repartitionByRange(*order)
            .sortWithinPartitions(*order).select("key", "p", "half", "radius").mapInArrow(pairs, PAIRS))


def _neighbours_of_neighbours(points: DataFrame, lists: DataFrame, linked: float) -> DataFrame:
    """Pairs of points that stand together in the list of a third, or have it in theirs."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "by", 2 * LEAF):
            yield _near_in(block.column("p").to_numpy(), _matrix(block.column("half"), "<f2"),
                           block.column("radius").to_numpy(), linked)

    both = lists.select(F.col("p").alias("by"), F.col("q").alias("p")).union(lists.select(F.col("q"), F.col("p")))
    order = ["by", "chance"]
    # The points around one are dealt by range: one that is near to very many is split.
    return (both.join(points.select("p", "half", "radius"), "p").withColumn("chance", F.xxhash64("p", "by"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("by", "p", "half", "radius")
            .mapInArrow(pairs, PAIRS))


def _best(pairs: DataFrame, linked: float) -> DataFrame:
    """Neighbour lists: for each point all that it can be linked to, and the nearest others."""
    distinct = pairs.groupBy("p", "q").agg(F.min("gap").alias("gap"))
    place = F.row_number().over(Window.partitionBy("p").orderBy("gap", "q"))
    return stored(distinct.withColumn("place", place)
                  .filter((F.col("place") <= NEIGHBOURS) | (F.col("gap") <= linked + SLACK)).drop("place"), "neighbours")


def _recall(points: DataFrame, lists: DataFrame, linked: float) -> float:
    """The share of links found for a sample of the points, by comparing it with all."""
    sample = points.orderBy(F.xxhash64("p")).limit(AUDITED).select("p", "space", "half", "radius").toPandas()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "space", BLOCK):
            asked = sample[sample["space"] == block.column("space")[0].as_py()]
            if len(asked):
                p, q = asked["p"].to_numpy(), block.column("p").to_numpy()
                a = np.frombuffer(b"".join(asked["half"]), "<f2").reshape(len(p), -1).astype(np.float32)
                b = _matrix(block.column("half"), "<f2").astype(np.float32)
                gap = _angle(a @ b.T) - asked["radius"].to_numpy()[:, None] - block.column("radius").to_numpy()
                i, j = np.nonzero((gap <= linked) & (p[:, None] != q))
                yield pa.record_batch([pa.array(p[i]), pa.array(q[j])], names=["p", "q"])

    true = points.select("p", "space", "half", "radius").mapInArrow(work, "p long, q long")
    seen = lists.select("p", "q", F.lit(1).alias("found"))
    total, found = true.join(seen, ["p", "q"], "left").agg(F.count("*"), F.count("found")).first()
    return found / total if total else 1.0


def _linked_points(points: DataFrame, linked: float) -> DataFrame:
    """Pairs of points whose members may be linked, by NN-descent."""
    can_link = F.col("gap") <= linked + SLACK
    lists, seed = None, 0
    while True:
        grown = _leaves(points, linked, seed)
        lists = _best(grown if lists is None else lists.union(grown), linked)
        count = lists.filter(can_link).count()
        while True:
            lists = _best(lists.union(_neighbours_of_neighbours(points, lists, linked)), linked)
            before, count = count, lists.filter(can_link).count()
            if count == before:
                break
        seed += 1
        if _recall(points, lists, linked) >= RECALL:
            return lists.filter(can_link & (F.col("p") < F.col("q"))).select("p", "q")


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link ``vectors`` (vec_id, label, embedding) of one label whose cosine is at least ``cosine``.

    Returns each vector's ``vec_id``, its number of direct links ``n_links``, the
    smallest vec_id that links lead to as ``component_id``, and whether it is
    that one (``kept``).  Vectors with a null label, and those that are null,
    empty, zero or hold null or non-finite components, have no links, and nor do
    vectors of different sizes.  Repeated rows are vectors of their own.  A null
    vec_id is never the smallest; alone, it is its own component and kept.
    Other columns are ignored.
    """
    linked = float(np.arccos(cosine))
    every = stored(vectors.select("vec_id", "label", "embedding")
                   .withColumn("row", F.monotonically_increasing_id()), "vectors")
    members = _gathered(stored(_unit_vectors(every), "units"), cosine)
    size = members.groupBy(F.col("ball").alias("p")).agg(F.count("*").alias("size"), F.min("cosine").alias("_c"))
    centres = members.select(F.col("row").alias("p"), "space", "unit")

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "space", BLOCK):
            unit = _matrix(block.column("unit"))
            yield pa.record_batch([block.column("p").combine_chunks(), block.column("space").combine_chunks(),
                                   block.column("unit").combine_chunks(), _vectors(unit.astype("<f2")),
                                   block.column("size").combine_chunks(),
                                   pa.array(_angle(block.column("_c").to_numpy()))],
                                  names=["p", "space", "unit", "half", "size", "radius"])

    points = stored(centres.join(size, "p").select("p", "space", "unit", "size", "_c").sortWithinPartitions("space").mapInArrow(
        halved, "p long, space string, unit binary, half binary, size long, radius double"), "points")
    side = [points.select(F.col("p").alias(k), F.col("unit").alias(f"{k}_unit"), F.col("size").alias(f"{k}_size"),
                          F.col("radius").alias(f"{k}_radius")) for k in "pq"]
    pairs = stored(_with_angle(_linked_points(points, linked).join(side[0], "p").join(side[1], "q"), "p_unit", "q_unit"), "pairs")
    reach = F.col("p_radius") + F.col("q_radius")
    alone = (F.col("p_size") == 1) & (F.col("q_size") == 1) & (reach == 0)
    # Rounding leaves the angles a little open: what is that close is compared member by member.
    whole = F.when(alone, F.col("cosine") >= cosine).otherwise(F.acos(F.least("cosine", F.lit(1.0))) + reach <= linked - 1e-6)
    apart = alone | (F.acos(F.least("cosine", F.lit(1.0))) - reach > linked + 1e-6)
    full, part = pairs.filter(whole), pairs.filter(~whole & ~apart)
    inside = [members.select(F.col("ball").alias(k), F.col("row").alias(f"{k}_row"), F.col("unit").alias(f"{k}_unit")) for k in "pq"]
    single = stored(_with_angle(part.select("p", "q").join(inside[0], "p").join(inside[1], "q"), "p_unit", "q_unit")
                    .filter(F.col("cosine") >= cosine).select("p", "q", "p_row", "q_row"), "single-links")
    by_ball = (full.select("p", F.col("q_size").alias("n")).union(full.select("q", "p_size"))
               .groupBy(F.col("p").alias("ball")).agg(F.sum("n").alias("_whole")))
    by_row = (single.select("p_row").union(single.select("q_row")).groupBy(F.col("p_row").alias("row"))
              .agg(F.count("*").alias("_single")))
    edges = full.select("p", "q").union(single.select("p", "q").distinct()).toDF("a", "b")
    groups = components(edges).select(F.col("node").alias("ball"), "component")
    count = [F.coalesce(F.col(c), F.lit(0)) for c in ("_whole", "_single")]
    known = (members.join(size.select(F.col("p").alias("ball"), "size"), "ball").join(by_ball, "ball", "left")
             .join(by_row, "row", "left").join(groups, "ball", "left")
             .select("row", (F.col("size") - 1 + count[0] + count[1]).alias("n_links"),
                     F.coalesce("component", "ball").alias("component")))
    known = stored(every.select("row", "vec_id").join(known, "row", "left")
                   .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")), "linked")
    least = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return known.join(least, "component").select("vec_id", "n_links", "component_id",
                                                 F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
