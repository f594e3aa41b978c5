"""Near-duplicate documents: a similarity join on word shingles by chosen paths.

Every document is a set of five-word shingles, and MinHash turns it into tokens
that similar sets share.  Sets follow sampled tokens into buckets, and a bucket
with too many sets is split again on further tokens.  Small buckets compare all
their sets; a few independent runs reach the target recall.  Pairs found this
way are then compared exactly, shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import key_runs, run_bounds, set_apart, stored, text_slices
from sunfleet.llm.components import components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
TOKENS = 64
# Sets compared with each other at once; larger buckets are split.
BUCKET = 1024
# Documents of one candidate group whose shingles meet in a task.
BLOCK = 512
# Estimates from TOKENS tokens stray by about 0.05; candidates lie this far below the wanted similarity,
# and a set this close to another is found through it.
MARGIN, ABSORB = 0.2, 0.95


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 48-bit numbers, one text after the other,
    and where each text starts (and the end).

    Words are separated by white space and compared in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    pieces = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    text = pc.list_parent_indices(pieces).to_numpy(zero_copy_only=False)
    coded = pieces.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    filled = (names != "")[codes]
    text, word = text[filled].astype(np.int64), pd.util.hash_array(names, categorize=False)[codes][filled]
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    after = np.repeat(ends, counts) - np.arange(len(text))  # words from here to the text's end
    mixed = np.zeros(len(text), np.uint64)
    for i in range(words):
        there = np.zeros(len(text), np.uint64)
        there[:len(text) - i] = word[i:]
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ np.where(after > i, there, np.uint64(i))
        mixed ^= mixed >> np.uint64(29)
    first = after == np.repeat(counts, counts)
    whole = (after >= words) | first
    keys = np.unique((text[whole].astype(np.uint64) << np.uint64(48)) | ((mixed[whole] * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(16)))
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), starts


def tokens(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """TOKENS MinHash values for each set; sets must not be empty."""
    random = np.random.default_rng(5)
    low = (sets ^ (sets >> np.uint64(23))).astype(np.uint32)
    out = np.empty((len(starts) - 1, TOKENS), np.uint32)
    for i, (factor, shift) in enumerate(random.integers(0, 1 << 32, (TOKENS, 2), dtype=np.uint32)):
        x = low * (factor | np.uint32(1))
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        out[:, i] = np.minimum.reduceat(x ^ shift, starts[:-1])
    return out


def runs_needed(recall: float = RECALL, similarity: float = SIMILARITY, depth: int = 3) -> int:
    """Runs after which a pair that just reaches ``similarity`` has met with probability
    ``recall``, even where buckets are split ``depth`` times."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - similarity * meet) * (1 - (1 / similarity - 1) * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _mixed(bucket: np.ndarray, place: int | np.ndarray, value: np.ndarray) -> np.ndarray:
    x = (bucket.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (value.astype(np.uint64) + (np.asarray(place, np.uint64) << np.uint64(32)))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))).view(np.int64)


def _positions(run: int, similarity: float) -> list[int]:
    """The sampled tokens of a run: one, and another so often that pairs don't die out."""
    random = np.random.default_rng([11, run])
    return random.permutation(TOKENS)[:1 + int(random.random() < 1 / similarity - 1)].tolist()


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with ``_row``, a number that tells also rows with equal or null doc_ids apart."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def _signatures(rows: DataFrame) -> DataFrame:
    """For each numbered row its set's name, size and sketch; all null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, starts = shingles(batch.column("text"))
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            inner = np.append(starts[:-1][full], len(sets))
            values = tokens(sets, inner) if len(full) else np.zeros((0, TOKENS), np.uint32)
            name = _set_names(sets, inner)
            columns = [pa.array(name, pa.int64()), pa.array(sizes[full], pa.int64()), pa.array([v.tobytes() for v in values], pa.binary())]
            back = np.full(batch.num_rows, -1, np.int64)
            back[full] = np.arange(len(full))
            take = pa.array(back, mask=back < 0)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("doc_id"), *(c.take(take) for c in columns)],
                                             names=["_row", "doc_id", "set_id", "n", "tokens"])

    return rows.select("_row", "doc_id", "text").mapInArrow(sign, "_row long, doc_id long, set_id long, n long, tokens binary")


def _set_names(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set: equal sets, equal names."""
    if len(starts) < 2:
        return np.zeros(0, np.int64)
    x = (sets ^ (sets >> np.uint64(21))) * np.uint64(0x94D049BB133111EB)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.add.reduceat(x ^ (x >> np.uint64(29)), starts[:-1])
    return (total ^ np.diff(starts).astype(np.uint64)).view(np.int64)


def _links_within(ids: np.ndarray, sketch: np.ndarray, least: float) -> tuple[list, np.ndarray]:
    """Links that join all sets alike at least ``least``, and the sets that nothing else stands for.

    Only links between groups not yet joined are given, fewer than there are
    sets.  A set very like an earlier one is found through that one, so a
    bucket of near copies costs one comparison each.
    """
    pairs, alive, leaders, group = [], np.arange(len(ids)), [], np.arange(len(ids))
    while len(alive):
        first, alive = alive[0], alive[1:]
        leaders.append(first)
        same = (sketch[alive] == sketch[first]).mean(1)
        near = alive[same >= least]
        others, at = np.unique(group[near], return_index=True)
        at, others = at[others != group[first]], others[others != group[first]]
        if len(at):
            pairs.append(np.column_stack([np.full(len(at), ids[first]), ids[near[at]]]))
            group[np.isin(group, others)] = group[first]
        alive = alive[same < ABSORB]
    return pairs, np.array(leaders, np.int64)


def candidate_pairs(sets: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Pairs (a, b) that join all ``sets`` (set_id, tokens) that may reach ``similarity``."""
    runs = [(r, p) for r in range(runs_needed(recall, similarity)) for p in _positions(r, similarity)]
    least = similarity - MARGIN

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            sketch = pa.array([v.tobytes() for v in (values & np.uint32(255)).astype(np.uint8)], pa.binary())
            for run, place in runs:
                bucket = _mixed(np.full(len(values), run + 1), place, values[:, place])
                yield pa.record_batch({"bucket": pa.array(bucket), "set_id": batch.column("set_id"), "sketch": sketch})

    def compare(level: int):
        def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, parted in key_runs(batches, "bucket", BUCKET):
                bucket, ids = rows.column("bucket").to_numpy(), rows.column("set_id").to_numpy()
                sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
                pairs, left = [], []
                bounds = run_bounds(bucket)
                sizes = np.diff(bounds)
                # Small buckets: compare each row with the next ones, all buckets at once.
                small = np.repeat(sizes <= 8, sizes) & (not parted)
                for step in range(1, min(8, len(ids))):
                    at = np.flatnonzero((bucket[step:] == bucket[:-step]) & small[step:])
                    at = at[(sketch[at] == sketch[at + step]).mean(1) >= least]
                    pairs.append(np.column_stack([ids[at], ids[at + step]]))
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    if b - a <= 8 and not parted:
                        continue
                    for c in range(a, b, BUCKET):
                        some = slice(c, min(b, c + BUCKET))
                        found, leaders = _links_within(ids[some], sketch[some], least)
                        pairs += found
                        if parted or b - a > BUCKET:
                            left.append(c + leaders)
                links = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
                yield pa.record_batch({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1]), "bucket": pa.nulls(len(links), pa.int64()),
                                       "sketch": pa.nulls(len(links), pa.binary())})
                if left:  # the rest of a full bucket goes on along further tokens
                    at = np.concatenate(left)
                    for turn in range(2):
                        place = _mixed(bucket[at], level * 2 + turn, np.zeros(len(at), np.int64)).view(np.uint64)
                        goes = at if turn == 0 else at[place % np.uint64(1000) < 1000 * (1 / similarity - 1)]
                        where = ((place >> np.uint64(20)) % np.uint64(TOKENS)).astype(np.int64)
                        where = where if turn == 0 else where[place % np.uint64(1000) < 1000 * (1 / similarity - 1)]
                        child = _mixed(bucket[goes], where + 100 * (level + 1), sketch[goes, where])
                        yield pa.record_batch({"a": pa.array(ids[goes]), "b": pa.nulls(len(goes), pa.int64()), "bucket": pa.array(child),
                                               "sketch": pa.array([s.tobytes() for s in sketch[goes]], pa.binary())})
        return inner

    rows = sets.select("set_id", "tokens").mapInArrow(enter, "bucket long, set_id long, sketch binary")
    found, level = None, 0
    while True:
        sorted_rows = rows.repartition("bucket").sortWithinPartitions("bucket")
        step = stored(sorted_rows.mapInArrow(compare(level), "a long, b long, bucket long, sketch binary"), "paths")
        links = step.filter("b is not null").select("a", "b")
        found = links if found is None else found.union(links)
        rows = step.filter("bucket is not null").select("bucket", F.col("a").alias("set_id"), "sketch")
        level += 1
        if rows.isEmpty():
            return found.distinct()


def _verify(groups: DataFrame, similarity: float) -> DataFrame:
    """Compare the shingles of ``groups`` (task, half, set_id, copies, shingles) exactly.

    Returns for each set the least set it hangs together with in the task and
    how many documents it is linked to.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in key_runs(batches, "task", 1 << 40):
            task, ids = rows.column("task").to_numpy(), rows.column("set_id").to_numpy()
            half, copies = rows.column("half").to_numpy(), rows.column("copies").to_numpy()
            bounds, out = run_bounds(task), []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").slice(a, b - a).to_pylist()]
                linked = _similar(sets, similarity)
                other = half[a:b]
                counted = linked & (other[:, None] != other) if other.any() else linked
                root = ids[a:b].copy()
                while True:
                    least = np.where(linked, root, np.iinfo(np.int64).max).min(1)
                    least = np.minimum(root, least)
                    if (least == root).all():
                        break
                    root = least
                out.append((ids[a:b], root, counted @ copies[a:b]))
            columns = [np.concatenate(x) for x in zip(*out, strict=True)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["set_id", "root", "links"])

    return (groups.repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "set_id long, root long, links long"))


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least that Jaccard similarity; no set with itself."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common, width = np.zeros((len(sets), len(sets))), 8192
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text): doc_id, class_id and n_links.

    Two documents are linked when their sets of five-word shingles have at
    least this Jaccard similarity.  Documents that hang together by links form
    a class, named by its least doc_id; ``n_links`` counts a document's links,
    copies included.  A null text, or one without words, is a class of its own.
    Repeated rows count as copies.
    """
    found = _classes(_numbered(docs.select("doc_id", "text")), similarity, recall)
    return found.select("doc_id", F.col("least.doc_id").alias("class_id"), "n_links")


def _classes(rows: DataFrame, similarity: float, recall: float) -> DataFrame:
    """For each numbered row its doc_id, ``n_links`` and the ``least`` row of its class.

    Rows are ordered by doc_id, those without one last, and then by number.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    signed = stored(_signatures(rows), "signatures")
    sets = (signed.filter("set_id is not null").groupBy("set_id")
            .agg(F.min(place).alias("least"), F.count("*").alias("copies"), F.first("tokens").alias("tokens")))
    sets = stored(sets, "sets")
    groups = components(candidate_pairs(sets, similarity, recall))
    counted = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (groups.join(counted, "component").withColumnRenamed("node", "set_id")
               .join(sets.select("set_id", "least._row", "copies"), "set_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, starts = shingles(batch.column("text"))
            rows = [found[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(rows, pa.binary()))

    # One row stands for each set.
    texts = members.join(rows.select("_row", "text"), "_row").select("set_id", "component", "blocks", "copies", "text")
    read = texts.mapInArrow(cut, "set_id long, component long, blocks long, copies long, shingles binary")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # A large group is dealt into blocks, and a task compares two of them (or one with itself).
    tasks = (read.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("half", (F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)).cast("int"))
             .withColumn("task", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))))
    compared = stored(_verify(tasks.select("task", "half", "set_id", "copies", "shingles"), similarity), "compared")
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    whole = components(compared.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    placed = sets.select("set_id", "least", "copies").join(whole.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    first = placed.groupBy("component").agg(F.min("least").alias("least"))
    known = (placed.drop("least").join(first, "component").join(links, "set_id", "left")
             .select("set_id", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.select("_row", "doc_id", "set_id").join(known, "set_id", "left")
    return found.select("_row", "doc_id", F.coalesce("least", place).alias("least"),
                        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class, one with the least doc_id; the columns stay as they are.

    Copies go also where rows repeat or have no doc_id, and other texts under
    the doc_id of a copy stay.
    """
    rows = _numbered(set_apart(docs, "doc_id", "text"))
    kept = _classes(rows, similarity, RECALL).filter(F.col("least._row") == F.col("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").drop("_row").toDF(*docs.columns)
