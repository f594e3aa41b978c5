"""Removing passages that repeat anywhere in a corpus, byte for byte.

Every string of LENGTH bytes has an anchor, a place in it that depends on its
bytes alone, so equal strings meet in one group however far apart they stand.
A suffix array of the group's strings, built by linear grouping, shows which of
them occur again.  Strings from copied stretches are summed up beforehand, and
what all strings of a group share counts as a single symbol.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import key_runs, run_bounds, set_apart, stored, text_slices
from sunfleet.llm.suffixes import suffix_array

LENGTH = 200
GRAM = 64
# Strings of one group start within so many bytes of each other.
SPAN = 46
# Rows of one group compared in a task; larger groups are split by whole strings.
GROUP = 4096
# Symbols in one suffix array; several groups share it.
SYMBOLS = 60_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _values() -> np.ndarray:
    return np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray):
        powers = _powers(_BASE, len(data))
        self.sums = np.append(np.uint64(0), np.cumsum(_values()[data] * powers[:-1], dtype=np.uint64))
        self.inverse = _powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def stretches(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Cut the starts of all ``length``-byte strings into short stretches with a common group.

    A string's anchor is the place of the least hash among its grams, so equal
    strings have equal anchors at equal distance.  A stretch holds the starts
    ``first`` to ``last`` with one anchor, at most SPAN of them.  All strings of
    its group share the bytes from ``core`` to ``core_end``; ``key`` names them,
    and ``whole`` all bytes of the stretch's strings.  ``bounds`` are the texts'
    starts in ``data`` and the end.
    """
    n, width = len(data), length - GRAM + 1
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "core", "core_end", "key", "whole")}
    hashes = Hashes(data)
    at = np.arange(n - GRAM + 1)
    # The top of the hash, then the place: among equal grams the leftmost wins.
    bits = np.uint64(n.bit_length())
    low = (hashes.of(at, at + GRAM) >> bits << bits) | at.astype(np.uint64)
    step = 1
    while step * 2 <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[:n - length + 1] == text[length - 1:])
    anchor = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    block = (anchor - starts) // SPAN
    new = np.append(True, (np.diff(anchor) != 0) | (np.diff(block) != 0) | (np.diff(text[starts]) != 0))
    new = np.flatnonzero(new[:len(starts)])
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts[new]
    core, core_end = anchor[new] - block[new] * SPAN, anchor[new] - (block[new] + 1) * SPAN + 1 + length
    key = hashes.of(core, core_end) + block[new].astype(np.uint64)
    return {"text": text[first], "first": first, "last": last, "core": core, "core_end": core_end,
            "key": key.view(np.int64), "whole": hashes.of(first, last + length).view(np.int64)}


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the batch's texts and where each text starts (and the end)."""
    texts = pc.fill_null(pc.cast(batch.column("text"), pa.binary()), b"")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), np.append(0, np.cumsum(sizes))


def _find_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of every document (row, text)."""
    for batch in text_slices(batches):
        data, bounds = _texts(batch)
        s = stretches(data, bounds)
        start = bounds[s["text"]]
        yield pa.record_batch({"key": pa.array(s["key"]), "whole": pa.array(s["whole"]),
                               "row": batch.column("row").take(pa.array(s["text"])),
                               "first": pa.array((s["first"] - start).astype(np.int32)),
                               "count": pa.array((s["last"] - s["first"] + 1).astype(np.int32)),
                               "core": pa.array((s["core"] - start).astype(np.int32))})


def _sum_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop groups of one stretch, settle equal stretches, and pass on what needs a comparison.

    ``state`` is 0 for repeated strings, 1 for strings still to compare, 2 for
    one of several copies, kept to compare others with, and 3 and 4 for the
    same in a group too large for one suffix array.
    """
    for rows, parted in key_runs(batches, "key", GROUP):
        key, whole = rows.column("key").to_numpy(), rows.column("whole").to_numpy()
        bounds = run_bounds(key)
        size = np.repeat(np.diff(bounds), np.diff(bounds))
        new = np.append(True, (np.diff(key) != 0) | (np.diff(whole) != 0))
        code = np.cumsum(new) - 1
        copies = np.bincount(code)[code]
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        several = (np.bincount(group, new)[group] > 1) | parted
        large = np.where((size > GROUP) | parted, 2, 0)
        for at, state in ((np.flatnonzero(copies > 1), 0), (np.flatnonzero((copies == 1) & several), 1),
                          (np.flatnonzero((copies > 1) & several & new), 2)):
            if len(at):
                states = np.full(len(at), state) + (large[at] if state else 0)
                yield pa.record_batch([*(rows.column(c).take(pa.array(at)).combine_chunks() for c in ("key", "row", "first", "count", "core")),
                                       pa.array(states, pa.int32())], names=["key", "row", "first", "count", "core", "state"])


def _cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the core of each open stretch of the documents (text, open)."""
    for batch in text_slices(batches):
        out: list[tuple] = []
        for text, row, open_ in zip(batch.column("text").to_pylist(), batch.column("row").to_pylist(),
                                    batch.column("open").to_pylist(), strict=True):
            data = text.encode("utf-8", "surrogatepass")
            for s in open_:
                first, last, core = s["first"], s["first"] + s["count"] - 1, s["core"]
                if s["state"] < 3:
                    end = core - SPAN + 1 + LENGTH
                    out.append((s["key"], row, first, s["count"], s["state"] == 1, data[first:core], data[end:last + LENGTH]))
                    continue
                for p in range(first, last + 1):  # a group of its own for each whole string
                    name = int.from_bytes(hashlib.blake2b(data[p:p + LENGTH], digest_size=8).digest(), "little", signed=True)
                    out.append((name, row, p, 1, s["state"] == 3, None, None))
        columns = list(zip(*out, strict=True)) or [()] * 7
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, STRINGS.types, strict=True)], schema=STRINGS)


STRINGS = pa.schema([("key", pa.int64()), ("row", pa.int64()), ("first", pa.int32()), ("count", pa.int32()),
                     ("asked", pa.bool_()), ("before", pa.binary()), ("after", pa.binary())])


def repeated_starts(before: list[bytes], after: list[bytes], group: np.ndarray) -> list[np.ndarray]:
    """For each stretch, which of its strings occur in another one of its group.

    The strings of a stretch run from a byte of ``before`` over the group's
    core into ``after``; with the core as one symbol each has SPAN symbols.
    """
    parts = []
    for a, b, g in zip(before, after, group.tolist(), strict=True):
        parts += [np.frombuffer(a, np.uint8) + np.int64(2), np.array([258 + g]), np.frombuffer(b, np.uint8) + np.int64(2), np.array([1])]
    text = np.concatenate([*parts, np.array([0])])
    sizes = np.array([len(a) + len(b) + 2 for a, b in zip(before, after, strict=True)])
    order = suffix_array(text)
    # Neighbours in the suffix array that agree in SPAN symbols are equal strings.
    ends = np.minimum(np.arange(len(text)) + SPAN, len(text))
    value = _mixed_symbols(text)
    powers, inverse = _powers(_BASE, len(text)), _powers(_INVERSE, len(text))
    sums = np.append(np.uint64(0), np.cumsum(value * powers[:-1], dtype=np.uint64))
    name = ((sums[ends] - sums[:-1]) * inverse[:-1])[order]
    same = name[1:] == name[:-1]
    again = np.zeros(len(text), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    starts = np.cumsum(sizes) - sizes
    return [again[s:s + n - SPAN] for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)]


def _mixed_symbols(text: np.ndarray) -> np.ndarray:
    x = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts (row, first, count) among the strings of each group."""
    for rows, parted in key_runs(batches, "key", GROUP * 8):
        row, first = rows.column("row").to_numpy(), rows.column("first").to_numpy()
        asked, bounds = rows.column("asked").to_numpy(zero_copy_only=False), run_bounds(rows.column("key").to_numpy())
        before, after = rows.column("before").to_pylist(), rows.column("after").to_pylist()
        found: list[tuple] = []
        held, groups, symbols = [], [], 0

        def settle() -> None:
            nonlocal held, groups, symbols
            if held:
                hits = repeated_starts([before[i] for i in held], [after[i] for i in held], np.array(groups))
                for i, again in zip(held, hits, strict=True):
                    if asked[i] and again.any():
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], again, [0]])))
                        found.extend((row[i], first[i] + a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True))
            held, groups, symbols = [], [], 0

        for g, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if before[a] is None:  # whole strings: equal ones form the group
                if b - a > 1 or parted:
                    found.extend((row[i], first[i], 1) for i in range(a, b) if asked[i])
                continue
            held += range(a, b)
            groups += [g] * (b - a)
            symbols += sum(len(before[i]) + len(after[i]) + 2 for i in range(a, b))
            if symbols >= SYMBOLS:
                settle()
        settle()
        columns = list(zip(*found, strict=True)) or [()] * 3
        yield pa.record_batch({"row": pa.array(columns[0], pa.int64()), "first": pa.array(columns[1], pa.int32()),
                               "count": pa.array(columns[2], pa.int32())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered bytes out of each text."""
    for batch in text_slices(batches):
        sizes, removed, spans, kept = [], [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            runs: list[list[int]] = []
            for a, b in sorted((f["first"], f["first"] + f["count"] - 1 + LENGTH) for f in found or []):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], b)
                else:
                    runs.append([a, b])
            cuts = [0, *(x for run in runs for x in run), len(data)]
            sizes.append(len(data))
            removed.append(sum(b - a for a, b in runs))
            spans.append(len(runs))
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)) if runs else data)
        others = batch.drop_columns(["text", "found"])
        yield pa.RecordBatch.from_arrays([*others.columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                         names=[*others.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that starts anywhere else too.

    ``docs`` has doc_id and text.  Strings are judged on the input as UTF-8
    bytes and never cross documents; overlapping occurrences count, also
    within one document.  Replaces ``text`` by ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the other bytes joined.
    A null text counts as empty.  Repeated rows are repeats of each other.
    Other columns stay, except any named like the new ones.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    others = [c for c in docs.columns if c not in ("text", *added)]
    row = F.xxhash64("doc_id", "text").alias("row")
    long = docs.filter(F.octet_length("text") >= LENGTH).select(row, "text")
    placed = long.mapInArrow(_find_groups, "key long, whole long, row long, first int, count int, core int")
    summed = stored(placed.repartition("key").sortWithinPartitions("key", "whole").mapInArrow(
        _sum_copies, "key long, row long, first int, count int, core int, state int"), "repeats")
    opened = (summed.filter("state > 0").groupBy("row")
              .agg(F.collect_list(F.struct("key", "first", "count", "core", "state")).alias("open")))
    strings = long.join(opened, "row").mapInArrow(
        _cut_strings, "key long, row long, first int, count int, asked boolean, before binary, after binary")
    compared = stored(strings.repartition("key").sortWithinPartitions("key")
                      .mapInArrow(_compare, "row long, first int, count int"), "compared")
    # No more stretches than a document has bytes, and only its own.
    found = (summed.filter("state = 0").select("row", "first", "count").union(compared)
             .groupBy("row").agg(F.collect_list(F.struct("first", "count")).alias("found")))
    marked = docs.select(*others, "text", row.alias("_row")).join(found.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")
    schema = docs.select(*others).selectExpr("*", "0L n_bytes", "0L n_removed", "0L n_spans", "binary('') kept").schema
    return marked.mapInArrow(_remove, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` brought up to date.

    A character cut in half goes as a whole; documents left empty are dropped.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [k.decode("utf-8", "ignore") for k in batch.column("kept").to_pylist()]
            yield batch.drop_columns(["kept"]).append_column("text", pa.array(texts, pa.string()))

    rows = set_apart(docs, "doc_id", "text", "n_chars")
    left = remove_repeats(rows).drop("n_bytes", "n_removed", "n_spans")
    schema = left.drop("kept").withColumn("text", F.lit("")).schema
    texts = left.mapInArrow(decode, schema).filter(F.length("text") > 0)
    if "n_chars" in docs.columns:
        texts = texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return texts.select(*rows.columns).toDF(*docs.columns)
