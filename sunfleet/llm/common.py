"""Helpers shared by the corpus operators: stored intermediate tables, held-out
rows and Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.session import new_workspace

# Text handled at once inside a task: bounds the memory of a Python worker, which
# needs up to 60 times as much.
SLICE_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    It cuts the lineage: later steps survive a lost executor and never see
    another outcome of a recomputed task.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` under plain numbers, so that none clashes with one an operator adds.

    ``toDF(*docs.columns)`` gives them their names back.
    """
    return docs.toDF(*(c if c in used else f"other {k}" for k, c in enumerate(docs.columns)))


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every (start, length) run, one after the other."""
    lengths = np.asarray(lengths, dtype=np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, dtype=np.int64) - before, lengths) + np.arange(total)


def key_runs(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup batches sorted by ``key`` so that each key's rows come together.

    A key that piles up more than ``limit`` rows comes in parts, each marked
    True, so that memory stays bounded; all others are marked False.
    """
    held, parted = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held.column(key).to_numpy()
        if parted is not None:
            end = int(np.searchsorted(keys, parted, side="right"))
            if end:
                yield held.slice(0, end), True
            held, keys = held.slice(end), keys[end:]
            if not len(keys):
                held = None
                continue
            parted = None
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield held.slice(0, last), False
            held = held.slice(last)
        if held.num_rows > limit:
            parted = keys[-1]
            yield held, True
            held = None
    if held is not None and held.num_rows:
        yield held, False


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)) if len(keys) else np.zeros(1, np.int64)
