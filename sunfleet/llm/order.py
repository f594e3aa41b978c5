"""Materialising token sequences in a fixed, shuffled training order.

A keyed Feistel permutation with cycle-walking gives every sequence its own
slot among all slots, without a global sort by random numbers.  Sequences are
then dealt by ranges of slots into shards of equal-sized records, so training
reads files in order and resumes at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunfleet.llm.common import stored, text_slices
from sunfleet.llm.tokens import read_tokenizer, text_encoder

SEQUENCE = 2048
END_OF_DOCUMENT = 1
SHARD_SEQUENCES = 4096
ROUNDS = 6

SEQUENCES = pa.schema([("part", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int32()),
                       ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("ids", pa.binary())])
DDL = "part long, at long, n_tokens int, doc_ids array<long>, starts array<long>, ids binary"


def token_sequences(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Join the documents of each partition end to end and cut them every ``length`` ids.

    A document (doc_id, text) is its text's ids and one end id; a null text is
    empty.  ``doc_ids`` and ``starts`` name the documents in a sequence, in
    order, and the ids of each that earlier sequences hold.  ``ids`` is always ``length``
    little-endian unsigned numbers, zero after ``n_tokens``, of 16 bits where the
    tokenizer's ids fit and 32 bits otherwise.
    ``part`` and ``at`` number the sequences of a partition.
    """
    model = read_tokenizer(tokenizer)
    number = "<u2" if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 else "<u4"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = text_encoder(model), TaskContext.get().partitionId(), 0
        held, names, starts, count = [], [], [], 0
        rows: list[tuple] = []

        def close() -> None:
            nonlocal held, names, starts, count, at
            ids = np.zeros(length, number)
            ids[:count] = np.concatenate(held)
            rows.append((part, at, count, names, starts, ids.tobytes()))
            held, names, starts, count, at = [], [], [], 0, at + 1

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(SEQUENCES)
            rows.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SEQUENCES, strict=True)],
                                   schema=SEQUENCES)

        for batch in text_slices(batches):
            flat, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts).tolist()
            for doc, end, n in zip(batch.column("doc_id").to_pylist(), ends, counts.tolist(), strict=True):
                ids, start = np.append(flat[end - n:end], np.uint32(END_OF_DOCUMENT)), 0
                while start < len(ids):
                    piece = ids[start:start + length - count]
                    held.append(piece)
                    names.append(doc)
                    starts.append(start)
                    count, start = count + len(piece), start + len(piece)
                    if count == length:
                        close()
            yield batch_of()
        if count:
            close()
            yield batch_of()

    return docs.select("doc_id", "text").mapInArrow(cut, DDL)


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index: a permutation of 0 .. size - 1 chosen by ``key``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for r in range(ROUNDS):
            mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + (r + 1) * 0xD1B54A32D192ED03) % 2 ** 64)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        return (left << np.uint64(half)) | right

    slot = once(np.asarray(index, np.uint64))
    while (outside := slot >= np.uint64(size)).any():  # walk the cycle until it is back in range
        slot[outside] = once(slot[outside])
    return slot.astype(np.int64)


def training_order(sequences: DataFrame, key: int = 0, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Give each stored sequence its ``slot``, ``shard`` and ``position`` in the shard.

    ``sequences`` carries ``part`` and ``at`` as ``token_sequences`` numbers
    them.  Slots run from 0 without gaps; the same key and sequences give the
    same order.  An empty table stays empty.
    """
    # One row per partition of the writer, so the running sum and its broadcast stay small.
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    size = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    slot: Column = F.col("slot")
    return (sequences.join(F.broadcast(offsets), "part")
            .withColumn("slot", slot_of(F.col("before") + F.col("at")))
            .withColumns({"shard": F.floor(slot / shard_sequences).cast("long"),
                          "position": slot % shard_sequences})
            .select("slot", "shard", "position", "n_tokens", "doc_ids", "starts", "ids"))


def write_shards(ordered: DataFrame, path: str, shard_sequences: int = SHARD_SEQUENCES) -> None:
    """Write ``training_order`` rows to the new folder ``path``, one sorted file for each shard.

    A shard is a range of slots and a partition of its own, so no sampling of
    the rows is needed to find the ranges.
    """
    shards = max(1, -(-ordered.count() // shard_sequences))
    (ordered.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def read_from(spark: SparkSession, path: str, slot: int = 0) -> DataFrame:
    """The sequences from ``slot`` on, to resume training there; no earlier shard is opened."""
    schema = "slot long, position long, n_tokens int, doc_ids array<long>, starts array<long>, ids binary, shard long"
    rows = spark.read.schema(schema).parquet(path)
    if slot <= 0:
        return rows
    # Every full shard has the same number of slots, which any row of a later shard tells.
    later = rows.filter("shard > 0").selectExpr("(slot - position) div shard").first()
    return rows.filter((F.col("shard") >= (slot // later[0] if later else 0)) & (F.col("slot") >= slot))


def materialise(docs: DataFrame, path: str, key: int = 0, tokenizer: str | None = None,
                length: int = SEQUENCE, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Tokenise ``docs``, write them in training order under ``path`` and read the shards back."""
    sequences = stored(token_sequences(docs, tokenizer, length), "sequences")
    write_shards(training_order(sequences, key, shard_sequences), path, shard_sequences)
    return read_from(docs.sparkSession, path)
