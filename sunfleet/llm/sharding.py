"""Dealing documents into shards of bounded size by extendible hashing.

A directory maps the first bits of a row's hash to a shard.  Only a shard over
the limit is split on its next bit, until every shard fits.  Neither the
directory nor a shard's rows ever meet in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.llm.common import stored

LIMIT_BYTES = 128 << 20
# Bits of a hash: first those of the key, then those that tell its repeated rows apart.
KEY_BITS, ROW_BITS = 40, 22
BITS = KEY_BITS + ROW_BITS
# Bits by which a shard can be split in one pass over the rows.
STEP = 7
# Rows of the directory, of some 20 bytes each, that are sent to every task; a longer one is joined by a shuffle.
SENT_CELLS = 1 << 20


def assign_shards(docs: DataFrame, key: str = "doc_id", size: str = "n_bytes",
                  limit: int = LIMIT_BYTES) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` and ``shard_bytes`` to ``docs``.

    No shard holds more than ``limit`` of ``size`` unless it is a single row.
    Rows with one key share a shard where they fit and are split where they do
    not.  A null size counts as 0.  ``shard_depth`` is the number of hash bits
    that name the shard; ``shard_id`` holds those bits behind a leading 1.
    Columns of these names are replaced.  An empty table stays empty.
    """
    docs = docs.drop("shard_id", "shard_depth", "shard_bytes")
    bits = F.shiftleft(F.pmod(F.xxhash64(key), F.lit(1 << KEY_BITS)), ROW_BITS)
    row = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << ROW_BITS))
    rows = stored(docs.withColumns({"_bits": bits + row, "_size": F.coalesce(F.col(size).cast("long"), F.lit(0))}),
                  "sharding")
    total = rows.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    depth, done = min(BITS, max(0, (total // limit).bit_length() - 1)), []
    while True:
        deepest = min(BITS, depth + STEP)
        cells = stored(_split(rows, depth, deepest, limit), "directory")
        cells = F.broadcast(cells) if cells.count() <= SENT_CELLS else cells
        placed = (rows.withColumn("_cell", _prefix(F.col("_bits"), deepest)).join(cells, "_cell").drop("_cell"))
        if deepest == BITS:
            done.append(placed)
            break
        done.append(placed.filter("shard_depth is not null"))
        over = cells.filter("shard_depth is null")
        if over.isEmpty():
            break
        rows = stored(placed.filter("shard_depth is null").drop("shard_depth", "shard_bytes"), "sharding")
        depth = deepest
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    shard = F.expr(f"shiftleft(1L, shard_depth) | shiftright(_bits, {BITS} - shard_depth)")
    return out.withColumn("shard_id", shard).select(*docs.columns, "shard_id", "shard_depth", "shard_bytes")


def _prefix(bits: Column, depth: int) -> Column:
    return F.shiftright(bits, BITS - depth)


def _split(rows: DataFrame, depth: int, deepest: int, limit: int) -> DataFrame:
    """For each prefix of ``deepest`` bits the fewest bits, ``depth`` at least, that name a
    shard within the limit; null if even all of them do not."""
    cells = (rows.groupBy(_prefix(F.col("_bits"), deepest).alias("_cell"))
             .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")))
    top = F.shiftright("_cell", deepest - depth)
    found = F.lit(None).cast("struct<depth: int, bytes: long>")
    # All windows lie within the first one's groups, so the cells are shuffled once.
    for d in range(deepest, depth - 1, -1):
        group = Window.partitionBy(top, F.shiftright("_cell", deepest - d))
        held = F.sum("bytes").over(group)
        fits = (held <= limit) | (F.sum("rows").over(group) == 1) | F.lit(d == BITS)
        found = F.when(fits, F.struct(F.lit(d).alias("depth"), held.alias("bytes"))).otherwise(found)
    return (cells.withColumn("found", found)
            .select("_cell", F.col("found.depth").alias("shard_depth"), F.col("found.bytes").alias("shard_bytes")))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as one file under the new folder ``path``."""
    assigned.repartition("shard_id").sortWithinPartitions("shard_id").write.partitionBy("shard_id").parquet(path)


def materialise(docs: DataFrame, path: str, limit: int = LIMIT_BYTES) -> DataFrame:
    """Deal ``docs`` (doc_id, n_bytes and any others) into shards under the new folder ``path`` and read them back."""
    assigned = assign_shards(docs, limit=limit)
    write_shards(assigned, path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path).select(*assigned.columns)
