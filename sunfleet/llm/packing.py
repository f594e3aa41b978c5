"""Packing documents into fixed windows of token ids.

Bounded-space online packing: every partition keeps a fixed number of open
windows and places each document's rest where it leaves the least room.  When
it fits nowhere, the fullest window is topped up with a cut of it and emitted.
What the partitions leave open is merged in a last, small step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import stored, text_slices
from sunfleet.llm.tokens import TextEncoder, read_tokenizer, text_encoder

WINDOW = 2048
OPEN_WINDOWS = 16
END_OF_DOCUMENT = 1
# Unfinished windows merged by one task of the last step.
MERGED_WINDOWS = 4096

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
                    ("unfinished", pa.bool_())])
DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
       "sequence_id long, offset long, ids binary, unfinished boolean")


class Packer:
    """The open windows of one partition and the pieces of those it has emitted."""

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.most, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, list]] = []  # tokens held, pieces
        self.rows: list[tuple] = []

    def _emit(self, pieces: list, unfinished: bool = False) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            data = ids.tobytes()
            self.rows.append((doc, start, len(ids), zlib.crc32(data), total, self.next_id, offset,
                              data, unfinished))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, start: int, ids: np.ndarray, total: int) -> None:
        """Place the ids of a document (or of a piece of it that begins at ``start``)."""
        while len(ids) >= self.window:
            self._emit([(doc, start, ids[:self.window], total)])
            start, ids = start + self.window, ids[self.window:]
        while len(ids):
            fits = [(held, k) for k, (held, _) in enumerate(self.open) if held + len(ids) <= self.window]
            if not fits and len(self.open) < self.most:
                self.open.append((len(ids), [(doc, start, ids, total)]))
                return
            held, k = max(fits) if fits else max((held, k) for k, (held, _) in enumerate(self.open))
            room = self.window - held
            self.open[k][1].append((doc, start, ids[:room], total))
            if len(ids) < room:
                self.open[k] = (held + len(ids), self.open[k][1])
                return
            self._emit(self.open.pop(k)[1])
            start, ids = start + room, ids[room:]

    def finish(self, unfinished: bool) -> None:
        """Merge the open windows into full ones; the last one may stay unfinished."""
        left, self.open, self.most = self.open, [], 1
        for _, pieces in sorted(left, key=lambda x: -x[0]):
            for piece in pieces:
                self.add(*piece)
        for _, pieces in self.open:
            self._emit(pieces, unfinished)
        self.open = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * len(PIECES)
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, remember: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` token ids.

    A document is its text's ids and one end-of-document id, so a null or
    empty text still gives one id.  Each id lies in exactly one piece; a piece
    is a row with its document, place, length, ids (little-endian unsigned 32-bit
    numbers) and their checksum, sequence and offset there.  Documents may be cut
    anywhere; only the last sequence of a merging task can stay short.
    Repeated rows are packed as often as they occur; other columns are
    ignored.  Sequence ids are unique, with gaps.  With ``remember``, Python
    workers keep known words for their next tasks: faster, for some 230 MB each.
    """
    model = read_tokenizer(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (text_encoder if remember else TextEncoder)(model)
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 32)
        for batch in text_slices(batches):
            flat, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            for doc, end, count in zip(batch.column("doc_id").to_pylist(), ends.tolist(), counts.tolist(), strict=True):
                ids = np.append(flat[end - count:end], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                packer.add(doc, 0, ids, count + 1)
            yield packer.take()
        packer.finish(unfinished=True)
        yield packer.take()
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, open_windows, (1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
            yield packer.take()
        packer.finish(unfinished=False)
        yield packer.take()

    pieces = stored(docs.select("doc_id", "text").mapInArrow(pack, DDL), "packed")
    left = pieces.filter("unfinished")
    windows = left.agg(F.countDistinct("sequence_id")).first()[0]
    merged = (left.repartition(1 + windows // MERGED_WINDOWS, "sequence_id")
              .sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, DDL))
    return pieces.filter("not unfinished").unionByName(merged).drop("unfinished")
