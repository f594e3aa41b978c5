"""Micro-batches under names that a replay has again."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(df: DataFrame, checkpoint: str, trigger: dict | None, handle: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Call ``handle`` with every micro-batch and its name, which a replay has again."""
    names: list[str] = []

    def named(batch: DataFrame, number: int) -> None:
        if not names:  # Spark keeps the stream's id with its checkpoint
            text = df.sparkSession.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
            names.append(json.loads(text)["id"])
        handle(batch, f"{names[0]}-{number:09d}")

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(named)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
