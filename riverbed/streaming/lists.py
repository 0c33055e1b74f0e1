"""Keyed lists fed by a stream: one list per key, newest entry first, duplicates kept.

Each micro-batch's pushes are stored with their arrival order under the
batch id, and a replayed batch is counted once, so the lists are unchanged.
A list's positions are computed when it is read: 0 for the latest push.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators.ordered import list_positions
from riverbed.streaming.runner import BatchFolder


class KeyedListStore:
    def __init__(self, path: str, order_col: str):
        self.pushes = BatchFolder(path)
        self.order_col = order_col

    def push_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of ``(list_key, value, <order>)`` pushes."""
        self.pushes.write(batch.select("list_key", "value", self.order_col), batch_id)

    def lists(self, spark: SparkSession, width: int | None = None) -> DataFrame:
        rows = self.pushes.read(spark, f"list_key string, value string, {self.order_col} bigint")
        return list_positions(rows, ["list_key"], self.order_col, width).select("list_key", "position", "value")
