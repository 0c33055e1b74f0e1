"""A wide-column replica that follows inserts, updates and deletes of its source tables.

Each source row owns the cells that its last change left. A micro-batch writes
one row for each source row that it changes, with all cells or none; the last
such write counts, so neither the cuts between micro-batches nor a repeated one
matter. Every so many micro-batches their writes are merged into one table, and
readers open that table and the few folders written since.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.rowkeys import row_key_or_fail
from riverbed.operators import replication as rp
from riverbed.operators.joins import broadcast_if_small
from riverbed.sources.topics import decode_changes, split_valid
from riverbed.streaming.runner import BatchFolder, for_each_batch

OWNER = ["target", *rp.SOURCE_ROW]
WRITES_SCHEMA = ("target string, database string, table_name string, id string, row_key string, family string, uppercase boolean, "
                 "image map<string,string>, version struct<offset:bigint,pos:int>")


def last_writes(writes: DataFrame) -> DataFrame:
    """The last write of each source row to each target."""
    others = [c for c in writes.columns if c not in OWNER]
    return writes.groupBy(*OWNER).agg(F.max_by(F.struct(*others), "version").alias("w")).select(*OWNER, "w.*")


class LiveReplica:
    """Replicates a change topic into the cell tables that a flow configuration names.

    ``read_flows`` reads all polls of the configuration. It is called again
    before a micro-batch whenever the last reading is ``refresh_seconds`` old, so
    that changes to it apply without a restart. Everything lies under ``folder``;
    a replica on the same folder resumes there.
    """

    def __init__(self, spark: SparkSession, folder: str, read_flows: Callable[[], DataFrame], refresh_seconds: float = 60.0, merge_every: int = 50):
        self.spark, self.folder, self.read_flows = spark, folder.rstrip("/"), read_flows
        self.refresh_seconds, self.merge_every = refresh_seconds, merge_every
        self.writes, self.merged, self.quarantine = (BatchFolder(f"{self.folder}/{n}") for n in ("writes", "merged", "quarantine"))
        self._routes, self._read_at = None, 0.0

    def start(self, changes: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Follow ``changes``, a stream with ``msg_offset``, ``kafka_ts`` and ``value``, until the returned query is stopped."""
        return for_each_batch(changes.select("msg_offset", "kafka_ts", "value"), self._handle, f"{self.folder}/checkpoint", available_now=available_now)

    def cells(self) -> DataFrame:
        """The cells that the replica holds now; the source row changed last wins a cell that several have."""
        rows = last_writes(self._held()).where("image is not null").select("*", F.explode("image").alias("column", "value")).where("value is not null")
        qualifier = F.when(F.col("uppercase"), F.upper("column")).otherwise(F.col("column"))
        return rows.groupBy("target", "row_key", "family", qualifier.alias("qualifier")).agg(F.max_by("value", "version").alias("value"))

    def routes(self) -> DataFrame:
        """The flow of each source table over time, at most ``refresh_seconds`` old."""
        if self._routes is None or time.monotonic() - self._read_at >= self.refresh_seconds:
            # One row for each change to the configuration, kept until the next reading.
            self._routes, self._read_at = rp.flow_routes(self.read_flows()).checkpoint(), time.monotonic()
        return broadcast_if_small(self._routes)

    def _held(self) -> DataFrame:
        """All writes that count: the newest merged table, and micro-batches since then."""
        number = self.merged.next_id(self.spark) - 1
        found = self.merged.read_some(self.spark, [number] if number >= 0 else [], WRITES_SCHEMA)
        since = batch = (number + 1) * self.merge_every
        while self.writes.has(self.spark, batch):
            batch += 1
        return found.unionByName(self.writes.read_some(self.spark, range(since, batch), WRITES_SCHEMA))

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = split_valid(batch)
        self.quarantine.write(bad, batch_id)
        rows = rp.row_changes(rp.route_changes(decode_changes(good), self.routes()))
        self.writes.write(last_writes(rows.select(
            F.col("hbase_table").alias("target"), *rp.SOURCE_ROW, row_key_or_fail(F.col("row_image"), F.col("row_key")).alias("row_key"), "family",
            F.col("uppercase_qualifier").alias("uppercase"), F.when(F.col("op") != "DELETE", F.col("row_image")).alias("image"),
            F.struct(F.col("msg_offset").alias("offset"), "pos").alias("version"))), batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self.merged.write(last_writes(self._held()), batch_id // self.merge_every)
            for merged in range(batch_id + 1 - self.merge_every, batch_id + 1):
                self.writes.drop(self.spark, merged)
