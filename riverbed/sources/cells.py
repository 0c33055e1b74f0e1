"""The wide-column cell table, kept as a versioned log.

A write is ``(target, row_key, family, qualifier, value, version)``; a row
delete is a tombstone ``(target, row_key, version)``. Both are appended, one
folder per write batch, and a replayed batch is counted once. The current table
is the last write per cell address, minus cells whose row was deleted by a
later tombstone. A write without a value deletes its one cell. Versions must order all writes and deletes of one address;
here they are ``(offset, position)`` pairs, with snapshot writes lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.streaming.runner import BatchFolder

ADDRESS = ["target", "row_key", "family", "qualifier"]
VERSION_TYPE = "struct<offset:bigint,pos:int>"
CELL_SCHEMA = f"target string, row_key string, family string, qualifier string, value string, version {VERSION_TYPE}"
TOMBSTONE_SCHEMA = f"target string, row_key string, version {VERSION_TYPE}"


class CellTable:
    def __init__(self, path: str):
        self.writes = BatchFolder(f"{path.rstrip('/')}/writes")
        self.deletes = BatchFolder(f"{path.rstrip('/')}/deletes")

    def put(self, cells: DataFrame, batch_id: int) -> None:
        """Append cell writes (with ``version``) as write batch ``batch_id``."""
        self.writes.write(cells.select(*ADDRESS, "value", F.col("version").cast(VERSION_TYPE)), batch_id)

    def delete_rows(self, keys: DataFrame, batch_id: int) -> None:
        """Append row deletes (``target``, ``row_key``, ``version``) as delete batch ``batch_id``."""
        self.deletes.write(keys.select("target", "row_key", F.col("version").cast(VERSION_TYPE)), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        writes = self.writes.read(spark, CELL_SCHEMA)
        last = writes.groupBy(*ADDRESS).agg(F.max_by("value", "version").alias("value"), F.max("version").alias("_v"))
        tombs = self.deletes.read(spark, TOMBSTONE_SCHEMA).groupBy("target", "row_key").agg(F.max("version").alias("_t"))
        live = last.join(tombs, ["target", "row_key"], "left").filter(F.col("_t").isNull() | (F.col("_v") > F.col("_t")))
        return live.filter(F.col("value").isNotNull()).select(*ADDRESS, "value")
