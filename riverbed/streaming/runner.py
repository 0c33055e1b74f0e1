"""Running streams to completion and writing replay-safe micro-batch output.

``foreachBatch`` is at-least-once: after a failure Spark may hand the same
micro-batch id to the sink again. :class:`BatchFolder` keeps every batch id
in its own sub-folder and counts only one committed attempt per batch id,
so a replay adds nothing and readers see every batch exactly once. Nothing
is overwritten, and only what a caller drops by name is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class BatchFolder:
    """A table kept as one sub-folder per micro-batch id.

    Each write attempt goes to a fresh ``batch_id=N/attempt=...`` folder. A
    batch id that already has a committed attempt (one with Spark's
    ``_SUCCESS`` marker) is not written again, and readers take exactly one
    committed attempt per batch id, so a replayed micro-batch counts once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: dict[int, str] = {}

    def _names(self, spark: SparkSession, folder: str) -> list[str]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _attempt(self, spark: SparkSession, batch_id: int) -> str | None:
        """The committed attempt of one batch id; looks at no other batch."""
        folder = f"{self.path}/batch_id={batch_id}"
        attempts = sorted(a for a in self._names(spark, folder) if a.startswith("attempt="))
        return next((a for a in attempts if "_SUCCESS" in self._names(spark, f"{folder}/{a}")), None)

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        ids = [int(n.split("=", 1)[1]) for n in self._names(spark, self.path) if n.startswith("batch_id=")]
        return {b: a for b in ids if (a := self._attempt(spark, b))}

    def next_id(self, spark: SparkSession) -> int:
        """The batch id after the last committed one, for writes that no stream numbers."""
        return max(self._committed(spark), default=-1) + 1

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the batch is committed."""
        return self._attempt(spark, batch_id) is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.has(df.sparkSession, batch_id):
            return
        path = f"{self.path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._written[batch_id] = path

    def drop(self, spark: SparkSession, batch_id: int) -> None:
        """Remove a batch that is not needed any more, if this object wrote it; others are left alone."""
        if path := self._written.pop(batch_id, None):
            made = spark._jvm.org.apache.hadoop.fs.Path(path)
            made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)

    def read_some(self, spark: SparkSession, batch_ids: Iterable[int], schema: str) -> DataFrame:
        """The rows of the given committed batches; looks at no others."""
        paths = [f"{self.path}/batch_id={b}/{self._attempt(spark, b)}" for b in batch_ids]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths).drop("batch_id", "attempt")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one committed batch."""
        attempt = self._attempt(spark, batch_id)
        if attempt is None:
            raise FileNotFoundError(f"batch {batch_id} is not committed under {self.path}")
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}/{attempt}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All committed batches, with a ``batch_id`` column."""
        chosen = sorted(self._committed(spark).items())
        if not chosen:
            if schema is None:
                raise FileNotFoundError(f"no committed batches under {self.path}")
            return spark.createDataFrame([], schema + ", batch_id bigint")
        paths = [f"{self.path}/batch_id={b}/{a}" for b, a in chosen]
        df = spark.read.option("basePath", self.path).parquet(*paths)
        return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``, checkpointed at ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a file sink; the sink's log makes it exactly-once."""
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
