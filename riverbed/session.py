"""Session settings and shared scratch locations.

Jobs that write intermediate tables, stream checkpoints or sink output put
them under the cluster's shared checkpoint folder, which Spark exposes as
``spark.checkpoint.dir``. The folder is read from the running session; it is
never invented here, so a job on a cluster cannot silently fall back to a
machine-local directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The streaming jobs run until their input is consumed and then stop; closing
    # state stores when a micro-batch commits keeps finished queries from holding
    # state-store threads and memory for the rest of the session.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "riverbed",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"{checkpoint_root(spark)}/riverbed/{tail}/{uuid.uuid4().hex}"
