"""Spark session settings and shared storage locations.

Jobs that persist intermediate results or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is
shared storage, so the files survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, turns sort-merge joins into broadcast joins when a side turns out
# small at run time, and splits skewed join partitions (a hot customer can hold
# a third of all logs).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (dedupe keys, running totals) in RocksDB rather than
    # on the JVM heap, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``). Raises if neither is set, because a
    machine-local fallback would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that persist data or checkpoint streams")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cartwheel/{job}-{uuid.uuid4().hex[:12]}"
