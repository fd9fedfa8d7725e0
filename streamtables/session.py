"""Session settings and shared helpers for jobs.

Jobs never pick machine-local folders: scratch output lives under the
cluster's ``spark.checkpoint.dir`` (or, when that is unset, the warehouse
directory), so every executor and a restarted driver can reach it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Arrival order of log records: append time, then partition, then offset.
ARRIVAL = ("log_time", "log_partition", "log_offset")
# Identity of one log record; exact repeated rows share it.
RECORD = ("log_partition", "log_offset")


def tune(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC times, adaptive execution)."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Streams keep the records they have seen on disk, not in the executor's heap.
    conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Parse each JSON payload once per row: the per-field rewrite would run
    # one parse for every field a plan reads (filters included).
    conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/_streamtables"
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared work folder and reading it back.

    Unlike a local checkpoint, the written table survives the loss of any
    executor, and it is the one copy later stages read.
    """
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
