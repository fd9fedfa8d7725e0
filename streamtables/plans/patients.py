"""Patient check-ins: a reduced status table where a check-out deletes the
stored status, its changelog, and a running event count that a tombstone
resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.changelog import reduce_with_deletes, running_count_reset
from streamtables.session import ARRIVAL, tune, work_path
from streamtables.sources.logs import read_log

# The status that deletes a stored value, and the reducer's result when one is stored.
CHECK_OUT = "check-out"
REDUCED = "test"



def hour_chunk():
    """Scan chunk: the hour of append time (never decreases along arrival order)."""
    return F.floor(F.unix_seconds("log_time") / F.lit(3600))


def status_changelog(events: DataFrame) -> DataFrame:
    """Stored status after each non-null event (null after a delete)."""
    kept = events.where(F.col("patient_key").isNotNull() & F.col("status").isNotNull())
    return reduce_with_deletes(kept, "patient_key", "status", ARRIVAL, hour_chunk(), CHECK_OUT, REDUCED, out="stored")


def patient_status_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced table's changelog, tombstones included, appended to an output log."""
    tune(spark)
    rows = status_changelog(read_log(spark, tables_dir, "patient_events")).select(
        "log_partition", "log_offset", "log_time", "patient_key", F.col("stored").alias("status")
    )
    path = work_path(spark, "patient_status_changelog")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("log_time")


def patient_status_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final reduced status per patient; the changelog is emitted and the table stored by key."""
    tune(spark)
    log = status_changelog(read_log(spark, tables_dir, "patient_events"))
    changes = work_path(spark, "patient_status_changes")
    log.select("log_partition", "log_offset", "log_time", "patient_key", F.col("stored").alias("status")).write.mode(
        "append"
    ).parquet(changes)
    stored = spark.read.parquet(changes)
    rank = F.struct(*[F.col(c) for c in ARRIVAL])
    final = stored.groupBy("patient_key").agg(F.max_by("status", rank).alias("status")).where(F.col("status").isNotNull())
    path = work_path(spark, "patient_status")
    final.repartition("patient_key").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def patient_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, events counted since the last tombstone; null on the tombstone."""
    tune(spark)
    ev = read_log(spark, tables_dir, "patient_events").where(F.col("patient_key").isNotNull())
    return running_count_reset(ev, "patient_key", "status", ARRIVAL, hour_chunk()).select(
        "log_partition", "log_offset", "patient_key", "running_count"
    )
