"""Jobs on processing time: the clock time at which a running job reads a record.

Spark fixes one clock value per micro-batch and saves it in the checkpoint with
the batch's offsets.  So a micro-batch that is run again after a failure gives its
records the same time, and a restart leaves earlier times as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.session import RECORD, tune, work_path
from streamtables.streaming.jobs import log_source, once_per_record, run_in_batches
from streamtables.streaming.state import ensure_table, read_all, write_version

READ_SUMMARY = "log string, log_partition int, record_count long, last struct<log_offset: long, log_time: timestamp>, first_read_time timestamp, last_read_time timestamp"
PULSE_COUNTS = "patient_key string, window_start timestamp, pulse_count long"


def with_read_time(stream: DataFrame) -> DataFrame:
    """Add ``read_time``, the clock value of the micro-batch that reads the record."""
    return stream.withColumn("read_time", F.current_timestamp())


def _appended(spark: SparkSession, stream: DataFrame, summary, schema: str, root: str) -> DataFrame:
    """Append a ``summary`` of every micro-batch to a table and return the table; a batch that runs again replaces its own rows."""
    ensure_table(spark, f"{root}/summaries", schema)
    run_in_batches(stream, lambda batch, number: write_version(summary(batch), f"{root}/summaries", number), root)
    return read_all(spark, f"{root}/summaries", schema)


def vitals_read_lag(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """How far the job has read each partition of the vitals logs, when, and how far behind the log it was.

    ``lag_ms`` is the time between the append of a partition's last record and the latest read.
    """
    tune(spark)
    logs = [
        log_source(spark, tables_dir, name, max_files_per_trigger).select(F.lit(name).alias("log"), *RECORD, "log_time")
        for name in ("pulse_events", "body_temps")
    ]
    stream = with_read_time(once_per_record(logs[0].unionByName(logs[1]), ("log", *RECORD)))

    def summary(batch: DataFrame) -> DataFrame:
        return batch.groupBy("log", "log_partition").agg(
            F.count(F.lit(1)).alias("record_count"), F.max(F.struct("log_offset", "log_time")).alias("last"),
            F.min("read_time").alias("first_read_time"), F.max("read_time").alias("last_read_time"),
        )

    read = _appended(spark, stream, summary, READ_SUMMARY, state_dir or work_path(spark, "vitals_read_lag"))
    total = read.groupBy("log", "log_partition").agg(
        F.sum("record_count").alias("record_count"), F.max("last").alias("last"),
        F.min("first_read_time").alias("first_read_time"), F.max("last_read_time").alias("last_read_time"),
    )
    lag = F.floor((F.unix_micros("last_read_time") - F.unix_micros("last.log_time")) / F.lit(1000))
    return total.select(
        "log", "log_partition", "record_count", F.col("last.log_offset").alias("last_offset"), F.col("last.log_time").alias("last_log_time"),
        "first_read_time", "last_read_time", lag.alias("lag_ms"),
    )


def wallclock_pulse_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Heartbeats per patient and minute, by the clock time at which the job reads them."""
    tune(spark)
    pulses = once_per_record(log_source(spark, tables_dir, "pulse_events", max_files_per_trigger).select(*RECORD, "patient_key"))
    stream = with_read_time(pulses.where(F.col("patient_key").isNotNull()))

    def summary(batch: DataFrame) -> DataFrame:
        return batch.groupBy("patient_key", F.date_trunc("minute", "read_time").alias("window_start")).agg(F.count(F.lit(1)).alias("pulse_count"))

    counts = _appended(spark, stream, summary, PULSE_COUNTS, state_dir or work_path(spark, "wallclock_pulse_counts"))
    return counts.groupBy("patient_key", "window_start").agg(F.sum("pulse_count").alias("pulse_count")).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    )
