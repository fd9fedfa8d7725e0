"""Patient vitals: heartbeat counts per minute with a five-second grace, and
alerts where a closed minute reaches 100 beats while a fever reading above
100.4 lies within sixty seconds of it.  Also the other window shapes over
the same heartbeats and the queries served from the window-count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.times import format_instant, parse_instant
from streamtables.operators.joins import asof_join, band_join
from streamtables.operators.ordering import range_counts
from streamtables.operators.windows import (
    add_window,
    assign_event_time,
    hopping_windows,
    is_closed,
    is_late,
    sessions,
    stream_time_final,
)
from streamtables.session import checkpoint, tune, work_path
from streamtables.sources.logs import read_log

MINUTE_MS = 60_000
GRACE_MS = 5_000
BAND_MS = 60_000
MIN_BEATS = 100
FEVER = 100.4


def timed(df: DataFrame) -> DataFrame:
    """Records with event time from ``reading_time`` or the partition's stream time."""
    return assign_event_time(df, parse_instant(F.col("reading_time")))


def pulse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heartbeat with its event time and whether stream time was used."""
    tune(spark)
    return timed(read_log(spark, tables_dir, "pulse_events")).select(
        "log_partition", "log_offset", "patient_key", "event_time", "fallback"
    )


def minute_counts(pulses: DataFrame) -> DataFrame:
    """Per patient and minute: counted beats, window time, and whether the window is closed."""
    spark = pulses.sparkSession
    t = checkpoint(timed(pulses), spark, "timed_pulses")
    final = stream_time_final(t)
    counted = add_window(t.where(F.col("event_time").isNotNull()), MINUTE_MS).where(
        F.col("patient_key").isNotNull() & ~is_late(F.col("window_end"), F.col("stream_before"), GRACE_MS)
    )
    with_final = counted.join(F.broadcast(final), "log_partition")
    return with_final.groupBy("patient_key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("pulse_count"),
        F.max("event_time").alias("window_time"),
        F.max(is_closed(F.col("window_end"), F.col("stream_final"), GRACE_MS)).alias("closed"),
    )


def _stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "pulse_counts")
    minute_counts(read_log(spark, tables_dir, "pulse_events")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pulse_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute heartbeat counts, open windows included, stored for queries."""
    tune(spark)
    return _stored_counts(spark, tables_dir)


def closed_pulse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-minute counts: one row per closed window."""
    tune(spark)
    return _stored_counts(spark, tables_dir).where("closed").drop("closed")


def pulse_window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored window labelled [key@startMs/endMs] with its count."""
    tune(spark)
    c = _stored_counts(spark, tables_dir)
    label = F.format_string(
        "[%s@%d/%d]", F.col("patient_key"), F.unix_millis("window_start"), F.unix_millis("window_end")
    )
    return c.select(label.alias("label"), "pulse_count")


def pulse_windows_in_range(
    spark: SparkSession, tables_dir: str, start: str = "2025-03-05 00:00:00", end: str = "2025-03-05 06:00:00"
) -> DataFrame:
    """Stored windows of all patients whose start lies in [start, end]."""
    tune(spark)
    c = _stored_counts(spark, tables_dir)
    return c.where(F.col("window_start").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))).select(
        "patient_key", "window_start", "window_end", "pulse_count"
    )


def patient_pulse_windows(
    spark: SparkSession,
    tables_dir: str,
    key: str = "1",
    start: str = "2025-03-03 00:00:00",
    end: str = "2025-03-17 00:00:00",
) -> DataFrame:
    """One patient's stored windows in [start, end] as ISO start text and count."""
    tune(spark)
    c = _stored_counts(spark, tables_dir)
    return c.where(
        (F.col("patient_key") == F.lit(key))
        & F.col("window_start").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    ).select(format_instant(F.col("window_start")).alias("ts"), "pulse_count")


def fever_readings(temps: DataFrame) -> DataFrame:
    """Readings above the fever line with a usable time and patient."""
    t = timed(temps)
    return t.where(
        F.col("event_time").isNotNull() & F.col("patient_key").isNotNull() & (F.col("temperature") > F.lit(FEVER))
    ).select("patient_key", F.col("event_time").alias("temp_time"), "temperature", "unit")


def window_reading_pairs(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Pairs of (closed window, reading) of one patient at most 60 s apart, both ends inclusive."""
    w = windows.withColumn("_wms", F.unix_millis("window_time"))
    r = readings.withColumn("_rms", F.unix_millis("temp_time"))
    pairs = band_join(w, r, ["patient_key"], "_wms", "_rms", BAND_MS)
    return pairs.withColumn("alert_time", F.greatest("window_time", "temp_time")).drop("_wms", "_rms")


def temperature_pulse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fever reading paired with each closed minute of the same patient within 60 s."""
    tune(spark)
    closed = minute_counts(read_log(spark, tables_dir, "pulse_events")).where("closed")
    readings = fever_readings(read_log(spark, tables_dir, "body_temps"))
    return window_reading_pairs(closed, readings).select(
        "patient_key", "window_start", F.col("pulse_count").cast("int").alias("heart_rate"),
        "temp_time", "temperature", "alert_time",
    )


def alert_rows(counts: DataFrame, temps: DataFrame) -> DataFrame:
    """Alerts from per-minute pulse counts and temperature records."""
    closed = counts.where(F.col("closed") & (F.col("pulse_count") >= MIN_BEATS))
    return window_reading_pairs(closed, fever_readings(temps)).select(
        "patient_key", "window_start", "window_end", F.col("pulse_count").cast("int").alias("heart_rate"),
        "temp_time", "temperature", "unit", "alert_time",
    )


def vitals_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts written to an alert log; per-window counts kept queryable beside them."""
    tune(spark)
    counts = _stored_counts(spark, tables_dir)
    alerts_path = work_path(spark, "alerts")
    alert_rows(counts, read_log(spark, tables_dir, "body_temps")).write.mode("append").parquet(alerts_path)
    return spark.read.parquet(alerts_path)


def _timed_pulses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = timed(read_log(spark, tables_dir, "pulse_events"))
    return t.where(F.col("event_time").isNotNull() & F.col("patient_key").isNotNull())


def hopping_pulse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beats per patient in 5-second windows advancing by 4 seconds."""
    tune(spark)
    w = hopping_windows(_timed_pulses(spark, tables_dir), "5 seconds", "4 seconds")
    return w.groupBy("patient_key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("pulse_count"))


def pulse_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 5_000) -> DataFrame:
    """Per-patient sessions of beats split by more than ``gap_ms`` of silence."""
    tune(spark)
    return sessions(_timed_pulses(spark, tables_dir), ["patient_key"], "event_time", gap_ms, tie=["log_partition", "log_offset"])


def pulse_session_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per heartbeat session in which the patient had a fever reading; appended to an alert log."""
    tune(spark)
    fevers = fever_readings(read_log(spark, tables_dir, "body_temps")).where(~F.isnan("temperature")).withColumnRenamed("patient_key", "patient")
    span = ["patient_key", "session_start", "session_end", "pulse_count"]
    # Sessions of a patient do not overlap, so only the last one that started before a reading can hold it.
    held = asof_join(fevers, pulse_sessions(spark, tables_dir), F.col("patient"), "patient_key", span, "temp_time", ("session_start",))
    alerts = held.where(F.col("temp_time") <= F.col("session_end")).groupBy(*span).agg(
        F.count(F.lit(1)).alias("fever_count"), F.max("temperature").alias("max_temperature"), F.min("temp_time").alias("first_fever_time")
    )
    path = work_path(spark, "session_alerts")
    alerts.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def sliding_pulse_counts(spark: SparkSession, tables_dir: str, d: int = 5_000) -> DataFrame:
    """Beats per patient in record-placed sliding windows [t-d, t] and non-empty [t+1, t+1+d]."""
    tune(spark)
    p = _timed_pulses(spark, tables_dir).withColumn("_ms", F.unix_millis("event_time"))
    behind = range_counts(p, ["patient_key"], "_ms", -d, 0, "_behind")
    both = range_counts(behind, ["patient_key"], "_ms", 1, d + 1, "_ahead")
    ends = both.select(
        "patient_key",
        F.explode(
            F.array(
                F.struct((F.col("_ms") - d).alias("s"), F.col("_ms").alias("e"), F.col("_behind").alias("n")),
                F.struct((F.col("_ms") + 1).alias("s"), (F.col("_ms") + 1 + d).alias("e"), F.col("_ahead").alias("n")),
            )
        ).alias("w"),
    ).where(F.col("w.n") > 0)
    return ends.select(
        "patient_key",
        F.timestamp_millis("w.s").alias("window_start"),
        F.timestamp_millis("w.e").alias("window_end"),
        F.col("w.n").cast("bigint").alias("pulse_count"),
    ).dropDuplicates(["patient_key", "window_start", "window_end"])
