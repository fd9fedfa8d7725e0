"""Audits of the logs: repeated deliveries, missing offsets, append times that run backwards, and late events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.times import parse_instant, parse_sql_seconds
from streamtables.operators.ordering import Running, running
from streamtables.session import RECORD, checkpoint, table, tune
from streamtables.sources.logs import distinct_records

LOGS = ("score_events", "player_updates", "tweets", "user_names", "pulse_events", "body_temps", "patient_events", "turbine_states", "production_changes")
# Offsets that one task orders at most.
CHUNK = 1 << 20


def log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log and partition with its counts of records, repeats, gaps and backward steps in time.

    Times are compared within chunks of offsets, and across chunks by their
    first and last record, so a long partition is not ordered by one task.
    """
    tune(spark)

    def rows(name: str) -> DataFrame:
        log: Column = F.col("topic") if name == "turbine_states" else F.lit(name)
        return table(spark, tables_dir, name).select(log.alias("log"), "log_partition", "log_offset", "log_time")

    key = ["log", "log_partition"]
    records = reduce(DataFrame.union, map(rows, LOGS)).groupBy(*key, "log_offset").agg(F.min("log_time").alias("at"), F.count("*").alias("n"))
    chunked = records.withColumn("chunk", F.floor(F.col("log_offset") / CHUNK))
    before = F.lag("at").over(Window.partitionBy(*key, "chunk").orderBy("log_offset"))
    chunks = chunked.withColumn("back", (F.col("at") < before).cast("long")).groupBy(*key, "chunk").agg(
        F.sum("n").alias("rows"), F.count("*").alias("records"), F.coalesce(F.sum("back"), F.lit(0)).alias("back"),
        F.min("log_offset").alias("low"), F.max("log_offset").alias("high"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.min_by("at", "log_offset").alias("opens"), F.max_by("at", "log_offset").alias("closes"),
    )
    closed = F.lag("closes").over(Window.partitionBy(*key).orderBy("chunk"))
    total = chunks.withColumn("back", F.col("back") + F.coalesce((F.col("opens") < closed).cast("long"), F.lit(0))).groupBy(*key).agg(
        F.sum("rows").alias("row_count"), F.sum("records").alias("record_count"), F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"), F.sum("back").alias("backward_count"), F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )
    return total.select(
        *key, "row_count", "record_count", (F.col("row_count") - F.col("record_count")).alias("repeated_count"), "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("record_count")).alias("missing_count"), "backward_count", "first_time", "last_time",
    )


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far out of order the events of each log arrive, to choose the grace period of its windows.

    A record is late by the time between it and the latest event before it in its
    partition.  The percentiles are exact: the smallest lateness that 99 and 99.9 per
    cent of the records with a time do not exceed.
    """
    tune(spark)
    instant = parse_instant(F.col("reading_time"))
    logs = [(F.lit(name), name, instant) for name in ("pulse_events", "body_temps")]
    logs += [(F.col("topic"), "turbine_states", instant), (F.lit("production_changes"), "production_changes", parse_sql_seconds(F.col("created_at")))]
    parts = [table(spark, tables_dir, name).select(log.alias("log"), *RECORD, F.unix_millis(time).alias("ms")) for log, name, time in logs]
    records = distinct_records(reduce(DataFrame.unionByName, parts), ("log", *RECORD))
    stretch = F.floor(F.col("log_offset") / F.lit(CHUNK))
    seen = running(records, ["log", "log_partition"], ["log_offset"], stretch, [Running("latest", "max", F.col("ms"), inclusive=False)])
    late = F.when(F.col("ms").isNotNull(), F.greatest(F.coalesce(F.col("latest") - F.col("ms"), F.lit(0)), F.lit(0)))
    counts = checkpoint(seen.groupBy("log", late.alias("late_ms")).agg(F.count(F.lit(1)).alias("n")), spark, "lateness")
    timed = counts.where("late_ms is not null")
    minute = F.floor(F.col("late_ms") / F.lit(60_000))
    upto = running(timed, ["log"], ["late_ms"], minute, [Running("upto", "sum", F.col("n"))]).join(timed.groupBy("log").agg(F.sum("n").alias("total")), "log")
    at = lambda share: F.min(F.when(F.col("upto") * 1000 >= F.col("total") * share, F.col("late_ms")))
    shares = upto.groupBy("log").agg(at(990).alias("p99_ms"), at(999).alias("p999_ms"))
    untimed, behind = F.when(F.col("late_ms").isNull(), F.col("n")).otherwise(0), F.when(F.col("late_ms") > 0, F.col("n")).otherwise(0)
    totals = counts.groupBy("log").agg(
        F.sum("n").alias("record_count"), F.sum(untimed).alias("untimed_count"), F.sum(behind).alias("late_count"), F.max("late_ms").alias("max_ms")
    )
    return totals.join(shares, "log", "left").select("log", "record_count", "untimed_count", "late_count", "p99_ms", "p999_ms", "max_ms")
