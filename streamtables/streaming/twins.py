"""Digital twins of wind turbines, kept per turbine in the stream's own state.

A micro-batch touches only the turbines it holds records of.  The state keeps each
turbine's records, so files may come in any order: a late one changes the
twins from its place on, and the changelog gets the corrected rows again.  The
twin table is the state itself, read through the job's checkpoint; twins that
have gone stale are left out as of the job's clock.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.times import MS_PER_DAY, parse_instant
from streamtables.plans.twin import REPORTED_TOPIC, SLOT_FIELDS, expire, needs_shutdown
from streamtables.session import tune, work_path
from streamtables.streaming.jobs import log_source, run_in_batches
from streamtables.streaming.keyed import fold_by_arrival, read_state
from streamtables.streaming.state import VERSION, ensure_table, fields_of, read_latest, read_versions, write_version

SLOT = "struct<reading_time: string, wind_speed_mph: double, power: string, state_type: string>"
CHANGES = f"device_key string, seq long, topic string, log_partition int, log_offset long, signal boolean, reported {SLOT}, desired {SLOT}"
CLOCK = "topic string, log_partition int, last struct<at: timestamp, topic: string, log_partition: int, log_offset: long, event_time: timestamp>"
# What is known of a turbine after a record.  ``asked`` is the desired slot before a shutdown signal, ``desired`` after it.
FIELDS = "seq bigint, merged boolean, stopped boolean, reported string, asked string, desired string"
NO_TWIN = (0, False, False, None, None, None)
# Added to a partition's number when it belongs to the reported topic, which comes second among records of one time.
REPORTED_PARTITIONS = 1 << 30


def next_twin(before: tuple, value: str) -> tuple:
    """The twin after one more record and, in high wind, the signal that follows it."""
    seq, _, _, reported, _, desired = before
    state = json.loads(value)
    stopped = state.pop("stop", False)
    kind = state.get("state_type")
    if kind == "REPORTED":
        reported = json.dumps(state)
    elif kind == "DESIRED":
        desired = json.dumps(state)
    ordered = json.dumps(state | {"power": "OFF", "state_type": "DESIRED"}) if stopped else desired
    return seq + 1 + stopped, kind in ("REPORTED", "DESIRED"), stopped, reported, desired, ordered


def _changes(folded: DataFrame) -> DataFrame:
    """Changelog rows of each record: its own, unless it changes no slot, and its signal's."""
    is_reported = F.col("log_partition") >= REPORTED_PARTITIONS

    def row(signal: bool, desired: str):
        seq = F.col("seq") if signal else F.col("seq") - F.col("stopped").cast("long")
        slots = [F.from_json(c, SLOT).alias(name) for c, name in (("reported", "reported"), (desired, "desired"))]
        return F.struct(seq.alias("seq"), F.lit(signal).alias("signal"), *slots)

    rows = F.array_compact(F.array(F.when(F.col("merged"), row(False, "asked")), F.when(F.col("stopped"), row(True, "desired"))))
    place = [
        F.when(is_reported, REPORTED_TOPIC).otherwise("desired-state-events").alias("topic"),
        (F.col("log_partition") % REPORTED_PARTITIONS).cast("int").alias("log_partition"),
    ]
    return folded.select("device_key", *place, "log_offset", F.inline(rows)).select(*fields_of(CHANGES).names)


def _keep_clock(records: DataFrame, root: str) -> None:
    """Keep the last record of every partition with its event time: its reading time or else the latest one before it."""
    place = F.struct(F.col("log_time").alias("at"), "topic", "log_partition", "log_offset")
    timed = records.select("topic", "log_partition", place.alias("place"), parse_instant(F.col("reading_time")).alias("time"))
    last = timed.groupBy("topic", "log_partition").agg(F.max(F.struct("place", "time")).alias("last"), F.max("time").alias("latest"))
    clock = last.select("topic", "log_partition", F.struct("last.place.*", F.coalesce("last.time", "latest").alias("event_time")).alias("last"))

    def start(checkpoint: str):
        writer = clock.writeStream.outputMode("complete").foreachBatch(lambda rows, number: write_version(rows, f"{root}/clock", number))
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    start(f"{root}/clock-checkpoint").awaitTermination()


def stored_twins(spark: SparkSession, state_dir: str, key: str | None = None, max_age_days: int = 7) -> DataFrame:
    """The twins that the job at ``state_dir`` holds now, or that of one turbine; the job may be running.

    Leaves out twins whose reported state is ``max_age_days`` whole days old or more at the
    event time of the last record read.
    """
    twins = read_state(spark, f"{state_dir}/checkpoint", "latest").where("reported is not null or desired is not null")
    if key is not None:
        twins = twins.where(F.col("device_key") == key)
    twins = twins.select("device_key", *[F.from_json(c, SLOT).alias(c) for c in ("reported", "desired")])
    now = read_latest(spark, f"{state_dir}/clock", CLOCK).agg(F.max("last")["event_time"].cast("string")).first()[0]
    return twins if now is None else expire(twins, now, MS_PER_DAY, max_age_days)


def digital_twin_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Twins after all available input, stale ones left out; each merged record also adds its twin to a changelog."""
    tune(spark)
    root = state_dir or work_path(spark, "twin_stream")
    records = log_source(spark, tables_dir, "turbine_states", max_files_per_trigger)
    state = F.to_json(F.struct(*SLOT_FIELDS, F.when(needs_shutdown(), True).alias("stop")))
    partition = F.col("log_partition") + F.when(F.col("topic") == REPORTED_TOPIC, REPORTED_PARTITIONS).otherwise(0)
    keyed = records.select("device_key", partition.alias("log_partition"), "log_offset", "log_time", state.alias("state"))
    changes = _changes(fold_by_arrival(keyed, "device_key", "state", NO_TWIN, next_twin, FIELDS))
    ensure_table(spark, f"{root}/changelog", CHANGES)
    ensure_table(spark, f"{root}/clock", CLOCK)
    run_in_batches(changes, lambda rows, number: write_version(rows, f"{root}/changelog", number), root)
    _keep_clock(records, root)
    return stored_twins(spark, root)


def read_changelog(spark: SparkSession, state_dir: str) -> DataFrame:
    """The changelog that a twin job keeps; rows written again after late records replace the earlier ones."""
    place, rest = ["device_key", "topic", "log_partition", "log_offset", "signal"], ["seq", "reported", "desired"]
    newest = read_versions(spark, f"{state_dir}/changelog", CHANGES).groupBy(*place).agg(F.max_by(F.struct(*rest), VERSION).alias("r"))
    return newest.select(*place, "r.*").select("device_key", "seq", "log_partition", "log_offset", "signal", "reported", "desired")


def twin_changelog_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The twin after every merged REPORTED or DESIRED record, as the streaming job keeps it."""
    root = work_path(spark, "twin_stream")
    digital_twin_stream(spark, tables_dir, root, max_files_per_trigger)
    return read_changelog(spark, root)
