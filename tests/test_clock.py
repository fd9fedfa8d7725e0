"""Processing time: stamps of several micro-batches and of a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from streamtables.streaming.clock import vitals_read_lag, wallclock_pulse_counts

LOGS = ("pulse_events", "body_temps")


def copy_part(spark, source, folder, part):
    """Append one of three parts of both logs, each as its own file; its rows are repeated once."""
    for name in LOGS:
        log = spark.read.parquet(f"{source}/{name}.parquet").where(F.col("log_offset") % 3 == part)
        log.unionByName(log.limit(5)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def now(spark):
    return spark.range(1).select(F.current_timestamp()).first()[0]


def test_read_lag_over_micro_batches_and_a_restart(spark, data_dir, tmp_path):
    source, folder, state = os.path.join(data_dir, "sf0.001"), str(tmp_path), str(tmp_path / "state")
    copy_part(spark, source, folder, 0)
    copy_part(spark, source, folder, 1)
    begin = now(spark)
    first = {(r.log, r.log_partition): r for r in vitals_read_lag(spark, folder, state, max_files_per_trigger=1).collect()}
    middle = now(spark)
    assert all(begin <= r.first_read_time < r.last_read_time <= middle for r in first.values())
    copy_part(spark, source, folder, 2)
    copy_part(spark, source, folder, 0)  # delivered again
    rows = vitals_read_lag(spark, folder, state, max_files_per_trigger=1).collect()
    want = {}
    for name in LOGS:
        log = spark.read.parquet(f"{source}/{name}.parquet").dropDuplicates(["log_partition", "log_offset"])
        for r in log.groupBy("log_partition").agg(F.count("*").alias("n"), F.max(F.struct("log_offset", "log_time")).alias("last")).collect():
            want[name, r.log_partition] = (r.n, r.last.log_offset, r.last.log_time)
    assert {(r.log, r.log_partition): (r.record_count, r.last_offset, r.last_log_time) for r in rows} == want
    for r in rows:
        assert r.first_read_time == first[r.log, r.log_partition].first_read_time and middle <= r.last_read_time <= now(spark)
        assert r.lag_ms == (r.last_read_time - r.last_log_time) // dt.timedelta(milliseconds=1)


def test_pulse_counts_by_clock(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    begin, counts = now(spark), wallclock_pulse_counts(spark, source)
    pulses = spark.read.parquet(f"{source}/pulse_events.parquet").dropDuplicates(["log_partition", "log_offset"])
    assert sorted(map(tuple, counts.groupBy("patient_key").agg(F.sum("pulse_count")).collect())) == sorted(map(tuple, pulses.where("patient_key is not null").groupBy("patient_key").count().collect()))
    assert all(begin < r.window_end and r.window_start <= now(spark) and r.window_start.second == 0 for r in counts.collect())
