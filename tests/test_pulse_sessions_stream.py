"""Streaming heartbeat sessions against the batch job and plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from streamtables.plans.vitals import pulse_sessions
from streamtables.streaming.pulses import pulse_sessions_stream

START = dt.datetime(2025, 3, 3, 9, 59, 50)


def rows(df):
    return sorted(map(tuple, df.collect()))


def stamp(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.000Z")


@pytest.mark.parametrize("cut", ["floor(log_offset / 700)", "floor((log_offset + 300 * log_partition) / 1500)"])
def test_sessions_for_any_split_and_a_restart(spark, data_dir, tmp_path, cut):
    source, folder = os.path.join(data_dir, "sf0.001"), f"{tmp_path}/pulse_events.parquet"
    log = spark.read.parquet(f"{source}/pulse_events.parquet").withColumn("_cut", F.expr(cut))
    values = sorted(r[0] for r in log.select("_cut").distinct().collect())
    values = values[:3] + [values[3:]] if len(values) > 4 else values
    for value in values:
        log.where(F.col("_cut").isin(value)).drop("_cut").coalesce(1).write.mode("append").parquet(folder)
        if value in values[-2:]:
            got = pulse_sessions_stream(spark, str(tmp_path), str(tmp_path / "state"), max_files_per_trigger=1)
    assert rows(got) == rows(pulse_sessions(spark, source))


def test_late_beats_join_sessions_and_repeats_count_once(spark, tmp_path):
    """Beats made up for the test; the session runs over a full hour."""
    files = [
        [(0, "a", stamp(0)), (1, "a", stamp(12)), (2, None, stamp(13)), (3, "b", "no time")],
        [(4, "a", stamp(5)), (1, "a", stamp(12)), (5, "a", stamp(30))],
        [(6, "a", stamp(8)), (6, "a", stamp(8)), (4, "a", stamp(5)), (7, "b", None)],
    ]
    found = []
    for beats in files:
        log = spark.createDataFrame([(0, i, START, k, t) for i, k, t in beats], "log_partition int, log_offset long, log_time timestamp, patient_key string, reading_time string")
        log.coalesce(1).write.mode("append").parquet(f"{tmp_path}/pulse_events.parquet")
        got = pulse_sessions_stream(spark, str(tmp_path), str(tmp_path / "state"))
        found.append([(k, (a - START).seconds, (b - START).seconds, n) for k, a, b, n in rows(got)])
    assert found[0] == [("a", 0, 0, 1), ("a", 12, 12, 1), ("b", 13, 13, 1)]
    assert found[1] == [("a", 0, 5, 2), ("a", 12, 12, 1), ("a", 30, 30, 1), ("b", 13, 13, 1)]
    assert found[2] == [("a", 0, 12, 4), ("a", 30, 30, 1), ("b", 13, 13, 1), ("b", 30, 30, 1)]
