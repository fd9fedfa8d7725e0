"""Jobs that keep state per key, fed with files in every order."""

import os

import pytest
from pyspark.sql import functions as F

from streamtables.plans import patients
from streamtables.streaming.patients import patient_state_stream


def split_log(spark, table, folder, cut, append=None):
    """Write a log as one file per value of ``cut``, in that order; ``append`` picks the values to write."""
    log = spark.read.parquet(table).withColumn("_cut", F.expr(cut))
    for value in sorted(r[0] for r in log.select("_cut").distinct().collect()):
        if append is None or append(value):
            log.where(F.col("_cut") == value).drop("_cut").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected_states(spark, folder):
    status = {r.patient_key: r.status for r in patients.patient_status_reduce(spark, folder).collect()}
    log = spark.read.parquet(f"{folder}/patient_events.parquet").where("patient_key is not null").dropDuplicates(["log_partition", "log_offset"])
    by_key = {}
    for r in sorted(log.collect(), key=lambda r: (r.log_time, r.log_partition, r.log_offset)):
        n, count = by_key.get(r.patient_key, (None, 0))
        by_key[r.patient_key] = (None if r.status is None else (n or 0) + 1, count + 1)
    return sorted(((k, status.get(k), *v) for k, v in by_key.items()), key=repr)


CUTS = {
    "in order": "floor(unix_seconds(log_time) / 432000)",
    "newest first": "-floor(unix_seconds(log_time) / 432000)",
    "dealt out": "log_offset % 3",
}


@pytest.mark.parametrize("cut", CUTS)
def test_patient_states_for_any_split_and_a_restart(spark, data_dir, tmp_path, cut):
    source = os.path.join(data_dir, "sf0.001")
    want = expected_states(spark, source)
    log, state = str(tmp_path / "patient_events.parquet"), str(tmp_path / "state")
    files = sorted({r[0] for r in spark.read.parquet(f"{source}/patient_events.parquet").selectExpr(CUTS[cut]).distinct().collect()})
    split_log(spark, f"{source}/patient_events.parquet", log, CUTS[cut], lambda v: v != files[-1])
    patient_state_stream(spark, str(tmp_path), state, max_files_per_trigger=1)
    split_log(spark, f"{source}/patient_events.parquet", log, CUTS[cut], lambda v: v == files[-1])
    assert rows(patient_state_stream(spark, str(tmp_path), state, max_files_per_trigger=1)) == want
    changelog = spark.read.parquet(f"{state}/changelog")
    assert changelog.select("log_partition", "log_offset").distinct().count() == sum(r[3] for r in want)
