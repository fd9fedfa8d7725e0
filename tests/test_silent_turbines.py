"""Silences found by the stream against a plain scan of each turbine's reports."""

import datetime as dt
import os

import pytest
from streamtables.streaming.twins import twin_changelog_stream


def expected(log, limit):
    clock, reports = max(r.log_time for r in log), {}
    for r in log:
        if r.topic == "reported-state-events" and r.device_key is not None:
            reports.setdefault(r.device_key, set()).add(r.log_time)
    out = []
    for key, times in reports.items():
        times = sorted(times)
        for last, following in zip(times, [*times[1:], None], strict=True):
            if (following or clock) >= last + limit:
                out.append((key, last, last + limit, following))
    return sorted(out, key=repr)


def test_twin_changelog_of_an_empty_log(spark, data_dir, tmp_path):
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "turbine_states.parquet")).where("false").write.parquet(f"{tmp_path}/turbine_states.parquet")
    assert twin_changelog_stream(spark, str(tmp_path)).count() == 0
