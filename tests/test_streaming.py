"""Streaming jobs fed one time slice per micro-batch reach the batch result."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamtables.plans import leaderboard, vitals
from streamtables.streaming import jobs

SLICES = 4
LOGS = ["score_events", "player_updates", "pulse_events", "body_temps", "production_changes", "turbine_states"]
STATIC = ["product_lines", "titles"]


@pytest.fixture(scope="module")
def sliced(spark, data_dir):
    """The sf0.01 logs re-laid as folders of files, one file per time slice, written oldest first."""
    src = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="sliced-", dir="/tmp")
    start, end = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 18)
    step = (end - start) / SLICES
    bounds = [start + step * i for i in range(1, SLICES)]
    for name in STATIC:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    for i in range(SLICES):
        lo = bounds[i - 1] if i > 0 else None
        hi = bounds[i] if i < SLICES - 1 else None
        for name in LOGS:
            df = spark.read.parquet(f"{src}/{name}.parquet")
            if lo is not None:
                df = df.where(F.col("log_time") >= F.lit(lo))
            if hi is not None:
                df = df.where(F.col("log_time") < F.lit(hi))
            df.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    return src, out


def rows(df, cols=None):
    return sorted(map(repr, (tuple(r) for r in (df.select(*cols) if cols else df).collect())))


def test_player_table_stream(spark, sliced):
    src, out = sliced
    got = jobs.player_table_stream(spark, out, max_files_per_trigger=1)
    assert rows(got) == rows(leaderboard.player_table(spark, src))


def test_vitals_alerts_stream(spark, sliced):
    src, out = sliced
    got = jobs.vitals_alerts_stream(spark, out, max_files_per_trigger=1)
    want = vitals.vitals_alerts(spark, src)
    assert rows(got, want.columns) == rows(want)
