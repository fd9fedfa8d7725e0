"""Jobs end to end: expected-result SQL on the shared tables, walkthrough goldens on
tables built here, and a stream that stops and resumes."""

import datetime as dt
import importlib
import math
import os
import pkgutil
import tempfile

import duckdb
import pytest

import streamtables.plans
import streamtables.streaming
from streamtables.plans import greeter, vitals
from streamtables.streaming import jobs

SQL_DIR = os.path.join(os.path.dirname(streamtables.plans.__file__), "sql")
SQL_NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def find_job(name):
    for mod in [importlib.import_module(m.name) for p in (streamtables.plans, streamtables.streaming) for m in pkgutil.iter_modules(p.__path__, p.__name__ + ".")]:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def compare(spark, tables_dir, name):
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        rel = duck(tables_dir).sql(fh.read())
    df = find_job(name)(spark, tables_dir)
    assert df.columns == rel.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize("name", SQL_NAMES)
def test_expected_sql_smallest_tables(spark, data_dir, name):
    compare(spark, os.path.join(data_dir, "sf0.001"), name)


@pytest.mark.parametrize("name", SQL_NAMES)
def test_expected_sql_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    compare(spark, odd, name)


def write_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


LOG = "log_partition int, log_offset long, log_time timestamp"
T0 = dt.datetime(2020, 11, 23, 9, 0)


def test_vitals_walkthrough(spark):
    # One patient's heartbeats: 120 in the 09:02 minute, then seven in 09:03; one fever reading.
    beats = [T0 + dt.timedelta(minutes=2, milliseconds=500 * i) for i in range(120)]
    beats += [T0 + dt.timedelta(minutes=3, milliseconds=m) for m in (0, 500, 1500, 2500, 3500, 4500, 5500)]
    pulses = [(0, i, b, "1", b.strftime("%Y-%m-%dT%H:%M:%S.") + f"{b.microsecond // 1000:03d}Z") for i, b in enumerate(beats)]
    temps = [(0, 0, T0 + dt.timedelta(minutes=3, seconds=7), "1", "2020-11-23T09:03:06.500Z", 101.2, "F")]
    folder = write_tables(spark, {
        "pulse_events": (pulses, f"{LOG}, patient_key string, reading_time string"),
        "body_temps": (temps, f"{LOG}, patient_key string, reading_time string, temperature double, unit string"),
    })
    counts = {(r.window_start.minute, r.closed): r.pulse_count for r in vitals.pulse_counts_per_minute(spark, folder).collect()}
    assert counts == {(2, True): 120, (3, False): 7}
    labels = [r.label for r in vitals.pulse_window_labels(spark, folder).collect()]
    assert "[1@1606122120000/1606122180000]" in labels
    alerts = vitals.vitals_alerts(spark, folder).collect()
    assert [(a.heart_rate, a.temperature) for a in alerts] == [(120, 101.2)]


def test_greeter_drops_only_exact_randy(spark):
    # User names made up for the test, with spelling variants of the skipped name.
    names = ["Izzy", "Mitch", "Randy", "Elyse", "randy ", "Rändy", None, ""]
    rows = [(0, i, T0, i, n) for i, n in enumerate(names)]
    folder = write_tables(spark, {"user_names": (rows, f"{LOG}, rowkey int, username string")})
    got = sorted(r.greeting for r in greeter.greeter(spark, folder).collect())
    assert got == sorted(["Hello Izzy", "Hello Mitch", "Hello Elyse", "Hello randy ", "Hello Rändy", "Hello "])
    counts = greeter.greeting_counts(spark, folder).first()
    assert (counts.received, counts.kept, counts.dropped) == (8, 6, 2)


def test_stream_resumes_without_loss_or_duplicates(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    schema = f"{LOG}, value string"
    first = [(0, i, T0 + dt.timedelta(seconds=i), f'{{"score": {i}}}') for i in range(5)]
    second = [(0, i, T0 + dt.timedelta(seconds=i), f'{{"score": {i}}}') for i in range(3, 9)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{folder}/score_events.parquet")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    assert jobs.append_sink_restart(spark, folder, state_dir=state).count() == 5
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{folder}/score_events.parquet")
    out = jobs.append_sink_restart(spark, folder, state_dir=state)
    assert sorted(r.log_offset for r in out.collect()) == list(range(9))
