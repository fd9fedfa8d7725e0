"""Heartbeat sessions kept up to date while the pulse log streams in.

One job gives every record its event time and writes the timed heartbeats to a log
of their own.  A second keeps, per patient and hour, the runs of heartbeats without
a pause; a late heartbeat can lengthen a run or join two.  Sessions are the
runs joined across hours, so long monitoring of one patient is spread over many keys.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamtables.functions.times import parse_instant
from streamtables.operators.windows import join_sessions
from streamtables.session import tune, work_path
from streamtables.streaming.jobs import log_source
from streamtables.streaming.keyed import read_state

HOUR_MS = 3_600_000
GAP_MS = 5_000
TIMED = "log_partition int, log_offset bigint, patient_key string, at bigint"


def join_counted(runs: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Runs (first, last, count) in order, those at most ``gap`` apart joined."""
    out: list[tuple[int, int, int]] = []
    for first, last, n in sorted(runs):
        if out and first - out[-1][1] <= gap:
            out[-1] = (out[-1][0], max(last, out[-1][1]), out[-1][2] + n)
        else:
            out.append((first, last, n))
    return out


class PartitionTime(StatefulProcessor):
    """Passes each record of a log partition on once, with its event time.

    A record without a time of its own gets the highest one before it, so files of a
    partition should come in offset order; records with a time may come in any.  The state holds the
    ranges of offsets seen, not every record.
    """

    def __init__(self):
        self.row = Row(*[f.split()[0] for f in TIMED.split(", ")])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "first array<bigint>, last array<bigint>, time bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        firsts, lasts, time = self.seen.get() if self.seen.exists() else ([], [], None)
        new: list[tuple[int, int, int]] = []
        for offset, patient, at in sorted(((r.log_offset, r.patient_key, r.at) for r in rows), key=lambda r: r[0]):
            i = bisect_right(firsts, offset) - 1
            if (i >= 0 and offset <= lasts[i]) or (new and new[-1][1] == offset):
                continue
            new.append((new.pop()[0], offset, 0) if new and new[-1][1] == offset - 1 else (offset, offset, 0))
            if at is None:
                at = time
            elif time is None or at > time:
                time = at
            if at is not None and patient is not None:
                yield self.row(*key, offset, patient, at)
        runs = join_counted([*[(a, b, 0) for a, b in zip(firsts, lasts, strict=True)], *new], 1)
        self.seen.update(([r[0] for r in runs], [r[1] for r in runs], time))

    def close(self) -> None:
        pass


class PulseRuns(StatefulProcessor):
    """Keeps the runs of heartbeats of one patient and hour; emits nothing."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getValueState("runs", "first array<bigint>, last array<bigint>, n array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = list(zip(*self.runs.get(), strict=True)) if self.runs.exists() else []
        runs = join_counted([*held, *[(r.at, r.at, r.n) for r in rows]], self.gap)
        self.runs.update(tuple(list(column) for column in zip(*runs, strict=True)))
        return iter(())

    def close(self) -> None:
        pass


def timed_pulses(spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Bring the log of timed heartbeats under ``state_dir`` up to date; returns its folder."""
    log = log_source(spark, tables_dir, "pulse_events", max_files_per_trigger)
    records = log.select("log_partition", "log_offset", "patient_key", F.unix_millis(parse_instant(F.col("reading_time"))).alias("at"))
    timed = records.groupBy("log_partition").transformWithState(PartitionTime(), TIMED, outputMode="Append", timeMode="None")
    job = timed.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/timed-checkpoint").trigger(availableNow=True)
    job.start(f"{state_dir}/timed").awaitTermination()
    return f"{state_dir}/timed"


def pulse_sessions_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None, gap_ms: int = GAP_MS
) -> DataFrame:
    """Sessions of each patient's heartbeats so far: patient_key, session_start, session_end, pulse_count.

    A pause of more than ``gap_ms`` starts a new session.
    """
    tune(spark)
    root = state_dir or work_path(spark, "pulse_sessions_stream")
    pulses = spark.readStream.schema(TIMED).parquet(timed_pulses(spark, tables_dir, root, max_files_per_trigger))
    by_hour = pulses.select("patient_key", F.floor(F.col("at") / HOUR_MS).alias("hour"), "at", F.lit(1).alias("n")).groupBy("patient_key", "hour")
    runs = by_hour.transformWithState(PulseRuns(gap_ms), "patient_key string", outputMode="Append", timeMode="None")
    runs.writeStream.format("noop").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    stored = read_state(spark, f"{root}/checkpoint", "runs")
    return join_sessions(stored.select("patient_key", F.inline(F.arrays_zip("first", "last", "n"))), ["patient_key"], gap_ms)
