"""Per-key state of running streams, right for any order in which files arrive.

A fold takes each key's records in arrival order.  Its state keeps them in pages
by append time, each with the fold's value at its end.  Records normally extend the last
page.  A file that comes late puts its records into the pages where they
belong; the fold then goes on from there, and what it emits for
later records replaces what it emitted before.  Repeated deliveries are found in their page and
count once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamtables.session import ARRIVAL

MICROS_PER_HOUR = 3_600_000_000


class ArrivalFold(StatefulProcessor):
    """Folds the text column ``value`` of each key's records in arrival order.

    ``step(value so far, record's value)`` returns the next value, a tuple with the
    fields of ``fields`` (a DDL string).  Emits one row per record: key,
    log_partition, log_offset, log_time in microseconds, and the fields.
    """

    def __init__(self, key: str, start: tuple, step: Callable[[tuple, str | None], tuple], fields: str, page: int = MICROS_PER_HOUR):
        self.start, self.step, self.fields, self.page = start, step, fields, page
        self.row = Row(key, "log_partition", "log_offset", "at", *[f.split()[0] for f in fields.split(",")])

    def init(self, handle: StatefulProcessorHandle) -> None:
        records = "at array<bigint>, part array<int>, off array<bigint>, value array<string>"
        self.pages = handle.getMapState("pages", "page bigint", f"{records}, {self.fields}")
        self.latest = handle.getValueState("latest", f"page bigint, {self.fields}")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: dict[int, dict] = {}
        for r in rows:
            new.setdefault(r.at // self.page, {})[r.at, r.log_partition, r.log_offset] = r.value
        first = min(new)
        last = self.latest.get() if self.latest.exists() else None
        held, so_far = [], self.start
        if last is not None and last[0] < first:
            so_far = tuple(last)[1:]
        elif last is not None:  # some records belong to pages that exist
            stored = sorted(p[0] for p in self.pages.keys())
            before = bisect_left(stored, first)
            held = stored[before:]
            if before:
                so_far = tuple(self.pages.getValue((stored[before - 1],)))[4:]
        changed = False
        for number in sorted({*new, *held}):
            known = tuple(self.pages.getValue((number,))) if number in held else ((), (), (), ())
            old = dict(zip(zip(*known[:3], strict=True), known[3], strict=True))
            records = sorted((old | new.get(number, {})).items(), key=lambda r: r[0])
            if len(records) == len(old) and not changed:
                so_far = known[4:]
                continue
            for place, value in records:
                so_far = self.step(so_far, value)
                changed = changed or place not in old
                if changed:
                    yield self.row(*key, place[1], place[2], place[0], *so_far)
            at, part, off = zip(*[place for place, _ in records], strict=True)
            self.pages.updateValue((number,), (list(at), list(part), list(off), [v for _, v in records], *so_far))
        if changed:
            self.latest.update((max(first, *new, *held), *so_far))

    def close(self) -> None:
        pass


def fold_by_arrival(records: DataFrame, key: str, value: str, start: tuple, step: Callable, fields: str) -> DataFrame:
    """The changelog of a fold over a log stream: ``key``, the record's place, and the fields after it.

    Keys must be text; records without a key are skipped.  ``records`` need not be
    free of repeated deliveries.
    """
    keyed = records.where(F.col(key).isNotNull()).select(key, "log_partition", "log_offset", F.unix_micros(ARRIVAL[0]).alias("at"), F.col(value).alias("value"))
    changes = keyed.groupBy(key).transformWithState(
        ArrivalFold(key, start, step, fields), f"{key} string, log_partition int, log_offset bigint, at bigint, {fields}", outputMode="Append", timeMode="None"
    )
    return changes.withColumn("log_time", F.timestamp_micros("at")).drop("at")


def read_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The value that a job keeps for every key, as of its last finished micro-batch.

    Reads the job's state store through its checkpoint; the job may be running.
    """
    stored = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", name).load()
    return stored.select("key.*", "value.*")
