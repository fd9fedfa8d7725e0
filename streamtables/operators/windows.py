"""Event time, stream time and time windows with grace, for batch replay.

Stream time is the highest event time a log partition has shown so far, in
offset order.  A record without a usable payload time takes the stream time
before it.  A record counts towards a window only while ``window_end +
grace`` is later than the stream time before it; a window is final
(closed) once ``window_end + grace`` is at or before the partition's final
stream time.  These are exact per-partition rules; a streaming watermark is
a global approximation of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordering import Running, running


def assign_event_time(
    df: DataFrame,
    parsed: Column,
    part: Sequence[str] = ("log_partition",),
    offset: str = "log_offset",
    bucket_size: int = 1 << 20,
) -> DataFrame:
    """Add ``event_time`` (payload time, else stream time before the record),
    ``fallback`` and ``stream_before`` (stream time before the record).

    ``part`` names the columns that scope stream time (a log partition, or a
    topic and partition).  Records with no time at all keep a null
    ``event_time``; callers drop them.
    """
    d = df.withColumn("_parsed", parsed)
    chunk = F.floor(F.col(offset) / F.lit(bucket_size))
    d = running(d, list(part), [offset], chunk, [Running("stream_before", "max", F.col("_parsed"), inclusive=False)])
    return d.withColumns(
        {
            "event_time": F.coalesce(F.col("_parsed"), F.col("stream_before")),
            "fallback": F.col("_parsed").isNull() & F.col("stream_before").isNotNull(),
        }
    ).drop("_parsed")


def stream_time_final(df: DataFrame, part: Sequence[str] = ("log_partition",), time_col: str = "event_time") -> DataFrame:
    """Final stream time per log partition."""
    return df.groupBy(*part).agg(F.max(time_col).alias("stream_final"))


def tumbling_start(ts: Column, size_ms: int) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def add_window(df: DataFrame, size_ms: int, time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window."""
    start = tumbling_start(F.col(time_col), size_ms)
    return df.withColumns(
        {"window_start": start, "window_end": F.timestamp_millis(F.unix_millis(start) + F.lit(size_ms))}
    )


def is_late(window_end: Column, stream_before: Column, grace_ms: int) -> Column:
    """True when the window had closed before the record arrived."""
    return F.coalesce(
        F.unix_millis(window_end) + F.lit(grace_ms) <= F.unix_millis(stream_before), F.lit(False)
    )


def is_closed(window_end: Column, stream_final: Column, grace_ms: int) -> Column:
    """True when the window is final at the end of input."""
    return F.coalesce(F.unix_millis(window_end) + F.lit(grace_ms) <= F.unix_millis(stream_final), F.lit(False))


def hopping_windows(df: DataFrame, size: str, slide: str, time_col: str = "event_time") -> DataFrame:
    """One row per (record, hopping window holding it), with window_start and window_end."""
    w = F.window(F.col(time_col), size, slide)
    return df.withColumn("_w", w).withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_ms: int,
    tie: Sequence[str] = (),
    chunk_ms: int = 3_600_000,
) -> DataFrame:
    """Group rows into per-key sessions split where the gap to the previous row exceeds ``gap_ms``.

    Returns keys, session_start, session_end (first and last row time) and
    the row count.  The previous row's time and the current session start
    are running maxima, so a hot key is scanned chunk by chunk.
    """
    ms = F.unix_millis(F.col(time_col))
    runs = df.withColumns({"first": ms, "last": ms, "n": F.lit(1)})
    return join_sessions(runs, keys, gap_ms, tie, chunk_ms)


def join_sessions(runs: DataFrame, keys: Sequence[str], gap_ms: int, tie: Sequence[str] = (), chunk_ms: int = 3_600_000) -> DataFrame:
    """Sessions made of runs (``first`` and ``last`` in epoch milliseconds, ``n`` rows) that lie at most ``gap_ms`` apart."""
    order = [F.col(c) for c in ("first", *tie)]
    chunk = F.floor(F.col("first") / F.lit(chunk_ms))
    d = running(runs, keys, order, chunk, [Running("_prev", "max", F.col("last"), inclusive=False)])
    d = d.withColumn("_start", F.col("_prev").isNull() | (F.col("first") - F.col("_prev") > F.lit(gap_ms)))
    d = running(d, keys, order, chunk, [Running("_session", "max", F.when(F.col("_start"), F.col("first")))])
    return d.groupBy(*keys, "_session").agg(
        F.timestamp_millis(F.min("first")).alias("session_start"),
        F.timestamp_millis(F.max("last")).alias("session_end"),
        F.sum("n").alias("pulse_count"),
    ).drop("_session")
