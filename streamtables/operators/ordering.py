"""Order-dependent scans split into chunks so a hot key never lands in one task.

Every helper runs a two-level scan: rows are scanned inside small
contiguous chunks of a key's order in parallel, the per-chunk totals form a
table with one row per chunk, a prefix over that small table gives each
chunk its starting value, and a join adds it back.  A chunk is any column
that never decreases along the order within a key, such as a time bucket or
an offset bucket.  Only sums, maxima and minima are scanned; all combine
across chunks exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` is 'sum', 'max' or 'min' of ``value``; ``inclusive``
    says whether the current row counts."""

    name: str
    how: str
    value: Column
    inclusive: bool = True


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    specs: Sequence[Running],
) -> DataFrame:
    """Add running sums, maxima or minima over ``order`` within ``keys``, chunk by chunk.

    A sum with no earlier rows is 0; a maximum or minimum with none is null.
    """
    keys = list(keys)
    aggregate = {"sum": F.sum, "max": F.max, "min": F.min}
    vals = {f"_v{i}": s.value for i, s in enumerate(specs)}
    d = df.withColumn("_chunk", chunk).withColumns(vals)
    w_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local_cols = {}
    for i, s in enumerate(specs):
        frame = w_chunk.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        local_cols[f"_l{i}"] = aggregate[s.how](f"_v{i}").over(frame)
    local = d.withColumns(local_cols)

    # Chunk totals come from the windowed rows, so both branches share the one
    # shuffle of the input instead of computing the input twice.
    totals = local.groupBy(*keys, "_chunk").agg(
        *[aggregate[s.how](f"_v{i}").alias(f"_t{i}") for i, s in enumerate(specs)]
    )
    w_prior = (Window.partitionBy(*keys) if keys else Window).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *keys,
        "_chunk",
        *[aggregate[s.how](f"_t{i}").over(w_prior).alias(f"_p{i}") for i, s in enumerate(specs)],
    )
    joined = local.join(prior, [*keys, "_chunk"])
    out = {}
    for i, s in enumerate(specs):
        if s.how == "sum":
            out[s.name] = F.coalesce(F.col(f"_p{i}"), F.lit(0)) + F.coalesce(F.col(f"_l{i}"), F.lit(0))
        else:
            out[s.name] = (F.greatest if s.how == "max" else F.least)(F.col(f"_p{i}"), F.col(f"_l{i}"))
    drop = ["_chunk", *vals, *local_cols, *[f"_p{i}" for i in range(len(specs))]]
    return joined.withColumns(out).drop(*drop)


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    name: str = "seq",
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` within ``keys``."""
    return running(df, keys, order, chunk, [Running(name, "sum", F.lit(1).cast("bigint"))])


def range_counts(
    df: DataFrame,
    keys: Sequence[str],
    ms: str,
    lo: int,
    hi: int,
    name: str,
    chunk_ms: int = 3_600_000,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``name``: per row at time t, the number (or ``weight`` sum) of rows of
    the same keys with time in [t + lo, t + hi], both ends inclusive.

    Rows are bucketed by time and copied into the neighbouring bucket when they
    lie within the range of its rows, so each bucket is counted on its own.
    Buckets are at least as long as the range.
    """
    chunk_ms = max(chunk_ms, hi - lo)
    u = F.col(ms)
    home = F.floor(u / F.lit(chunk_ms))
    chunks = F.array_distinct(F.array(F.floor((u - F.lit(hi)) / F.lit(chunk_ms)), home, F.floor((u - F.lit(lo)) / F.lit(chunk_ms))))
    w = weight if weight is not None else F.lit(1)
    d = df.withColumn("_w", w).withColumn("_home", home).withColumn("_chunk", F.explode(chunks))
    win = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ms)).rangeBetween(lo, hi)
    counted = d.withColumn(name, F.coalesce(F.sum("_w").over(win), F.lit(0)))
    return counted.where(F.col("_chunk") == F.col("_home")).drop("_w", "_home", "_chunk")
