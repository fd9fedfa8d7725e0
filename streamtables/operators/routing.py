"""Stateless record routing: filters, branches, fan-out, re-keying, headers
and pass-through counters.  All are plain Column expressions and behave the
same in batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def filter_not(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows matching ``predicate``; a null predicate keeps nothing either way, so it is made explicit."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def branch(df: DataFrame, routes: Sequence[tuple[str, Column]], route_col: str = "route") -> DataFrame:
    """Tag each row with the first route whose predicate holds; rows matching none are dropped."""
    expr = None
    for name, pred in routes:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return df.withColumn(route_col, expr).where(F.col(route_col).isNotNull())


def fan_out(df: DataFrame, derived: Column, condition: Column, order_col: str = "fanout_index") -> DataFrame:
    """Forward every row and, where ``condition`` holds, a derived copy right after it.

    ``derived`` is a struct with the same fields as the row; ``order_col`` is 0
    for the original and 1 for the copy, extending arrival order.
    """
    original = F.struct(*[F.col(c) for c in df.columns])
    both = F.array_compact(F.array(original, F.when(condition, derived)))
    return df.select(F.posexplode(both).alias(order_col, "_r")).select("_r.*", order_col)


def repartition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Add ``out_partition``, one of ``n`` by a hash of ``key`` (equal keys share one)."""
    return df.withColumn("out_partition", F.pmod(F.xxhash64(key), F.lit(n)).cast("int"))


def edit_headers(headers: Column, remove_key: str, add_key: str, add_value: bytes) -> Column:
    """Drop every header named ``remove_key``, keep the rest in order, append one header."""
    empty = F.array().cast("array<struct<key:string,value:binary>>")
    kept = F.filter(F.coalesce(headers, empty), lambda h: ~F.coalesce(h["key"] == F.lit(remove_key), F.lit(False)))
    added = F.struct(F.lit(add_key).alias("key"), F.lit(bytearray(add_value)).cast("binary").alias("value"))
    return F.array_append(kept, added)


def observe_counts(df: DataFrame, name: str, kept: Column):
    """Pass rows through unchanged while counting received and kept rows.

    Returns the observed DataFrame and a function that yields
    ``(received, kept)`` once an action over it has finished.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("received"), F.count_if(F.coalesce(kept, F.lit(False))).alias("kept"))

    def metrics() -> tuple[int, int]:
        m = obs.get
        return int(m["received"]), int(m["kept"])

    return observed, metrics
