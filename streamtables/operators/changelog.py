"""Per-key folds in arrival order, written as closed forms over running
counts so they need no sequential state and scan hot keys chunk by chunk.

Reduce with deletes: a key with no stored value stores the first value as
it is; while a value is stored, the delete marker removes it and any other
value replaces it with the reducer's result.  So the state after a record
depends only on where the record sits in the current run of delete
markers, which running counts reveal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordering import Running, running


def reduce_with_deletes(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    chunk: Column,
    delete_value: str,
    reduced_value: str,
    out: str = "stored",
) -> DataFrame:
    """Add ``out``, the stored value after each record (null once the key is deleted).

    Rows with a null key or value must be filtered out beforehand.
    """
    v = F.col(value)
    is_del = v == F.lit(delete_value)
    d = running(
        df,
        [key],
        list(order),
        chunk,
        [
            Running("_c", "sum", is_del.cast("bigint")),
            Running("_n", "sum", (~is_del).cast("bigint")),
        ],
    )
    # Count of delete markers at the last other value, at or before / strictly before this row.
    d = running(
        d,
        [key],
        list(order),
        chunk,
        [
            Running("_last", "max", F.when(~is_del, F.col("_c"))),
            Running("_last_before", "max", F.when(~is_del, F.col("_c")), inclusive=False),
        ],
    )
    # For a delete marker: its place in the run of markers since the last other value.
    j = F.col("_c") - F.coalesce(F.col("_last"), F.lit(0))
    opened = F.col("_last").isNull()
    after_marker_present = F.when(opened, j % 2 == 1).otherwise(j % 2 == 0)
    marker_state = F.when(after_marker_present, F.lit(delete_value))
    # For another value: was a value stored before it?
    run_before = F.col("_c") - F.coalesce(F.col("_last_before"), F.lit(0))
    first_other = F.col("_n") == 1
    present_before = F.when(
        first_other, F.when(run_before == 0, F.lit(False)).otherwise(run_before % 2 == 1)
    ).otherwise((run_before % 2) == 0)
    value_state = F.when(present_before, F.lit(reduced_value)).otherwise(v)
    return d.withColumn(out, F.when(is_del, marker_state).otherwise(value_state)).drop("_c", "_n", "_last", "_last_before")


def running_count_reset(
    df: DataFrame, key: str, value: str, order: Sequence[str], chunk: Column, out: str = "running_count"
) -> DataFrame:
    """Add ``out``: per key, values counted since the last null (tombstone); null on a tombstone."""
    nonnull = F.col(value).isNotNull()
    d = running(df, [key], list(order), chunk, [Running("_a", "sum", nonnull.cast("bigint"))])
    d = running(d, [key], list(order), chunk, [Running("_reset", "max", F.when(~nonnull, F.col("_a")))])
    return d.withColumn(out, F.when(nonnull, F.col("_a") - F.coalesce(F.col("_reset"), F.lit(0)))).drop("_a", "_reset")
