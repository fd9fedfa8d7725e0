"""Distinct counts from summaries that are stored once and merged later.

A summary is a theta sketch: exact for small sets, within about one per cent for
large ones, and the same whatever the order of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 hashes, 128 KB at most: a relative error of 0.8 per cent.
SIZE = 14


def summaries(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One sketch of the distinct non-null ``value`` per ``keys``, in column ``sketch``."""
    return df.groupBy(*keys).agg(F.theta_sketch_agg(value, F.lit(SIZE)).alias("sketch"))


def merged(sketch: str | Column = "sketch") -> Column:
    """Aggregate: the sketch of all values in a group's sketches."""
    return F.theta_union_agg(sketch, F.lit(SIZE))


def over_days(stored: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Per row of ``stored`` (keys, day, sketch): the distinct count of its day and of the ``days`` days up to it."""
    spread = stored.select(*keys, "sketch", F.col("day").alias("_of"), F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    own = F.max(F.when(F.col("_of") == F.col("day"), F.theta_sketch_estimate("sketch")))
    counted = spread.groupBy(*keys, "day").agg(own.alias("one_day"), F.theta_sketch_estimate(merged()).alias("all_days"))
    return counted.where(F.col("one_day").isNotNull())
