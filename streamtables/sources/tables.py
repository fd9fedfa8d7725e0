"""Turning changelogs into tables, and keyed text catalogs into lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.session import ARRIVAL


def latest_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str] = ARRIVAL,
    value_cols: Sequence[str] = ("value",),
    deleted: Column | None = None,
) -> DataFrame:
    """Latest record per key, by ``order``; a key whose latest record is a delete is removed.

    Uses one aggregate (``max_by``) with partial aggregation before the
    shuffle, so a hot key costs no more than a cold one.
    """
    deleted = deleted if deleted is not None else F.col(value_cols[0]).isNull()
    rank = F.struct(*[F.col(c) for c in order])
    payload = F.struct(deleted.alias("_deleted"), *[F.col(c) for c in value_cols], *[F.col(c) for c in order])
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(payload, rank).alias("_latest"))
        .select(key, "_latest.*")
    )
    return latest.where(~F.col("_deleted")).drop("_deleted")


def split_keyed_lines(df: DataFrame, line_col: str = "line", sep: str = "|") -> DataFrame:
    """Split ``key<sep>value`` lines at the first separator.

    The key is kept unchanged (spaces included); one trailing carriage return
    is removed from the value.  Adds ``is_record`` (false for lines with no
    separator, blank lines included), ``record_key`` and ``value``.
    """
    line = F.col(line_col)
    at = F.instr(line, sep)
    return df.withColumns(
        {
            "is_record": at > 0,
            "record_key": F.when(at > 0, F.substring_index(line, sep, 1)),
            "value": F.when(at > 0, F.regexp_replace(F.substr(line, at + F.lit(1)), r"\r\z", "")),
        }
    )
