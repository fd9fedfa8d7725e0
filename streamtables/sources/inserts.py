"""Literal inserts: append rows to a log or upsert rows into a keyed table.

Omitted columns are null.  Appended log rows get offsets after the
existing ones of their partition, so arrival order stays consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_rows(current: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Replace or add rows by ``key``; among inserted rows the last one per key wins.

    ``rows`` is a literal list turned into a DataFrame, so its row order is
    the insert order.
    """
    indexed = rows.withColumn("_i", F.monotonically_increasing_id())
    last = indexed.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(F.col("_i").desc()))).where(
        "_r = 1"
    ).drop("_r", "_i")
    return current.join(last.select(key), key, "left_anti").unionByName(last)


def new_log_rows(log: DataFrame, rows: Sequence[dict], partition: int = 0) -> DataFrame:
    """Literal rows to append to ``partition`` of a log, with offsets after its existing ones."""
    spark = log.sparkSession
    top = log.where(F.col("log_partition") == partition).agg(F.max("log_offset")).first()[0]
    start = -1 if top is None else int(top)
    schema = log.schema
    names = [f.name for f in schema.fields]
    filled = []
    for i, r in enumerate(rows):
        row = {n: r.get(n) for n in names}
        row["log_partition"] = partition
        row["log_offset"] = start + 1 + i
        filled.append(tuple(row[n] for n in names))
    new = spark.createDataFrame(filled, schema)
    return new.withColumn("log_time", F.coalesce("log_time", F.current_timestamp())) if "log_time" in names else new
