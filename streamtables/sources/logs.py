"""Log tables: one row per record, identified by (partition, offset).

A log copy may hold exact repeated rows (a record delivered twice).  Jobs
count each record once by dropping repeats on the record identity; the
partial aggregation Spark puts before that shuffle already removes repeats
that sit in the same input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamtables.session import RECORD, table


def distinct_records(df: DataFrame, identity: Sequence[str] = RECORD) -> DataFrame:
    """Keep one row per record identity."""
    return df.dropDuplicates(list(identity))


def read_log(spark: SparkSession, tables_dir: str, name: str, identity: Sequence[str] = RECORD) -> DataFrame:
    """Read a log table, one row per record."""
    return distinct_records(table(spark, tables_dir, name), identity)
