"""Sinks: per-record side effects, upserted document folders,
and saved read positions (marks)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def for_each_record(df: DataFrame, action: Callable[[str, Row], None] | None, label: str) -> int:
    """Run ``action(label, row)`` once per row on the executors; return the row count.

    The default action only formats the labelled line, so large logs are not
    printed to executor output.
    """
    acc = df.sparkSession.sparkContext.accumulator(0)
    def _label(lab: str, record: Row) -> str:
        d = record.asDict()
        return f"[{lab}]: {d.get('record_key', d.get('key'))}, {d.get('value')}"

    act = action or _label

    def run(rows):
        n = 0
        for r in rows:
            act(label, r)
            n += 1
        acc.add(n)

    df.foreachPartition(run)
    return acc.value


def upsert_documents(df: DataFrame, path: str, doc_id: str = "doc_id", source: str = "source", order: str | None = None) -> DataFrame:
    """Upsert one JSON document per ``doc_id`` into a document folder.

    The folder holds one sub-folder per write; readers take the newest
    version of each id (see :func:`read_documents`).  Writing the same rows
    twice leaves the same documents.
    """
    import time

    version = F.lit(time.time_ns()).cast("bigint")
    out = df.select(F.col(doc_id).alias("_id"), F.col(source).alias("_source"))
    if order:
        out = out.withColumn("_order", F.col(order))
    out.withColumn("_version", version).write.mode("append").parquet(path)
    return read_documents(df.sparkSession, path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Current documents: the newest version per ``_id``."""
    stored = spark.read.parquet(path)
    return stored.groupBy("_id").agg(F.max_by("_source", "_version").alias("_source"))


def load_mark(spark: SparkSession, path: str, default: int) -> int:
    """The saved read position, or ``default`` when none was saved yet."""
    spark.createDataFrame([], "mark bigint").write.mode("append").parquet(path)
    row = spark.read.schema("mark bigint").parquet(path).agg(F.max("mark")).first()
    return default if row is None or row[0] is None else int(row[0])


def save_mark(spark: SparkSession, path: str, mark: int) -> None:
    """Save a read position; call only after the rows up to it are written."""
    spark.range(1).select(F.lit(mark).cast("bigint").alias("mark")).write.mode("append").parquet(path)
