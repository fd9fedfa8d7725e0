"""Titles copied from their database table to the titles log as they are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtables.session import tune, work_path
from streamtables.sources.new_rows import GrowingTable, ParquetTable, stream_new_rows

TITLE = "id bigint, title string"


def copy_new_titles(spark: SparkSession, titles: GrowingTable, state_dir: str, start: int = 0) -> DataFrame:
    """Append the titles added since the last run to the log under ``state_dir``; returns the whole log.

    ``start`` counts in the first run only.
    """
    new = stream_new_rows(spark, titles, TITLE, start)
    job = new.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True)
    job.start(f"{state_dir}/titles").awaitTermination()
    return spark.read.schema(TITLE).parquet(f"{state_dir}/titles")


def titles_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The titles log after all titles were copied."""
    tune(spark)
    return copy_new_titles(spark, ParquetTable(f"{tables_dir.rstrip('/')}/titles.parquet"), state_dir or work_path(spark, "titles_stream"))
