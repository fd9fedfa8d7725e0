"""Titles replication: poll the titles database table for ids above the last
seen id, append the new rows to the titles log, and upsert one search
document per title.

The source table is read with the DataFrame reader (JDBC in production,
any table in tests), partitioned on the id column, and filtered on the
saved mark so the database only returns new rows.  The mark is saved only
after the rows are written, so a stop between the two re-reads rather than
loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.session import table, tune, work_path
from streamtables.sources.sinks import load_mark, save_mark, upsert_documents


def jdbc_rows_above(spark: SparkSession, url: str, dbtable: str, id_col: str, mark: int, properties: dict | None = None,
                    num_partitions: int = 8, upper: int | None = None) -> DataFrame:
    """Rows of a database table with ``id_col`` above ``mark``, read in ``num_partitions`` id ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if upper is not None and upper > mark:
        reader = (
            reader.option("partitionColumn", id_col).option("lowerBound", mark + 1).option("upperBound", upper + 1)
            .option("numPartitions", num_partitions)
        )
    return reader.load().where(F.col(id_col) > F.lit(mark))


def rows_above(source: DataFrame, id_col: str, mark: int) -> DataFrame:
    """Rows with ``id_col`` above ``mark`` (only new ids are captured; updates are not)."""
    return source.where(F.col(id_col) > F.lit(mark))


def title_document(id_col: str = "id", title_col: str = "title") -> DataFrame:
    """The search document of a title: {"id": number, "title": string or null}."""
    return F.to_json(F.struct(F.col(id_col).alias("id"), F.col(title_col).alias("title")), {"ignoreNullFields": "false"})


def poll_titles(spark: SparkSession, source: DataFrame, state_dir: str, mark: int | None = None) -> DataFrame:
    """Append titles above the saved (or given) mark to the titles log, then save the new mark."""
    mark_path = f"{state_dir}/mark"
    start = load_mark(spark, mark_path, 0) if mark is None else mark
    new = rows_above(source, "id", start).select("id", "title")
    log = f"{state_dir}/titles_log/from={start}"
    new.orderBy("id").write.mode("overwrite").parquet(log)
    written = spark.read.parquet(log)
    top = written.agg(F.max("id")).first()[0]
    save_mark(spark, mark_path, start if top is None else int(top))
    return written


def titles_incremental_poll(spark: SparkSession, tables_dir: str, mark: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Titles with id above ``mark`` (by default the saved one, or 0 at first); the new mark is saved after the rows are written."""
    tune(spark)
    state = state_dir or work_path(spark, "titles_poll")
    return poll_titles(spark, table(spark, tables_dir, "titles"), state, mark)


def title_documents(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One JSON document per title id (latest record wins), upserted into the document folder."""
    tune(spark)
    state = state_dir or work_path(spark, "title_documents")
    titles = table(spark, tables_dir, "titles")
    latest = titles.groupBy("id").agg(F.last("title").alias("title"))
    docs = latest.select(F.col("id").cast("string").alias("doc_id"), title_document().alias("source"))
    stored = upsert_documents(docs, f"{state}/documents")
    return stored.select(F.col("_id").alias("doc_id"), F.col("_source").alias("source"))


def table_replication(spark: SparkSession, tables_dir: str, mark: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Replicate titles above ``mark`` (by default the saved one, or 0 at first) into the titles log and on into one document per title."""
    tune(spark)
    state = state_dir or work_path(spark, "table_replication")
    new = poll_titles(spark, table(spark, tables_dir, "titles"), state, mark)
    docs = new.select(F.col("id").cast("string").alias("doc_id"), title_document().alias("source"), "id")
    stored = upsert_documents(docs, f"{state}/documents")
    return stored.select(F.col("_id").alias("doc_id"), F.col("_id").cast("bigint").alias("id"), F.col("_source").alias("source"))
