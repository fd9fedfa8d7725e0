"""Greeting jobs over the user-name log: a filtered greeter, its counters, and
a SQL form that greets every name and keeps record key and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.routing import filter_not, observe_counts
from streamtables.session import table, tune, work_path
from streamtables.sources.logs import distinct_records, read_log

# The name the greeter leaves out, compared after lower-casing.
SKIPPED_NAME = "randy"


def greeter_drops(username: Column) -> Column:
    """Records the greeter drops: null names and names that lower-case to exactly the skipped name."""
    return username.isNull() | (F.lower(username) == F.lit(SKIPPED_NAME))


def greeter_rows(users: DataFrame) -> DataFrame:
    """'Hello ' plus the name for every kept record."""
    return filter_not(users, greeter_drops(F.col("username"))).select(
        "log_partition", "log_offset", "rowkey", F.concat(F.lit("Hello "), F.col("username")).alias("greeting")
    )


def greeter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greet every user name except the skipped one, appending greetings to an output log."""
    tune(spark)
    path = work_path(spark, "greetings")
    distinct_records(greeter_rows(table(spark, tables_dir, "user_names"))).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def greeting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received and kept by the greeter's filter, published as job metrics."""
    tune(spark)
    users = read_log(spark, tables_dir, "user_names")
    observed, metrics = observe_counts(users, "greeter", ~greeter_drops(F.col("username")))
    path = work_path(spark, "greetings_counted")
    greeter_rows(observed).write.mode("append").parquet(path)
    received, kept = metrics()
    return spark.read.parquet(path).agg(
        F.lit(received).cast("bigint").alias("received"),
        F.count(F.lit(1)).alias("kept"),
    ).select("received", "kept", (F.col("received") - F.col("kept")).alias("dropped"))


GREETING_SQL = """
SELECT log_partition, log_offset, rowkey, log_time, CONCAT('Hello, ', username) AS greeting
FROM {view}
"""


def greeter_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL greeting of every user name as a continuous query persisted as a derived stream."""
    from streamtables.streaming.jobs import run_sql_stream

    tune(spark)
    return run_sql_stream(spark, tables_dir, "user_names", GREETING_SQL, "greetings_sql")
