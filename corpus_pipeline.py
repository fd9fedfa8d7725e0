"""Prepares a corpus for training: filter, de-duplicate, mix and tokenise documents.

Every stage takes the documents that the stage before it kept, as a table with
the columns of ``documents``, and the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.lines import remove_repeated_lines
from streamtables.llm.mixing import mix_sources
from streamtables.llm.near_duplicates import near_duplicates
from streamtables.llm.pieces import encode
from streamtables.llm.store import documents, saved
from streamtables.llm.toxicity import TOXIC_FROM, score, train, training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under ``TOXIC_FROM``."""
    model = train(training_rows(spark, docs, sf_dir))
    return score(docs, model, "toxicity_score").where(F.col("toxicity_score") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; a text left empty by that goes."""
    cleaned = remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_evenly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more; repeats are repeated rows."""
    return mix_sources(docs).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id and source."""
    return encode(docs.select("doc_id", "source", "text")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_evenly),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
