"""Text quality from a document's own evidence and that of its site.

A logistic classifier judges each text by its form.  Its probabilities are
averaged by host and by path within a host.  A path with few documents is
shrunk toward its host and a host toward the corpus, and the path's rate then
serves as the prior of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from streamtables.llm.logistic import fit, probability
from streamtables.llm.store import documents, saved
from streamtables.llm.words import split_words

# Labelled documents that the classifier is fitted on, about; a larger set is sampled by id.
TRAINING_DOCUMENTS = 20_000
# Documents that a parent's rate counts for in the rate of a host or path.
PRIOR = 20.0

_KIND = np.zeros(256, dtype=np.int64)  # 0 other, 1 capital, 2 digit, 3 symbol
for _b in range(33, 127):
    _KIND[_b] = 1 if chr(_b).isupper() else 2 if chr(_b).isdigit() else 0 if chr(_b).isalpha() else 3


def form(texts: pa.Array) -> np.ndarray:
    """Per text: shares of capitals, digits and symbols, of distinct words and lines, word length and number of words, their squares, and 1."""
    rows = []
    lines = [(t or "").split("\n") for t in texts.to_pylist()]
    for words in split_words(texts):
        for i, (start, end) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
            n, own = end - start, lines[words.first + i]
            if not n:
                rows.append(np.zeros(7))
                continue
            text = words.data[words.starts[start] : words.ends[end - 1]]
            kinds = np.bincount(_KIND[text], minlength=4)[1:] / len(text)
            distinct = len(np.unique(words.hashes[start:end])) / n
            rows.append([*np.sqrt(kinds), distinct, len(set(own)) / len(own), np.log(len(text) / n), np.log(n) / 5])
    x = np.array(rows, dtype=float).reshape(-1, 7)
    return np.concatenate([x, x * x, x[:, [3]] * x[:, [6]], np.ones((len(x), 1))], axis=1)


def fit_classifier(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the classifier from rows ``doc_id, text, quality`` (1: good); rows without a label are left out."""
    labelled = labelled.where("quality is not null")
    share = min(1.0, training_documents / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(form(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, batch["quality"].cast(pa.int32())], ["x", "quality"])

    rows = chosen.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(features, "x array<double>, quality int").toPandas()
    x = np.array([*rows["x"], *form(pa.array([""]))])  # one empty text, so that there is always a row
    return fit(x, np.append(rows["quality"].to_numpy(float), 0.0))


def classify(docs: DataFrame, weights: np.ndarray, into: str = "evidence") -> DataFrame:
    """Replace ``text`` by the classifier's probability that it is good."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = pa.array(probability(form(batch["text"]), weights))
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], p], [*names, into])

    fields = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(over, StructType([*fields, StructField(into, DoubleType())]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_quality(evidence: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and ``score`` to rows ``doc_id, host, path, evidence``.

    A rate is the mean evidence of a site's documents and of ``prior`` more
    that have its parent's rate.  The score is the document's evidence with the
    corpus's rate replaced by the path's as the prior.  A null host or path is
    a site of its own.
    """
    paths = evidence.groupBy("host", "path").agg(F.sum("evidence").alias("path_sum"), F.count("*").alias("path_n"))
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"))
    total = hosts.agg(F.sum("host_sum") / F.sum("host_n")).first()[0] or 0.5
    host_rate = (F.col("host_sum") + prior * total) / (F.col("host_n") + prior)
    path_rate = (F.col("path_sum") + prior * F.col("host_rate")) / (F.col("path_n") + prior)
    hosts = hosts.select(F.col("host").alias("host_"), host_rate.alias("host_rate"))
    rates = paths.join(hosts, F.col("host").eqNullSafe(F.col("host_"))).select(F.col("host").alias("host_"), F.col("path").alias("path_"), "host_rate", path_rate.alias("path_rate"))
    joined = evidence.join(rates, F.col("host").eqNullSafe(F.col("host_")) & F.col("path").eqNullSafe(F.col("path_")), "left").drop("host_", "path_")
    sure = F.greatest(F.least(F.col("evidence"), F.lit(1 - 1e-9)), F.lit(1e-9))
    odds = _logit(sure) + _logit(F.col("path_rate")) - _logit(F.lit(min(max(total, 1e-9), 1 - 1e-9)))
    return joined.withColumn("score", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with its source as host and the source's language sections as paths.

    Returns doc_id, evidence, host_rate, path_rate, score and keep (a score of
    at least 0.5).  A quarter of the labels, by crc32 of the id, is left for
    measuring.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("crc32(cast(cast(doc_id as string) as binary)) % 4 != 2")
    weights = fit_classifier(docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id"))
    scored = site_quality(saved(classify(docs, weights), "quality-evidence"))
    return scored.select("doc_id", "evidence", "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("keep"))
