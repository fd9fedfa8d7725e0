"""Toxicity scores from words and pairs of words that toxic and ordinary texts use unlike often.

Words are lower-cased letter runs.  Each has a smoothed log-odds ratio of the
classes, from how many different words it follows in either; each frequent pair
has one from its counts, smoothed toward that of its second word.  A rarer pair
is judged by its second word alone, and ratios near zero are taken as chance.
The sum over a text, set against its length, is turned into a probability by a
logistic curve fitted on labelled texts that the counts have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from streamtables.llm.logistic import fit, probability
from streamtables.llm.store import documents, map_arrow, saved
from streamtables.llm.words import LETTERS, Words, mix, split_words, text_of_word

# Observations that an expression's shared backoff distribution counts for.
BACKOFF = 15.0
# Log-likelihood ratios up to this are taken as chance.
CLEAR = 1.0
# Pairs of words seen less often are judged by their second word alone.
PAIR_COUNT = 30
# Labelled documents that the logistic curve is fitted on, about, at most.
CURVE_TEXTS = 10_000
# Largest share of the training documents that only the logistic curve sees.
CURVE_SHARE = 0.25
START = np.uint64(1)
# Score from which a document counts as toxic.
TOXIC_FROM = 0.3
# Ratios, of 16 bytes each, that every worker holds in memory; more of them are joined as a table.
HELD_RATIOS = 4_000_000
# Labels that are sent to the documents; with more of them the texts are shuffled.
SENT_LABELS = 2_000_000


def _pairs(words: Words) -> np.ndarray:
    """Hash of each word with the one before it (START for a text's first)."""
    before = np.empty_like(words.hashes)
    before[1:] = words.hashes[:-1]
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[first] = START
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words.hashes)


def _count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pair counts of each slice of labelled texts: pair, its second word, toxic count, ordinary count."""
    toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
    for words in split_words(batch["text"], lower=True, word_bytes=LETTERS):
        if not len(words.hashes):
            continue
        pair, at, group = np.unique(_pairs(words), return_index=True, return_inverse=True)
        bad = toxic[words.first + text_of_word(words, len(group))]
        n, n_bad = np.bincount(group), np.bincount(group, weights=bad).astype(np.int64)
        columns = [pair.view(np.int64), words.hashes[at].view(np.int64), n_bad, n - n_bad]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["pair", "word", "toxic", "ordinary"])


@dataclass
class Model:
    """What tells the classes apart, and the curve.

    ``ratios`` has the log-likelihood ratio of each telling word (``key``,
    ``value``), and for each telling pair what it adds to that of its second
    word.  ``held`` is the same as sorted arrays, unless there are too many.
    """

    ratios: DataFrame
    held: Broadcast | None
    curve: np.ndarray


def _ratio(toxic: Column, ordinary: Column, expected: Column, share: float) -> Column:
    """Log-likelihood ratio after ``BACKOFF`` more observations, split between the classes as the shared lower order expects."""
    return F.log((toxic + BACKOFF * expected) / (ordinary + BACKOFF * (1 - expected))) - math.log(share / (1 - share))


def _clear(ratio: str) -> Column:
    return F.when(F.abs(ratio) > CLEAR, F.col(ratio)).otherwise(0.0)


def _ratios(labelled: DataFrame) -> DataFrame:
    """Ratios of the words and pairs of all rows ``text, toxic``: ``key``, ``value``."""
    counts = (
        map_arrow(labelled.select("text", "toxic"), _count, "pair long, word long, toxic long, ordinary long")
        .groupBy("pair", "word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    frequent = F.when(F.col("toxic") + F.col("ordinary") >= PAIR_COUNT, F.struct("pair", "toxic", "ordinary"))
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")]
    words = saved(counts.groupBy("word").agg(*sums, *kinds, F.collect_list(frequent).alias("pairs")), "word-counts")
    totals = words.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "ordinary", "toxic_kinds", "ordinary_kinds")]).first()
    share = (totals["toxic_kinds"] + 1) / (totals["toxic_kinds"] + totals["ordinary_kinds"] + 2)
    pair_share = (totals["toxic"] + 1) / (totals["toxic"] + totals["ordinary"] + 2)
    words = words.select("word", "pairs", _ratio(F.col("toxic_kinds"), F.col("ordinary_kinds"), F.lit(share), share).alias("by_word"))
    expected = 1 / (1 + F.exp(-F.col("by_word")) * ((1 - pair_share) / pair_share))
    pairs = words.select("by_word", F.inline("pairs")).withColumn("by_pair", _ratio(F.col("toxic"), F.col("ordinary"), expected, pair_share))
    both = words.select(F.col("word").alias("key"), _clear("by_word").alias("value")).union(pairs.select("pair", _clear("by_pair") - _clear("by_word")))
    return saved(both.where("value != 0"), "ratios")


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted key, 0 for unknown ones."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def _evidence(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text: mean log-likelihood ratio of its words, the same on the scale of its standard error, and 1.

    Both level off, so that a text that repeats one expression many times doesn't bend the curve.
    """
    sizes = np.maximum(sizes, 1)
    mean, scaled = sums / sizes, sums / np.sqrt(sizes)
    return np.stack([mean / (0.1 + np.abs(mean)), scaled / (1 + np.abs(scaled)), np.ones(len(sums))], axis=1)


def _sums(texts: pa.Array, held: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the held ratios over the words of each text, and its number of words."""
    sums, sizes = np.zeros(len(texts)), np.zeros(len(texts))
    for words in split_words(texts, lower=True, word_bytes=LETTERS):
        n = np.diff(words.bounds)
        sizes[words.first : words.first + len(n)] = n
        if held and len(words.hashes):
            ratios = _find(*held, words.hashes.view(np.int64)) + _find(*held, _pairs(words).view(np.int64))
            total = np.concatenate([[0.0], np.cumsum(ratios)])
            sums[words.first : words.first + len(n)] = total[words.bounds[1:]] - total[words.bounds[:-1]]
    return sums, sizes


def _keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Words and pairs of each text with their number: row, key, n."""
    rows = batch["row"].to_numpy()
    for words in split_words(batch["text"], lower=True, word_bytes=LETTERS):
        text = text_of_word(words, len(words.hashes))
        for keys in (words.hashes, _pairs(words)) if len(text) else ():
            order = np.lexsort((keys, text))
            of, key = text[order], keys[order].view(np.int64)
            at = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (key[1:] != key[:-1])))
            columns = [rows[words.first + of[at]], key[at], np.diff(np.append(at, len(key)))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["row", "key", "n"])


def _with_sums(docs: DataFrame, ratios: DataFrame, name: str) -> DataFrame:
    """Add the sum of the ratios over the words of each ``text``, by a join."""
    row = f"{name}_row"
    docs = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    keys = map_arrow(docs.select(F.col(row).alias("row"), "text"), _keys, "row long, key long, n long")
    sums = keys.join(ratios, "key").groupBy(F.col("row").alias(row)).agg(F.sum(F.col("n") * F.col("value")).alias(name))
    return docs.join(sums, row, "left").drop(row).withColumn(name, F.coalesce(name, F.lit(0.0)))


def train(labelled: DataFrame, curve_texts: int = CURVE_TEXTS) -> Model:
    """Fit the ratios and the curve on rows ``doc_id, text, toxic``.

    The curve takes a sample of about ``curve_texts`` documents, and of
    ``CURVE_SHARE`` of them at most, chosen by a hash of their id; words
    and pairs are counted on all others.  Rows without a label or text are left
    out.  Without any toxic or any ordinary row every score is the curve's
    prior.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(CURVE_SHARE, curve_texts / max(labelled.count(), 1))
    curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(1_000_000)) / 1_000_000 < share
    ratios = _ratios(labelled.where(~curve))
    held = None
    if ratios.count() <= HELD_RATIOS:
        table = ratios.toPandas().sort_values("key")
        held = labelled.sparkSession.sparkContext.broadcast((table["key"].to_numpy(np.int64), table["value"].to_numpy(float)))
    model = Model(ratios, held, np.zeros(3))
    seen = _with_evidence(labelled.where(curve).select("text", "toxic"), model, "evidence", ArrayType(DoubleType()), lambda x: pa.array(list(x))).toPandas()
    if len(seen):
        model.curve = fit(np.stack(seen["evidence"].to_list()), seen["toxic"].to_numpy(dtype=float))
    return model


def _with_evidence(docs: DataFrame, model: Model, name: str, kind: DataType, of: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """Add what ``of`` makes of the evidence of each ``text``."""
    schema = StructType([*docs.schema.fields, StructField(name, kind)])
    held = model.held
    if held is None:
        docs = _with_sums(docs, model.ratios, name)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = _sums(batch["text"], held and held.value)
            if held is None:
                sums = batch[name].to_numpy()
            columns = [*batch.columns[: len(schema) - 1], of(_evidence(sums, sizes))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(over, schema)


def score(docs: DataFrame, model: Model, score_col: str = "score") -> DataFrame:
    """Add the probability that each ``text`` is toxic.  Null and empty texts get the curve's value for no evidence."""
    curve = model.curve
    return _with_evidence(docs.drop(score_col), model, score_col, DoubleType(), lambda x: pa.array(probability(x, curve)))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept from training for measuring: crc32 of the id as text, modulo 4, is 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents labelled as toxic or not, outside the held-out quarter: doc_id, text, toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(labels) if labels.count() <= SENT_LABELS else labels, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of ``TOXIC_FROM`` on)."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = score(docs, train(training_rows(spark, docs, tables_dir)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
