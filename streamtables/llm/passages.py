"""Removal of long passages that an earlier document already holds.

A passage is a run of 50 words.  From every such run a shorter phrase is chosen
by its content alone, so equal runs choose equal phrases, and phrases that only
one document has rule most of the corpus out.  The recurring phrases of each
shard of documents are compiled into an Aho-Corasick automaton, and its
documents are streamed through it to find every place where a passage may
repeat.  The passages at those places are then compared across the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.store import documents, map_arrow, saved
from streamtables.llm.words import Words, split_words, text_of_word

PASSAGE = 50
PHRASE = 10


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _phrases(words: Words, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every passage the phrase in it with the smallest hash: text, first word and hash, each phrase once."""
    span = passage - PHRASE + 1
    none = np.zeros(0, dtype=np.int64)
    if len(words.hashes) < passage:
        return none, none, none.astype(np.uint64)
    grams = words.grams(PHRASE, seed=3)
    least, width = grams, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    n = len(grams) - passage + 1
    least = np.minimum(least[:n], least[span - width : span - width + n])
    text = text_of_word(words, n)
    inside = np.arange(n) + passage <= words.bounds[text + 1]
    # The phrase that a passage chose is the next one with that hash.
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    offsets = np.argmax(grams[start[:, None] + np.arange(span)] == least[start, None], axis=1) if len(start) else none
    return text[start], start + offsets, least[start]


def _survey(passage: int):
    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Per document: its number of words, their digest, and the hashes of its phrases."""
        for words in split_words(batch["text"]):
            text, _, key = _phrases(words, passage)
            n = len(words.bounds) - 1
            cuts = np.searchsorted(text, np.arange(n + 1))
            phrases = [np.unique(key[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            columns = [
                batch["doc_id"].slice(words.first, n),
                pa.array(np.diff(words.bounds)),
                pa.array([_digest(words.word_bytes(i)) for i in range(n)]),
                pa.array(phrases, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "digest", "phrases"])

    return over


def _locate(passage: int):
    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Hashes of all passages that hold a recurring phrase, with document and first word."""
        recurring, ids, digests = batch["recurring"], batch["doc_id"].to_numpy(), batch["digest"].to_pylist()
        for words in split_words(batch["text"]):
            _, at, key = _phrases(words, passage)
            n = len(words.bounds) - 1
            wanted = recurring.slice(words.first, n).flatten().to_numpy().view(np.uint64)
            # One character per word makes a phrase a short string.
            letters = ((words.hashes & np.uint64(0x7FFF)) + np.uint64(0x4000)).astype("<u2").tobytes().decode("utf-16-le")
            automaton = ahocorasick.Automaton()
            for start in at[np.isin(key, wanted)].tolist():
                automaton.add_word(letters[start : start + PHRASE], True)
            if not len(automaton):
                continue
            automaton.make_automaton()
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for i, (start, end) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                if end - start < passage or _digest(words.word_bytes(i)) != digests[words.first + i]:
                    continue
                found = np.array([last for last, _ in automaton.iter(letters[start:end])], dtype=np.int64) + start - PHRASE + 1
                np.add.at(change, np.maximum(found - (passage - PHRASE), start), 1)
                np.add.at(change, np.minimum(found, end - passage) + 1, -1)
            at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            text = text_of_word(words, len(words.hashes))[at]
            columns = [
                words.grams(passage, seed=1)[at].view(np.int64),
                words.grams(passage, seed=2)[at].view(np.int64),
                ids[words.first + text],
                (at - words.bounds[text]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["h1", "h2", "doc_id", "at"])

    return over


def _cut(passage: int):
    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Spans of words that the repeated passages cover, and the digest of the other words."""
        rows = []
        for doc_id, text, whole, starts in zip(*[batch[c].to_pylist() for c in ("doc_id", "text", "digest", "starts")], strict=True):
            words = (text or "").encode().split()
            if _digest(words) != whole:
                continue
            spans: list[list[int]] = []
            for start in sorted(starts):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = start + passage
                else:
                    spans.append([start, start + passage])
            kept, last = [], 0
            for start, end in spans:
                kept += words[last:start]
                last = end
            kept += words[last:]
            rows.append((doc_id, spans, len(words) - len(kept), _digest(kept)))
        kinds = [pa.int64(), pa.list_(pa.list_(pa.int32())), pa.int64(), pa.string()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "n_removed", "kept"])

    return over


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Words of each document that lie in a passage which also starts in a document with a smaller id.

    Needs ``doc_id`` and ``text``; returns a row per id: ``doc_id``,
    ``n_words``, ``n_removed``, ``spans`` (first word and the word after the
    last of each removed run) and ``kept_sha256`` of the other words, joined by
    single spaces.  Passages are judged on the texts as given.  A null text has
    no words.  If an id repeats with other texts, one of them counts.  Rows with
    a null id lose nothing and count for no other document.
    """
    if passage < PHRASE:
        raise ValueError(f"a passage has at least {PHRASE} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = map_arrow(docs, _survey(passage), "doc_id long, n_words long, digest string, phrases array<long>")
    survey = saved(survey.groupBy("doc_id").agg(F.min(F.struct("digest", "n_words", "phrases")).alias("s")).select("doc_id", "s.*"), "phrases")
    # A later copy of a whole document goes entirely and tells nothing new about the others.
    long = survey.where((F.col("n_words") >= passage) & F.col("doc_id").isNotNull())
    originals = long.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    phrases = long.join(originals.select("doc_id"), "doc_id").select("doc_id", F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    affected = phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("phrase").alias("recurring"))
    texts = saved(docs.join(affected.join(survey.select("doc_id", "digest"), "doc_id"), "doc_id"), "recurring-texts")
    places = map_arrow(texts, _locate(passage), "h1 long, h2 long, doc_id long, at int")
    firsts = places.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("h1", "h2", "first")
    later = places.join(firsts, ["h1", "h2"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_set("at").alias("starts"))
    cut = map_arrow(texts.select("doc_id", "text", "digest").join(later, "doc_id"), _cut(passage), "doc_id long, spans array<array<int>>, n_removed long, kept string")
    cut = cut.dropDuplicates(["doc_id"])
    copies = long.select("doc_id").join(originals.select("doc_id"), "doc_id", "left_anti").withColumn("copy", F.lit(True))
    whole = F.array(F.array(F.lit(0), F.col("n_words").cast("int")))
    return survey.join(cut, "doc_id", "left").join(copies, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), whole).otherwise(F.coalesce("spans", F.array().cast("array<array<int>>"))).alias("spans"),
        F.when(F.col("copy"), F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"),
    )


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the words of ``spans`` taken out of ``text``; changed texts have single spaces."""
    spans = found.where("n_removed > 0").select(F.col("doc_id").alias("found_id"), "spans")
    joined = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("found_id"), "left")
    words = F.split(F.regexp_replace(F.col("row.text"), "^[ \\t-\\r]+|[ \\t-\\r]+$", ""), "[ \\t-\\r]+")
    gone = F.flatten(F.transform("spans", lambda s: F.sequence(s[0], s[1] - 1)))
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size("words") - 1), gone), lambda i: F.get("words", i)), " ")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(kept)
    return joined.withColumn("words", words).select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed, kept_sha256."""
    return repeated_passages(documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")
