"""Phrases whose words occur together more often than apart, counted exactly.

A phrase can only be frequent if all shorter phrases in it are.  So a sample of
the documents proposes phrases, and one pass over all documents counts those
together with their border: phrases that were not proposed although all their
parts were.  Border phrases are many and mostly rare, so they are counted by hash
alone.  Another pass counts those that may be frequent in full, and with them
the longer phrases that they are part of, until no new ones turn up.

The proposed phrases are kept as bits in a table of fixed size.  Two phrases may
share a bit, which only makes a pass count more than it needs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.llm.store import documents, saved
from streamtables.llm.words import mix, rolling, split_words, text_of_word

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\f\r"))
_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b"\t "))
# The first so many bits of a phrase's hash are its place in the table of proposed phrases: 16 MB.
PLACE_BITS = 27
NO_LANG = "und"


class _Phrases:
    """The phrases of a slice of texts: which stand where, and their hashes by number of words."""

    def __init__(self, words, langs: np.ndarray, longest: int):
        n = len(words.starts)
        self.words, self.text = words, text_of_word(words, n)
        breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])[words.starts]
        self.follows = np.zeros(n, dtype=bool)  # the next word stands in the same piece of text
        self.follows[:-1] = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])
        salt = langs[words.first + self.text] if n else np.zeros(0, dtype=np.uint64)
        self.hashes = [mix(rolling(words.hashes, size, size) ^ salt) for size in range(1, longest + 1)]
        self.stands = [np.ones(n, dtype=bool)]
        for size in range(2, longest + 1):
            longer = np.zeros(n, dtype=bool)
            longer[: n - size + 1] = self.stands[-1][: n - size + 1] & self.follows[size - 2 : n - 1]
            self.stands.append(longer)

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at the given words, joined by one space."""
        if not hasattr(self, "_joined"):
            lengths = self.words.ends - self.words.starts + 1
            self._places = np.concatenate([[0], np.cumsum(lengths)])
            self._joined = np.append(self.words.data, np.uint8(32))[_ranges(self.words.starts, lengths)]
            self._joined[self._places[1:] - 1] = 32
        lengths = self._places[at + size] - self._places[at] - 1
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(self._joined[_ranges(self._places[at], lengths)]))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + lengths[i] - 1`` of all i, end to end."""
    upto = np.cumsum(lengths)
    return np.repeat(starts - upto + lengths, lengths) + np.arange(upto[-1] if len(upto) else 0)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that only a part's texts are held in another form."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _slices(rows: pa.RecordBatch, longest: int) -> Iterator[_Phrases]:
    names = rows["lang"].dictionary_encode()
    known = np.array([int.from_bytes(n.encode()[:8].ljust(8), "little") + len(n) for n in names.dictionary.to_pylist()], dtype=np.uint64)
    langs = mix(known)[names.indices.to_numpy()]
    for words in split_words(rows["text"], lower=True, word_bytes=_WORD):
        yield _Phrases(words, langs, longest)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - PLACE_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _table(hashes: DataFrame, bits: np.ndarray | None = None) -> np.ndarray:
    """The table of proposed phrases with the phrases of column ``h`` added; at most 2**21 rows reach the driver."""
    place = F.shiftrightunsigned("h", 64 - PLACE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {64 - PLACE_BITS}) & 63 as int))")
    words = hashes.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (PLACE_BITS - 6), dtype=np.uint64) if bits is None else bits.copy()
    table[words["at"].to_numpy()] |= words["bits"].to_numpy().astype(np.uint64)
    return table


def _proposed(docs: DataFrame, share: int, longest: int) -> DataFrame:
    """Hashes of the phrases that occur at least twice in about one of ``share`` documents."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            for slice_ in _slices(rows, longest):
                found, n = np.unique(np.concatenate([h[s] for h, s in zip(slice_.hashes, slice_.stands, strict=True)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["h", "n"])

    return docs.sample(1 / share, seed=1).mapInArrow(over, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where("n > 1")


def _counted(docs: DataFrame, tables: list[Broadcast], longest: int, at_least: int, border: bool = False) -> DataFrame:
    """One pass over all documents: name (language, tab, phrase), h, n.

    Looks at phrases whose parts are all in the last of ``tables``.  The first
    pass counts those in the table by name or, for ``border``, the others by hash
    alone (name is null); the phrase of no words stands for the words of a language.  Later
    passes count by name what the table before did not lead to, and the second
    one also what the first has only counted by hash.
    """
    n_pass, now, earlier = len(tables) - 1, tables[-1], tables[-2] if len(tables) > 1 else None

    def wanted(s: _Phrases, size: int) -> np.ndarray:
        """First words of the phrases to count, all occurrences."""
        at, own = np.flatnonzero(s.stands[size - 1]), s.hashes[size - 1]
        led = np.ones(len(at), dtype=bool)
        if size > 1:
            parts = s.hashes[size - 2]
            at = at[_has(now.value, parts[at]) & _has(now.value, parts[at + 1])]
            led = _has(earlier.value, parts[at]) & _has(earlier.value, parts[at + 1]) if n_pass else led
        if not n_pass:
            return at
        return at[~led | (_has(now.value, own[at]) & ~_has(earlier.value, own[at]))] if n_pass == 1 else at[~led]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            for s in _slices(rows, longest):
                langs = rows["lang"].slice(s.words.first, len(s.words.bounds) - 1)
                if not n_pass and not border:
                    yield _batch(pc.binary_join_element_wise(langs, "", "\t"), np.zeros(len(langs), dtype=np.uint64), np.diff(s.words.bounds))
                for size in range(1, longest + 1):
                    at = wanted(s, size)
                    hashes, one, n = np.unique(s.hashes[size - 1][at], return_index=True, return_counts=True)
                    named = np.ones(len(n), dtype=bool) if n_pass else _has(now.value, hashes)
                    if border:
                        yield _batch(pa.nulls(int((~named).sum()), pa.string()), hashes[~named], n[~named])
                    else:
                        first = at[one[named]]
                        yield _batch(pc.binary_join_element_wise(langs.take(pa.array(s.text[first])), s.texts(first, size), "\t"), hashes[named], n[named])

    rows = docs.mapInArrow(over, "name string, h long, n long")
    if border:  # Rare phrases hardly repeat within a task, so they are only added up after the shuffle.
        return rows.select("h", "n").repartition("h").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)
    return rows.groupBy("name", "h").agg(F.sum("n").alias("n")).where((F.col("n") >= at_least) | F.col("name").endswith("\t"))


def _batch(names: pa.Array, hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([names, pa.array(hashes.astype(np.int64)), pa.array(n.astype(np.int64))], ["name", "h", "n"])


def count_phrases(docs: DataFrame, longest: int = 3, at_least: int = 10, share: int = 8) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``at_least`` times in a language: lang, size, phrase, n.

    Needs ``text`` and ``lang``; a null language counts as 'und' and a null text as
    empty.  Words are compared with A to Z in lower case and stand in one piece,
    that is without a line break or one of ``.,;:!?`` between them.  The row of size
    0 holds the number of words of the language.  About one of ``share`` documents
    proposes phrases; the counts do not depend on it.
    """
    docs = docs.select(F.coalesce(F.col("lang"), F.lit(NO_LANG)).alias("lang"), "text")
    share_out = docs.sparkSession.sparkContext.broadcast
    tables, counts = [share_out(_table(_proposed(docs, share, longest)))], None
    phrase = F.substring_index("name", "\t", -1)
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    lang = F.substr("name", F.lit(1), F.length("name") - F.length(phrase) - 1)
    while True:
        found = saved(_counted(docs, tables, longest, at_least), "phrase-counts")
        named = found.select(lang.alias("lang"), size.alias("size"), phrase.alias("phrase"), "n", "h")
        counts = named if counts is None else counts.unionByName(named)
        new = _counted(docs, tables, longest, at_least, border=True) if len(tables) == 1 else named.where(F.col("size") < longest)
        more = _table(new, tables[-1].value)
        if np.array_equal(more, tables[-1].value):
            return counts.drop("h")
        tables = [*tables, share_out(more)]


# ---------------------------------------------------------------- scores


def _with_count(parts: DataFrame, counts: DataFrame, at_most: int = 4096) -> DataFrame:
    """Add ``n``, the count of ``part``.

    Very common phrases would be looked up in one task.  No more than ``at_most``
    phrases of a length can each make up that share of all words, so these are broadcast.
    """
    total = counts.where("size = 0").agg(F.sum("n")).first()[0] or 0
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "n")
    common = F.broadcast(known.where(F.col("n") * at_most >= total))
    rest = parts.join(common.select("lang", "part"), ["lang", "part"], "left_anti")
    return parts.join(common, ["lang", "part"]).unionByName(rest.join(known, ["lang", "part"]))


def _joined(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, inside_percent: int = 50, most: int = 2000, share: int = 8) -> DataFrame:
    """Each language's ``most`` best phrases: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts that a cut leaves, ``n`` all
    words of the language.  The score is a million times a * a / (l * r), rounded
    down, at the cut where it is lowest (the first of equal ones).  A phrase that
    mostly occurs inside a longer one, in at least ``inside_percent`` per cent of its
    places, is left out.  Ties go to the more frequent phrase, then to the first in
    byte order.  See :func:`count_phrases` for words, nulls and the other
    parameters.  Repeated rows all count; other columns are ignored.
    """
    counts = count_phrases(docs, longest, at_least, share)
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    first, rest = _joined(F.col("words"), 1, F.col("cut")), _joined(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut"))
    parts = cuts.select(
        "lang", "phrase", F.explode(F.array(F.struct(F.col("cut"), F.lit("l").alias("side"), first.alias("part")), F.struct(F.col("cut"), F.lit("r").alias("side"), rest.alias("part")))).alias("p")
    ).select("lang", "phrase", "p.*")
    facts = _with_count(parts, counts).drop("part").unionByName(phrases.select("lang", "phrase", F.lit(0).alias("cut"), F.lit("a").alias("side"), F.col("a").alias("n")))
    for size in range(2, longest):  # of the phrases inside longer ones
        inner = phrases.where(F.col("size") > size).select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)).alias("start"))
        longer = inner.select("lang", _joined(F.col("words"), F.col("start"), size).alias("phrase"), F.lit(0).alias("cut"), F.lit("longer").alias("side"), F.col("a").alias("n"))
        facts = facts.unionByName(longer)

    def fact(side: str, cut: int = 0) -> Column:
        return F.max(F.when((F.col("side") == side) & (F.col("cut") == cut), F.col("n")))

    known = facts.groupBy("lang", "phrase").agg(
        fact("a").alias("a"), fact("longer").alias("longer"), *[fact(side, cut).alias(f"{side}{cut}") for cut in range(1, longest) for side in "lr"]
    ).where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent))
    exact = "(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l{0} as decimal(15)) * cast(r{0} as decimal(15)))"
    ways = [F.when(F.col(f"l{c}").isNotNull(), F.struct(F.expr(exact.format(c)).alias("score"), F.lit(c).alias("cut"), F.col(f"l{c}").alias("l"), F.col(f"r{c}").alias("r"))) for c in range(1, longest)]
    scored = known.select("lang", "phrase", "a", F.array_min(F.array(*ways)).alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "w.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two or three words in the documents, by language."""
    return collocations(documents(spark, tables_dir))
