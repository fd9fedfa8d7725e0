"""Groups of words that are spelling variants of a more frequent word.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  The longer word (either one, if they are equally long) is cut
into two disjoint chunks, half a word each; one edit leaves at least one of them
whole.  The other word offers all its grams of that size with their places, and a
chunk is looked up among the grams that are shifted by at most one character.
What the lookup finds is then compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.store import documents, saved

# Letters of words: A to Z, and the Latin-1 range from À to ÿ.
LETTERS = "a-zÀ-ÿ"


def count_words(docs: DataFrame, shortest: int = 5, at_least: int = 3) -> DataFrame:
    """Words of at least ``shortest`` characters that occur ``at_least`` times in ``text``: word, n.

    A word is a longest run of letters, with A to Z in lower case.  A null text has none.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words one edit apart, in both directions: word, n, near, near_n.

    ``words`` has distinct words of two or more characters with their counts ``n``.
    """
    sized = words.select("word", "n", F.length("word").alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    chunks = sized.select(
        F.col("word").alias("whole"), F.col("n").alias("whole_n"), "size",
        F.explode(F.array(F.struct(F.lit(0).alias("at"), F.substr("word", F.lit(1), half).alias("gram")), F.struct((F.col("size") - half).alias("at"), F.right("word", half).alias("gram")))).alias("c"),
    )
    # The other word is as long or shorter by one, so a chunk keeps its place there or moves one to the left.
    chunks = chunks.select("whole", "whole_n", "size", "c.gram", F.explode(F.array("c.at", F.col("c.at") - 1)).alias("at"))
    sides = sized.withColumn("longer", F.explode(F.array("size", F.col("size") + 1))).withColumn("half", F.floor(F.col("longer") / 2).cast("int"))
    grams = sides.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("half")))).select(
        "word", "n", F.col("longer").alias("size"), "at", F.substr("word", F.col("at") + 1, F.col("half")).alias("gram")
    )
    other = (F.length("word") < F.length("whole")) | (F.col("word") < F.col("whole"))
    found = grams.join(chunks, ["gram", "size", "at"]).where(other & (F.levenshtein("word", "whole", 1) == 1))
    pairs = found.select("word", "n", "whole", "whole_n").distinct()
    both = F.explode(F.array(
        F.struct("word", "n", F.col("whole").alias("near"), F.col("whole_n").alias("near_n")),
        F.struct(F.col("whole").alias("word"), F.col("whole_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    ))
    return pairs.select(both.alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every word to the last one: word, root.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so there are no circles and few rounds.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 5, at_least: int = 3, times: int = 2) -> DataFrame:
    """The words of ``text`` with the more frequent word that each is a variant of.

    Returns word, form (the most frequent near word, if it is at least ``times``
    as frequent, which must be 2 or more; the first in code-point order of equal
    ones; else null), root (the last word that forms lead to, or the word itself), n (its count), n_near
    (how many words are near) and form_n.  Null and empty texts have no words,
    repeated rows all count, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = saved(count_words(docs, shortest, at_least), "word-counts")
    nearest = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    counts = F.when(-F.col("best.less") >= F.col("n") * times, F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))
    near = saved(nearest.select("word", "n_near", counts.alias("f")).select("word", "n_near", "f.*"), "near-words")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(documents(spark, tables_dir))
