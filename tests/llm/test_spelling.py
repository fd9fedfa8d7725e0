"""Spelling variants against a plain search of all words one edit away."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtables.llm.spelling import document_spelling_variants, spelling_variants


def brute_variants(texts, shortest=5, at_least=3, times=2):
    n = Counter()
    for t in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        n.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= shortest)
    n = {w: c for w, c in n.items() if c >= at_least}
    letters = sorted({c for w in n for c in w})
    form, near = {}, {}
    for w in n:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = sorted((-n[x], x) for x in edits if x in n and x != w)
        if near[w] and -near[w][0][0] >= times * n[w]:
            form[w] = near[w][0][1]
    out = []
    for w in sorted(n):
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return out


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
    assert sorted(map(tuple, document_spelling_variants(spark, folder).collect())) == brute_variants(texts)


def test_odd_words_ties_and_chains(spark):
    draw = random.Random(5)
    # Words over few letters have many neighbours; their counts double, so that forms lead on to other forms.
    texts = [" ".join(["".join(draw.choices("abé", k=draw.randrange(2, 8)))] * draw.choice([1, 2, 4, 8, 16])) for _ in range(1500)]
    texts += [None, "", "12 !", "ABCDE÷abcde×", "x" * 100_000, *["chains chain chai " * 3, "chainz " * 40, "chainzz " * 90]]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    for shortest, times in ((5, 2), (2, 3)):
        got = sorted(map(tuple, spelling_variants(docs, shortest, 3, times).collect()))
        assert got == brute_variants(texts, shortest, 3, times)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_empty_table_and_wrong_ratio(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs.withColumn("n", F.lit(1)), times=1)
