"""Phrase counts and scores against a plain count of every phrase."""

import os
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from streamtables.llm.phrases import collocations, count_phrases, document_collocations


def brute_counts(rows, longest=3):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def brute_best(rows, longest=3, at_least=10, percent=50, most=2000):
    out = []
    for lang, f in brute_counts(rows, longest).items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inside = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if p in inside and 100 * inside[p] >= percent * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return sorted(out)


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, document_collocations(spark, folder).collect())) == brute_best(rows)


def random_rows():
    draw = random.Random(11)
    words = ["Ab", "ab", "c", "dé", "É", "e\x1cf", "\x85", "g'h"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " .", "?!"]) for _ in range(draw.randrange(60))) for _ in range(300)]
    return [(draw.choice(["x", "y", None, "und"]), t) for t in texts] + [("x", None), ("x", ""), ("y", ".,;"), (None, "ab " * 30_000)]


def test_odd_rows(spark):
    rows = random_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit(1), "phrase": F.lit("clash")}).repartition(3)
    for longest, percent in ((3, 50), (4, 80), (2, 50)):
        got = collocations(docs, longest, at_least=4, inside_percent=percent, most=50)
        assert sorted(map(tuple, got.collect())) == brute_best(rows, longest, 4, percent, 50)


def test_phrases_that_the_sample_lacks_are_found(spark):
    rows = random_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = {(lang, len(p), " ".join(p), n) for lang, f in brute_counts(rows).items() for p, n in f.items() if n >= 4 and p}
    for share in (1, 40, 10**9):  # all documents, a few, practically none
        got = count_phrases(docs, at_least=4, share=share).where("size > 0")
        assert {tuple(r) for r in got.collect()} == want


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
