"""Operators on texts, checked against brute force over whole tables and over odd rows built here."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from streamtables.llm.lines import remove_repeated_lines
from streamtables.llm.near_duplicates import document_groups, near_duplicates
from streamtables.llm.passages import repeated_passages, repeated_passages_removed, without_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def rows_of(spark, path):
    return [(r.doc_id, r.text) for r in spark.read.parquet(path).select("doc_id", "text").collect()]


def brute_passages(rows, passage=50):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in rows}
    for i in sorted(words):
        w = words[i]
        for at in range(len(w) - passage + 1):
            first.setdefault(tuple(w[at : at + passage]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - passage + 1):
            if first[tuple(w[at : at + passage])] < i:
                gone.update(range(at, at + passage))
        kept = " ".join(x for at, x in enumerate(w) if at not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_groups(rows, percent=75):
    sets = {i: shingles(t) for i, t in rows}
    where = {}
    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        common = {}
        for x in s:
            for j in where[x]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def prose(seed, n, kinds=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: shared passages, copies, near copies, a very long text, and texts without words."""
    shared, long = prose(1, 70), prose(2, 60_000, 50_000)
    rows = [
        (1, None), (2, ""), (3, " \t\n\x0b "), (4, "one"), (5, "ONE"), (6, "one two three four"),
        (7, " ".join(prose(3, 30) + shared + prose(4, 30))), (8, "\n".join(shared + prose(5, 10))),
        (9, "  ".join(prose(6, 3) + shared[5:60] + ["x"] + shared[:50])), (10, " ".join(shared[:49])),
        (11, " ".join(long)), (12, " ".join(long[:30_000] + ["changed"] + long[30_001:])), (13, " ".join(long)),
        (14, "same " * 120), (15, "same " * 55), (16, "Äpfel und Birnen \x1f \x85 " * 20), (17, "äpfel und birnen \x1f \x85 " * 20),
    ]
    return rows + [(100 + i, " ".join(prose(7, 60) + prose(8 + i, i % 7))) for i in range(40)]


def test_passages_equal_brute_force(spark, odd_rows):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark.createDataFrame(odd_rows, SCHEMA)).collect()}
    assert got == brute_passages(odd_rows)
    short = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark.createDataFrame(odd_rows, SCHEMA), 10).collect()}
    assert short == brute_passages(odd_rows, 10)


def test_passages_of_whole_table(spark, data_dir):
    got = repeated_passages_removed(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_passages(rows_of(spark, f"{data_dir}/sf0.01/documents.parquet"))
    assert len(got) == len({r.doc_id for r in got})


def test_passages_taken_out_of_texts(spark, odd_rows):
    docs = spark.createDataFrame([(i, t, i * 2) for i, t in odd_rows], "doc_id long, text string, spans long")
    left = {r.doc_id: r for r in without_passages(docs, repeated_passages(docs)).collect()}
    want = brute_passages(odd_rows)
    for i, text in odd_rows:
        assert left[i].spans == i * 2
        assert hashlib.sha256(" ".join(WORD.findall(left[i].text or "")).encode()).hexdigest() == want[i][2]
        assert want[i][1] or left[i].text == text


def test_passages_of_repeated_null_and_missing_rows(spark):
    text = " ".join(prose(1, 60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, "a")], SCHEMA)
    got = {r.doc_id: r.n_removed for r in repeated_passages(docs).collect()}
    assert got == {1: 0, 2: 60, None: 0, 3: 0}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_groups_equal_brute_force(spark, odd_rows):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(odd_rows, SCHEMA)).collect()}
    assert got == brute_groups(odd_rows)


def test_groups_of_whole_table(spark, data_dir):
    got = document_groups(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_groups(rows_of(spark, f"{data_dir}/sf0.01/documents.parquet"))


def test_groups_of_many_near_copies(spark):
    """Nodes with more documents than are compared at once branch, and no link of the chain is lost."""
    base = prose(1, 300, 10_000)
    rows = [(i, " ".join(base[: 40 + i % 220] + prose(i + 50, 3))) for i in range(900)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_groups(rows)


def test_groups_of_repeated_null_and_missing_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (7, "A b c d e f"), (None, "a b c d e f"), (8, None)], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def brute_lines(rows):
    def windows(text):
        filled = [(at, re.sub(r"\s+", " ", line, flags=re.A).strip(" ")) for at, line in enumerate((text or "").split("\n"))]
        filled = [x for x in filled if x[1]]
        return [tuple(zip(*filled[i : i + 3], strict=True)) for i in range(len(filled) - 2)]

    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        for at, lines in windows(text):
            first.setdefault(lines, (i, at))
    out = {}
    for i, text in rows:
        gone = {x for at, lines in windows(text) if first[lines] != (i, at) for x in at}
        out[i] = (text if not gone else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone), len(gone))
    return out


def test_lines_equal_brute_force(spark, data_dir):
    rows = rows_of(spark, f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_lines(rows)


def test_lines_of_odd_rows(spark):
    menu = "home\n\n about \nhelp"
    rows = [(1, menu), (2, f"start\n{menu}\nend"), (3, "home\nabout\nother"), (4, None), (5, ""), (6, "\n\n\n"), (7, "x\n" * 6), (8, "home\nabout\nhelp\nhome\nabout\nhelp")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, gone string").withColumn("row", F.lit(1)).withColumn("lines", F.lit(2))
    got = remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "gone", "row", "lines", "n_lines_removed"]
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in got.collect()} == brute_lines(rows)
    assert {r.gone for r in got.collect()} == {"own"}
    assert remove_repeated_lines(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, menu), (1, menu), (None, menu)], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_lines_removed) for r in remove_repeated_lines(twice).collect()) == [(0, 0), (1, 3), (1, 3)]
