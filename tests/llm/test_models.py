"""Scores, mixes, shards and tokens."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtables.llm import toxicity
from streamtables.llm.mixing import mix_sources
from streamtables.llm.pieces import best_pieces, decode, encode, load_pieces
from streamtables.llm.quality import document_quality, site_quality
from streamtables.llm.sharding import assign_shards, lookup_table
from streamtables.llm.toxicity import document_toxicity, score, train


def area(scores, marks):
    """Chance that a marked row scores above an unmarked one."""
    good, bad = scores[marks == 1], scores[marks == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2).item()


def test_toxicity_of_unseen_documents(spark, data_dir):
    got = document_toxicity(spark, f"{data_dir}/sf0.1")
    assert got.count() == spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").count()
    assert got.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.3)").isEmpty()
    seen = got.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out and toxic is not null").toPandas()
    toxic = seen["toxic"].to_numpy()
    assert area(seen["score"].to_numpy(), toxic) > 0.95
    hit = (seen["predicted"] == 1) & (toxic == 1)
    assert hit.sum() / max(1, (toxic == 1).sum()) > 0.85 and hit.sum() / max(1, seen["predicted"].sum()) > 0.85


def test_toxicity_of_odd_rows(spark):
    rows = [(i, "you rotten fool " * 5 if i % 3 == 0 else "a calm and sunny day " * 5, int(i % 3 == 0)) for i in range(300)]
    model = train(spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you rotten fool"), (4, "sunny day"), (5, "sunny day " * 50_000)], "score long, text string")
    got = {r.score: r.p for r in score(docs, model, "p").collect()}
    assert got[3] > 0.5 > got[4] and got[1] == got[2] and got[5] < 0.5
    assert score(docs, model).columns == ["text", "score"]
    nothing = train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert all(0 <= r.p <= 1 for r in score(docs, nothing, "p").collect())


def test_toxicity_counts_all_labelled_texts(spark, monkeypatch):
    """An expression in few of many labelled texts is learned, whether its ratio is held in memory or joined."""
    # Texts made up for the test.
    rows = [(i, "you vile toad " * 9 if i % 50 == 0 else "you rotten fool " * 9 if i % 3 == 0 else "a calm and sunny day " * 9, int(i % 50 == 0 or i % 3 == 0)) for i in range(3000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "vile toad"), (2, "sunny day"), (2, "sunny day"), (3, None), (4, "vile toad on a sunny day")], "doc_id long, text string")
    held = sorted((r.doc_id, r.score) for r in score(docs, train(labelled, 500)).collect())
    assert held[0][1] > 0.5 > held[1][1]
    monkeypatch.setattr(toxicity, "HELD_RATIOS", 0)
    joined = sorted((r.doc_id, r.score) for r in score(docs, train(labelled, 500)).collect())
    assert [i for i, _ in joined] == [i for i, _ in held]
    assert [p for _, p in joined] == pytest.approx([p for _, p in held])


def test_quality_of_unseen_documents(spark, data_dir):
    got = document_quality(spark, f"{data_dir}/sf0.1")
    assert got.count() == spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").count()
    unseen = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2 and quality is not null")
    seen = got.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where(unseen).toPandas()
    assert area(seen["score"].to_numpy(), seen["quality"].to_numpy()) > 0.85


def test_small_sites_shrink_toward_their_parents(spark):
    rows = [("big", "a", 0.9)] * 200 + [("big", "b", 0.1)] + [("small", None, 0.1)] + [(None, None, 0.5)]
    evidence = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, host string, path string, evidence double")
    got = {(r.host, r.path): r for r in site_quality(evidence).collect()}
    total = sum(r[2] for r in rows) / len(rows)
    host = (200 * 0.9 + 0.1 + 20 * total) / 221
    assert got["big", "b"].path_rate == pytest.approx((0.1 + 20 * host) / 21)
    assert got["small", None].host_rate == pytest.approx((0.1 + 20 * total) / 21)
    assert site_quality(evidence).count() == len(rows)
    assert site_quality(evidence.limit(0)).count() == 0


def test_mix_meets_weights_and_keeps_rows_whole(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 20 else "small" if i % 40 else None, i) for i in range(20_000)] + [(90_000, None, "big", 0), (90_001, "", "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block long")
    mixed = mix_sources(docs, evenness=0.8, max_repeats=30).cache()
    words = F.regexp_count("text", F.lit("\\S+"))
    got = {r.source: r for r in mixed.groupBy("source").agg(F.sum(words).alias("n"), F.first("mix_weight").alias("w"), F.max("mix_pass").alias("most")).collect()}
    total = docs.agg(F.sum(words)).first()[0]
    assert set(got) == {"big", "small", None}
    for r in got.values():
        assert 0 <= r.w * total - r.n <= 9 and r.most <= 31
    weights = np.array([r.w for r in got.values()])
    assert weights.sum() == pytest.approx(1) and -(weights * np.log(weights)).sum() >= 0.8 * np.log(3) * 0.999
    limited = mix_sources(docs, evenness=0.8, max_repeats=6)
    assert limited.agg(F.max("mix_pass")).first()[0] == 6
    # Every use of a document but the last belongs to a whole pass over its source.
    uses = Counter((r.source, r.n) for r in mixed.where("text != ''").groupBy("source", "doc_id").agg(F.count("*").alias("n")).collect())
    for source in got:
        assert len({n for s, n in uses if s == source}) <= 2
    assert mix_sources(docs.limit(0)).count() == 0
    assert mixed.columns == ["doc_id", "text", "source", "block", "mix_pass", "mix_block", "mix_weight"]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    owners = lookup_table(names, 1009)
    assert set(np.bincount(owners)) <= {50, 51}
    fewer = lookup_table(names[:-1], 1009)
    assert (owners[owners < 19] != fewer[owners < 19]).mean() < 0.2
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "doc_id long, shard string")
    got = assign_shards(docs, "doc_id", names, 1009).collect()
    assert len(got) == 4 and len({r.slot for r in got}) == 2
    assert assign_shards(docs.limit(0), "doc_id", names, 1009).count() == 0
    with pytest.raises(ValueError, match="prime"):
        lookup_table(names, 1000)


def test_texts_come_back_from_their_tokens(spark, data_dir):
    odd = [None, "", " ", "   a  b ", "▁ a▁b", "\n\t\r\n", "naïve 東京 🚀🚀 \x00\x01", "a" * 3000, " " * 200, "é é"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, tokens int")
    docs = docs.select("doc_id", "text").union(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text"))
    got = decode(encode(docs)).cache()
    assert got.where("decoded != coalesce(text, '') or n_tokens != size(tokens)").isEmpty()
    assert got.count() == docs.count()
    assert encode(docs.limit(0)).count() == 0


def test_pieces_are_the_most_probable(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = load_pieces(file.read())
    by_text = {}
    for at, i in enumerate(pieces.ids.tolist()):
        by_text[pieces.texts[i].as_py().decode().replace(" ", "▁")] = pieces.scores[at]
    for word in ("▁internationally", "▁unbelievable", "▁streaming", "▁a", "▁zzzqqq"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[start] + by_text[word[start:end]] for start in range(end) if word[start:end] in by_text))
        sizes, chosen = best_pieces(np.array([[ord(c) for c in word]]), pieces)
        assert pieces.scores[chosen[0][sizes[0] > 0]].sum() == pytest.approx(best[-1])
