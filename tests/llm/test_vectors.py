"""Searches over vectors, checked against all products."""

import math

import numpy as np
from pyspark.sql import functions as F

from streamtables.llm.neighbours import nearest_embeddings, nearest_neighbours
from streamtables.llm.top_products import top_embeddings, top_products

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, path):
    rows = spark.read.parquet(path).select("vec_id", "embedding").collect()
    return {r.vec_id: r.embedding for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}


def best(scores, ids, own, k):
    order = np.lexsort((ids, -scores))
    return [int(ids[i]) for i in order if ids[i] != own][:k]


def test_top_products_are_exact(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        vectors = table(spark, f"{data_dir}/{folder}/embeddings.parquet")
        ids = np.array(sorted(vectors))
        v = np.floor(np.array([vectors[i] for i in ids.tolist()], dtype=float) * 64).astype(np.int64)
        got = {}
        for r in top_embeddings(spark, f"{data_dir}/{folder}").orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert set(got) == {i for i in vectors if i % 20 == 0}
        for at in np.flatnonzero(ids % 20 == 0):
            scores = v @ v[at]
            want = best(scores, ids, ids[at], 20)
            assert got[int(ids[at])] == [(i, int(scores[np.searchsorted(ids, i)])) for i in want]


def test_top_products_with_ties_and_few_rows(spark):
    rows = [(i, [1, 2]) for i in range(30)] + [(50, [0, 0]), (51, [-5, 1])]
    got = top_products(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") % 25 == 0, k=3).orderBy("query_id", "rank")
    assert [(r.query_id, r.vec_id, r.score) for r in got.collect()] == [(0, 1, 5), (0, 2, 5), (0, 3, 5), (25, 0, 5), (25, 1, 5), (25, 2, 5), (50, 0, 0), (50, 1, 0), (50, 2, 0)]
    one = spark.createDataFrame([(0, [1, 2])], "vec_id long, v array<long>")
    assert top_products(one, F.lit(True), k=3).count() == 0
    assert top_products(one.limit(0), F.lit(True), k=3).count() == 0


def test_nearest_neighbours_recall(spark, data_dir):
    vectors = {i: v for i, v in table(spark, f"{data_dir}/sf0.1/embeddings.parquet").items() if any(v)}
    ids = np.array(sorted(vectors))
    v = np.array([vectors[i] for i in ids.tolist()], dtype=float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    got = {}
    for r in nearest_embeddings(spark, f"{data_dir}/sf0.1").orderBy("query_id", "rank").collect():
        assert abs(r.score - v[np.searchsorted(ids, r.query_id)] @ v[np.searchsorted(ids, r.vec_id)]) < 1e-12
        got.setdefault(r.query_id, []).append(r.vec_id)
    asked = [int(i) for i in ids if i % 50 == 0]
    assert set(got) == set(asked) and all(len(x) == 5 for x in got.values())
    found = [len(set(got[i]) & set(best(v @ v[np.searchsorted(ids, i)], ids, i, 5))) for i in asked]
    assert sum(found) >= 0.9 * 5 * len(asked)


def test_nearest_neighbours_among_almost_equal_vectors(spark):
    random = np.random.default_rng(3)
    v = (random.normal(size=16) + random.normal(size=(5000, 16)) * 1e-4).astype(np.float32)
    table = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())], SCHEMA)
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=5).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    v = v.astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    found = [len(got[i] & set(best(v @ v[i], np.arange(len(v)), i, 5))) for i in range(0, len(v), 100)]
    assert sum(found) >= 0.9 * 5 * len(found), sum(found) / 5 / len(found)


def test_nearest_neighbours_of_odd_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(12)] + [(20, [2.0, 4.0]), (21, [-1.0, 0.0]), (22, None), (23, [0.0, 0.0]), (24, [None, 1.0]), (25, [float("nan"), 1.0]), (26, [float("inf"), 1.0]), (27, [])]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 21, 22, 23), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3), (21, 0), (21, 1), (21, 2)]
    few = spark.createDataFrame(rows[:1], SCHEMA)
    assert nearest_neighbours(few, F.lit(True), k=3).count() == 0
    assert nearest_neighbours(few.limit(0), F.lit(True), k=3).count() == 0
