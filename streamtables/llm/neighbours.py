"""Approximate nearest neighbours by cosine: a neighbour graph and a greedy search in it.

The graph starts from groups of vectors that random directions put together.
Then, again and again, the neighbours of each vector are compared with each
other, since a neighbour's neighbour is likely to be a neighbour (NN-descent).
A query walks the graph from its own place, always on from the nearest vectors
it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamtables.llm.store import saved
from streamtables.llm.vectors import dot, matrix, usable, whole_groups

DEGREE = 24
# Groups per vector that the graph starts from, and their size.
STARTS = 4
GROUP = 128
ROUNDS = 5
# Neighbours, to and from, of one vector that are compared with each other.
MEETING = 48
# Better neighbours that one vector takes from one such comparison.
NEWS = 4
# Vectors that a query keeps in sight, and how many it goes on from in a step.
BEAM = 256
STRIDE = 64
STEPS = 12


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.maximum(np.sqrt((v * v).sum(axis=1, keepdims=True)), 1e-300)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each start, a code of the sides on which a vector lies of random planes; near vectors have near codes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        v = _unit(matrix(pa.chunked_array([batch["v"]]), np.float64))
        planes = np.random.Generator(np.random.PCG64(5)).normal(size=(STARTS, v.shape[1], 40))
        for start in range(STARTS):
            code = ((v @ planes[start]) > 0) @ (1 << np.arange(39, -1, -1, dtype=np.int64))
            columns = [pa.array(np.full(len(v), start)), pa.array(code), batch["id"], batch["v"]]
            yield pa.RecordBatch.from_arrays(columns, ["start", "code", "id", "v"])


def _products(v: np.ndarray) -> np.ndarray:
    """Cosines of unit vectors, in double precision: those of almost equal vectors differ in late digits only."""
    products = v @ v.T
    np.fill_diagonal(products, -2)
    return products


def _pairs(ids: list[np.ndarray], others: list[np.ndarray], near: list[np.ndarray]) -> pa.RecordBatch:
    parts = [np.concatenate(x) if x else np.zeros(0) for x in (ids, others, near)]
    return pa.RecordBatch.from_arrays([pa.array(parts[0].astype(np.int64)), pa.array(parts[1].astype(np.int64)), pa.array(parts[2].astype(np.float64))], ["id", "other", "near"])


def _first_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest vectors within each run of GROUP rows."""
    for batch in batches:
        found: tuple[list, list, list] = ([], [], [])
        n = batch.num_rows
        ids, v = batch["id"].to_numpy(), _unit(matrix(pa.chunked_array([batch["v"]]), np.float64)) if n else None
        for i in range(0, n, GROUP):
            some = slice(max(0, min(i, n - GROUP)), i + GROUP)
            products = _products(v[some])
            k = min(DEGREE // 2, len(products) - 1)
            best = np.argsort(-products, axis=1)[:, :k]
            found[0].append(np.repeat(ids[some], k))
            found[1].append(ids[some][best].ravel())
            found[2].append(np.take_along_axis(products, best, axis=1).ravel())
        yield _pairs(*found)


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The DEGREE nearest distinct neighbours of each id."""
    for table, edges in whole_groups(batches, "id"):
        ids, others, near = (table[c].to_numpy() for c in ("id", "other", "near"))
        order = np.lexsort((-near, others, ids))
        ids, others, near = ids[order], others[order], near[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (others[1:] != others[:-1]))
        ids, others, near = ids[new], others[new], near[new]
        order = np.lexsort((others, -near, ids))
        ids, others, near = ids[order], others[order], near[order]
        first = np.searchsorted(ids, ids)
        keep = np.arange(len(ids)) - first < DEGREE
        yield _pairs([ids[keep]], [others[keep]], [near[keep]])


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the neighbours of each vector with each other; each takes the NEWS best that beat its worst neighbour."""
    for table, edges in whole_groups(batches, "centre"):
        ids, worst, v = table["id"].to_numpy(), table["worst"].to_numpy(), _unit(matrix(table["v"], np.float64))
        found: tuple[list, list, list] = ([], [], [])
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if end - start < 2:
                continue
            products = _products(v[start:end])
            some = ids[start:end]
            k = min(NEWS, len(some) - 1)
            best = np.argpartition(-products, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(products, best, axis=1)
            row, column = np.nonzero(near > worst[start:end, None])
            found[0].append(some[row])
            found[1].append(some[best[row, column]])
            found[2].append(near[row, column])
        yield _pairs(*found)


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """About the DEGREE nearest neighbours of every vector: ``id``, ``other``, ``near`` (cosine).

    ``vectors`` has distinct ``id`` and ``v`` of equal length.
    """
    placed = saved(vectors.mapInArrow(_places, f"start long, code long, id long, v {vectors.schema['v'].dataType.simpleString()}"), "vector-places")
    pair = "id long, other long, near double"

    def merge(pairs: DataFrame) -> DataFrame:
        return saved(pairs.repartition("id").sortWithinPartitions("id").mapInArrow(_nearest, pair), "neighbours")

    graph = merge(placed.repartitionByRange("start", "code", "id").sortWithinPartitions("start", "code").mapInArrow(_first_neighbours, pair))
    for turn in range(ROUNDS):
        worst = graph.groupBy("id").agg(F.when(F.count("*") >= DEGREE, F.min("near")).otherwise(F.lit(-2.0)).alias("worst"))
        members = graph.select(F.col("id").alias("centre"), F.col("other").alias("id")).union(graph.select(F.col("other").alias("centre"), "id")).distinct()
        draw = F.row_number().over(Window.partitionBy("centre").orderBy(F.xxhash64("id", "centre", F.lit(turn))))
        members = members.withColumn("draw", draw).where(F.col("draw") <= MEETING).drop("draw")
        met = members.join(vectors.select("id", "v").join(worst, "id"), "id").select("centre", "id", "worst", "v")
        news = met.repartition("centre").sortWithinPartitions("centre").mapInArrow(_introduce, pair)
        graph = merge(graph.union(news))
    return graph


def search(vectors: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """The BEAM nearest vectors that each query (an ``id`` of the graph) finds: ``query``, ``id``, ``score``."""
    unit = vectors.select("id", "v", F.sqrt(dot("v", "v")).alias("norm"))
    asked = unit.join(queries.select("id"), "id").select(F.col("id").alias("query"), F.col("v").alias("query_v"), F.col("norm").alias("query_norm"))
    roads = saved(graph.select("id", "other").union(graph.select("other", "id")).distinct(), "roads")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    seen = asked.select("query", F.col("query").alias("id"), F.lit(1.0).alias("score"), F.lit(False).alias("done"))
    for _ in range(STEPS):
        ahead = seen.where("not done").withColumn("place", F.row_number().over(place)).where(F.col("place") <= STRIDE).select("query", "id")
        reached = ahead.join(roads, "id").select("query", F.col("other").alias("id")).distinct().join(seen.select("query", "id"), ["query", "id"], "left_anti")
        scored = reached.join(unit, "id").join(asked, "query").select("query", "id", (dot("v", "query_v") / (F.col("norm") * F.col("query_norm"))).alias("score"), F.lit(False).alias("done"))
        passed = seen.join(ahead.withColumn("now", F.lit(True)), ["query", "id"], "left").select("query", "id", "score", (F.col("done") | F.col("now").isNotNull()).alias("done"))
        seen = saved(passed.union(scored).withColumn("place", F.row_number().over(place)).where(F.col("place") <= BEAM).drop("place"), "seen")
        if seen.where("not done").isEmpty():
            break
    return seen.select("query", "id", "score")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows by cosine that are found for each row that ``queries`` selects.

    ``vectors`` has distinct ``vec_id`` and ``embedding`` of equal length.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id, and a query is not its own
    neighbour.  Zero vectors and vectors with missing or non-finite components
    take no part.  Equal vectors are one place in the graph.
    """
    # Single precision stays as it is, at half the size; all products are taken in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    table = usable(vectors).where(F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").cast(kind).alias("v"), queries.alias("is_query"))
    # A place stands for its k + 1 smallest ids; no query needs more of them.
    at = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    first = table.withColumn("at", at).where(F.col("at") <= k + 1)
    places = saved(first.where("at = 1").select(F.col("vec_id").alias("id"), "v"), "places")
    members = saved(first.join(places, "v").select("id", "vec_id"), "members")
    asked = saved(table.where("is_query").join(places, "v").select("id", F.col("vec_id").alias("query_id")), "queries")
    found = search(places, neighbour_graph(places), asked.select("id").distinct())
    near = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("place") <= k + 1)
    rows = near.join(members, "id").join(asked.withColumnRenamed("id", "query"), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings found for every 50th: query_id, rank, vec_id, score."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
