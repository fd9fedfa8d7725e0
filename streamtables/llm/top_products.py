"""Exact search for the largest inner products by elimination over pivots.

The distances of every vector to a few pivots are computed once.  By the
triangle inequality their differences to a query's own distances bound the
distance between query and vector from below, and with it their inner product
from above.  Vectors are evaluated in the order of that bound until no bound
reaches the k-th best product found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamtables.llm.store import saved
from streamtables.llm.vectors import matrix, usable, whole_groups

PIVOTS = 16
# Vectors and queries that one task compares at a time, about.
BLOCK = 16_384
QUERY_BLOCK = 512


def _pack(pivots: np.ndarray):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block: ids, vectors and distances to the pivots."""
        for table, edges in whole_groups(batches, "block"):
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(start, end - start)
                v = matrix(part["v"], np.float64)
                apart = np.sqrt(((v[:, None, :] - pivots[None, :, : v.shape[1]]) ** 2).sum(axis=2)) if len(v) < 64 else np.stack([np.sqrt(((v - p[: v.shape[1]]) ** 2).sum(axis=1)) for p in pivots], axis=1)
                columns = [[part["block"][0].as_py()], [v.shape[1]], [part["vec_id"].to_numpy().tobytes()], [v.tobytes()], [apart.tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "width", "ids", "v", "apart"])

    return over


def best_products(query: np.ndarray, query_apart: np.ndarray, v: np.ndarray, norms: np.ndarray, apart: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``v`` with the k largest products with ``query``, ties included, and the products; rows in ``own`` take no part."""
    gap = np.abs(apart - query_apart).max(axis=1) * (1 - 1e-9)
    bound = (norms + query @ query - gap * gap) / 2 + 1e-6 * (1 + norms)
    bound[own] = -np.inf
    order = np.argsort(-bound)[: len(bound) - len(own)]
    rows, scores, done, step = order[:0], np.zeros(0), 0, max(256, k)
    while done < len(order):
        if len(rows) >= k and bound[order[done]] < scores.min():
            break
        some = order[done : done + step]
        done, step = done + step, 2048
        rows, scores = np.concatenate([rows, some]), np.concatenate([scores, v[some] @ query])
        if len(rows) > k:
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[keep], scores[keep]
    return rows, scores


def _search(k: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best of a block for each query of a query block."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query_ids"))
                v, queries = (np.frombuffer(row[c]).reshape(-1, row["width"]) for c in ("v", "queries"))
                apart, query_apart = (np.frombuffer(row[c]).reshape(-1, PIVOTS) for c in ("apart", "query_apart"))
                norms = (v * v).sum(axis=1)
                small = np.abs(v).max() * np.abs(queries).max() * row["width"] < 2**24
                table = v.astype(np.float32) if small else v  # whole numbers up to 2**24 are exact
                found = []
                for query_id, query, gaps in zip(query_ids.tolist(), queries.astype(table.dtype), query_apart, strict=True):
                    rows, scores = best_products(query, gaps, table, norms, apart, np.flatnonzero(ids == query_id), k)
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(best), query_id), ids[rows[best]], scores[best].astype(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return over


def top_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    ``vectors`` has distinct ``vec_id`` and ``v``, arrays of whole numbers
    within 2**53 divided by their length; only vectors of equal length are compared.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query is not its own neighbour.  Queries and vectors
    meet in blocks of bounded size.
    """
    vectors = saved(vectors.select("vec_id", "v", queries.alias("is_query")), "vectors")
    widths = F.size("v")
    n, n_queries, width = vectors.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(widths), F.lit(0))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS - 1).select("v").collect()
    pivots = np.zeros((PIVOTS, width))  # the origin, too, is one
    for i, row in enumerate(sample):
        pivots[i, : len(row["v"])] = row["v"]

    def packed(df: DataFrame, size: int, rows: int) -> DataFrame:
        block = F.xxhash64(widths, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(-(-max(rows, 1) // size))))
        blocks = df.select(block.alias("block"), "vec_id", F.col("v").cast("array<double>").alias("v")).repartition("block").sortWithinPartitions("block")
        return saved(blocks.mapInArrow(_pack(pivots), "block long, width long, ids binary, v binary, apart binary"), "vector-blocks")

    candidates = packed(vectors, BLOCK, n)
    asked = packed(vectors.where("is_query"), QUERY_BLOCK, n_queries).withColumnsRenamed({"ids": "query_ids", "v": "queries", "apart": "query_apart", "block": "query_block"})
    meetings = asked.select("query_block", "width").join(candidates.select("block", "width"), "width").repartition("query_block", "block")
    work = meetings.join(asked.drop("width"), "query_block").join(candidates.drop("width"), "block")
    found = work.select("width", "ids", "v", "apart", "query_ids", "queries", "query_apart").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest products, in 64ths rounded down, for every 20th: query_id, rank, vec_id, score."""
    table = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_products(table.select("vec_id", scaled.alias("v")), F.col("vec_id") % 20 == 0, k=20)
