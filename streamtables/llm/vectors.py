"""Helpers for tables of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds no null, NaN or infinite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``key`` in tables of about ``rows`` that end with a group, and where each group starts and ends."""
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        held.clear()
        if not last:
            held.extend(table.slice(edges[-2]).to_batches())
            edges = edges[:-1]
        return table.slice(0, edges[-1]), edges

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows:
                table, edges = cut(last=False)
                if table.num_rows:
                    yield table, edges
    if held:
        yield cut(last=True)


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1).astype(kind, copy=False)
