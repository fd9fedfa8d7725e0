"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamtables.session import checkpoint


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    return checkpoint(df, df.sparkSession, name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from fn(batch)

    return df.mapInArrow(over, schema)
