"""A streaming source over a growing table: each micro-batch reads the rows whose id is above the last one read.

The highest id read is the stream's offset, so a job's checkpoint says where to go on
and no mark is kept beside it.  Only new ids are seen, not changes to old rows; ids
must become visible in increasing order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Ids in the range that one task reads, unless that makes more than MOST_TASKS tasks.
TASK_IDS = 100_000
MOST_TASKS = 1_000


class GrowingTable(Protocol):
    """What the source needs of a table.  Instances are sent to the workers, so they must pickle."""

    def highest_id(self) -> int | None:
        """The highest id now, null for an empty table."""

    def rows(self, above: int, upto: int, columns: list[str]) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        """The rows with ``above < id <= upto``."""


@dataclass
class DatabaseTable:
    """A table behind a Python database driver; ``connect`` opens a connection, on the Spark driver and in every task.

    ``marker`` is the driver's parameter style.
    """

    connect: Callable[[], Any]
    name: str
    id_column: str = "id"
    marker: str = "?"

    def highest_id(self) -> int | None:
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT max({self.id_column}) FROM {self.name}")
            return cursor.fetchone()[0]
        finally:
            connection.close()

    def rows(self, above: int, upto: int, columns: list[str]) -> Iterator[tuple]:
        connection = self.connect()
        try:
            cursor = connection.cursor()
            within = f"{self.id_column} > {self.marker} AND {self.id_column} <= {self.marker}"
            cursor.execute(f"SELECT {', '.join(columns)} FROM {self.name} WHERE {within}", (above, upto))
            while rows := cursor.fetchmany(10_000):
                yield from map(tuple, rows)
        finally:
            connection.close()


@dataclass
class ParquetTable:
    """A Parquet file or folder, such as a regular export of a database table."""

    path: str
    id_column: str = "id"

    def _data(self) -> ds.Dataset:
        system, path = fs.FileSystem.from_uri(self.path) if ":/" in self.path else (None, self.path)
        return ds.dataset(path, format="parquet", filesystem=system)

    def highest_id(self) -> int | None:
        """Read from the files' statistics; only row groups without any are scanned."""
        found = []
        for file in self._data().get_fragments():
            for group in file.split_by_row_group():
                known = group.row_groups[0].statistics or {}
                if self.id_column in known:
                    found.append(known[self.id_column]["max"])
                else:
                    found += [i for b in group.to_batches(columns=[self.id_column]) for i in b[0].to_pylist() if i is not None]
        return max(found, default=None)

    def rows(self, above: int, upto: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
        number = ds.field(self.id_column)
        yield from self._data().to_batches(columns=columns, filter=(number > above) & (number <= upto))


@dataclass
class IdRange(InputPartition):
    above: int
    upto: int


class NewRowsReader(DataSourceStreamReader):
    """Turns the ids between two offsets into ranges, one per task."""

    def __init__(self, table: GrowingTable, columns: list[str], start: int):
        self.table, self.columns, self.start = table, columns, start

    def initialOffset(self) -> dict:
        return {"id": self.start}

    def latestOffset(self) -> dict:
        highest = self.table.highest_id()
        return {"id": self.start if highest is None else max(self.start, int(highest))}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        first, last = start["id"], end["id"]
        step = max(TASK_IDS, -(-(last - first) // MOST_TASKS))
        return [IdRange(i, min(i + step, last)) for i in range(first, last, step)]

    def read(self, partition: IdRange) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        return self.table.rows(partition.above, partition.upto, self.columns)


def stream_new_rows(spark: SparkSession, table: GrowingTable, schema: str, start: int = 0) -> DataFrame:
    """The rows of ``table`` with an id above ``start`` as a stream with the columns of ``schema`` (a DDL string)."""

    class NewRows(DataSource):
        @classmethod
        def name(cls) -> str:
            return "new_rows"

        def schema(self) -> str:
            return schema

        def streamReader(self, schema) -> NewRowsReader:
            return NewRowsReader(table, schema.names, start)

    spark.dataSource.register(NewRows)
    return spark.readStream.format("new_rows").load()
