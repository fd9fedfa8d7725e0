"""The stream of new table rows over a database file and over Parquet files."""

import os
import sqlite3
from functools import partial

from streamtables.sources import new_rows
from streamtables.sources.new_rows import DatabaseTable, NewRowsReader, ParquetTable
from streamtables.streaming.titles import copy_new_titles


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_restart_goes_on_after_the_last_id(spark, tmp_path):
    file, state = str(tmp_path / "titles.db"), str(tmp_path / "state")
    table = DatabaseTable(partial(sqlite3.connect, file), "titles")

    def run(sql, values=()):
        with sqlite3.connect(file) as connection:
            connection.executemany(sql, values) if values else connection.execute(sql)

    run("CREATE TABLE titles (id INTEGER PRIMARY KEY, title TEXT)")
    assert rows(copy_new_titles(spark, table, state)) == []
    first = [(1, "One"), (2, None), (250_000, "Far")]  # made-up titles, in several id ranges
    run("INSERT INTO titles VALUES (?, ?)", first)
    assert rows(copy_new_titles(spark, table, state)) == first
    run("UPDATE titles SET title = 'changed' WHERE id = 1")
    run("INSERT INTO titles VALUES (?, ?)", [(250_001, "Next")])
    assert rows(copy_new_titles(spark, table, state)) == [*first, (250_001, "Next")]
    assert rows(copy_new_titles(spark, table, state)) == [*first, (250_001, "Next")]
    assert rows(copy_new_titles(spark, table, str(tmp_path / "later"), start=250_000)) == [(250_001, "Next")]


def test_parquet_folder_that_grows(spark, tmp_path):
    folder, state = str(tmp_path / "titles"), str(tmp_path / "state")
    for upto in (5, 9):
        spark.range(upto - 4, upto + 1).selectExpr("id", "'t' || id AS title", "1 AS other").write.mode("append").parquet(folder)
        assert rows(copy_new_titles(spark, ParquetTable(f"file:{os.path.abspath(folder)}"), state)) == [(i, f"t{i}") for i in range(1, upto + 1)]


def test_id_ranges_cover_every_id_once(monkeypatch):
    monkeypatch.setattr(new_rows, "TASK_IDS", 10)
    monkeypatch.setattr(new_rows, "MOST_TASKS", 3)
    reader = NewRowsReader(None, ["id"], 0)
    for first, last in ((0, 0), (4, 5), (0, 30), (7, 108)):
        ranges = reader.partitions({"id": first}, {"id": last})
        assert [i for r in ranges for i in range(r.above + 1, r.upto + 1)] == list(range(first + 1, last + 1)) and len(ranges) <= 3
