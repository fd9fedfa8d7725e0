"""The streaming leaderboard equals the batch one however the logs are cut into files."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamtables.plans import leaderboard
from streamtables.streaming import leaderboard as stream
from streamtables.streaming.leaderboard import PlayerScores, leaderboard_stream, read_changelog

# How the files of each log are cut: scores ahead of the players, or both out of order and of unequal number.
SPLITS = {
    "one file per partition": ("log_partition", "log_partition"),
    "players late and backwards": ("floor(unix_seconds(log_time) / 600000)", "-floor(unix_seconds(log_time) / 250000)"),
}


def write_files(spark, source, folder, name, cut, keep):
    log = spark.read.parquet(f"{source}/{name}.parquet").withColumn("_cut", F.expr(cut))
    values = sorted(r[0] for r in log.select("_cut").distinct().collect())
    for value in values[:-1] if keep == "first" else values[-1:]:
        log.where(F.col("_cut") == value).drop("_cut").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("split", SPLITS)
def test_board_and_changelog_for_any_split_and_a_restart(spark, data_dir, tmp_path, split):
    source, folder, state = os.path.join(data_dir, "sf0.001"), str(tmp_path), str(tmp_path / "state")
    spark.read.parquet(f"{source}/product_lines.parquet").write.parquet(f"{folder}/product_lines.parquet")
    for keep in ("first", "last"):
        for name, cut in zip(("score_events", "player_updates"), SPLITS[split], strict=True):
            write_files(spark, source, folder, name, cut, keep)
        board = leaderboard_stream(spark, folder, state, max_files_per_trigger=1)
    assert rows(board) == rows(leaderboard.leaderboard(spark, source))
    assert rows(read_changelog(spark, state)) == rows(leaderboard.leaderboard_changelog(spark, source))


def test_no_known_player(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("product_lines", "score_events"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{source}/player_updates.parquet").where("false").write.parquet(f"{tmp_path}/player_updates.parquet")
    state = str(tmp_path / "state")
    assert leaderboard_stream(spark, str(tmp_path), state).count() == 0
    assert read_changelog(spark, state).count() == 0


def test_busy_games_are_numbered_hour_by_hour(spark, data_dir, monkeypatch):
    """With so low a limit every game counts as busy that has more than a few scores."""
    monkeypatch.setattr(stream, "SCORES_AT_ONCE", 5)
    source, state = os.path.join(data_dir, "sf0.001"), stream.work_path(spark, "busy_games")
    assert rows(leaderboard_stream(spark, source, state)) == rows(leaderboard.leaderboard(spark, source))
    assert rows(read_changelog(spark, state)) == rows(leaderboard.leaderboard_changelog(spark, source))


def test_lines_of_a_slot_reach_the_state_together(monkeypatch):
    """Players and scores are made up for the test."""
    monkeypatch.setattr(stream, "LINES_AT_ONCE", 60)
    lines = ['7 5 0 1 {"name":"n","live":true}', *(f"7 {at} 1 {at} 1 10.0" for at in range(99))]
    batches = [pa.RecordBatch.from_pydict({"slot": [i % 2 for i in range(20)], "line": lines[k : k + 20]}) for k in range(0, 100, 20)]
    packed = [r for b in stream._lines_together(iter(batches)) for r in b.to_pylist()]
    assert len(packed) == 4 and sorted(line for r in packed for line in r["line"].split("\n")) == sorted(lines)
    job = PlayerScores()
    job.init(CountedState())
    named = list(job.handleInputRows((0,), iter([Row(line=r["line"]) for r in packed]), None))
    assert sum(len(r.scores.split("\n")) for r in named) == 94


class CountedState(dict):
    """A stand-in for the job's state that counts the calls to it."""

    calls = 0

    def getValueState(self, name, schema):
        return self

    def getMapState(self, name, *schemas):
        return self

    def get(self, key="known"):
        self.calls += 1
        return super().get(key)

    def update(self, value):
        self.calls += 1
        self["known"] = value

    getValue = get

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_calls_to_the_state_do_not_grow_with_players_and_repeats_count_once():
    """Players and scores are made up for the test; one name holds a line separator."""
    state, job = CountedState(), PlayerScores()
    job.init(state)
    updates = [Row(line=f'{p} 5 0 {p} {{"name":"n {p}","live":true}}') for p in range(500)]
    scores = [Row(line=f"{p} {at} 1 {1000 * p + at} 1 10.0") for p in range(500) for at in range(10)]
    named = list(job.handleInputRows((0,), iter([*updates, *scores, *scores]), None))
    assert sum(len(r.scores.split("\n")) for r in named) == 500 * 5
    assert {(r.player, r.profile) for r in named} == {(u.line.split(" ")[0], u.line.split(" ", 4)[4]) for u in updates}
    assert list(job.handleInputRows((0,), iter([*updates, *scores]), None)) == []
    assert state.calls < 10
