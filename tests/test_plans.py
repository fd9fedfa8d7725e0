"""Physical plans keep the properties the jobs are designed for."""

import contextlib
import io
import os

from streamtables.operators.ranking import running_top_distinct
from streamtables.plans import greeter, leaderboard, vitals
from streamtables.session import table, tune


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_leaderboard_limits_before_the_shuffle_and_broadcasts_the_catalog(spark, data_dir):
    tune(spark)
    tables = os.path.join(data_dir, "sf0.001")
    p = plan(leaderboard.leaderboard_rows(leaderboard.enriched_rows(spark, tables)))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "BroadcastHashJoin" in p
    assert "EvalPython" not in p


def test_leaderboard_changelog_stays_in_the_jvm(spark):
    schema = "product_id long, seq long, log_partition int, log_offset long, score double, player_id long, player_name string, game_name string"
    p = plan(running_top_distinct(spark.createDataFrame([], schema)))
    assert "InPandas" not in p and "EvalPython" not in p


def test_expression_jobs_stay_in_the_jvm(spark, data_dir):
    tune(spark)
    tables = os.path.join(data_dir, "sf0.001")
    users = table(spark, tables, "user_names")
    assert "EvalPython" not in plan(greeter.greeter_rows(users))
    pulses = table(spark, tables, "pulse_events")
    assert "EvalPython" not in plan(vitals.minute_counts(pulses))


def test_payloads_are_parsed_before_the_generator(spark, data_dir):
    """A generator's own expressions are interpreted row by row."""
    tune(spark)
    p = plan(leaderboard.decoded_scores(spark, os.path.join(data_dir, "sf0.001")))
    assert "from_json" in p and "explode(array(from_json" not in p


def test_requests_on_a_stored_board_do_not_read_the_logs(spark, tmp_path):
    # A board made up for the test; the folder of logs does not exist.
    rows = [(1, 1, 9.0, 1, "a", "x"), (1, 2, 8.0, 2, "b", "x"), (10, 1, 7.0, 1, "a", "y"), (3, 1, 6.0, 1, "a", "z")]
    board = str(tmp_path / "board")
    schema = "product_id long, rank int, score double, player_id long, player_name string, game_name string"
    spark.createDataFrame(rows, schema).write.parquet(board)
    got = leaderboard.leaderboard_requests(spark, "/none", board_path=board)
    assert sorted((r.request_no, r.product_id, r["rank"]) for r in got.collect()) == [
        (1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 1, 2), (2, 10, 1), (3, 1, 1), (3, 1, 2), (3, 3, 1), (3, 10, 1)
    ]
    assert leaderboard.leaderboard_lookup(spark, "/none", "10", board).count() == 1


def test_scores_are_read_once_to_name_their_players(spark, data_dir):
    tune(spark)
    p = plan(leaderboard.enriched_rows(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in p.splitlines() if "ReadSchema" in line and "record_key" not in line and "log_offset" in line]
    assert len(scans) == 1
