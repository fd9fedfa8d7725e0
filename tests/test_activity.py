"""Distinct counts from stored daily summaries against exact counts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from streamtables.operators.sketches import over_days, summaries
from streamtables.plans import leaderboard


def test_active_players(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    days = {}
    for r in leaderboard.decoded_scores(spark, folder).where("product_id is not null and player_id is not null").select("product_id", "player_id", F.to_date("log_time").alias("day")).distinct().collect():
        days.setdefault((r.product_id, r.day), set()).add(r.player_id)
    rows = leaderboard.active_players(spark, folder).collect()
    assert {(r.product_id, r.day) for r in rows} == days.keys()
    for r in rows:
        week = set().union(*[days.get((r.product_id, r.day - dt.timedelta(days=k)), set()) for k in range(7)])
        assert abs(r.active_1d - len(days[r.product_id, r.day])) <= 0.05 * len(days[r.product_id, r.day])
        assert abs(r.active_7d - len(week)) <= 0.05 * len(week)


def test_large_sets_stay_within_five_percent(spark):
    rows = spark.range(400_000).select(F.lit("a").alias("k"), F.date_add(F.lit("2025-03-03").cast("date"), (F.col("id") % 4).cast("int")).alias("day"), (F.col("id") % 300_000).alias("v"))
    last = over_days(summaries(rows, ["k", "day"], "v"), ["k"], 7).orderBy(F.desc("day")).first()
    assert abs(last.one_day - 75_000) < 0.05 * 75_000 and abs(last.all_days - 300_000) < 0.05 * 300_000


def test_rekeyed_scores_are_read_in_arrival_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    arrival = {(r.log_partition, r.log_offset): r.log_time for r in spark.read.parquet(f"{folder}/score_events.parquet").collect()}
    last = {}
    for r in leaderboard.scores_by_player_partition(spark, folder).collect():
        place = (arrival[r.log_partition, r.log_offset], r.log_partition, r.log_offset)
        assert last.get(r.key, place) <= place
        last[r.key] = place
