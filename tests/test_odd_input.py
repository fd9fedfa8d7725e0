"""Valid but unusual input that jobs must neither lose nor trip over.  All payloads are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from streamtables.functions.text import entity_tokens
from streamtables.operators.ordering import range_counts
from streamtables.plans import leaderboard, replication, sentiment
from streamtables.sources.codecs import SCORE_SCHEMA, decode_json
from streamtables.streaming import jobs
from streamtables.streaming.leaderboard import leaderboard_stream

START = dt.datetime(2025, 3, 3)
LOG = "log_partition int, log_offset long, log_time timestamp"


def test_only_one_json_object_decodes(spark):
    good = {'{"score": 1.5, "product_id": 2}': 1.5, ' {"score": "NaN"} ': None, '{"score": "7"}': None, "{}": None, '{"score": 1, "score": 2}': 2.0}
    bad = ['{"score": 1}]xyz', '{"score": 1}, {"_mark": "1"}]', "{'score': 1}", '{"score": NaN}', '{"score": 1} x', '{"score": 1}, {"score": 2}', '{"score": 1}, null', "[]", "1", "", '{"score": 1', "null"]
    rows = spark.createDataFrame([(x,) for x in [*good, *bad, None]], "value string")
    got = {r.value: (r.status, r.score) for r in decode_json(rows, SCORE_SCHEMA).collect()}
    assert got == {x: ("ok", s) for x, s in good.items()} | {x: ("malformed", None) for x in bad} | {None: ("null", None)}


def test_blank_texts_have_no_entities(spark):
    rows = spark.createDataFrame([("",), ("  ",), ("#",), (None,), (" a",)], "t string")
    assert [r[0] for r in rows.select(entity_tokens(F.col("t"))).collect()] == [[], [], [], None, ["", "a"]]


def write_tweets(spark, folder, tweets):
    spark.createDataFrame([(0, i, START, json.dumps(t)) for i, t in enumerate(tweets)], f"{LOG}, value string").write.parquet(f"{folder}/tweets.parquet")


def test_tweets_without_time_stay_in_the_feed(spark, tmp_path):
    tweet = {"Text": "bitcoin ethereum", "Lang": "en", "Retweet": False}
    write_tweets(spark, tmp_path, [tweet, tweet | {"CreatedAt": 5, "Id": 1}, tweet | {"CreatedAt": 3_600_000, "Id": None}])
    assert sentiment.entity_sentiment_feed(spark, str(tmp_path)).count() == 6
    assert sentiment.sentiment_avro_roundtrip(spark, str(tmp_path)).count() == 2
    hours = sentiment.entity_sentiment_hourly(spark, str(tmp_path)).collect()
    assert sorted((r.entity, r.window_start.hour, r.mention_count, r.tweet_count) for r in hours) == [
        ("bitcoin", 0, 1, 1), ("bitcoin", 1, 1, 0), ("ethereum", 0, 1, 1), ("ethereum", 1, 1, 0)]


def test_no_tweet_matches_a_route(spark, tmp_path):
    write_tweets(spark, tmp_path, [{"Text": "x"}])
    assert sentiment.tweet_language_routes(spark, str(tmp_path)).count() == 0


def test_polls_go_on_from_the_saved_mark(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, title string").write.parquet(f"{tmp_path}/titles.parquet")
    state = str(tmp_path / "state")
    assert replication.titles_incremental_poll(spark, str(tmp_path), state_dir=state).count() == 2
    assert replication.titles_incremental_poll(spark, str(tmp_path), state_dir=state).count() == 0


def test_windows_longer_than_a_bucket(spark):
    rows = spark.createDataFrame([(1, i * 1000) for i in range(50)], "k int, ms long")
    got = {r.ms: r.n for r in range_counts(rows, ["k"], "ms", -10_000, 0, "n", chunk_ms=3000).collect()}
    assert got == {i * 1000: min(i, 10) + 1 for i in range(50)}


def test_streams_keep_records_of_partitions_read_one_after_another(spark, tmp_path):
    """One file per log partition, weeks long each, and fewer player files than score files."""
    for p in range(3):
        scores = [(p, i, START + dt.timedelta(days=5 * i, seconds=p), json.dumps({"score": 100 * p + i, "product_id": 1, "player_id": 7})) for i in range(4)]
        spark.createDataFrame([*scores, scores[0]], f"{LOG}, value string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/score_events.parquet")
    players = [(0, i, START + dt.timedelta(days=6 * i - 1), "7", json.dumps({"id": 7, "name": f"n{i}"})) for i in range(3)]
    spark.createDataFrame(players, f"{LOG}, record_key string, value string").coalesce(1).write.parquet(f"{tmp_path}/player_updates.parquet")
    spark.createDataFrame([("f", 1, '1|{"id": 1, "name": "game"}')], "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/product_lines.parquet")
    copied = jobs.append_sink_restart(spark, str(tmp_path), max_files_per_trigger=1)
    assert copied.count() == copied.select("log_partition", "log_offset").distinct().count() == 12
    streamed = leaderboard_stream(spark, str(tmp_path), max_files_per_trigger=1)
    assert sorted(streamed.collect()) == sorted(leaderboard.leaderboard(spark, str(tmp_path)).collect())
