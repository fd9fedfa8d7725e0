"""Queries whose result SQL cannot state: round trips, laws and brute-force models."""

import json
import os

import pytest
from pyspark.sql import functions as F

from streamtables.plans import leaderboard, sentiment
from streamtables.sources.codecs import SCORE_SCHEMA, decode_json


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _tweets(spark, small):
    rows = spark.read.parquet(f"{small}/tweets.parquet").dropDuplicates(["log_partition", "log_offset"]).collect()
    out = []
    for r in rows:
        try:
            v = json.loads(r.value) if r.value is not None else None
        except ValueError:
            v = None
        if isinstance(v, dict):
            out.append((r.log_partition, r.log_offset, v))
    return out


def _field(v, name, kind):
    x = v.get(name)
    if kind is bool:
        return x if isinstance(x, bool) else None
    if kind is int:
        return x if isinstance(x, int) and not isinstance(x, bool) else None
    return x if isinstance(x, str) else None


def _tokens(text):
    return text.lower().replace("#", "").rstrip(" ").split(" ")


def test_encode_round_trip(spark, small):
    enc = leaderboard.score_events_encode(spark, small)
    back = decode_json(enc, SCORE_SCHEMA).select("log_partition", "log_offset", "score", "product_id", "player_id")
    ok = leaderboard.score_events_decode(spark, small).where("status = 'ok'").select(
        "log_partition", "log_offset", "score", "product_id", "player_id"
    )
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ok.collect()))
    assert enc.where(F.col("value").contains("null")).count() == 0


def test_rekeyed_partitions_follow_the_key(spark, small):
    df = leaderboard.scores_by_player_partition(spark, small, n=4)
    per_key = df.groupBy("key").agg(F.countDistinct("out_partition").alias("n"), F.min("out_partition").alias("lo"), F.max("out_partition").alias("hi"))
    assert per_key.where("n <> 1 OR lo < 0 OR hi > 3").count() == 0
    assert df.count() == leaderboard.score_events_decode(spark, small).where("player_id IS NOT NULL").count()


def test_feed_matches_python_model(spark, small):
    want = []
    for _, _, v in _tweets(spark, small):
        text, lang, rt = _field(v, "Text", str), _field(v, "Lang", str), _field(v, "Retweet", bool)
        if rt is not False or lang is None or text is None:
            continue
        shown = text if lang == "en" else "Translated: " + text
        for tok in _tokens(shown):
            if tok in ("bitcoin", "ethereum"):
                want.append((_field(v, "Id", int), tok, shown))
    feed = sentiment.entity_sentiment_feed(spark, small)
    got = sorted((r.id, r.entity, r.text) for r in feed.collect())
    assert got == sorted(want)
    assert feed.where("sentiment_score < 0 OR sentiment_score >= 1 OR salience < 0 OR salience >= 1").count() == 0
    again = sentiment.sentiment_avro_roundtrip(spark, small)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, feed.collect()))


def test_entities_match_python_model(spark, small):
    want = []
    for lp, lo, v in _tweets(spark, small):
        text = _field(v, "Text", str)
        if text is not None:
            want += [(lp, lo, i, tok) for i, tok in enumerate(_tokens(text))]
    got = sentiment.tweet_entities(spark, small)
    assert sorted((r.log_partition, r.log_offset, r.position, r.entity) for r in got.collect()) == sorted(want)
    first = {(r.log_partition, r.log_offset, r.position): r.sentiment_score for r in got.collect()}
    second = {(r.log_partition, r.log_offset, r.position): r.sentiment_score for r in sentiment.tweet_entities(spark, small).collect()}
    assert first == second


def test_caller_models(spark, small):
    translated = sentiment.translate_model(spark, small)
    offline = sentiment.translate_non_english(spark, small).where("lang IS NOT NULL AND lang <> 'en' AND text IS NOT NULL")
    assert sorted(map(tuple, translated.collect())) == sorted(map(tuple, offline.collect()))
    modelled = sentiment.entity_sentiment_model(spark, small).select("log_partition", "log_offset", "entity")
    tokens = sentiment.tweet_entities(spark, small).select("log_partition", "log_offset", "entity")
    assert sorted(map(tuple, modelled.collect())) == sorted(map(tuple, tokens.collect()))


def test_side_effects_run_once_per_record(spark, small):
    seen = leaderboard.record_side_effects(spark, small).first().records
    assert seen == spark.read.parquet(f"{small}/score_events.parquet").dropDuplicates(["log_partition", "log_offset"]).count()
