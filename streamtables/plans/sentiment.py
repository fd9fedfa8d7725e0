"""Tweet enrichment: language routing, offline translation, stop-word removal,
entity splitting with sentiment placeholders, and the crypto-mention feed
written as an Avro dataset.

The offline translator and scorer are placeholders; a caller's own models
plug in through ``mapInPandas`` and are created once per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.text import (
    DEFAULT_STOP_WORDS,
    entity_tokens,
    remove_stop_words,
    sentiment_placeholders,
    translate_offline,
)
from streamtables.operators.routing import branch
from streamtables.session import tune, work_path
from streamtables.sources.codecs import TWEET_SCHEMA, decode_json, quarantine, read_avro, write_avro
from streamtables.sources.logs import read_log

# Entities the crypto feed keeps.
WATCH_WORDS = ("bitcoin", "ethereum")

# Avro record schema of the entity-sentiment feed.
ENTITY_SENTIMENT_AVRO = """{
  "type": "record", "name": "EntitySentiment", "namespace": "streamtables.avro",
  "fields": [
    {"name": "created_at", "type": "long"},
    {"name": "id", "type": "long"},
    {"name": "entity", "type": "string"},
    {"name": "text", "type": "string"},
    {"name": "sentiment_score", "type": "double"},
    {"name": "sentiment_magnitude", "type": "double"},
    {"name": "salience", "type": "double"}
  ]
}"""

# The feed itself also holds tweets without a time or id.
FEED_AVRO = ENTITY_SENTIMENT_AVRO.replace('"type": "long"', '"type": ["null", "long"], "default": null')

FEED_COLUMNS = ("created_at", "id", "entity", "text", "sentiment_score", "sentiment_magnitude", "salience")


def decoded_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet records once each, decoded, with a decode ``status``."""
    return decode_json(read_log(spark, tables_dir, "tweets"), TWEET_SCHEMA)


def _ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_tweets(spark, tables_dir).where(F.col("status") == "ok")


def feed_rows(tweets: DataFrame, watch: Sequence[str] = WATCH_WORDS) -> DataFrame:
    """Drop retweets, translate non-English text, keep watch-word entities with placeholders."""
    kept = tweets.where((F.col("Retweet") == F.lit(False)) & F.col("Lang").isNotNull() & F.col("Text").isNotNull())
    text = translate_offline(F.col("Text"), F.col("Lang"))
    with_text = kept.withColumn("text", text)
    exploded = with_text.select(
        "log_partition", "log_offset", "CreatedAt", "Id", "text",
        F.posexplode(entity_tokens(F.col("text"))).alias("position", "entity"),
    ).where(F.col("entity").isin(*watch))
    scores = sentiment_placeholders(F.col("log_partition"), F.col("log_offset"), F.col("position"))
    return exploded.select(
        F.col("CreatedAt").alias("created_at"), F.col("Id").alias("id"), "entity", "text",
        *[v.alias(k) for k, v in scores.items()],
    )


def entity_sentiment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crypto mentions with sentiment placeholders, written as an Avro dataset."""
    tune(spark)
    tweets = decoded_tweets(spark, tables_dir)
    quarantine(tweets.select("log_partition", "log_offset", "log_time", "value", "status"), work_path(spark, "tweet_quarantine"))
    path = work_path(spark, "entity_sentiment")
    write_avro(feed_rows(tweets.where(F.col("status") == "ok")), path, FEED_AVRO)
    return read_avro(spark, path, FEED_AVRO)


def sentiment_avro_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows written under the declared Avro schema and read back; rows that it cannot hold are set aside."""
    rows = entity_sentiment_feed(spark, tables_dir).select(*FEED_COLUMNS)
    fits = F.col("created_at").isNotNull() & F.col("id").isNotNull()
    rows.where(~fits).write.mode("append").parquet(work_path(spark, "sentiment_set_aside"))
    path = work_path(spark, "sentiment_records")
    write_avro(rows.where(fits), path, ENTITY_SENTIMENT_AVRO)
    return read_avro(spark, path, ENTITY_SENTIMENT_AVRO).select(*FEED_COLUMNS)


def entity_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, tweets and mean sentiment per watched entity and hour of the tweets' own time."""
    tune(spark)
    rows = feed_rows(_ok(spark, tables_dir)).where(F.col("created_at").isNotNull())
    hour = F.floor(F.col("created_at") / 3_600_000) * 3_600_000
    counted = rows.groupBy("entity", hour.alias("hour")).agg(
        F.count("*").alias("mention_count"), F.count_distinct("id").alias("tweet_count"), F.avg("sentiment_score").alias("mean_sentiment")
    )
    start, end = F.timestamp_millis("hour"), F.timestamp_millis(F.col("hour") + 3_600_000)
    return counted.select("entity", start.alias("window_start"), end.alias("window_end"), "mention_count", "tweet_count", "mean_sentiment")


def tweet_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every tweet as an entity with placeholders (no watch list)."""
    tune(spark)
    t = _ok(spark, tables_dir).where(F.col("Text").isNotNull())
    ex = t.select(
        "log_partition", "log_offset", F.col("Id").alias("id"),
        F.posexplode(entity_tokens(F.col("Text"))).alias("position", "entity"),
    )
    scores = sentiment_placeholders(F.col("log_partition"), F.col("log_offset"), F.col("position"))
    return ex.select(
        "log_partition", "log_offset", F.col("position").cast("int").alias("position"), "id", "entity",
        *[v.alias(k) for k, v in scores.items()],
    )


def translate_non_english(spark: SparkSession, tables_dir: str, target: str = "en") -> DataFrame:
    """Prefix non-target-language texts with the offline translator's marker; language unchanged."""
    tune(spark)
    return _ok(spark, tables_dir).select(
        "log_partition", "log_offset", F.col("Id").alias("id"), F.col("Lang").alias("lang"),
        translate_offline(F.col("Text"), F.col("Lang"), target).alias("text"),
    )


def tweet_language_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route tweets to 'english' or 'other' (first match wins), each route written to its own output."""
    tune(spark)
    lang = F.col("Lang")
    routed = branch(
        _ok(spark, tables_dir),
        [("english", lang == F.lit("en")), ("other", lang.isNotNull() & (lang != F.lit("en")))],
    ).select("log_partition", "log_offset", F.col("Id").alias("id"), F.col("Lang").alias("lang"), "route")
    path = work_path(spark, "tweet_routes")
    routed.write.mode("overwrite").partitionBy("route").parquet(path)
    return spark.read.schema("log_partition int, log_offset long, id long, lang string, route string").parquet(path)


def tweet_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet texts with the default stop words removed."""
    tune(spark)
    return _ok(spark, tables_dir).select(
        "log_partition", "log_offset", F.col("Id").alias("id"), remove_stop_words(F.col("Text"), DEFAULT_STOP_WORDS).alias("text")
    )


def tweet_stop_words_custom(
    spark: SparkSession, tables_dir: str, stop_words: Sequence[str] = ("market", "Price", "bitcoin")
) -> DataFrame:
    """Tweet texts with a caller's stop-word list (used as given, not lower-cased) removed."""
    tune(spark)
    return _ok(spark, tables_dir).select(
        "log_partition", "log_offset", F.col("Id").alias("id"), remove_stop_words(F.col("Text"), list(stop_words)).alias("text")
    )


# ---------------------------------------------------------------- caller models

TextModel = Callable[[], Callable]

ENTITY_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_magnitude", T.DoubleType()),
        T.StructField("salience", T.DoubleType()),
    ]
)


def offline_entity_model():
    """Stand-in language model: tokens of the lower-cased text without '#', scored by a stable hash."""
    import zlib

    def analyse(text: str) -> list[tuple[str, float, float, float]]:
        out = []
        for i, tok in enumerate(text.lower().replace("#", "").rstrip(" ").split(" ")):
            base = f"{i}:{tok}".encode()
            vals = [(zlib.crc32(base, s) % 1_000_003) / 1_000_003 for s in (1, 2, 3)]
            out.append((tok, *vals))
        return out

    return analyse


def offline_translate_model():
    """Stand-in translator with the same output as the offline translator."""

    def translate(text: str, lang: str, target: str) -> str:
        return "Translated: " + text

    return translate


def entity_sentiment_model(spark: SparkSession, tables_dir: str, model_factory: TextModel = offline_entity_model) -> DataFrame:
    """Entities and sentiment from a caller's model, created once per partition."""
    tune(spark)
    src = _ok(spark, tables_dir).where(F.col("Text").isNotNull()).select("log_partition", "log_offset", "Id", "Text")

    def run(batches):
        import pandas as pd

        analyse = model_factory()
        for pdf in batches:
            rows = []
            for lp, lo, i, text in zip(pdf["log_partition"], pdf["log_offset"], pdf["Id"], pdf["Text"]):
                for ent, sc, mag, sal in analyse(text):
                    rows.append((lp, lo, i, ent, sc, mag, sal))
            yield pd.DataFrame(rows, columns=[f.name for f in ENTITY_SCHEMA.fields])

    return src.mapInPandas(run, ENTITY_SCHEMA)


def translate_model(
    spark: SparkSession, tables_dir: str, model_factory: TextModel = offline_translate_model, target: str = "en"
) -> DataFrame:
    """Non-target-language texts translated by a caller's model, created once per partition."""
    tune(spark)
    lang = F.col("Lang")
    src = _ok(spark, tables_dir).where(F.col("Text").isNotNull() & lang.isNotNull() & (lang != F.lit(target))).select(
        "log_partition", "log_offset", F.col("Id").alias("id"), F.col("Lang").alias("lang"), F.col("Text").alias("text")
    )
    schema = src.schema

    def run(batches):
        translate = model_factory()
        for pdf in batches:
            pdf = pdf.copy()
            pdf["text"] = [translate(t, g, target) for t, g in zip(pdf["text"], pdf["lang"])]
            yield pdf

    return src.mapInPandas(run, schema)
