"""Game leaderboard: scores enriched with player and game names, top three
distinct scores per game, and the lookups served from the result table.

Scores carry no record key.  Each score is joined to the player profile
that was current when the score arrived (an as-of lookup on the player
changelog) and to the game catalog, which is small and read whole by every
task.  Ranking keeps the first arrival of each score value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.joins import asof_join
from streamtables.operators.ordering import Running, running, sequence_number
from streamtables.operators.ranking import running_top_distinct, top_distinct
from streamtables.operators.routing import repartition_by_key
from streamtables.operators.sketches import over_days, summaries
from streamtables.session import ARRIVAL, checkpoint, table, tune, work_path
from streamtables.sources.codecs import PROFILE_SCHEMA, SCORE_SCHEMA, decode_json, encode_json, quarantine
from streamtables.sources.logs import distinct_records, read_log
from streamtables.sources.tables import latest_by_key, split_keyed_lines

ENTRY_FIELDS = ("score", "player_id", "player_name", "game_name")


# ---------------------------------------------------------------- inputs


def decoded_scores(spark: SparkSession, tables_dir: str, keep: Column | None = None) -> DataFrame:
    """Score records once each, payload decoded, with a decode ``status``.

    Repeated rows are exact copies, so ``keep`` is applied before the shuffle that drops them.
    """
    rows = decode_json(table(spark, tables_dir, "score_events"), SCORE_SCHEMA)
    return distinct_records(rows if keep is None else rows.where(keep))


def catalog_records(lines: DataFrame) -> DataFrame:
    """Catalog lines split into keyed records (``is_record`` false for rejects)."""
    return split_keyed_lines(lines)


def product_table(lines: DataFrame) -> DataFrame:
    """Latest decoding catalog line per record key, by (file_name, line_no)."""
    recs = catalog_records(lines).where("is_record")
    decoded = decode_json(recs, PROFILE_SCHEMA).where(F.col("status") == "ok")
    return latest_by_key(
        decoded,
        "record_key",
        order=("file_name", "line_no"),
        value_cols=("id", "name"),
        deleted=F.lit(False),
    ).select("record_key", "id", "name")


def with_player(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Scores with their player's name as it stood at arrival; those of unknown or deleted players go."""
    named = decode_json(updates, PROFILE_SCHEMA, status_col=None).select(
        "record_key", *ARRIVAL, F.col("name").alias("player_name"), F.col("value").isNotNull().alias("live")
    )
    return asof_join(scores, named, F.col("player_id").cast("string"), "record_key", ["player_name", "live"]).where("live").drop("live")


# ---------------------------------------------------------------- queries


def score_events_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed score rows with a decode status; undecodable records go to quarantine."""
    tune(spark)
    rows = decoded_scores(spark, tables_dir).select(
        "log_partition", "log_offset", "log_time", "score", "product_id", "player_id", "status", "value"
    )
    out = work_path(spark, "score_events_decode")
    rows.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    quarantine(stored, work_path(spark, "score_quarantine"))
    return stored.drop("value")


def score_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score records that do not decode (null or not a JSON object), with raw value and status."""
    tune(spark)
    bad = decoded_scores(spark, tables_dir, F.col("status") != "ok")
    path = work_path(spark, "score_quarantine")
    bad.select("log_partition", "log_offset", "log_time", "value", "status").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def score_events_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded scores encoded back to JSON payloads (null fields left out)."""
    tune(spark)
    ok = decoded_scores(spark, tables_dir, F.col("status") == "ok")
    out = ok.select("log_partition", "log_offset", encode_json("score", "product_id", "player_id").alias("value"))
    path = work_path(spark, "score_events_encoded")
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def scores_between(spark: SparkSession, tables_dir: str, lo: float = 1000.0, hi: float = 2000.0) -> DataFrame:
    """Scores in the inclusive range [lo, hi]."""
    tune(spark)
    return decoded_scores(spark, tables_dir, F.col("score").between(lo, hi)).select(
        "log_partition", "log_offset", "score", "product_id", "player_id"
    )


def scores_by_player_partition(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Scores re-keyed by player and spread over ``n`` output partitions by that key.

    The output folder is partitioned by ``out_partition``.  Many tasks write
    each partition, every one a stretch of the arrival order.
    """
    tune(spark)
    scores = decoded_scores(spark, tables_dir, F.col("player_id").isNotNull()).withColumn("key", F.col("player_id"))
    path = work_path(spark, "scores_by_player")
    (
        repartition_by_key(scores, "key", n)
        .repartitionByRange("out_partition", *ARRIVAL)
        .sortWithinPartitions("out_partition", *ARRIVAL)
        .select("log_partition", "log_offset", "log_time", "key", "score", "product_id", "out_partition")
        .write.mode("overwrite")
        .partitionBy("out_partition")
        .parquet(path)
    )
    schema = "log_partition int, log_offset long, log_time timestamp, key long, score double, product_id long, out_partition int"
    # A reader takes files in any order, so it sorts them again.
    rows = spark.read.schema(schema).parquet(path).orderBy("out_partition", *ARRIVAL)
    return rows.select("log_partition", "log_offset", "key", "score", "product_id", "out_partition")


def active_players(spark: SparkSession, tables_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Estimated distinct players per game and UTC day, and over the seven days up to it.

    One summary per game and day is stored; with ``sketches_path``, those stored
    there are used and the log is not read.
    """
    tune(spark)
    if sketches_path is None:
        sketches_path = work_path(spark, "player_sketches")
        played = decoded_scores(spark, tables_dir, F.col("product_id").isNotNull() & F.col("player_id").isNotNull())
        summaries(played.withColumn("day", F.to_date("log_time")), ["product_id", "day"], "player_id").write.parquet(sketches_path)
    counts = over_days(spark.read.parquet(sketches_path), ["product_id"], 7)
    return counts.select("product_id", "day", F.col("one_day").cast("double").alias("active_1d"), F.col("all_days").cast("double").alias("active_7d"))


def player_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's best score in each game, their place among its players and the share of players beaten."""
    tune(spark)
    best = enriched_rows(spark, tables_dir).groupBy("product_id", "player_id").agg(
        F.count(F.lit(1)).alias("play_count"), F.min(F.struct((-F.col("score")).alias("less"), F.col("log_time").alias("best_time"))).alias("best")
    )
    players = checkpoint(best.select("product_id", "player_id", "play_count", (-F.col("best.less")).alias("best_score"), "best.best_time"), spark, "best_scores")
    # Players with equal scores share a place, so places are counted once per score value.
    scores = players.groupBy("product_id", "best_score").agg(F.count(F.lit(1)).alias("_equal"))
    above = running(scores, ["product_id"], [F.desc("best_score")], -F.floor(F.col("best_score") / 100), [Running("_above", "sum", F.col("_equal"), inclusive=False)])
    totals = players.groupBy("product_id").agg(F.count(F.lit(1)).alias("player_count"))
    beaten = F.col("player_count") - F.col("_above") - F.col("_equal")
    return players.join(above, ["product_id", "best_score"]).join(totals, "product_id").select(
        "product_id", "player_id", "play_count", "best_score", "best_time", "player_count", (F.col("_above") + 1).cast("long").alias("place"),
        F.when(F.col("player_count") > 1, beaten / (F.col("player_count") - 1)).alias("beaten_share"),
    )


def score_count_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of score records per player, kept as a table keyed by player."""
    tune(spark)
    counts = (
        decoded_scores(spark, tables_dir, F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("score_count"))
    )
    path = work_path(spark, "score_counts")
    counts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def player_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, scores folded in arrival order: count, total, best, first, last."""
    tune(spark)
    s = decoded_scores(spark, tables_dir, F.col("player_id").isNotNull() & F.col("score").isNotNull())
    rank = F.struct(*[F.col(c) for c in ARRIVAL])
    return s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("score_count"),
        F.sum("score").alias("total"),
        F.max("score").alias("best"),
        F.min_by("score", rank).alias("first_score"),
        F.max_by("score", rank).alias("last_score"),
        F.max_by("product_id", rank).alias("last_product_id"),
    )


def recent_player_counts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per log partition, the ``n`` most recently active players with their full counts."""
    tune(spark)
    from pyspark.sql import Window

    per = (
        decoded_scores(spark, tables_dir, F.col("player_id").isNotNull())
        .groupBy("log_partition", "player_id")
        .agg(F.count(F.lit(1)).alias("score_count"), F.max("log_offset").alias("last_offset"))
    )
    w = Window.partitionBy("log_partition").orderBy(F.col("last_offset").desc())
    return per.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def product_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines as keyed records numbered in file and line order; rejects counted."""
    tune(spark)
    recs = catalog_records(table(spark, tables_dir, "product_lines"))
    rejects = work_path(spark, "catalog_rejects")
    recs.where(~F.col("is_record")).select("file_name", "line_no", "line").write.mode("overwrite").parquet(rejects)
    good = recs.where("is_record")
    chunk = F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(1 << 20)))
    numbered = sequence_number(good, [], ["file_name", "line_no"], chunk)
    return numbered.select("file_name", "line_no", "seq", "record_key", "value")


def product_global_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole product lookup table, one row per catalog key."""
    tune(spark)
    return product_table(table(spark, tables_dir, "product_lines"))


def player_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profile per player key; deleted players removed; stored for lookups by key."""
    tune(spark)
    updates = read_log(spark, tables_dir, "player_updates")
    latest = latest_by_key(updates, "record_key", value_cols=("value",))
    rows = decode_json(latest, PROFILE_SCHEMA, status_col=None).select("record_key", "id", "name", "log_time")
    path = work_path(spark, "player_table")
    rows.repartition("record_key").sortWithinPartitions("record_key").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _scores_with_player(spark: SparkSession, tables_dir: str, keep: Column | None = None) -> DataFrame:
    known = F.col("player_id").isNotNull()
    scores = decoded_scores(spark, tables_dir, known if keep is None else known & keep)
    return with_player(scores.select(*ARRIVAL, "score", "product_id", "player_id"), read_log(spark, tables_dir, "player_updates"))


def score_player_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score with the player's name as it stood when the score arrived."""
    tune(spark)
    return _scores_with_player(spark, tables_dir).select("log_partition", "log_offset", "score", "product_id", "player_id", "player_name")


def score_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score with its game name from the whole product table (no re-keying)."""
    tune(spark)
    scores = decoded_scores(spark, tables_dir, F.col("product_id").isNotNull())
    products = product_table(table(spark, tables_dir, "product_lines"))
    return scores.join(products, F.col("product_id").cast("string") == products["record_key"]).select(
        "log_partition", "log_offset", "score", "product_id", "player_id", F.col("name").alias("game_name")
    )


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with their player's name as of arrival and their game name; the rows the board ranks."""
    scores = _scores_with_player(spark, tables_dir, F.col("score").isNotNull() & F.col("product_id").isNotNull())
    products = product_table(table(spark, tables_dir, "product_lines"))
    return scores.join(products, F.col("product_id").cast("string") == products["record_key"]).select(
        "log_partition", "log_offset", "log_time", "player_id", "product_id", "player_name",
        F.col("name").alias("game_name"), "score",
    )


def enriched_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched score stream, written to an output log keyed by product."""
    tune(spark)
    path = work_path(spark, "enriched_scores")
    enriched_rows(spark, tables_dir).withColumn("key", F.col("product_id").cast("string")).write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path).select(
        "log_partition", "log_offset", "player_id", "product_id", "player_name", "game_name", "score"
    )


def leaderboard_rows(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` distinct scores per product from enriched scores."""
    return top_distinct(enriched, ["product_id"], "score", list(ARRIVAL), ["player_id", "player_name", "game_name"], n).select(
        "product_id", F.col("rank").cast("int").alias("rank"), "score", "player_id", "player_name", "game_name"
    )


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard table: per game, ranks 1-3 of distinct scores, replacing the prior version."""
    tune(spark)
    path = work_path(spark, "leaderboard")
    leaderboard_rows(enriched_rows(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def leaderboard_lists(board: DataFrame) -> DataFrame:
    """One row per product with its entries as a list ordered by rank."""
    entry = F.struct(F.col("rank"), *[F.col(c) for c in ENTRY_FIELDS])
    return board.groupBy("product_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e.dropFields("rank")).alias("top")
    )


def stored_board(spark: SparkSession, tables_dir: str, board_path: str | None) -> DataFrame:
    """The leaderboard table stored at ``board_path``; without one it is computed from the logs and stored."""
    return spark.read.parquet(board_path) if board_path else leaderboard(spark, tables_dir)


def leaderboard_all(spark: SparkSession, tables_dir: str, board_path: str | None = None) -> DataFrame:
    """Every product's leaderboard as one ordered list."""
    return leaderboard_lists(stored_board(spark, tables_dir, board_path))


def leaderboard_lookup(spark: SparkSession, tables_dir: str, key: str = "1", board_path: str | None = None) -> DataFrame:
    """One product's leaderboard by its key as text; not found gives no row."""
    board = stored_board(spark, tables_dir, board_path)
    return leaderboard_lists(board.where(F.col("product_id").cast("string") == F.lit(key)))


def leaderboard_range(spark: SparkSession, tables_dir: str, lo: str = "1", hi: str = "2", board_path: str | None = None) -> DataFrame:
    """Leaderboard rows whose product key, as text, lies in [lo, hi] in code-point order."""
    board = stored_board(spark, tables_dir, board_path)
    k = F.col("product_id").cast("string")
    return board.where((k >= F.lit(lo)) & (k <= F.lit(hi)))


def leaderboard_entry_count(spark: SparkSession, tables_dir: str, board_path: str | None = None) -> DataFrame:
    """Exact number of products in the leaderboard table."""
    return stored_board(spark, tables_dir, board_path).agg(F.count_distinct("product_id").alias("entries"))


# Requests as (request_no, kind, lo, hi): one product, a key range, all products, and two that match nothing.
REQUESTS = ((1, "get", "1", None), (2, "range", "1", "2"), (3, "all", None, None), (4, "get", "01", None), (5, "range", "2", "1"))


def leaderboard_requests(
    spark: SparkSession, tables_dir: str, requests: Sequence[tuple[int, str, str | None, str | None]] = REQUESTS, board_path: str | None = None
) -> DataFrame:
    """Answers to a short list of requests, all from one stored leaderboard table.

    'get' names one product key, 'range' an inclusive range of keys compared as
    text, 'all' every product.  A request that matches nothing gives no row.
    """
    tune(spark)
    board = stored_board(spark, tables_dir, board_path)
    key = F.col("product_id").cast("string")
    matches = {"get": lambda lo, hi: key == F.lit(lo), "range": lambda lo, hi: key.between(F.lit(lo), F.lit(hi)), "all": lambda lo, hi: F.lit(True)}
    asked = F.array(*[F.when(matches[kind](lo, hi), F.lit(number)) for number, kind, lo, hi in requests]).cast("array<int>")
    return board.withColumn("request_no", F.explode(F.array_compact(asked))).select("request_no", *board.columns)


def leaderboard_changelog(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """After every enriched score, its product's current top list; appended to a changelog log."""
    tune(spark)
    enriched = enriched_rows(spark, tables_dir)
    chunk = F.floor(F.unix_seconds("log_time") / F.lit(60))
    numbered = checkpoint(sequence_number(enriched, ["product_id"], list(ARRIVAL), chunk), spark, "enriched_numbered")
    changes = running_top_distinct(numbered, n=n)
    path = work_path(spark, "leaderboard_changelog")
    changes.withColumn("key", F.col("product_id").cast("string")).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("product_id", "seq", "log_partition", "log_offset", "top")


def record_side_effects(spark: SparkSession, tables_dir: str, action=None, label: str = "score-events") -> DataFrame:
    """Run ``action(label, record)`` once per score record on the executors.

    Without an action each record is formatted as a labelled line and counted.
    Returns one row with the label and the number of records the action saw.
    """
    from streamtables.sources.sinks import for_each_record

    records = read_log(spark, tables_dir, "score_events")
    seen = for_each_record(records, action, label)
    return spark.range(1).select(F.lit(label).alias("label"), F.lit(seen).cast("bigint").alias("records"))
