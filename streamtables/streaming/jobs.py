"""Continuous forms of the jobs on Structured Streaming.

Logs are read with the file source (one file, or a folder that files are
appended to) and de-duplicated on record identity; the identities stay in the
job's state, on disk, so repeated deliveries count once however late they are.  Jobs
that keep tables run ``foreachBatch`` and carry exactly the state their
batch rules need (stream time per partition, open windows, top entries,
player rows) in versioned tables, so each micro-batch does work in
proportion to its own size and the tables it touches, and a replayed
batch rewrites the same version.

Every job runs to the end of the available input with ``availableNow``,
then restarts once from its checkpoint; the restart must add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.times import parse_instant, parse_sql_seconds
from streamtables.operators.ordering import Running, running
from streamtables.operators.windows import add_window, is_closed, is_late
from streamtables.session import ARRIVAL, RECORD, table, tune, work_path
from streamtables.sources.codecs import decode_json
from streamtables.streaming.state import ensure_table, read_all, read_latest, write_version

# ---------------------------------------------------------------- plumbing


def log_source(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log table as a streaming source (a single-file copy or a folder that files are appended to).

    Files are taken oldest first; ``max_files_per_trigger`` bounds how many
    one micro-batch reads.
    """
    base = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(base).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def kafka_log_source(spark: SparkSession, servers: str, topic: str, reset: str = "earliest", **options: str) -> DataFrame:
    """A Kafka topic as a log stream with the columns the jobs expect.

    ``reset`` applies only when the checkpoint holds no committed offsets,
    as with a consumer group's auto offset reset.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", reset)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def once_per_record(stream: DataFrame, identity: Sequence[str] = RECORD) -> DataFrame:
    """Drop repeated deliveries of a record, however late they come.

    The identities seen are kept for the life of the job, in a state store that spills to disk.
    """
    return stream.dropDuplicates(list(identity))


def run_until_caught_up(start: Callable[[str], object], checkpoint: str, runs: int = 2) -> None:
    """Process all available input, stop, and resume from the checkpoint ``runs - 1`` more times."""
    for _ in range(runs):
        query = start(checkpoint)
        query.awaitTermination()


def _fresh(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return state_dir or work_path(spark, name)


# ---------------------------------------------------------------- simple copies


def append_sink_restart(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Copy the score log to a folder sink with a checkpoint; a restart adds no duplicates."""
    tune(spark)
    root = _fresh(spark, state_dir, "score_copy")
    stream = once_per_record(log_source(spark, tables_dir, "score_events", max_files_per_trigger)).select(
        "log_partition", "log_offset", "log_time", "value"
    )

    def start(ck: str):
        return stream.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(f"{root}/out")

    run_until_caught_up(start, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def offset_replay(
    spark: SparkSession,
    tables_dir: str,
    reset: str = "earliest",
    start_time: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Read the score log from the earliest record or only records appended after the first start.

    The start position is fixed when the job first starts and saved beside
    the checkpoint; later restarts continue after the committed positions
    whatever ``reset`` says.
    """
    from streamtables.sources.sinks import load_mark, save_mark

    tune(spark)
    root = _fresh(spark, state_dir, "score_replay")
    mark_path = f"{root}/start"
    saved = load_mark(spark, mark_path, -1)
    if saved < 0:
        if reset == "latest":
            ts = F.lit(start_time).cast("timestamp") if start_time else F.current_timestamp()
            saved = spark.range(1).select(F.unix_micros(ts)).first()[0]
        elif reset == "earliest":
            saved = 0
        else:
            raise ValueError(f"unknown reset {reset!r}")
        save_mark(spark, mark_path, saved)
    stream = once_per_record(log_source(spark, tables_dir, "score_events"))
    if saved > 0:
        stream = stream.where(F.unix_micros("log_time") > F.lit(saved))
    rows = stream.select("log_partition", "log_offset", "log_time", "value")

    def start(ck: str):
        return rows.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(f"{root}/out")

    run_until_caught_up(start, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def run_sql_stream(spark: SparkSession, tables_dir: str, log: str, sql: str, name: str, state_dir: str | None = None) -> DataFrame:
    """Declare a log as a streaming view, run ``sql`` over it (``{view}`` names the view)
    continuously, and persist the result as a derived stream that other jobs can read."""
    root = _fresh(spark, state_dir, name)
    view = f"{log}_stream"
    once_per_record(log_source(spark, tables_dir, log)).createOrReplaceTempView(view)
    result = spark.sql(sql.format(view=view))

    def start(ck: str):
        return result.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(f"{root}/out")

    run_until_caught_up(start, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def run_in_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], root: str, keep: bool = True) -> None:
    """Run ``handle(rows, batch number)`` on every micro-batch of the available input, with the checkpoint under ``root``.

    The rows are kept while ``handle`` runs, so that several writes read the input once.  Without ``keep``, ``handle``
    may read them once only.
    """

    def read_once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    def start(ck: str):
        return stream.writeStream.foreachBatch(read_once if keep else handle).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_until_caught_up(start, f"{root}/checkpoint")


# ---------------------------------------------------------------- player table


PLAYER_STATE = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)


def player_table_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The player table kept up to date from the changelog stream (upserts and deletes per batch)."""
    from streamtables.sources.codecs import PROFILE_SCHEMA

    tune(spark)
    root = _fresh(spark, state_dir, "player_table_stream")
    stream = once_per_record(log_source(spark, tables_dir, "player_updates", max_files_per_trigger))
    names = [f.name for f in PLAYER_STATE.fields]
    rank = F.struct(*[F.col(c) for c in ARRIVAL])

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        stored = read_latest(s, f"{root}/table", PLAYER_STATE, before=batch_id)
        rows = stored.unionByName(batch.where(F.col("record_key").isNotNull()).select(*names))
        latest = rows.groupBy("record_key").agg(F.max_by(F.struct(*[F.col(c) for c in names]), rank).alias("r")).select("r.*")
        write_version(latest, f"{root}/table", batch_id)

    ensure_table(spark, f"{root}/table", PLAYER_STATE)
    run_in_batches(stream, handle, root)
    stored = read_latest(spark, f"{root}/table", PLAYER_STATE).where(F.col("value").isNotNull())
    return decode_json(stored, PROFILE_SCHEMA, status_col=None).select("record_key", "id", "name", "log_time")


# ---------------------------------------------------------------- change tracking


WINDOW_STATE = T.StructType(
    [
        T.StructField("title_id", T.LongType()),
        T.StructField("season_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("change_count", T.LongType()),
        T.StructField("episode_count", T.IntegerType()),
        T.StructField(
            "ep_order",
            T.StructType([T.StructField("log_time", T.TimestampType()), T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType())]),
        ),
    ]
)
PART_TIME = T.StructType([T.StructField("log_partition", T.IntegerType()), T.StructField("stream_time", T.TimestampType())])


def _carry_stream_time(rows: DataFrame, carried: DataFrame, part: Sequence[str], time_col: str) -> DataFrame:
    """Stream time before each row: the carried partition stream time or an earlier row of this batch."""
    chunk = F.floor(F.col("log_offset") / F.lit(1 << 20))
    r = running(rows, list(part), ["log_offset"], chunk, [Running("_batch_before", "max", F.col(time_col), inclusive=False)])
    return r.join(F.broadcast(carried.withColumnRenamed("stream_time", "_carried")), list(part), "left").withColumn(
        "stream_before", F.greatest("_carried", "_batch_before")
    ).drop("_carried", "_batch_before")


def _advance(carried: DataFrame, rows: DataFrame, part: Sequence[str], time_col: str) -> DataFrame:
    batch_max = rows.groupBy(*part).agg(F.max(time_col).alias("stream_time"))
    return carried.unionByName(batch_max).groupBy(*part).agg(F.max("stream_time").alias("stream_time"))


def change_tracking_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly change counts maintained per batch with carried stream time, grace and retention."""
    from streamtables.plans.change_tracking import GRACE_MS, HOUR_MS, RETENTION, season_changes, with_titles

    tune(spark)
    root = _fresh(spark, state_dir, "change_tracking_stream")
    stream = once_per_record(log_source(spark, tables_dir, "production_changes", max_files_per_trigger))
    titles = table(spark, tables_dir, "titles")
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    cols = [f.name for f in WINDOW_STATE.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        carried = read_latest(s, f"{root}/stream_time", PART_TIME, before=batch_id)
        kept = with_titles(
            season_changes(batch).withColumn("event_time", parse_sql_seconds(F.col("created_at"))).where(F.col("event_time").isNotNull()),
            titles,
        )
        timed = add_window(_carry_stream_time(kept, carried, ["log_partition"], "event_time"), HOUR_MS)
        on_time = timed.where(~is_late(F.col("window_end"), F.col("stream_before"), GRACE_MS))
        ep_order = F.when(F.col("new_episode_count").isNotNull(), order)
        fresh = on_time.groupBy("title_id", "season_id", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("change_count"),
            F.max_by("new_episode_count", ep_order).alias("episode_count"),
            F.max(ep_order).alias("ep_order"),
        )
        stored = read_latest(s, f"{root}/windows", WINDOW_STATE, before=batch_id)
        merged = stored.unionByName(fresh).groupBy("title_id", "season_id", "window_start", "window_end").agg(
            F.sum("change_count").alias("change_count"),
            F.max_by("episode_count", "ep_order").alias("episode_count"),
            F.max("ep_order").alias("ep_order"),
        )
        advanced = _advance(carried, kept, ["log_partition"], "event_time")
        horizon = advanced.agg(F.max("stream_time")).first()[0]
        retained = merged if horizon is None else merged.where(F.col("window_start") > F.lit(horizon) - F.expr(RETENTION))
        write_version(retained.select(*cols), f"{root}/windows", batch_id)
        write_version(advanced, f"{root}/stream_time", batch_id)

    ensure_table(spark, f"{root}/stream_time", PART_TIME)
    ensure_table(spark, f"{root}/windows", WINDOW_STATE)
    run_in_batches(stream, handle, root)
    return read_latest(spark, f"{root}/windows", WINDOW_STATE).drop("ep_order")


# ---------------------------------------------------------------- vitals


PULSE_WINDOWS = T.StructType(
    [
        T.StructField("patient_key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("pulse_count", T.LongType()),
        T.StructField("window_time", T.TimestampType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("closed", T.BooleanType()),
    ]
)
KIND_TIME = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("log_partition", T.IntegerType()), T.StructField("stream_time", T.TimestampType())]
)
FEVERS = T.StructType(
    [
        T.StructField("patient_key", T.StringType()),
        T.StructField("temp_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)
ALERTS = T.StructType(
    [
        T.StructField("patient_key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("temp_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("alert_time", T.TimestampType()),
    ]
)


def vitals_alerts_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Vitals alerts on the pulse and temperature streams, each alert written once.

    Per batch: event times use each partition's carried stream time; beats
    update the stored minute windows (late ones dropped); windows closing in
    this batch pair with every fever reading so far, and this batch's new
    fever readings pair with windows closed before, so every pair is
    emitted exactly once.
    """
    from streamtables.plans.vitals import BAND_MS, FEVER, GRACE_MS, MIN_BEATS, MINUTE_MS, window_reading_pairs

    tune(spark)
    root = _fresh(spark, state_dir, "vitals_stream")
    pulses = log_source(spark, tables_dir, "pulse_events", max_files_per_trigger).select(
        F.lit("pulse").alias("kind"), "log_partition", "log_offset", "log_time", "patient_key", "reading_time",
        F.lit(None).cast("double").alias("temperature"), F.lit(None).cast("string").alias("unit"),
    )
    temps = log_source(spark, tables_dir, "body_temps", max_files_per_trigger).select(
        F.lit("temp").alias("kind"), "log_partition", "log_offset", "log_time", "patient_key", "reading_time", "temperature", "unit"
    )
    stream = once_per_record(pulses.unionByName(temps), ("kind", *RECORD))
    alert_cols = ["patient_key", "window_start", "window_end", "heart_rate", "temp_time", "temperature", "unit", "alert_time"]

    def alerts(windows: DataFrame, fevers: DataFrame) -> DataFrame:
        pairs = window_reading_pairs(windows.where(F.col("pulse_count") >= MIN_BEATS), fevers)
        return pairs.withColumn("heart_rate", F.col("pulse_count").cast("int")).select(*alert_cols)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        carried = read_latest(s, f"{root}/stream_time", KIND_TIME, before=batch_id)
        parsed = batch.withColumn("_parsed", parse_instant(F.col("reading_time")))
        timed = _carry_stream_time(parsed, carried, ["kind", "log_partition"], "_parsed").withColumn(
            "event_time", F.coalesce("_parsed", "stream_before")
        )
        beats = add_window(
            timed.where((F.col("kind") == "pulse") & F.col("event_time").isNotNull() & F.col("patient_key").isNotNull()), MINUTE_MS
        ).where(~is_late(F.col("window_end"), F.col("stream_before"), GRACE_MS))
        fresh = beats.groupBy("patient_key", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("pulse_count"), F.max("event_time").alias("window_time"),
            F.max("log_partition").alias("log_partition"), F.lit(False).alias("closed"),
        )
        stored = read_latest(s, f"{root}/windows", PULSE_WINDOWS, before=batch_id)
        merged = stored.unionByName(fresh).groupBy("patient_key", "window_start", "window_end").agg(
            F.sum("pulse_count").alias("pulse_count"), F.max("window_time").alias("window_time"),
            F.max("log_partition").alias("log_partition"), F.max("closed").alias("was_closed"),
        )
        advanced = _advance(carried, timed.where(F.col("event_time").isNotNull()), ["kind", "log_partition"], "event_time")
        pulse_time = advanced.where(F.col("kind") == "pulse").select("log_partition", F.col("stream_time").alias("_final"))
        now = merged.join(F.broadcast(pulse_time), "log_partition", "left").withColumn(
            "closed", F.col("was_closed") | is_closed(F.col("window_end"), F.col("_final"), GRACE_MS)
        ).persist()
        # A closed window never changes again; below the alert threshold it can never alert.
        keep = ~F.col("closed") | (F.col("pulse_count") >= MIN_BEATS)
        write_version(now.where(keep).select(*[f.name for f in PULSE_WINDOWS.fields]), f"{root}/windows", batch_id)
        write_version(advanced, f"{root}/stream_time", batch_id)

        new_fevers = timed.where(
            (F.col("kind") == "temp") & F.col("event_time").isNotNull() & F.col("patient_key").isNotNull() & (F.col("temperature") > F.lit(FEVER))
        ).select("patient_key", F.col("event_time").alias("temp_time"), "temperature", "unit")
        write_version(new_fevers, f"{root}/fevers", batch_id)
        newly = now.where(F.col("closed") & ~F.col("was_closed") & (F.col("pulse_count") >= MIN_BEATS))
        # Of the stored readings, only files with some near these windows are read.
        near = F.expr(f"interval {2 * BAND_MS // 1000} seconds")
        first, last = newly.agg(F.min("window_start") - near, F.max("window_end") + near).first()
        all_fevers = read_all(s, f"{root}/fevers", FEVERS).where(F.col("temp_time").between(F.lit(first), F.lit(last)))
        before = now.where(F.col("was_closed"))
        out = alerts(newly, all_fevers).unionByName(alerts(before, new_fevers))
        write_version(out, f"{root}/alerts", batch_id)
        now.unpersist()

    for name, schema in (("stream_time", KIND_TIME), ("windows", PULSE_WINDOWS), ("fevers", FEVERS), ("alerts", ALERTS)):
        ensure_table(spark, f"{root}/{name}", schema)
    run_in_batches(stream, handle, root)
    return read_all(spark, f"{root}/alerts", ALERTS)
