"""The leaderboard kept while scores and player updates stream in.

Both logs are read as one stream, dealt out by player.  The state holds the updates and
scores of each player read so far, so the logs may run ahead of each other and files
may come in any order: an update that arrives after scores it applies to corrects
them.  The board of a game normally takes in new scores only.  After a correction, or
a score older than what the board has seen, that game alone is ranked anew from the
stored scores.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamtables.operators.ordering import sequence_number
from streamtables.operators.ranking import running_top_distinct, top_distinct
from streamtables.plans.leaderboard import product_table
from streamtables.session import ARRIVAL, RECORD, checkpoint, table, tune, work_path
from streamtables.sources.codecs import PROFILE_SCHEMA, SCORE_SCHEMA, decode_json
from streamtables.streaming.jobs import log_source, run_in_batches
from streamtables.streaming.state import VERSION, ensure_table, fields_of, read_latest, read_version, read_versions, write_version

PAYLOAD = ("player_id", "player_name", "game_name")
PLACE = "log_time timestamp, log_partition int, log_offset long"
SCORES = f"{PLACE}, product_id long, score double, player_id long, player_name string, game_name string, live boolean, corrected boolean"
BOARD = f"product_id long, rank int, score double, {PLACE}, player_id long, player_name string, game_name string"
GAMES = "product_id long, n long, last struct<log_time: timestamp, log_partition: int, log_offset: long>"
CHANGES = (
    "product_id long, seq long, log_partition int, log_offset long, "
    "top array<struct<score: double, player_id: long, player_name: string, game_name: string>>"
)
REBUILT = "product_id long"
MICROS_PER_PAGE = 21_600_000_000
# Lines of text that a task holds at once to put those of one slot together.
LINES_AT_ONCE = 500_000
# A game with more new scores than this is numbered hour by hour, so that its scores are spread over many tasks.
SCORES_AT_ONCE = 500_000


class PlayerScores(StatefulProcessor):
    """Gives each score the profile of its player that was current when the score arrived.

    Players share ``SLOTS`` states, and a state keeps its scores in pages of six hours, so the calls to the
    state store do not grow with players or scores.  Records stay lines of text, which begin with player, time,
    partition and offset; repeated deliveries are equal lines.  An input row holds one or more lines.

    Emits lists of scores once their player is known, and again, marked as corrected, whenever
    an update read later changes the profile.
    """

    OUTPUT = "player string, profile string, corrected boolean, scores string"
    SLOTS = 1024

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "updates string, pages array<bigint>")
        self.scores = handle.getMapState("scores", "page bigint", "lines string")
        self.row = Row(*[f.split()[0] for f in self.OUTPUT.split(", ")])

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        updates, new = set(), {}
        for line in chain.from_iterable(r.line.split("\n") for r in rows):
            if line[-1] == "}":
                updates.add(line)
            else:
                new.setdefault(int(line.split(" ", 2)[1]) // MICROS_PER_PAGE, set()).add(line)
        stored, pages = self.known.get() or (None, [])
        before = set(stored.split("\n")) if stored else set()
        late = updates - before
        old_profile, profile = _profiles(before), _profiles(before | late)
        since = {}
        for player, at, _ in (line.split(" ", 2) for line in late):
            since[player] = min(int(at), since.get(player, int(at)))
        for page in pages:
            if since and (page + 1) * MICROS_PER_PAGE > min(since.values()):
                yield from self._named(self._page(page), profile, lambda player, at: player in since and profile(player, at) != old_profile(player, at), True)
        for page, lines in new.items():
            held = self._page(page) if page in pages else set()
            if lines - held:
                yield from self._named(lines - held, profile, lambda player, at: True, False)
                self.scores.updateValue((page,), ("\n".join(held | lines),))
        if late or new.keys() - set(pages):
            self.known.update(("\n".join(before | late), sorted({*pages, *new})))

    def _page(self, page: int) -> set[str]:
        return set(self.scores.getValue((page,))[0].split("\n"))

    def _named(self, lines: set[str], profile: Callable, wanted: Callable, corrected: bool) -> Iterator[Row]:
        """One row per player and profile, with those of the ``lines`` that are ``wanted``."""
        named = {}
        for line in lines:
            player, at, rest = line.split(" ", 2)
            if wanted(player, int(at)) and (known := profile(player, int(at))):
                named.setdefault((player, known), []).append(f"{at} {rest}")
        for (player, known), scores in named.items():
            yield self.row(player, known, corrected, "\n".join(scores))

    def close(self) -> None:
        pass


def _profiles(updates: set[str]) -> Callable[[str, int], str | None]:
    """A function from a player and a time to the profile in the last update at or before it, or None."""
    history = {}
    for player, at, part, off, profile in (line.split(" ", 4) for line in updates):
        history.setdefault(player, []).append((int(at), int(part), int(off), profile))
    for known in history.values():
        known.sort()

    def current(player: str, time: int) -> str | None:
        known = history.get(player, ())
        i = bisect_right(known, time, key=itemgetter(0))
        return known[i - 1][3] if i else None

    return current


def _lines_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same lines with many of a slot in one row, as each row handed to the state costs more than its text."""

    def together() -> Iterator[pa.RecordBatch]:
        slots = pa.Table.from_batches(held).group_by("slot").aggregate([("line", "list")])
        lines = pc.binary_join(slots["line_list"].combine_chunks(), "\n")
        yield from pa.table({"slot": slots["slot"], "line": lines}).to_batches()

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= LINES_AT_ONCE:
            yield from together()
            held, count = [], 0
    if count:
        yield from together()


def _player_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Scores and player updates as one stream of text lines, dealt to slots by player."""
    place = [F.unix_micros("log_time"), "log_partition", "log_offset"]
    scores = decode_json(log_source(spark, tables_dir, "score_events", max_files_per_trigger), SCORE_SCHEMA, status_col=None)
    scores = scores.where("score is not null and product_id is not null and player_id is not null").select(
        F.col("player_id").cast("string").alias("player"), F.concat_ws(" ", "player_id", *place, "product_id", "score").alias("line")
    )
    updates = decode_json(log_source(spark, tables_dir, "player_updates", max_files_per_trigger), PROFILE_SCHEMA, status_col=None)
    # No score can have a player whose key is not a number as a number is written.
    updates = updates.where(F.col("record_key").cast("string").rlike(r"^(0|-?[1-9][0-9]*)\z")).select(
        F.col("record_key").alias("player"), F.concat_ws(" ", "record_key", *place, F.to_json(F.struct("name", F.col("value").isNotNull().alias("live")))).alias("line")
    )
    lines = scores.unionByName(updates).select(F.pmod(F.hash("player"), F.lit(PlayerScores.SLOTS)).alias("slot"), "line")
    return lines.mapInArrow(_lines_together, "slot int, line string")


def _score_rows(named: DataFrame) -> DataFrame:
    """The lists that :class:`PlayerScores` emits as one row per score; new scores of deleted players are left out."""
    profile = F.from_json("profile", "name string, live boolean")
    rows = named.select(F.col("player").cast("long").alias("player_id"), profile.alias("p"), "corrected", "scores").where("p.live or corrected")
    fields = {"log_partition": "int", "log_offset": "long", "product_id": "long", "score": "double"}
    return rows.withColumn("_line", F.explode(F.split("scores", "\n"))).withColumn("_f", F.split("_line", " ")).select(
        F.timestamp_micros(F.col("_f")[0].cast("long")).alias("log_time"), *[F.col("_f")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(fields.items(), 1)],
        "player_id", F.col("p.name").alias("player_name"), F.col("p.live").alias("live"), "corrected",
    )


def _rank_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Bring the board and its changelog up to date with the scores of one micro-batch."""
    place = F.struct(*ARRIVAL)
    new = read_version(spark, f"{root}/scores", SCORES, batch_id)
    games = read_latest(spark, f"{root}/games", GAMES, before=batch_id)
    touched = new.groupBy("product_id").agg(F.min(place).alias("first"), F.bool_or("corrected").alias("corrected"))
    write_version(touched.join(games, "product_id").where(F.col("corrected") | (F.col("first") < F.col("last"))).select("product_id"), f"{root}/rebuilt", batch_id)
    rebuilt = read_version(spark, f"{root}/rebuilt", REBUILT, batch_id)

    def untouched(df: DataFrame) -> DataFrame:
        return df.join(rebuilt, "product_id", "left_anti")

    stored = read_versions(spark, f"{root}/scores", SCORES)
    again = stored.where(F.col(VERSION) <= batch_id).join(rebuilt, "product_id", "left_semi")
    current = again.groupBy(*RECORD).agg(F.max_by(F.struct(*fields_of(SCORES).names), VERSION).alias("r")).select("r.*")
    rows = untouched(new).unionByName(current).where("live").drop("live", "corrected")

    board, known = untouched(read_latest(spark, f"{root}/board", BOARD, before=batch_id)), untouched(games)
    top = top_distinct(board.drop("rank").unionByName(rows), ["product_id"], "score", list(ARRIVAL), PAYLOAD)
    write_version(top.withColumn("rank", F.col("rank").cast("int")).select(*fields_of(BOARD).names), f"{root}/board", batch_id)

    # There are no more games than catalog lines, which every task holds anyway.
    busy = rows.groupBy("product_id").count().where(F.col("count") > SCORES_AT_ONCE).select("product_id", F.lit(True).alias("_busy"))
    part = F.when(F.col("_busy"), F.floor(F.unix_seconds("log_time") / F.lit(3600))).otherwise(F.lit(0))
    placed = sequence_number(rows.join(F.broadcast(busy), "product_id", "left"), ["product_id"], list(ARRIVAL), part, "_at")
    numbered = placed.join(F.broadcast(known.select("product_id", "n")), "product_id", "left")
    numbered = checkpoint(numbered.withColumn("seq", F.coalesce("n", F.lit(0)) + F.col("_at")).drop("_at", "n", "_busy"), spark, "scores_numbered")
    seeds = board.withColumn("seq", F.col("rank").cast("long") - F.lit(10)).drop("rank")
    write_version(running_top_distinct(seeds.unionByName(numbered)).where("seq > 0").select(*fields_of(CHANGES).names), f"{root}/changelog", batch_id)
    seen = known.unionByName(rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.max(place).alias("last")))
    write_version(seen.groupBy("product_id").agg(F.sum("n").alias("n"), F.max("last").alias("last")), f"{root}/games", batch_id)


def leaderboard_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The leaderboard table after all available input; equal to the batch job's for any split into micro-batches."""
    tune(spark)
    root = state_dir or work_path(spark, "leaderboard_stream")
    stream = _player_stream(spark, tables_dir, max_files_per_trigger)
    named = stream.groupBy("slot").transformWithState(PlayerScores(), PlayerScores.OUTPUT, outputMode="Append", timeMode="None")
    catalog = product_table(table(spark, tables_dir, "product_lines"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        scores = _score_rows(batch).join(catalog, F.col("product_id").cast("string") == F.col("record_key"))
        rows = scores.withColumn("game_name", catalog["name"]).select(*fields_of(SCORES).names)
        write_version(rows, f"{root}/scores", batch_id)
        # The session of the stream itself plans without regard to the sizes that it finds.
        _rank_batch(spark, root, batch_id)

    for name, schema in (("scores", SCORES), ("games", GAMES), ("board", BOARD), ("changelog", CHANGES), ("rebuilt", REBUILT)):
        ensure_table(spark, f"{root}/{name}", schema)
    run_in_batches(named, handle, root, keep=False)
    return read_latest(spark, f"{root}/board", BOARD).select("product_id", "rank", "score", *PAYLOAD)


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The changelog that a leaderboard job keeps under ``root``; a game ranked anew replaces what was written for it before."""
    changes, rebuilt = read_versions(spark, f"{root}/changelog", CHANGES), read_versions(spark, f"{root}/rebuilt", REBUILT)
    since = rebuilt.groupBy("product_id").agg(F.max(VERSION).alias("since"))
    return changes.join(since, "product_id", "left").where(F.col("since").isNull() | (F.col(VERSION) >= F.col("since"))).select(*fields_of(CHANGES).names)


def leaderboard_changelog_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-score leaderboard changelog as the streaming leaderboard keeps it."""
    root = work_path(spark, "leaderboard_stream")
    leaderboard_stream(spark, tables_dir, root, max_files_per_trigger)
    return read_changelog(spark, root)
