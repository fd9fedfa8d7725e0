"""Top-n of distinct scores per group, as a final table and as a changelog.

A top-n set compares scores only: a score equal to one already held is a
duplicate, so the first arrival of each score value keeps its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_score(df: DataFrame, groups: Sequence[str], score: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per (groups, score): the earliest arrival with that score value."""
    entry = F.struct(*[F.col(c) for c in (*order, *payload)])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*groups, score)
        .agg(F.min_by(entry, rank).alias("_e"))
        .select(*groups, score, *[F.col(f"_e.{c}").alias(c) for c in (*order, *payload)])
    )


def top_distinct(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    order: Sequence[str],
    payload: Sequence[str],
    n: int = 3,
) -> DataFrame:
    """Rows of the ``n`` highest distinct scores per group, with ``rank`` 1 for the highest.

    The per-(group, score) step is a partial aggregation, and the rank filter
    is planned as a window group limit that trims each task's rows before the
    shuffle, so a group holding a third of all rows does not slow one task.
    """
    firsts = first_per_score(df, groups, score, order, payload)
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc())
    return firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


PAYLOAD = ("player_id", "player_name", "game_name")


def _with_top(df: DataFrame, partition: Sequence[str], n: int) -> DataFrame:
    """Add ``top``: the ``n`` highest distinct scores from the first row of ``partition`` to this one, in ``seq`` order.

    The first place is a running maximum.  Each arrival passes on the smaller
    of itself and the entry that held the place before it, and an equal score
    passes on nothing; the next place does the same with what reaches it.
    """
    arrivals = Window.partitionBy(*partition).orderBy("seq")
    until_now = arrivals.rowsBetween(Window.unboundedPreceding, 0)
    before = arrivals.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_entry", F.struct("score", (-F.col("seq")).alias("age"), *PAYLOAD))
    places = [f"_place{k}" for k in range(n)]
    for place in places:
        df = df.withColumns({place: F.max("_entry").over(until_now), "_held": F.max("_entry").over(before)})
        passes = F.col("_held").isNotNull() & F.col("_entry").isNotNull() & (F.col("_held.score") != F.col("_entry.score"))
        df = df.withColumn("_entry", F.when(passes, F.least("_held", "_entry")))
    return df.withColumn("top", F.filter(F.array(*places), lambda e: e.isNotNull())).drop("_entry", "_held", *places)


def running_top_distinct(enriched: DataFrame, n: int = 3, chunk_rows: int = 100_000) -> DataFrame:
    """Per product and score in arrival order, the product's top-``n`` list after adding it.

    Input columns: product_id, seq (1-based arrival position within the
    product), log_partition, log_offset, score, player_id, player_name,
    game_name.  Output: product_id, seq, log_partition, log_offset, top
    (entries of score, player_id, player_name, game_name).

    A product's rows are cut into chunks of ``chunk_rows`` consecutive
    positions, so that a hot product is spread over many tasks.  Each chunk's
    own top-``n`` gives, over the few rows of all chunks, the list that the next
    chunk starts from; those entries then come before the chunk's rows.
    """
    rows = enriched.select(
        "product_id", F.floor((F.col("seq") - 1) / F.lit(chunk_rows)).alias("_chunk"), "seq", "log_partition", "log_offset", "score", *PAYLOAD
    )
    # Most products have a single chunk, from which no other starts.
    cut = rows.groupBy("product_id").agg(F.min("_chunk").alias("_first"), F.max("_chunk").alias("_last")).where(F.col("_first") < F.col("_last"))
    best = top_distinct(rows.join(cut.select("product_id"), "product_id", "left_semi"), ["product_id", "_chunk"], "score", ["seq"], PAYLOAD, n)
    ends = _with_top(best, ["product_id"], n).groupBy("product_id", "_chunk").agg(F.max_by("top", "seq").alias("top"))
    following = F.lead("_chunk").over(Window.partitionBy("product_id").orderBy("_chunk"))
    starts = ends.select("product_id", following.alias("_chunk"), "top").where(F.col("_chunk").isNotNull())
    held = starts.select("product_id", "_chunk", F.explode("top").alias("e")).select(
        "product_id", "_chunk", (-F.col("e.age")).alias("seq"), "e.score", *[f"e.{c}" for c in PAYLOAD], F.lit(True).alias("_earlier")
    )
    both = rows.withColumn("_earlier", F.lit(False)).unionByName(held, allowMissingColumns=True)
    entry = lambda e: F.struct(e["score"].alias("score"), *[e[c].alias(c) for c in PAYLOAD])
    return _with_top(both, ["product_id", "_chunk"], n).where(~F.col("_earlier")).select(
        "product_id", "seq", "log_partition", "log_offset", F.transform("top", entry).alias("top")
    )
