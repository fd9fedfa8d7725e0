"""Mixing sources to target weights by temperature.

The share of each source in the corpus is raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is bisected so that the
mix is as even as asked for while no source is repeated more often than
allowed.  Each source's weight becomes a budget of words, which is filled with
whole passes over the source and then with blocks in a random order.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamtables.llm.store import documents, saved

# Words in a block, about; a source has at most MOST_BLOCKS blocks, which then grow.
BLOCK_WORDS = 250_000
MOST_BLOCKS = 65_536


def _exponent(shares: DataFrame, evenness: float, max_repeats: float, budget_share: float) -> float:
    """Largest exponent whose entropy is at least ``evenness`` of the maximum, raised until no source exceeds ``max_repeats``."""
    n = shares.count()

    def state(a: float) -> tuple[float, float]:
        power = F.pow("share", F.lit(a))
        z, tilt, most = shares.agg(F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share"))).first()
        return math.log(z) - a * tilt / z, most / z * budget_share

    def largest(fits: Callable[[float], bool], most: float) -> float:
        """Largest value up to ``most`` that fits, to 16 bits, where 0 fits and so does all below one that does."""
        low, high = 0.0, most
        if fits(high):
            return high
        for _ in range(16):
            middle = (low + high) / 2
            low, high = (middle, high) if fits(middle) else (low, middle)
        return low

    even = largest(lambda a: state(a)[0] >= evenness * math.log(n), 1.0) if n > 1 else 1.0
    return 1.0 - largest(lambda b: state(1.0 - b)[1] <= max_repeats, 1.0 - even)


def mix_sources(docs: DataFrame, evenness: float = 0.97, max_repeats: float = 4.0, budget_words: int | None = None, seed: str = "mix") -> DataFrame:
    """Repeat and leave out documents so that each ``source`` gets its weight of ``budget_words``.

    Needs ``doc_id``, ``text`` and ``source``; other columns pass through.  The
    budget defaults to the words of the corpus.  Adds ``mix_pass`` (1 for a
    document's first use), ``mix_block`` and ``mix_weight``, the source's share
    of the mix.  A null source is a source of its own.  Sources without words
    are left out, and so is a document beyond the last that fits its source's
    budget; an empty corpus gives no rows.
    """
    added = ["mix_pass", "mix_block", "mix_weight"]
    draw = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = docs.drop(*added).select(F.struct("*").alias("row")).withColumns(
        {"origin": F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")), "draw": draw}
    )
    words = F.coalesce(F.regexp_count(F.col("row.text"), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    sizes = saved(rows.select("origin", "draw", words.alias("words")), "document-words")
    sources = saved(sizes.groupBy("origin").agg(F.sum("words").alias("words")).where("words > 0"), "source-words")
    total = sources.agg(F.sum("words")).first()[0] or 0
    if not total:
        schema = rows.select("row.*", *[F.lit(None).cast(t).alias(c) for c, t in zip(added, ("int", "int", "double"), strict=True)])
        return schema.limit(0)
    budget = budget_words or total
    shares = sources.withColumn("share", F.col("words") / total)
    a = _exponent(shares, evenness, max_repeats, budget / total)
    z = shares.agg(F.sum(F.pow("share", F.lit(a)))).first()[0]
    plan = (
        shares.withColumn("weight", F.pow("share", F.lit(a)) / z)
        .withColumn("passes", F.floor(F.col("weight") * budget / F.col("words")))
        .withColumn("rest", F.col("weight") * budget - F.col("passes") * F.col("words"))
        .withColumn("blocks", F.least(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(MOST_BLOCKS)))
        .select("origin", "weight", "passes", "rest", "blocks")
    )

    def block_of(drawn: Column) -> Column:
        return F.pmod(F.shiftrightunsigned(drawn, 20), F.col("blocks")).cast("int")

    # Blocks are numbered by a hash, so taking them in order is a random permutation of the source.
    blocked = sizes.join(F.broadcast(plan) if plan.count() <= 100_000 else plan, "origin").withColumn("block", block_of(F.col("draw")))
    blocks = blocked.groupBy("origin", "block", "weight", "passes", "rest", "blocks").agg(F.sum("words").alias("words"))
    before = F.sum("words").over(Window.partitionBy("origin").orderBy("block")) - F.col("words")
    blocks = saved(blocks.withColumn("room", F.col("rest") - before), "mix-blocks")
    # The block in which the budget runs out is used up to its last document that fits.
    split = blocks.where("room > 0 and room < words").select("origin", "block", "room")
    used = F.sum("words").over(Window.partitionBy("origin", "block").orderBy("draw"))
    cuts = (
        blocked.select("origin", "block", "draw", "words").join(split, ["origin", "block"])
        .withColumn("used", used).where("used <= room").groupBy("origin", "block").agg(F.max("draw").alias("cut"))
    )
    recipe = blocks.join(cuts, ["origin", "block"], "left").select("origin", "block", "weight", "passes", "room", "words", "cut")
    copies = F.col("passes") + F.when((F.col("room") >= F.col("words")) | (F.col("draw") <= F.col("cut")), 1).otherwise(0)
    return (
        rows.join(F.broadcast(plan.select("origin", "blocks")) if plan.count() <= 100_000 else plan.select("origin", "blocks"), "origin")
        .withColumn("block", block_of(F.col("draw")))
        .join(recipe, ["origin", "block"])
        .withColumn("copies", copies.cast("int"))
        .where("copies > 0")
        .select("row", "block", "weight", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("pass"))
        .select("row.*", F.col("pass").alias("mix_pass"), F.col("block").alias("mix_block"), F.col("weight").alias("mix_weight"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of an even mix of sources: doc_id, source, mix_pass, mix_block, mix_weight."""
    return mix_sources(documents(spark, tables_dir).select("doc_id", "source", "text")).drop("text")
