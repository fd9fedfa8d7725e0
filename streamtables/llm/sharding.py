"""Even, stable assignment of rows to shards through a lookup table.

Each shard lists the slots of a prime-sized table in an order of its own.  The
shards take turns, each claiming its next free slot, until the table is full.
Every shard then owns an equal number of slots, and when a shard is added or
removed few other slots change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.store import documents

SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that owns each slot.  ``slots`` is a prime well above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be prime")
    step = [xxhash.xxh64_intdigest(s, seed=1) % (slots - 1) + 1 for s in shards]
    at = [xxhash.xxh64_intdigest(s, seed=2) % slots for s in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return np.array(owner)


def assign_shards(df: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` by the hash of ``key``.  Equal keys share a shard; null keys form one key.

    Columns of these names are replaced.  The broadcast table has ``slots`` rows, whatever the size of ``df``.
    """
    owners = lookup_table(shards, slots)
    table = df.sparkSession.createDataFrame([(i, shards[o]) for i, o in enumerate(owners.tolist())], "slot int, shard string")
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 256) -> DataFrame:
    """Shard of every document: doc_id, slot, shard."""
    names = [f"shard-{i:04d}" for i in range(n_shards)]
    return assign_shards(documents(spark, tables_dir).select("doc_id"), "doc_id", names)
