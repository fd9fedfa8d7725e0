"""Joins of streams to tables: as-of lookups, fixed lookups and time-band pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordering import Running, running
from streamtables.session import ARRIVAL


def validity_intervals(
    updates: DataFrame, key: str, order: Sequence[str] = ARRIVAL, time_col: str = "log_time"
) -> DataFrame:
    """Changelog of a table to intervals ``[valid_from, valid_to)`` per key.

    Each record is the key's row from its own time until the next record of
    the key (``valid_to`` null for the last).  Records at the same instant
    leave only the last one a non-empty interval, so arrival order decides.
    """
    # The next record's time is the least time among later records, i.e. a
    # running maximum of the negated time in reverse order; the chunked scan
    # keeps a key with a very long history from landing in one task.
    micros = F.unix_micros(F.col(time_col))
    backwards = [F.col(c).desc() for c in order]
    chunk = -F.floor(micros / F.lit(3_600_000_000))
    scanned = running(
        updates.where(F.col(key).isNotNull()),
        [key],
        backwards,
        chunk,
        [Running("_neg_next", "max", -micros, inclusive=False)],
    )
    return scanned.withColumn("valid_to", F.timestamp_micros(-F.col("_neg_next"))).drop("_neg_next").withColumnRenamed(
        time_col, "valid_from"
    )


def asof_join(
    stream: DataFrame,
    updates: DataFrame,
    stream_key: Column,
    table_key: str,
    fields: Sequence[str],
    stream_time: str = "log_time",
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """Add to each stream row the ``fields`` of its key's last update at or before the row's time.

    ``order`` is the order of the updates, their time first.  Rows without an
    earlier update are left out.  Each key's updates become one row, a list of
    hours with the updates of each, so the stream is read and shuffled once.  A
    row looks through the hours and then through one hour's updates, not through
    all updates of a key that changes often; a busy key can be split over many tasks.
    """
    time = order[0]
    update = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in fields]).alias("_row"))
    hours = updates.where(F.col(table_key).isNotNull()).groupBy(F.col(table_key).alias("_key"), F.floor(F.unix_seconds(time) / F.lit(3600)).alias("_hour")).agg(
        F.sort_array(F.collect_list(update)).alias("_updates")
    )
    known = hours.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct(F.col("_updates")[0][time].alias("start"), "_updates"))).alias("_hours"))

    def last_until(entries: Column, name: str) -> Column:
        earlier = F.filter(entries, lambda e: e[name] <= F.col(stream_time))
        return F.get(earlier, F.size(earlier) - 1)

    found = stream.withColumn("_key", stream_key).join(known, "_key").withColumn("_hour", last_until(F.col("_hours"), "start"))
    found = found.where(F.col("_hour").isNotNull()).withColumn("_last", last_until(F.col("_hour._updates"), time))
    return found.select(*stream.columns, *[F.col(f"_last._row.{c}").alias(c) for c in fields])


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ms: str,
    right_ms: str,
    band_ms: int,
) -> DataFrame:
    """All pairs with equal ``keys`` and ``|left_ms - right_ms| <= band_ms`` (ends inclusive).

    Times are epoch milliseconds.  Both sides are cut into buckets of the band
    width, and each right row is offered to its own and the two neighbouring
    buckets, so the equi-join on (keys, bucket) finds each pair once and no
    key's history is compared with all of itself.
    """
    lb = left.withColumn("_band", F.floor(F.col(left_ms) / F.lit(band_ms)))
    rb = right.withColumn(
        "_band",
        F.explode(
            F.array(*[F.floor(F.col(right_ms) / F.lit(band_ms)) + F.lit(d) for d in (-1, 0, 1)])
        ),
    )
    on = [*keys, "_band"]
    joined = lb.join(rb, on, "inner")
    return joined.where(F.abs(F.col(left_ms) - F.col(right_ms)) <= F.lit(band_ms)).drop("_band")
