"""Event-time parsing and formatting as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant such as 2025-03-03T09:02:00.000Z (fraction optional).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
# A zone-less SQL timestamp such as 2025-03-03 09:02:00.
SQL_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant text to a timestamp in ms; anything else gives null."""
    return F.when(text.rlike(ISO_INSTANT), to_millis(F.try_to_timestamp(text)))


def parse_sql_seconds(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text (UTC) to a timestamp; other forms give null."""
    return F.when(
        text.rlike(SQL_SECONDS), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    )


def format_instant(ts: Column) -> Column:
    """ISO-8601 UTC text with seconds always shown and a millisecond fraction only when non-zero."""
    ms = F.pmod(F.unix_millis(ts), F.lit(1000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(ms != 0, F.concat(F.lit("."), F.lpad(ms.cast("string"), 3, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )


def whole_units_between(start: Column, end: Column, unit_ms: int) -> Column:
    """Whole elapsed units from ``start`` to ``end`` (floor of elapsed ms / unit)."""
    return F.floor((F.unix_millis(end) - F.unix_millis(start)) / F.lit(unit_ms))
