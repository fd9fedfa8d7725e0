"""Removal of lines that repeat elsewhere, judged three lines at a time.

Every three consecutive lines form a window.  A window that occurs more than
once in the corpus keeps its first occurrence; in all later ones its lines go.
Single common lines stay unless the lines around them repeat too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.store import documents


def _lines() -> Column:
    return F.split(F.col("row.text"), "\n", -1)


def _windows(rows: DataFrame) -> DataFrame:
    """A row per window: the document, the positions of its three lines, and 128 bits of hash."""
    lines = F.split(F.regexp_replace("row.text", "[ \\t\\x0B\\f\\r]+", " "), "\n", -1)
    placed = F.transform(lines, lambda x, i: F.when(F.trim(x) != "", F.struct(i.alias("at"), F.xxhash64(F.trim(x)).alias("h1"), F.xxhash64(F.lit("|"), F.trim(x)).alias("h2"))))
    three = F.transform(
        F.sequence(F.lit(0), F.size("filled") - 3),
        lambda i: F.struct(
            F.array(*[F.get("filled", i + k)["at"] for k in range(3)]).alias("at"),
            *[F.xxhash64(*[F.get("filled", i + k)[h] for k in range(3)]).alias(h) for h in ("h1", "h2")],
        ),
    )
    # A filter on the number of lines would be pushed below the split and do its work twice; so the short texts go last.
    filled = rows.select("id", "body", F.array_compact(placed).alias("filled"))
    return filled.select("id", "body", F.explode_outer(F.when(F.size("filled") >= 3, three)).alias("w")).where("w is not null").select("id", "body", "w.*")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines of repeated windows from ``text``, adding ``n_lines_removed``.

    Needs ``doc_id`` and ``text``; other columns pass through.  The first
    occurrence is the one with the smallest ``doc_id``, then the topmost.
    Lines are compared after collapsing white space; blank lines are skipped
    when windows are formed.  Rows that repeat both id and text count as one
    document and are all kept; null and short texts are unchanged, and a text
    may become empty.
    """
    rows = docs.drop("n_lines_removed").select(F.struct("*").alias("row")).withColumns({"id": F.col("row.doc_id"), "body": F.xxhash64("row.text")})
    windows = _windows(rows)
    place = F.struct("id", "body", "at")
    firsts = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("h1", "h2", "first")
    later = windows.join(firsts, ["h1", "h2"]).where(place != F.col("first"))
    gone = later.groupBy("id", "body").agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("gone")).withColumnsRenamed({"id": "gone_id", "body": "gone_body"})
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("body") == F.col("gone_body")), "left")
    places = F.sequence(F.lit(0), F.size(_lines()) - 1)
    kept = F.transform(F.array_except(places, "gone"), lambda i: F.get("lines", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("lines", _lines()).select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"),
    )


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated lines: doc_id, text, n_lines_removed."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
