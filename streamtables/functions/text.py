"""Text functions: stop-word removal, entity splitting, offline translation and
sentiment placeholders.  All are built-in Column expressions (no Python UDF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The default stop words removed from texts.
DEFAULT_STOP_WORDS = ("a", "and", "are", "but", "or", "over", "the")

# Prefix the offline translator puts in front of a non-target-language text.
TRANSLATED_PREFIX = "Translated: "


def split_words(text: Column) -> Column:
    """Split on each single space; empty tokens at the end are dropped, inner ones kept.  A blank text has no tokens."""
    return F.when(F.rtrim(text) == "", F.array().cast("array<string>")).otherwise(F.split(F.rtrim(text), " "))


def _string_array(words: Sequence[str] | Column) -> Column:
    if isinstance(words, Column):
        return words
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def remove_stop_words(text: Column, stop_words: Sequence[str] | Column = DEFAULT_STOP_WORDS) -> Column:
    """Lower-case ``text`` and drop tokens found in ``stop_words`` by exact match.

    The list itself is not lower-cased.  Repeats and punctuation stay, and the
    remaining tokens are joined with single spaces.  Null text gives null.
    """
    words = _string_array(stop_words)
    kept = F.filter(split_words(F.lower(text)), lambda t: ~F.array_contains(words, t))
    return F.when(text.isNotNull(), F.array_join(kept, " "))


def entity_tokens(text: Column) -> Column:
    """Entities of a text: lower-cased, every '#' removed, split on single spaces."""
    return split_words(F.replace(F.lower(text), F.lit("#"), F.lit("")))


def translate_offline(text: Column, lang: Column, target: str = "en") -> Column:
    """Offline translator: prefix texts whose language is known and not ``target``."""
    return F.when(
        lang.isNotNull() & (lang != F.lit(target)), F.concat(F.lit(TRANSLATED_PREFIX), text)
    ).otherwise(text)


def unit_placeholder(*parts: Column, salt: str) -> Column:
    """A deterministic number in [0, 1) derived from ``parts``.

    Retries and re-runs give the same value for the same input.
    """
    h = F.xxhash64(F.lit(salt), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sentiment_placeholders(*identity: Column) -> dict[str, Column]:
    """Score, magnitude and salience placeholders for one entity occurrence."""
    return {
        "sentiment_score": unit_placeholder(*identity, salt="score"),
        "sentiment_magnitude": unit_placeholder(*identity, salt="magnitude"),
        "salience": unit_placeholder(*identity, salt="salience"),
    }


def like_no_escape(col: Column, pattern: str) -> Column:
    """SQL LIKE where only % and _ are special (a backslash is an ordinary character)."""
    import re

    regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return col.rlike("(?s)^" + regex + "\\z")


def register_sql_functions(spark: SparkSession) -> None:
    """Expose stop-word removal to SQL as ``remove_stop_words(source[, stop_words])``."""
    default = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION remove_stop_words("
        f"source STRING, stop_words ARRAY<STRING> DEFAULT array({default})) "
        "RETURNS STRING RETURN CASE WHEN source IS NULL THEN NULL ELSE "
        "array_join(filter(split(rtrim(lower(source)), ' '), t -> NOT array_contains(stop_words, t)), ' ') END"
    )
