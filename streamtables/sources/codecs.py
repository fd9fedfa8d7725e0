"""Payload codecs: JSON decode with a declared schema and a status column,
JSON encode for output logs, and Avro datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared payload schemas of the logs.
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
    ]
)
PROFILE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
TWEET_SCHEMA = T.StructType(
    [
        T.StructField("CreatedAt", T.LongType()),
        T.StructField("Id", T.LongType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Lang", T.StringType()),
        T.StructField("Retweet", T.BooleanType()),
    ]
)

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


# Read strictly: 'x' is no string, and "NaN" no number.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(
    df: DataFrame,
    schema: T.StructType,
    value_col: str = "value",
    status_col: str | None = "status",
    prefix: str = "",
) -> DataFrame:
    """Decode a JSON payload column into typed top-level columns.

    Field names match exactly and other fields are ignored.  A field of
    another JSON type (such as a quoted number) is null on its own without
    losing the rest, and the last of repeated fields counts.  A payload that is
    not exactly one JSON object has no fields.  ``status_col`` tells 'null',
    'malformed' and 'ok' payloads apart, so callers can set aside what does not decode.
    """
    value = F.col(value_col)
    # The payload is read as the first of two list elements.  Text after the object would end
    # the list early or add to it; the second element is the payload's own hash, which no payload can hold.
    mark = F.xxhash64(value).cast("string")
    listed = F.concat(F.lit("["), value, F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    parsed = F.from_json(listed, T.ArrayType(T.StructType([*schema.fields, T.StructField("_mark", T.StringType())])), STRICT)
    whole = F.coalesce((F.size("_json") == 2) & F.col("_json")[0].isNotNull() & (F.col("_json")[1]["_mark"] == mark), F.lit(False))
    # Behind a generator, a filter on the fields does not parse the payload once more.  The parse comes before it, in compiled code.
    rows = df.withColumn("_parsed", parsed).select(*df.columns, F.explode(F.array("_parsed")).alias("_json"))
    rows = rows.withColumn("_json", F.struct(whole.alias("whole"), F.col("_json")[0].alias("fields")))
    cols = {prefix + f.name: F.when(F.col("_json.whole"), F.col("_json.fields")[f.name]) for f in schema.fields}
    if status_col:
        cols[status_col] = F.when(value.isNull(), F.lit("null")).when(F.col("_json.whole"), F.lit("ok")).otherwise(F.lit("malformed"))
    return rows.withColumns(cols).drop("_json")


def encode_json(*fields: str) -> Column:
    """JSON object of the given columns; null fields are left out."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def quarantine(df: DataFrame, path: str, status_col: str = "status") -> None:
    """Append the records whose payload did not decode, raw value included."""
    df.where(F.col(status_col) != "ok").write.mode("append").parquet(path)


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None, mode: str = "overwrite") -> None:
    """Write an Avro dataset, optionally under a declared Avro record schema."""
    w = df.write.format(AVRO_FORMAT).mode(mode)
    if avro_schema:
        w = w.option("avroSchema", avro_schema)
    w.save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Read an Avro dataset, optionally with a declared Avro record schema."""
    r = spark.read.format(AVRO_FORMAT)
    if avro_schema:
        r = r.option("avroSchema", avro_schema)
    return r.load(path)
