"""The three message topics and their record types.

Messages have the shape of a broker source: ``key BINARY, value BINARY, topic STRING,
partition INT, offset BIGINT, timestamp TIMESTAMP``. ``(topic, partition, offset)`` identifies a
message; a key always maps to one partition, so offsets order the messages of one id.

* raw comments: the value is a JSON comment with seven typed fields;
* processed comments: an upsert log keyed by ``{"id": ...}``, enriched with cleaned text, a weak
  sentiment label and a noun list;
* keyword snapshots: running per-keyword counts, decoded tolerantly because producers differ.

Decoders work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..functions.json_fields import (
    _path,
    double_field,
    field_type,
    flag_field,
    integer_field,
    is_integer,
    is_number,
    parse_object,
    string_field,
)
from ..functions.text import WS

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RAW_COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("controversiality", T.BooleanType()),
    ]
)

PROCESSED_COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("controversiality", T.BooleanType()),
        T.StructField("cleaned", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("nouns", T.StringType()),
    ]
)

METADATA_COLUMNS = ["id", "author", "created_utc", "score", "subreddit", "controversiality"]
PROCESSED_COLUMNS = [f.name for f in PROCESSED_COMMENT_SCHEMA.fields]


def _decoder(field: T.StructField):
    if isinstance(field.dataType, T.StringType):
        return string_field
    if isinstance(field.dataType, T.LongType):
        return integer_field
    if isinstance(field.dataType, T.BooleanType):
        return flag_field
    if isinstance(field.dataType, T.DoubleType):
        return double_field
    raise TypeError(field)


def decode_fields(v: Column, schema: T.StructType) -> list[Column]:
    """One typed column per schema field; a field of the wrong JSON type is NULL."""
    return [_decoder(f)(v, f.name).alias(f.name) for f in schema.fields]


def decode_value(messages: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    parsed = messages.select(*keep, parse_object(F.col("value").cast("string")).alias("__v"))
    return parsed.select(*keep, *decode_fields(F.col("__v"), schema))


def decode_raw_comments(messages: DataFrame) -> DataFrame:
    """Raw topic -> partition, offset, timestamp and the seven comment fields."""
    return decode_value(messages, RAW_COMMENT_SCHEMA, ["partition", "offset", "timestamp"])


def decode_processed_comments(messages: DataFrame) -> DataFrame:
    """Processed topic -> partition, offset, timestamp and the nine processed fields (the plain log)."""
    return decode_value(messages, PROCESSED_COMMENT_SCHEMA, ["partition", "offset", "timestamp"])


# -- keyword snapshots -------------------------------------------------------------------------

_INT_TEXT = f"^{WS}*[+-]?[0-9]+{WS}*$"
_NUM_TEXT = f"^{WS}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{WS}*$"
_EDGE_WS = f"^{WS}+|{WS}+$"


def _count_field(v: Column, name: str) -> Column:
    """Missing -> 0; integer taken; float truncated; true/false -> 1/0; a string of an optional sign
    and digits -> that integer; anything else -> NULL (the message is skipped)."""
    t = field_type(v, name)
    s = F.try_variant_get(v, _path(name), "string")
    return (
        F.when(t.isNull(), F.lit(0).cast("bigint"))
        .when(is_number(t), F.try_variant_get(v, _path(name), "bigint"))
        .when(t == "BOOLEAN", F.try_variant_get(v, _path(name), "boolean").cast("bigint"))
        .when((t == "STRING") & s.rlike(_INT_TEXT), F.regexp_replace(s, _EDGE_WS, "").try_cast("bigint"))
    )


def _ts_field(v: Column, name: str, message_ts: Column) -> Column:
    """Missing -> the message time in epoch seconds; a number taken; true/false -> 1.0/0.0; a decimal-number
    string parsed."""
    t = field_type(v, name)
    s = F.try_variant_get(v, _path(name), "string")
    return (
        F.when(t.isNull(), F.unix_micros(message_ts) / F.lit(1_000_000.0))
        .when(is_number(t), F.try_variant_get(v, _path(name), "double"))
        .when(t == "BOOLEAN", F.try_variant_get(v, _path(name), "boolean").cast("double"))
        .when((t == "STRING") & s.rlike(_NUM_TEXT), F.regexp_replace(s, _EDGE_WS, "").try_cast("double"))
    )


def decode_snapshot_fields(messages: DataFrame) -> DataFrame:
    """Snapshot topic -> partition, offset, timestamp, keyword, positive, total, ts and ``kept``.

    A message is kept when its value is a JSON object and every field converts. The message's
    own percent_positive is ignored; it is recomputed from the counts where needed.
    """
    parsed = messages.select("partition", "offset", "timestamp", parse_object(F.col("value").cast("string")).alias("__v"))
    v = F.col("__v")
    kt = field_type(v, "keyword")
    keyword = F.when(v.isNull(), F.lit(None).cast("string")).when(kt.isNull(), F.lit("")).when(
        kt == "STRING", F.try_variant_get(v, _path("keyword"), "string")
    )
    out = parsed.select(
        "partition",
        "offset",
        "timestamp",
        keyword.alias("keyword"),
        F.when(v.isNotNull(), _count_field(v, "positive")).alias("positive"),
        F.when(v.isNotNull(), _count_field(v, "total")).alias("total"),
        F.when(v.isNotNull(), _ts_field(v, "timestamp", F.col("timestamp"))).alias("ts"),
    )
    kept = F.col("keyword").isNotNull() & F.col("positive").isNotNull() & F.col("total").isNotNull() & F.col("ts").isNotNull()
    return out.withColumn("kept", kept)


def message_seconds(ts: Column) -> Column:
    """A message timestamp as epoch seconds (double, microsecond precision)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


__all__ = [
    "MESSAGE_SCHEMA",
    "RAW_COMMENT_SCHEMA",
    "PROCESSED_COMMENT_SCHEMA",
    "METADATA_COLUMNS",
    "PROCESSED_COLUMNS",
    "decode_raw_comments",
    "decode_processed_comments",
    "decode_snapshot_fields",
    "message_seconds",
    "is_integer",
    "read_topic",
    "read_topic_stream",
]


def read_topic(spark, servers: str, topic: str, starting: str = "earliest", options: dict | None = None):
    """A broker topic as a batch DataFrame of messages, from ``starting`` offsets to the latest."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return reader.option("startingOffsets", starting).options(**(options or {})).load().select(*MESSAGE_SCHEMA.names)


def read_topic_stream(spark, servers: str, topic: str, starting: str = "earliest", max_per_trigger: int | None = None, options: dict | None = None):
    """A broker topic as a streaming DataFrame of messages; ``max_per_trigger`` caps each micro-batch."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting)
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return reader.options(**(options or {})).load().select(*MESSAGE_SCHEMA.names)
