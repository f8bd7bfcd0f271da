"""Declared schemas of the input tables, so every scan reads with an explicit schema."""

from __future__ import annotations

from pyspark.sql import types as T

from .topics import MESSAGE_SCHEMA

ARCHIVE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("as_of", T.DoubleType()),
    ]
)

MODEL_CHECKPOINTS_SCHEMA = T.StructType(
    [
        T.StructField("save_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("final_loss", T.DoubleType()),
        T.StructField("best_loss", T.DoubleType()),
        T.StructField("best_step", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

POLARITY_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("is_modifier", T.BooleanType()),
    ]
)

WORD_LISTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("list", T.StringType())])

TEXT_REPLACEMENTS_SCHEMA = T.StructType(
    [T.StructField("form", T.StringType()), T.StructField("replacement", T.StringType()), T.StructField("kind", T.StringType())]
)

WORD_TAGS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("tag", T.StringType())])

TABLE_SCHEMAS = {
    "raw_messages": MESSAGE_SCHEMA,
    "processed_messages": MESSAGE_SCHEMA,
    "snapshot_messages": MESSAGE_SCHEMA,
    "comment_archive": ARCHIVE_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "model_checkpoints": MODEL_CHECKPOINTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "polarity_words": POLARITY_WORDS_SCHEMA,
    "word_lists": WORD_LISTS_SCHEMA,
    "text_replacements": TEXT_REPLACEMENTS_SCHEMA,
    "word_tags": WORD_TAGS_SCHEMA,
}
