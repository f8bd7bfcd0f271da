"""Jobs over the raw comment topic: decode, filter, enrich, and the keyword share of positives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.enrich import add_long_words, add_sentiment, clean_text, drop_deleted, enrich_comments
from ..operators.keywords import keyword_totals, with_percent
from ..session import run_folder
from ..sources.sinks import TopicSink, read_back, write_table
from ..sources.tables import read_table
from ..sources.topics import PROCESSED_COLUMNS, decode_raw_comments
from .common import raw_comments, text_steps


def decode_raw_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every raw message, repeats included, with its seven typed comment fields."""
    return decode_raw_comments(read_table(spark, base, "raw_messages"))


def drop_deleted_comments(spark: SparkSession, base: str) -> DataFrame:
    """Raw messages whose body is neither NULL nor exactly a deletion marker."""
    return drop_deleted(decode_raw_messages(spark, base)).select("partition", "offset", "id", "body")


def processed_messages(enriched: DataFrame) -> DataFrame:
    """Processed-topic messages: key ``{"id": ...}`` and the processed fields as a JSON value, nulls written."""
    opts = {"ignoreNullFields": "false"}
    return enriched.select(
        F.to_json(F.struct("id"), opts).cast("binary").alias("key"),
        F.to_json(F.struct(*PROCESSED_COLUMNS), opts).cast("binary").alias("value"),
    )


def enrich_raw_topic(spark: SparkSession, base: str, sink: TopicSink | None = None) -> DataFrame:
    """Batch enrichment of the raw topic into the processed topic.

    The enriched rows are written once (a table), and the processed messages are derived from
    that table and written to ``sink`` (a folder under the run folder by default).
    """
    steps = text_steps(spark, base)
    enriched = enrich_comments(raw_comments(spark, base), steps, keep=["partition", "offset"])
    folder = run_folder(spark, "enrich_raw_topic")
    write_table(enriched, f"{folder}/enriched")
    table = read_back(spark, f"{folder}/enriched")
    (sink or TopicSink(f"{folder}/processed_topic")).write(processed_messages(table))
    return table


def keyword_share_positive(spark: SparkSession, base: str) -> DataFrame:
    """Share of positive mentions per keyword over all raw comments.

    Keywords are the long words (over two code points) of the cleaned text, one mention per
    occurrence; the scorer is the lexicon, positive at 0.5 or above; re-sent ids count again.
    """
    steps = text_steps(spark, base, tags=False)
    comments = drop_deleted(raw_comments(spark, base)).select("partition", "offset", "body")
    cleaned = clean_text(comments, steps, "body", "cleaned").where(F.length("cleaned") > 0)
    scored = add_sentiment(add_long_words(cleaned, "cleaned", "words"), steps, "cleaned", "sentiment")
    mentions = scored.select(F.explode("words").alias("keyword"), "sentiment")
    totals = keyword_totals(mentions, F.col("sentiment") >= 0.5)
    return with_percent(totals).select("keyword", "positive", "negative", "total", "percent_positive")


# DuckDB reference SQL over the same tables, one view per table name. Decoding checks the JSON
# type of every field, as the Spark decoder does.
DECODED_RAW_MESSAGES_SQL = r"""
WITH m AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM raw_messages
), j AS (
    SELECT *, CASE WHEN regexp_matches(v, '^[ \t\n\r]*\{') AND json_valid(v) THEN v END AS o FROM m
)
SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN json_extract_string(o, '$.id') END AS id,
    CASE WHEN json_type(o, '$.author') = 'VARCHAR' THEN json_extract_string(o, '$.author') END AS author,
    CASE WHEN json_type(o, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.created_utc') AS BIGINT) END AS created_utc,
    CASE WHEN json_type(o, '$.body') = 'VARCHAR' THEN json_extract_string(o, '$.body') END AS body,
    CASE WHEN json_type(o, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.score') AS BIGINT) END AS score,
    CASE WHEN json_type(o, '$.subreddit') = 'VARCHAR' THEN json_extract_string(o, '$.subreddit') END AS subreddit,
    CASE WHEN json_type(o, '$.controversiality') = 'BOOLEAN' THEN CAST(json_extract(o, '$.controversiality') AS BOOLEAN)
         WHEN json_type(o, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(o, '$.controversiality') AS BIGINT) = 1 THEN true
         WHEN json_type(o, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(o, '$.controversiality') AS BIGINT) = 0 THEN false
    END AS controversiality
FROM j
"""

DROP_DELETED_COMMENTS_SQL = f"""
SELECT "partition", "offset", id, body FROM ({DECODED_RAW_MESSAGES_SQL})
WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
"""
