"""Keyword reports beyond the all-time totals.

By community, by event-time hour, and the top list: these count mentions of the processed log (a re-sent id
counts again). Keywords mentioned together and turns of opinion count each comment once, in its last version.
The weak label stands in for a model score, positive at 0.5 or above, as in ``keyword_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.enrich import enrich_comments
from ..operators.keyed import latest_by_key
from ..operators.keywords import distinct_keywords, with_percent
from ..operators.opinions import mentioned_together, sentiment_shifts
from ..session import run_folder
from ..sources.sinks import read_back, write_table
from ..sources.topics import METADATA_COLUMNS
from .common import processed_log, raw_comments, text_steps
from .keyword_jobs import (
    _KEYED_VIEW_SQL,
    DECODED_PROCESSED_MESSAGES_SQL,
    MENTIONS_SQL,
    _mentions_sql,
    _percent_sql,
    counted_mentions,
    keyed_view,
)


def keyword_share_by_subreddit(spark: SparkSession, base: str) -> DataFrame:
    """Positive and total mentions per (subreddit, keyword): the same counting per community.

    A hot community is pre-counted map-side like any other key."""
    mentions = counted_mentions(processed_log(spark, base), keep=["subreddit"])
    totals = mentions.groupBy("subreddit", "keyword").agg(
        F.count_if("is_positive").cast("bigint").alias("positive"), F.count(F.lit(1)).alias("total")
    )
    return with_percent(totals).select("subreddit", "keyword", "positive", "total", "percent_positive")


def hourly_keyword_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Positive and total mentions per keyword and event-time hour (``created_utc`` floored to the
    hour, as epoch seconds); a late message counts in the hour it was written, not received."""
    mentions = counted_mentions(processed_log(spark, base), keep=["created_utc"]).where(F.col("created_utc").isNotNull())
    hour = (F.col("created_utc") - F.pmod(F.col("created_utc"), F.lit(3600))).alias("hour")
    totals = mentions.groupBy(hour, "keyword").agg(
        F.count_if("is_positive").cast("bigint").alias("positive"), F.count(F.lit(1)).alias("total")
    )
    return with_percent(totals).select("hour", "keyword", "positive", "total", "percent_positive")


def top_keywords(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most mentioned keywords, ranked by total (ties by keyword), with their share.

    The limit is the report: totals are computed over the whole log first, then the top ``n``
    is taken with a bounded per-task top list."""
    mentions = counted_mentions(processed_log(spark, base))
    totals = with_percent(
        mentions.groupBy("keyword").agg(F.count_if("is_positive").cast("bigint").alias("positive"), F.count(F.lit(1)).alias("total"))
    )
    top = totals.orderBy(F.col("total").desc(), F.col("keyword").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("keyword").asc()))
    return top.select(rank.cast("int").alias("rank"), "keyword", "positive", "total", "percent_positive")


def comments_with_keywords(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """``keywords, is_positive`` and ``columns`` of every comment in its last version, written once for several readers."""
    view = keyed_view(processed_log(spark, base)).where((F.length("cleaned") > 0) & F.col("nouns").isNotNull() & F.col("sentiment").isNotNull())
    folder = run_folder(spark, "comments_with_keywords")
    write_table(view.select(distinct_keywords().alias("keywords"), (F.col("sentiment") >= 0.5).alias("is_positive"), *columns), folder)
    return read_back(spark, folder)


def keywords_mentioned_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of keywords that share comments, how positive those are, and how far the number exceeds chance."""
    return mentioned_together(comments_with_keywords(spark, base))


def keyword_sentiment_shifts(spark: SparkSession, base: str) -> DataFrame:
    """For each keyword and UTC day, whether opinion differs from all earlier days, and how surely."""
    comments = comments_with_keywords(spark, base, "created_utc").where(F.col("created_utc").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int"))
    return sentiment_shifts(comments.withColumn("day", day))


def keyword_example_comments(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-scored positive and negative comments of each keyword, in their last version and own words.

    Comments are ranked without their texts, which are joined to the chosen ones only.
    """
    folder = run_folder(spark, "keyword_example_comments")
    raw = raw_comments(spark, base).where(F.col("id").isNotNull())
    write_table(latest_by_key(raw, ["id"], ["offset", "partition"], [*METADATA_COLUMNS, "body"]), folder)
    latest = read_back(spark, folder)
    enriched = enrich_comments(latest, text_steps(spark, base)).where((F.length("cleaned") > 0) & (F.col("sentiment") != 0.5))
    mentions = enriched.select("id", "score", (F.col("sentiment") > 0.5).alias("positive"), F.explode(distinct_keywords()).alias("keyword"))
    best = Window.partitionBy("keyword", "positive").orderBy(F.desc_nulls_last("score"), "id")
    chosen = mentions.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return chosen.join(latest.select("id", "subreddit", "body"), "id").select("keyword", "positive", "rank", "id", "score", "subreddit", "body")


# DuckDB reference SQL over the same tables, one view per table name.
KEYWORD_SHARE_BY_SUBREDDIT_SQL = f"""
SELECT subreddit, keyword, positive, total, {_percent_sql('positive', 'total')} AS percent_positive FROM (
    SELECT p.subreddit, m.keyword, CAST(count_if(m.sentiment >= 0.5) AS BIGINT) AS positive, count(*) AS total
    FROM ({MENTIONS_SQL}) m
    JOIN (SELECT "partition", "offset", subreddit FROM ({DECODED_PROCESSED_MESSAGES_SQL})) p USING ("partition", "offset")
    WHERE m.sentiment IS NOT NULL GROUP BY p.subreddit, m.keyword
)
"""

HOURLY_KEYWORD_SENTIMENT_SQL = f"""
SELECT hour, keyword, positive, total, {_percent_sql('positive', 'total')} AS percent_positive FROM (
    SELECT p.created_utc - (((p.created_utc % 3600) + 3600) % 3600) AS hour, m.keyword,
        CAST(count_if(m.sentiment >= 0.5) AS BIGINT) AS positive, count(*) AS total
    FROM ({MENTIONS_SQL}) m
    JOIN (SELECT "partition", "offset", created_utc FROM ({DECODED_PROCESSED_MESSAGES_SQL})) p USING ("partition", "offset")
    WHERE m.sentiment IS NOT NULL AND p.created_utc IS NOT NULL GROUP BY 1, 2
)
"""

TOP_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, keyword ASC) AS INTEGER) AS rank, keyword, positive, total,
    {_percent_sql('positive', 'total')} AS percent_positive
FROM (
    SELECT keyword, CAST(count_if(sentiment >= 0.5) AS BIGINT) AS positive, count(*) AS total
    FROM ({MENTIONS_SQL}) WHERE sentiment IS NOT NULL GROUP BY keyword
)
ORDER BY total DESC, keyword ASC LIMIT 20
"""

# One row per comment, in its last version, and distinct keyword.
_COMMENT_KEYWORDS_SQL = f"""
SELECT m."partition", m."offset", m.keyword, any_value(m.sentiment) >= 0.5 AS is_positive, any_value(p.created_utc) AS created_utc
FROM ({_mentions_sql(_KEYED_VIEW_SQL)}) m
JOIN (SELECT "partition", "offset", created_utc FROM ({DECODED_PROCESSED_MESSAGES_SQL})) p USING ("partition", "offset")
WHERE m.sentiment IS NOT NULL AND m.keyword <> '' GROUP BY 1, 2, 3
"""

KEYWORDS_MENTIONED_TOGETHER_SQL = f"""
WITH k AS MATERIALIZED ({_COMMENT_KEYWORDS_SQL}), n AS (SELECT keyword, count(*) AS n FROM k GROUP BY keyword),
pairs AS (
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS comments, CAST(count_if(a.is_positive) AS BIGINT) AS positive
    FROM k a JOIN k b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.keyword < b.keyword GROUP BY 1, 2
)
SELECT keyword_a, keyword_b, comments, positive, {_percent_sql('positive', 'comments')} AS percent_positive,
    comments::DOUBLE * (SELECT count(DISTINCT ("partition", "offset")) FROM k) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN n a ON a.keyword = keyword_a JOIN n b ON b.keyword = keyword_b
"""

KEYWORD_SENTIMENT_SHIFTS_SQL = f"""
WITH daily AS (
    SELECT keyword, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day,
        CAST(count_if(is_positive) AS BIGINT) AS positive, count(*) AS total
    FROM ({_COMMENT_KEYWORDS_SQL}) WHERE created_utc IS NOT NULL GROUP BY 1, 2
), sums AS (
    SELECT *, CAST(coalesce(sum(positive) OVER w, 0) AS BIGINT) AS earlier_positive, CAST(coalesce(sum(total) OVER w, 0) AS BIGINT) AS earlier_total,
        (positive + earlier_positive) / (total + earlier_total) AS q
    FROM daily WINDOW w AS (PARTITION BY keyword ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT keyword, day, positive, total, earlier_positive, earlier_total,
    CASE WHEN earlier_total = 0 OR q IN (0, 1) THEN NULL WHEN positive * earlier_total = earlier_positive * total THEN 0
         ELSE (positive / total - earlier_positive / earlier_total) / sqrt(q * (1 - q) * (1 / total + 1 / earlier_total)) END AS z_score
FROM sums
"""
