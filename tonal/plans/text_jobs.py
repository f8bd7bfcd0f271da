"""Jobs that apply one text step, or the whole cleaner, to every raw comment body.

Each takes a data folder and returns ``partition, offset`` plus the step's result for every raw
message whose body is not NULL (deleted markers included: they are text like any other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import text as tx
from ..functions.sql_functions import register_text_functions
from ..operators.enrich import add_joined_nouns, add_long_words, add_nouns, add_sentiment, clean_text
from .common import raw_bodies, text_steps


def _one_step(spark: SparkSession, base: str, step, lower_first: bool = False) -> DataFrame:
    df = raw_bodies(spark, base)
    if lower_first:
        df = tx.apply_step(df, "body", tx.lowercase, "body")
    return tx.apply_step(df, "body", step, "text").select("partition", "offset", "text")


def unescape_html(spark: SparkSession, base: str) -> DataFrame:
    text_steps(spark, base, lexicon=False, tags=False)
    return _one_step(spark, base, tx.unescape_html)


def lowercase_text(spark: SparkSession, base: str) -> DataFrame:
    return _one_step(spark, base, tx.lowercase)


def expand_contractions(spark: SparkSession, base: str) -> DataFrame:
    steps = text_steps(spark, base, lexicon=False, tags=False)
    return _one_step(spark, base, steps.expand_contractions, lower_first=True)


def strip_urls(spark: SparkSession, base: str) -> DataFrame:
    return _one_step(spark, base, tx.strip_urls)


def strip_tags(spark: SparkSession, base: str) -> DataFrame:
    return _one_step(spark, base, tx.strip_tags)


def emoji_to_words(spark: SparkSession, base: str) -> DataFrame:
    steps = text_steps(spark, base, lexicon=False, tags=False)
    return _one_step(spark, base, steps.emoji_to_words)


def expand_shortcodes(spark: SparkSession, base: str) -> DataFrame:
    return _one_step(spark, base, tx.expand_shortcodes)


def strip_punctuation(spark: SparkSession, base: str) -> DataFrame:
    return _one_step(spark, base, tx.strip_punctuation)


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    return _one_step(spark, base, tx.normalize_whitespace)


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    steps = text_steps(spark, base, lexicon=False, tags=False)
    return _one_step(spark, base, steps.remove_stopwords, lower_first=True)


def _cleaned(spark: SparkSession, base: str, lexicon: bool = False, tags: bool = False):
    steps = text_steps(spark, base, lexicon=lexicon, tags=tags)
    return steps, clean_text(raw_bodies(spark, base), steps, "body", "cleaned")


def clean_comment_text(spark: SparkSession, base: str) -> DataFrame:
    _, df = _cleaned(spark, base)
    return df.select("partition", "offset", "cleaned")


def lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    steps, df = _cleaned(spark, base, lexicon=True)
    return add_sentiment(df, steps).select("partition", "offset", "sentiment")


def extract_nouns(spark: SparkSession, base: str) -> DataFrame:
    steps, df = _cleaned(spark, base, tags=True)
    return add_nouns(df, steps).select("partition", "offset", "nouns")


def extract_long_words(spark: SparkSession, base: str) -> DataFrame:
    _, df = _cleaned(spark, base)
    return add_long_words(df).select("partition", "offset", "words")


def join_nouns(spark: SparkSession, base: str) -> DataFrame:
    steps, df = _cleaned(spark, base, tags=True)
    return add_joined_nouns(df, steps).select("partition", "offset", "nouns")


def sql_text_functions(spark: SparkSession, base: str) -> DataFrame:
    """Register ``clean_text``, ``score_sentiment`` and ``extract_nouns`` and call them from SQL."""
    steps = text_steps(spark, base)
    register_text_functions(spark, steps)
    bodies = raw_bodies(spark, base)
    view = "tonal_raw_bodies"
    bodies.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT partition, offset, cleaned, score_sentiment(cleaned) AS sentiment, extract_nouns(cleaned) AS nouns
        FROM (SELECT partition, offset, clean_text(body) AS cleaned FROM {view})
        """
    )
