"""Inputs shared by the jobs: decoded topics and compiled dictionaries of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import TextSteps
from ..session import spread
from ..sources.dictionaries import load_dictionaries
from ..sources.tables import read_table
from ..sources.topics import decode_processed_comments, decode_raw_comments

_DICTIONARIES: dict[tuple, object] = {}


def text_steps(spark: SparkSession, base: str, lexicon: bool = True, tags: bool = True) -> TextSteps:
    """Text steps compiled from the dictionaries of ``base``; the small tables are read once."""
    key = (base, lexicon, tags)
    d = _DICTIONARIES.get(key)
    if d is None:
        d = load_dictionaries(spark, base, lexicon=lexicon, tags=tags)
        _DICTIONARIES[key] = d
    return TextSteps(spark, d)


def messages(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """A topic table, spread over the cores before decoding when its scan is narrow."""
    return spread(read_table(spark, base, topic))


def raw_comments(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic read from the earliest offset and decoded."""
    return decode_raw_comments(messages(spark, base, "raw_messages"))


def raw_bodies(spark: SparkSession, base: str) -> DataFrame:
    """``partition, offset, body`` of every raw message with a non-NULL body."""
    return raw_comments(spark, base).where(F.col("body").isNotNull()).select("partition", "offset", "body")


def processed_log(spark: SparkSession, base: str) -> DataFrame:
    """The processed topic as a plain log, repeated ids included."""
    return decode_processed_comments(messages(spark, base, "processed_messages"))
