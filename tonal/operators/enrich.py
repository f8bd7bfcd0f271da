"""Comment enrichment: drop deleted comments, clean the body, weak-label it, list its nouns.

All of it is row-local, so it fuses into one stage with no shuffle; only the HTML-reference
decoding leaves the JVM (an Arrow batch per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.text import (
    TextSteps,
    apply_step,
    apply_steps,
    extract_long_words,
    join_nouns,
    quoted,
    space_tokens,
)
from ..sources.topics import METADATA_COLUMNS

DELETED_MARKERS = ("[deleted]", "[removed]")


def drop_deleted(comments: DataFrame, body: str = "body") -> DataFrame:
    """Keep a comment unless its body is NULL or exactly ``[deleted]`` or ``[removed]``."""
    return comments.where(F.col(body).isNotNull() & ~F.col(body).isin(*DELETED_MARKERS))


def clean_text(df: DataFrame, steps: TextSteps, column: str = "body", out: str = "cleaned") -> DataFrame:
    """The ten cleaning steps in order; the result may be the empty string."""
    return apply_steps(df, column, steps.cleaning_steps(), out)


def add_sentiment(df: DataFrame, steps: TextSteps, column: str = "cleaned", out: str = "sentiment") -> DataFrame:
    """Lexicon weak label in [0, 1] of already-cleaned text; NULL text gives NULL."""
    toks = f"__{out}_tokens"
    df = df.withColumn(toks, F.expr(space_tokens(quoted(column))))
    df = df.withColumn(out, F.when(F.col(column).isNotNull(), F.expr(steps.score_tokens(quoted(toks)))))
    return df.drop(toks)


def add_nouns(df: DataFrame, steps: TextSteps, column: str = "cleaned", out: str = "nouns") -> DataFrame:
    """Noun tokens of cleaned text as an array, in order, with repeats."""
    return apply_step(df, column, steps.extract_nouns, out)


def add_joined_nouns(df: DataFrame, steps: TextSteps, column: str = "cleaned", out: str = "nouns") -> DataFrame:
    """Noun tokens joined with comma and space, as carried on the processed topic."""
    df = add_nouns(df, steps, column, f"__{out}_array")
    df = apply_step(df, f"__{out}_array", join_nouns, out)
    return df.drop(f"__{out}_array")


def add_long_words(df: DataFrame, column: str = "cleaned", out: str = "words") -> DataFrame:
    return apply_step(df, column, extract_long_words, out)


def enrich_comments(comments: DataFrame, steps: TextSteps, keep: list[str] | None = None) -> DataFrame:
    """Raw comments -> processed comments.

    Deleted comments are dropped; the metadata columns pass through; ``cleaned`` is the cleaned
    body (possibly empty), ``sentiment`` the lexicon label of ``cleaned`` and ``nouns`` its nouns
    joined with comma and space. ``keep`` names extra columns to carry (message coordinates).
    """
    keep = keep or []
    kept = drop_deleted(comments)
    df = clean_text(kept.select(*keep, *METADATA_COLUMNS, "body"), steps, "body", "cleaned")
    df = add_sentiment(df, steps, "cleaned", "sentiment")
    df = add_joined_nouns(df, steps, "cleaned", "nouns")
    return df.select(*keep, *METADATA_COLUMNS, "cleaned", "sentiment", "nouns")
