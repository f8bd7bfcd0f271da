"""Keyword mentions and their counts.

A processed comment's ``nouns`` string yields one mention per occurrence. Counting is a plain
``groupBy`` with partial aggregation, so a hot keyword is pre-counted map-side and never lands
on one task whole. Running totals use a two-level prefix sum (see ``running_sums``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.percent import percent_positive
from ..functions.text import WS
from ..session import shared_root

_EDGE_WS = f"^{WS}+|{WS}+$"


def explode_keywords(processed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per keyword occurrence.

    Only comments with non-empty ``cleaned`` and non-NULL ``nouns`` count. ``nouns`` is split at
    every comma; ``pos`` numbers the pieces from 0, empty ones included; an empty piece is
    skipped; the keyword is the piece trimmed of Unicode whitespace and lower-cased. A piece of
    spaces only yields the keyword "".
    """
    keep = keep or []
    base = processed.where((F.length("cleaned") > 0) & F.col("nouns").isNotNull())
    pieces = base.select(*keep, F.posexplode(F.split("nouns", ",", -1)).alias("pos", "piece"))
    return pieces.where(F.col("piece") != "").select(
        *keep, "pos", F.lower(F.regexp_replace("piece", _EDGE_WS, "")).alias("keyword")
    )


def distinct_keywords(nouns: str = "nouns") -> Column:
    """The keywords of a comment as a sorted array, each once and without the empty one."""
    pieces = F.filter(F.split(nouns, ",", -1), lambda piece: piece != "")
    trimmed = F.transform(pieces, lambda piece: F.lower(F.regexp_replace(piece, _EDGE_WS, "")))
    return F.array_sort(F.array_distinct(F.filter(trimmed, lambda keyword: keyword != "")))


def keyword_totals(mentions: DataFrame, positive: Column, key: str = "keyword") -> DataFrame:
    """``key, positive, total`` over all mentions; ``positive`` says whether a mention counts as positive."""
    return mentions.groupBy(key).agg(
        F.count_if(positive).cast("bigint").alias("positive"), F.count(F.lit(1)).alias("total")
    )


def with_percent(totals: DataFrame) -> DataFrame:
    """Add ``negative`` and ``percent_positive`` (two decimals; NULL for a total of 0)."""
    return totals.withColumn("negative", F.col("total") - F.col("positive")).withColumn(
        "percent_positive", percent_positive("positive", "total")
    )


def running_sums(rows: DataFrame, values: list[str], order: list[str], key: str = "keyword") -> DataFrame:
    """``rows`` with each of the columns ``values`` summed up to the row, per ``key`` and in ``order``.

    A single window per key would put a hot key on one task. Instead rows are dealt over tasks by ranges
    of key and ``order``, which splits a hot key like any other rows, even within one moment. They are
    summed within each range, and each range adds the key's sums of earlier ranges; of those there is one
    row per key and range.
    """
    spark = rows.sparkSession
    shared_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, key, *order).withColumn("__range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(key, "__range").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "__range", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__before_{v}") for v in values))
    so_far = Window.partitionBy(key, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({v: F.sum(v).over(so_far) for v in values}).join(before, [key, "__range"])
    whole = {v: (F.col(v) + F.col(f"__before_{v}")).cast("bigint") for v in values}
    return summed.withColumns(whole).drop("__range", *(f"__before_{v}" for v in values))


def running_totals(mentions: DataFrame, positive: Column, order: list[str], key: str = "keyword") -> DataFrame:
    """Cumulative ``positive`` and ``total`` of each keyword after every mention, in ``order``."""
    counted = mentions.withColumn("positive", F.when(positive, 1).otherwise(0)).withColumn("total", F.lit(1))
    return running_sums(counted, ["positive", "total"], order, key)
