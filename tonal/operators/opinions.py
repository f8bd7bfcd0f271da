"""What comments say about keywords beyond their totals: pairs mentioned together, and turns of opinion.

Both take one row per comment, ``keywords`` (distinct) and ``is_positive``; a keyword counts once per comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.percent import percent_positive


def mentioned_together(comments: DataFrame) -> DataFrame:
    """``keyword_a, keyword_b, comments, positive, percent_positive, lift`` of pairs that share a comment.

    ``keywords`` must be sorted. ``lift`` compares the comments with both keywords to what chance would give.
    Pairs are counted before they are shuffled, so a hot keyword costs a row per partner and task.
    """
    with_any = comments.where(F.size("keywords") > 0)
    each = with_any.select("is_positive", F.posexplode("keywords").alias("pos", "keyword_a"), "keywords")
    later = F.explode(F.slice("keywords", F.col("pos") + 2, F.size("keywords"))).alias("keyword_b")
    pairs = each.select("keyword_a", later, "is_positive").groupBy("keyword_a", "keyword_b").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("is_positive").alias("positive")
    )
    alone = with_any.select(F.explode("keywords").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).cast("double").alias("n"))
    a, b = (alone.select(F.col("keyword").alias(f"keyword_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    n = with_any.count()
    return pairs.join(a, "keyword_a").join(b, "keyword_b").select(
        "keyword_a",
        "keyword_b",
        "comments",
        "positive",
        percent_positive("positive", "comments").alias("percent_positive"),
        (F.col("comments").cast("double") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def sentiment_shifts(comments: DataFrame) -> DataFrame:
    """The positive share of each keyword and ``day`` against that of all its earlier days.

    ``z_score`` is that of a test of two shares with a common one: NULL without earlier days or if all comments
    agree. Only one row per keyword and day enters the window.
    """
    daily = comments.select("day", "is_positive", F.explode("keywords").alias("keyword")).groupBy("keyword", "day").agg(
        F.count_if("is_positive").alias("positive"), F.count(F.lit(1)).alias("total")
    )
    earlier = Window.partitionBy("keyword").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.select(
        "keyword", "day", "positive", "total", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("positive", "total"))
    )
    positive, total, old_positive, old_total = (F.col(c).cast("double") for c in ("positive", "total", "earlier_positive", "earlier_total"))
    joint = (positive + old_positive) / (total + old_total)
    spread = F.sqrt(joint * (1 - joint) * (1 / total + 1 / old_total))
    same = F.col("positive") * F.col("earlier_total") == F.col("earlier_positive") * F.col("total")
    agree = joint.isin(0.0, 1.0)
    z_score = F.when((F.col("earlier_total") == 0) | agree, None).when(same, 0.0).otherwise((positive / total - old_positive / old_total) / spread)
    return counts.select("keyword", "day", "positive", "total", "earlier_positive", "earlier_total", z_score.alias("z_score"))
