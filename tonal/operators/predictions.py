"""The prediction log a labelling service keeps: flags, a summary and the latest entries.

Two thresholds coexist on purpose. Keyword counting calls a probability of exactly 0.5 positive
(``>=``); the labelling view calls it negative (``>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

COUNTING_THRESHOLD = 0.5


def flag_positive(df: DataFrame, column: str = "sentiment", threshold: float = COUNTING_THRESHOLD) -> DataFrame:
    return df.withColumn("positive", F.col(column) >= F.lit(threshold))


def prediction_summary(log: DataFrame) -> DataFrame:
    """One row: ``n``, ``positive_share`` (share strictly above 0.5) and ``mean_confidence``."""
    n = F.count(F.lit(1))
    return log.agg(
        n.alias("n"),
        F.when(n > 0, F.avg(F.when(F.col("sentiment") > 0.5, 1.0).otherwise(0.0))).alias("positive_share"),
        F.avg("confidence").alias("mean_confidence"),
    )


def recent_predictions(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest predictions, newest first; ties by the greater id.

    ``orderBy(...).limit(n)`` keeps the top ``n`` per task and merges them, so only ``n`` rows
    per task ever move; the rank is numbered over those ``n`` rows.
    """
    order = [F.col("created_at").desc(), F.col("prediction_id").desc()]
    top = log.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "prediction_id",
        "created_at",
        "text",
        "sentiment",
        "confidence",
    )
