"""Jobs over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import predictions as p
from ..sources.tables import read_table


def flag_positive(spark: SparkSession, base: str, threshold: float = p.COUNTING_THRESHOLD) -> DataFrame:
    log = read_table(spark, base, "prediction_log")
    return p.flag_positive(log, "sentiment", threshold).select("prediction_id", "sentiment", "positive")


def prediction_summary(spark: SparkSession, base: str) -> DataFrame:
    return p.prediction_summary(read_table(spark, base, "prediction_log"))


def recent_predictions(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return p.recent_predictions(read_table(spark, base, "prediction_log"), n)


# DuckDB reference SQL over the same tables, one view per table name.
FLAG_POSITIVE_SQL = "SELECT prediction_id, sentiment, sentiment >= 0.5 AS positive FROM prediction_log"

PREDICTION_SUMMARY_SQL = """
SELECT count(*) AS n,
    CASE WHEN count(*) > 0 THEN avg(CASE WHEN sentiment > 0.5 THEN 1.0 ELSE 0.0 END) END AS positive_share,
    avg(confidence) AS mean_confidence
FROM prediction_log
"""

RECENT_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, prediction_id DESC) AS INTEGER) AS rank,
    prediction_id, created_at, text, sentiment, confidence
FROM prediction_log ORDER BY created_at DESC, prediction_id DESC LIMIT 20
"""
