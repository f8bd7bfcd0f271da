"""Jobs that train, choose and apply the sentiment classifier, and build its token inputs.

A model store is a folder with ``models/`` (saved pipelines) and ``versions`` (one row per saved
version). Jobs that score load the chosen version of the store once and apply it to every row.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..model import classifier
from ..model.versions import choose_one, choose_versions
from ..model.vocab import build_vocab, encode_tokens as encode
from ..operators.enrich import clean_text
from ..operators.keywords import explode_keywords as explode, keyword_totals, with_percent
from ..session import run_folder, shared_root, spread
from ..sources.sinks import TopicSink, read_back, write_table
from ..sources.tables import read_table
from .common import processed_log, text_steps
from .keyword_jobs import scorable, snapshot_value, trainable


def model_store(spark: SparkSession, base: str) -> str:
    """The store of models trained on ``base``: a folder that every process of the cluster finds again."""
    return f"{shared_root(spark)}/tonal/models/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def has_model(spark: SparkSession, store: str) -> bool:
    return not classifier.read_versions(spark, store).isEmpty()


def load_chosen(spark: SparkSession, store: str) -> PipelineModel:
    """The saved classifier to score with; fails when the store has none."""
    return classifier.load(choose_one(classifier.read_versions(spark, store))["path"])


def saved_or_trained(spark: SparkSession, base: str) -> PipelineModel:
    """The classifier saved for ``base``, trained first if there is none."""
    store = model_store(spark, base)
    if not has_model(spark, store):
        train_sentiment_classifier(spark, base)
    return load_chosen(spark, store)


def train_sentiment_classifier(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Fit on the soft labels of trainable comments, hold out a tenth of ids, save, record."""
    result = classifier.train_and_save(trainable(processed_log(spark, base)), store or model_store(spark, base))
    return spark.createDataFrame(
        [(result.model_path, result.train_rows, result.holdout_rows, result.holdout_loss, result.baseline_loss)],
        "model_path STRING, train_rows BIGINT, holdout_rows BIGINT, holdout_loss DOUBLE, baseline_loss DOUBLE",
    )


def evaluate_saved_classifier(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """A saved classifier against the weak labels, by subreddit, on held-out and on training comments.

    Loads the version that scorers would use, with the hold-out rule of its training; never trains.
    """
    version = choose_one(classifier.read_versions(spark, store or model_store(spark, base)))
    return classifier.evaluate(classifier.load(version["path"]), trainable(processed_log(spark, base)), version["holdout"])


def scored_comments(spark: SparkSession, base: str) -> DataFrame:
    model = saved_or_trained(spark, base)
    rows = scorable(processed_log(spark, base))
    return classifier.score(model, rows)


def score_comments(spark: SparkSession, base: str) -> DataFrame:
    """A probability for every scorable message, on the message's own row."""
    return scored_comments(spark, base).select("partition", "offset", "id", "probability")


def label_texts(spark: SparkSession, base: str) -> DataFrame:
    """Positive above 0.5, else Negative; confidence is max(p, 1 - p); empty cleaned text gives NULLs."""
    model = saved_or_trained(spark, base)
    steps = text_steps(spark, base, lexicon=False, tags=False)
    log = spread(read_table(spark, base, "prediction_log").select("prediction_id", "text"))
    cleaned = clean_text(log, steps, "text", "cleaned")
    scored = classifier.score(model, cleaned.withColumn("cleaned", F.coalesce("cleaned", F.lit(""))), "p")
    scored = scored.withColumn("p", F.when(F.length("cleaned") > 0, F.col("p")))
    return scored.select(
        "prediction_id",
        F.col("p").alias("sentiment"),
        F.when(F.col("p").isNotNull(), F.when(F.col("p") > 0.5, "Positive").otherwise("Negative")).alias("label"),
        F.greatest(F.col("p"), F.lit(1.0) - F.col("p")).alias("confidence"),
    )


def score_and_count_keywords(spark: SparkSession, base: str, sink: TopicSink | None = None) -> DataFrame:
    """Score processed comments, count positive mentions per keyword, publish one snapshot per keyword."""
    scored = scored_comments(spark, base)
    mentions = explode(scored, keep=["probability"])
    totals = with_percent(keyword_totals(mentions, F.col("probability") >= 0.5))
    folder = run_folder(spark, "score_and_count_keywords")
    write_table(totals.select("keyword", "positive", "total", "percent_positive"), f"{folder}/totals")
    result = read_back(spark, f"{folder}/totals")
    messages = result.select(
        F.encode("keyword", "UTF-8").alias("key"), snapshot_value(F.unix_timestamp()).cast("binary").alias("value")
    )
    (sink or TopicSink(f"{folder}/snapshot_topic")).write(messages)
    return result


def select_model_version(spark: SparkSession, base: str) -> DataFrame:
    return choose_versions(read_table(spark, base, "model_checkpoints"))


def build_token_vocab(spark: SparkSession, base: str, n: int = 30_000) -> DataFrame:
    return build_vocab(processed_log(spark, base), n)


def encode_tokens(spark: SparkSession, base: str) -> DataFrame:
    """64 ids per scorable message, from the vocabulary built over the same log."""
    folder = run_folder(spark, "encode_tokens")
    write_table(build_token_vocab(spark, base), f"{folder}/vocab")
    vocab = read_back(spark, f"{folder}/vocab")
    rows = scorable(processed_log(spark, base)).select("partition", "offset", "cleaned")
    return encode(rows, vocab).select("partition", "offset", "input_ids")


# DuckDB reference SQL over the same tables, one view per table name.
SELECT_MODEL_VERSION_SQL = """
WITH cur AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind ORDER BY step DESC, save_id DESC) AS r FROM model_checkpoints
)
SELECT run_id, kind, step, path, loss FROM cur WHERE r = 1
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY CASE kind WHEN 'best' THEN 0 WHEN 'latest' THEN 1 ELSE 2 END) = 1
"""
