"""Stream jobs over a data folder: each drains its topic table as a file stream, with a
checkpoint in its run folder, and returns the final content of its sink.

A micro-batch takes all files that have arrived, unless ``max_files_per_trigger`` limits it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import run_folder
from ..sources.tables import read_table_stream
from ..sources.topics import PROCESSED_COLUMNS
from ..streaming import queries as q, serving
from ..streaming.sinks import read_batches, run_with_restarts
from ..streaming.topics import FolderTopic
from .common import text_steps
from .model_jobs import load_chosen, model_store, saved_or_trained
from ..model.classifier import read_versions
from ..model.online import OnlineTrainer, load_weights, score_online
from ..model.versions import choose_one
from .common import processed_log
from .keyword_jobs import scorable


def stream_enrich_comments(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_enrich_comments")
    steps = text_steps(spark, base)
    source = read_table_stream(spark, base, "raw_messages", max_files_per_trigger)
    run_with_restarts(lambda: q.enrich_stream(source, steps, f"{folder}/table", f"{folder}/topic", f"{folder}/checkpoint"))
    return read_batches(spark, f"{folder}/table").select("partition", "offset", *PROCESSED_COLUMNS)


def stream_upsert_processed_table(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_upsert_processed_table")
    source = read_table_stream(spark, base, "processed_messages", max_files_per_trigger)
    run_with_restarts(lambda: q.upsert_stream(source, f"{folder}/log", f"{folder}/checkpoint"))
    return q.keyed_table_view(spark, f"{folder}/log").select(*PROCESSED_COLUMNS)


def stream_latest_snapshots(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_latest_snapshots")
    q.use_rocksdb_state(spark)
    source = read_table_stream(spark, base, "snapshot_messages", max_files_per_trigger)
    run_with_restarts(lambda: q.latest_snapshot_stream(source, f"{folder}/serving", f"{folder}/checkpoint"))
    return q.serving_view(spark, f"{folder}/serving")


def stream_keyword_totals(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_keyword_totals")
    q.use_rocksdb_state(spark)
    model = saved_or_trained(spark, base)
    source = read_table_stream(spark, base, "processed_messages", max_files_per_trigger)
    run_with_restarts(
        lambda: q.keyword_totals_stream(source, model, f"{folder}/snapshots", f"{folder}/checkpoint", topic=f"{folder}/snapshot_topic")
    )
    return q.current_totals(spark, f"{folder}/snapshots")


def stream_comments_to_serving_view(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole live system over the raw topic, with a classifier that was saved before.

    Each of the three jobs drains its topic here; on a cluster they run side by side.
    """
    folder = run_folder(spark, "stream_comments_to_serving_view")
    model, steps = load_chosen(spark, model_store(spark, base)), text_steps(spark, base)
    raw = read_table_stream(spark, base, "raw_messages", max_files_per_trigger)
    processed, snapshots = FolderTopic(f"{folder}/processed"), FolderTopic(f"{folder}/snapshots")
    run_with_restarts(lambda: serving.enrich_to_topic(raw, steps, processed, f"{folder}/enrich"))
    run_with_restarts(lambda: serving.count_to_topic(processed.stream(spark), model, snapshots, f"{folder}/count"))
    run_with_restarts(lambda: serving.serve_snapshots(snapshots.stream(spark), f"{folder}/view", f"{folder}/serve"))
    return serving.served_keywords(spark, f"{folder}/view")


def stream_ingest_archive_files(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = run_folder(spark, "stream_ingest_archive_files")
    source = read_table_stream(spark, base, "comment_archive", max_files_per_trigger)
    run_with_restarts(lambda: q.archive_ingest_stream(source, folder, f"{folder}/checkpoint"))
    return read_batches(spark, f"{folder}/comments")


_TRAINED: dict[str, str] = {}


def _online_store(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> str:
    store = _TRAINED.get(base)
    if store is None:
        store = run_folder(spark, "online_model_store")
        trainer = OnlineTrainer(spark, store)
        source = read_table_stream(spark, base, "processed_messages", max_files_per_trigger)
        run_with_restarts(lambda: q.train_stream(source, trainer, f"{store}/checkpoint"))
        trainer.finish()
        _TRAINED[base] = store
    return store


def stream_train_classifier(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Train from the processed stream, one update per 64 rows in each task; returns the saved versions."""
    return read_versions(spark, _online_store(spark, base, max_files_per_trigger))


def training_loss_by_step(spark: SparkSession, base: str, every: int = 50) -> DataFrame:
    """Mean cross-entropy against the soft labels of each training step, every ``every`` steps
    and at the last step."""
    store = _online_store(spark, base)
    losses = OnlineTrainer(spark, store).step_losses()
    last = losses.agg(F.max("step")).first()[0]
    return losses.where(((losses.step % every) == 0) | (losses.step == F.lit(last))).select("step", "rows", "loss")


def score_with_online_model(spark: SparkSession, base: str) -> DataFrame:
    """Score every scorable comment with the online trainer's chosen version (best, else latest,
    else final), loaded once."""
    store = _online_store(spark, base)
    weights = load_weights(spark, choose_one(read_versions(spark, store))["path"])
    rows = scorable(processed_log(spark, base))
    return score_online(rows, weights).select("partition", "offset", "id", "probability")
