"""Structured Streaming versions of the jobs, sharing the batch transforms.

Sources are streaming DataFrames of broker-shaped messages (``key, value, topic, partition,
offset, timestamp``), as ``readStream.format("kafka")`` yields them, or a file stream of the same
shape. Each function starts a query and returns it; ``trigger`` defaults to process what is there
and stop (``availableNow``), which is also how a scheduled job drains a topic.

* ``enrich_stream``: stateless; raw comments -> processed rows and processed-topic messages.
* ``upsert_stream``: stateless; processed log -> keyed-table log (the view keeps the newest).
* ``latest_snapshot_stream``: stateless; merges the last snapshot per canonical keyword into a keyed table.
* ``keyword_totals_stream``: stateful; unbounded per-keyword counters of scored mentions.
* ``archive_ingest_stream``: stateless; archive lines -> typed comments and a quarantine.

Counters live in the state store and are checkpointed with source progress, so a restart continues from
the last committed batch instead of from zero.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.helpers import register_helpers
from ..functions.percent import percent_positive
from ..functions.text import TextSteps, apply_step, canonical_keyword
from ..model import classifier
from ..operators.enrich import enrich_comments
from ..operators.keyed import KeyedTable, latest_by_key
from ..operators.keywords import explode_keywords
from ..sources.topics import PROCESSED_COLUMNS, PROCESSED_COMMENT_SCHEMA, decode_processed_comments, decode_raw_comments, decode_snapshot_fields
from ..session import spread
from .sinks import batch_folder, batch_ids, read_batches, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def writer(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(**(trigger or {"availableNow": True}))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap, unless the session chose a provider already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


# -- enrichment --------------------------------------------------------------------------------


def processed_topic_messages(rows: DataFrame) -> DataFrame:
    opts = {"ignoreNullFields": "false"}
    return rows.select(
        F.to_json(F.struct("id"), opts).cast("binary").alias("key"),
        F.to_json(F.struct(*PROCESSED_COLUMNS), opts).cast("binary").alias("value"),
    )


def enrich_stream(
    raw_messages: DataFrame, steps: TextSteps, table: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Enrich each micro-batch of raw messages with the batch enrichment; write the rows to
    ``table`` and the processed messages (keyed by ``{"id": ...}``) to ``topic``.

    The enrichment runs on the micro-batch itself, spread over the cluster's cores, so a topic
    with few partitions still enriches in parallel.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        enriched = enrich_comments(decode_raw_comments(spread(batch)), steps, keep=["partition", "offset"])
        write_batch(enriched, table, batch_id)
        written = spark.read.parquet(batch_folder(table, batch_id))
        write_batch(processed_topic_messages(written), topic, batch_id)

    return writer(raw_messages, "enrich_stream", checkpoint, trigger).foreachBatch(each).start()


# -- keyed processed table -------------------------------------------------------------------------


def upsert_stream(
    processed_messages: DataFrame, log: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 50
) -> StreamingQuery:
    """Append each micro-batch's rows, already reduced to the newest per id, to the table log.

    Every ``compact_every`` batches the view so far is written as a compacted snapshot, so
    reading the table costs one snapshot plus the batches after it, not the whole history.
    """
    rows = decode_processed_comments(processed_messages).select(*PROCESSED_COLUMNS, "partition", "offset")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = latest_by_key(batch, ["id"], ["partition", "offset"], PROCESSED_COLUMNS)
        write_batch(newest, f"{log}/batches", batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            write_batch(_keyed_rows(spark, log, upto=batch_id), f"{log}/compacted", batch_id)

    return writer(rows, "upsert_stream", checkpoint, trigger).foreachBatch(each).start()


def _keyed_rows(spark: SparkSession, log: str, upto: int | None = None) -> DataFrame:
    """Newest row per id over the latest compacted snapshot and the batches after it."""
    snapshots = [b for b in batch_ids(spark, f"{log}/compacted") if upto is None or b < upto]
    since = snapshots[-1] if snapshots else -1
    parts = [batch_folder(f"{log}/compacted", since)] if snapshots else []
    parts += [batch_folder(f"{log}/batches", b) for b in batch_ids(spark, f"{log}/batches") if b > since and (upto is None or b <= upto)]
    if not parts:
        schema = T.StructType(PROCESSED_COMMENT_SCHEMA.fields + [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*parts)
    return latest_by_key(rows, ["id"], ["partition", "offset"], PROCESSED_COLUMNS)


def keyed_table_view(spark: SparkSession, log: str) -> DataFrame:
    """The keyed table: per id, the row with the greatest (partition, offset) over the whole log."""
    return _keyed_rows(spark, log)


# -- serving view ------------------------------------------------------------------------------------


def snapshot_table(spark: SparkSession, serving: str) -> KeyedTable:
    return KeyedTable(spark, f"{serving}/table", key=["canonical"], order=["timestamp", "partition", "offset"])


def latest_snapshot_stream(snapshot_messages: DataFrame, serving: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the last snapshot per canonical keyword current in a keyed table, updated by each trigger.

    Skipped messages are set aside by micro-batch. The query itself holds no state.
    """
    spark = snapshot_messages.sparkSession
    register_helpers(spark)
    decoded = apply_step(decode_snapshot_fields(snapshot_messages), "keyword", canonical_keyword, "canonical")
    table = snapshot_table(spark, serving)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.merge(batch.where("kept").select("canonical", "positive", "total", "ts", "timestamp", "partition", "offset"))
        write_batch(batch.where(~F.col("kept")).select("timestamp", "partition", "offset"), f"{serving}/skipped", batch_id)
        batch.unpersist()

    return writer(decoded, "latest_snapshot_stream", checkpoint, trigger).foreachBatch(each).start()


def serving_view(spark: SparkSession, serving: str) -> DataFrame:
    return snapshot_table(spark, serving).read().select("canonical", "positive", "total", "ts")


def skipped_snapshot_messages(spark: SparkSession, serving: str) -> int:
    return read_batches(spark, f"{serving}/skipped").count()


# -- keyword counters ------------------------------------------------------------------------------


def keyword_totals_stream(
    processed_messages: DataFrame,
    model: PipelineModel,
    snapshots: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock=None,
    topic: str | None = None,
) -> StreamingQuery:
    """Score each scorable message, explode its mentions and keep all-time counters per keyword.

    Each trigger emits the absolute counts of every keyword it changed, stamped with processing
    time, and merges them into a keyed table (``batch_id`` orders them). Late messages count like any other: all-time
    totals have no time window.
    """
    processed = decode_processed_comments(processed_messages).where(F.length("cleaned") > 0)
    scored = classifier.score(model, processed)
    mentions = explode_keywords(scored, keep=["probability"])
    counts = mentions.groupBy("keyword").agg(
        F.count_if(F.col("probability") >= 0.5).cast("bigint").alias("positive"), F.count(F.lit(1)).alias("total")
    )

    table = totals_table(processed_messages.sparkSession, snapshots)

    def each(batch: DataFrame, batch_id: int) -> None:
        stamp = clock if clock is not None else F.unix_timestamp()
        out = batch.select(
            "keyword",
            "positive",
            "total",
            percent_positive("positive", "total").alias("percent_positive"),
            stamp.alias("timestamp"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        out = out.persist()
        table.merge(out)
        if topic is not None:
            write_batch(snapshot_topic_messages(out), topic, batch_id)
        out.unpersist()

    return writer(counts, "keyword_totals_stream", checkpoint, trigger, mode="update").foreachBatch(each).start()


def totals_table(spark: SparkSession, snapshots: str) -> KeyedTable:
    return KeyedTable(spark, snapshots, key=["keyword"], order=["batch_id"])


def current_totals(spark: SparkSession, snapshots: str) -> DataFrame:
    """The latest emitted counts per keyword."""
    return totals_table(spark, snapshots).read().select("keyword", "positive", "total", "percent_positive")


def snapshot_topic_messages(snapshot_rows: DataFrame) -> DataFrame:
    """Snapshot rows as messages keyed by keyword, for a compacted topic."""
    value = F.to_json(F.struct("keyword", "positive", "total", "percent_positive", "timestamp"), {"ignoreNullFields": "false"})
    return snapshot_rows.select(F.encode("keyword", "UTF-8").alias("key"), value.cast("binary").alias("value"))


# -- archive files ---------------------------------------------------------------------------------


# -- online training ---------------------------------------------------------------------------------


def train_stream(processed_messages: DataFrame, trainer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Feed each micro-batch of the processed log to an ``OnlineTrainer``, which skips those it has applied."""
    decoded = decode_processed_comments(processed_messages)
    return writer(decoded, "train_stream", checkpoint, trigger).foreachBatch(trainer.train_batch).start()


def stop_when_idle(query: StreamingQuery, idle_seconds: float, poll_seconds: float = 1.0, sleep=None) -> None:
    """Stop a continuously triggered query after ``idle_seconds`` without new input rows."""
    import time as _time

    sleep = sleep or _time.sleep
    idle = 0.0
    seen = None
    while query.isActive and idle < idle_seconds:
        sleep(poll_seconds)
        progress = query.lastProgress
        if progress is not None and progress.get("batchId") != seen:
            seen = progress.get("batchId")
            idle = 0.0 if progress.get("numInputRows", 0) > 0 else idle + poll_seconds
        else:
            idle += poll_seconds
    if query.isActive:
        query.stop()
