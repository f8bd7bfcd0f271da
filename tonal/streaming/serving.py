"""From raw comments to a served view of keywords, as three stream jobs with topics between them.

``enrich_to_topic`` -> processed topic -> ``count_to_topic`` -> snapshot topic -> ``serve_snapshots`` -> keyed table.

Each job has its own checkpoint and can stop and go on alone. Every value carries the ``origin`` of what it tells:
the timestamp, partition and offset of the raw message and, for a keyword, its place in the comment. Spellings with
one canonical form overwrite each other in the order of their origins, whatever the size of micro-batches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.helpers import register_helpers
from ..functions.percent import percent_positive
from ..functions.text import TextSteps, apply_step, canonical_keyword
from ..model import classifier
from ..operators.enrich import enrich_comments
from ..operators.keyed import KeyedTable
from ..operators.keywords import explode_keywords
from ..session import spread
from ..sources.topics import PROCESSED_COLUMNS, PROCESSED_COMMENT_SCHEMA, decode_raw_comments, decode_value
from .queries import use_rocksdb_state, writer
from .topics import BrokerTopic, FolderTopic

Topic = FolderTopic | BrokerTopic
ORIGIN = "origin STRUCT<micros: BIGINT, partition: INT, offset: BIGINT, place: INT>"
SNAPSHOT = f"keyword STRING, positive BIGINT, total BIGINT, {ORIGIN}"


def _message(key: Column, value: Column, topic: str) -> list[Column]:
    """Columns of a broker-shaped message that keeps the coordinates in ``origin``."""
    return [
        key.cast("binary").alias("key"),
        F.to_json(value, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("origin.partition").alias("partition"),
        F.col("origin.offset").alias("offset"),
        F.timestamp_micros("origin.micros").alias("timestamp"),
    ]


def enrich_to_topic(raw: DataFrame, steps: TextSteps, topic: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each comment that was not deleted with its cleaned text, weak label and nouns, keyed by id."""

    def each(batch: DataFrame, batch_id: int) -> None:
        comments = decode_raw_comments(spread(batch))
        enriched = enrich_comments(comments, steps, keep=["timestamp", "partition", "offset"])
        origin = F.struct(F.unix_micros("timestamp").alias("micros"), "partition", "offset", F.lit(0).alias("place"))
        value = F.struct(*PROCESSED_COLUMNS, "origin")
        key = F.to_json(F.struct("id"), {"ignoreNullFields": "false"})
        topic.publish(enriched.withColumn("origin", origin).select(*_message(key, value, "comments_processed")), batch_id)

    return writer(raw, "enrich_to_topic", checkpoint, trigger).foreachBatch(each).start()


def scored_mentions(processed: DataFrame, model: PipelineModel) -> DataFrame:
    """``keyword, is_positive, origin`` of every keyword in processed messages, scored by the comment's text."""
    origin = F.from_json(F.get_json_object(F.col("value").cast("string"), "$.origin"), ORIGIN.split(" ", 1)[1]).alias("origin")
    rows = decode_value(processed.withColumn("origin", origin), PROCESSED_COMMENT_SCHEMA, ["origin"])
    scored = classifier.score(model, rows.where(F.length("cleaned") > 0))
    mentions = explode_keywords(scored, keep=["probability", "origin"])
    return mentions.select("keyword", (F.col("probability") >= 0.5).alias("is_positive"), F.col("origin").withField("place", F.col("pos")).alias("origin"))


def count_to_topic(processed: DataFrame, model: PipelineModel, topic: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the mentions of each keyword since the start; publish the counts that changed, keyed by keyword."""
    use_rocksdb_state(processed.sparkSession)
    counts = scored_mentions(processed, model).groupBy("keyword").agg(
        F.count_if("is_positive").alias("positive"), F.count(F.lit(1)).alias("total"), F.max("origin").alias("origin")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        shown = percent_positive("positive", "total").alias("percent_positive")
        value = F.struct("keyword", "positive", "total", shown, F.unix_timestamp().alias("timestamp"), "origin")
        topic.publish(batch.select(*_message(F.encode("keyword", "UTF-8"), value, "keyword_snapshots")), batch_id)

    return writer(counts, "count_to_topic", checkpoint, trigger, mode="update").foreachBatch(each).start()


def serving_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, key=["canonical"], order=["origin", "total"])


def serve_snapshots(snapshots: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of counts into the served table: the last mentioned spelling per canonical keyword."""
    spark = snapshots.sparkSession
    register_helpers(spark)
    rows = snapshots.select(F.from_json(F.col("value").cast("string"), SNAPSHOT).alias("s")).select("s.*").where(F.col("keyword").isNotNull())
    named = apply_step(rows, "keyword", canonical_keyword, "canonical")
    table = serving_table(spark, path)
    return writer(named, "serve_snapshots", checkpoint, trigger).foreachBatch(lambda batch, _: table.merge(batch) and None).start()


def served_keywords(spark: SparkSession, path: str) -> DataFrame:
    """The served view: ``canonical, keyword, positive, total, percent_positive``."""
    rows = serving_table(spark, path).read()
    if rows is None:
        rows = spark.createDataFrame([], f"canonical STRING, {SNAPSHOT}")
    return rows.select("canonical", "keyword", "positive", "total", percent_positive("positive", "total").alias("percent_positive"))
