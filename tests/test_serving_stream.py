"""The live system from raw comments to the served view, stopped and restarted, against a batch result."""

import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from tonal.functions.percent import percent_positive
from tonal.model import classifier
from tonal.operators.enrich import enrich_comments
from tonal.operators.keywords import explode_keywords
from tonal.plans.common import text_steps
from tonal.plans.keyword_jobs import trainable
from tonal.plans.model_jobs import evaluate_saved_classifier, load_chosen
from tonal.plans.serving_jobs import with_canonical
from tonal.sources.tables import read_table
from tonal.sources.topics import decode_processed_comments, decode_raw_comments
from tonal.streaming import serving
from tonal.streaming.sinks import run_with_restarts
from tonal.streaming.topics import BrokerTopic, FolderTopic


@pytest.fixture(scope="module")
def store(spark, data_root):
    folder = tempfile.mkdtemp(prefix="tonal-store-")
    rows = trainable(decode_processed_comments(read_table(spark, f"{data_root}/sf0.001", "processed_messages")))
    return folder, classifier.train_and_save(rows, folder)


def batch_view(raw, steps, model):
    order = ["timestamp", "partition", "offset"]
    scored = classifier.score(model, enrich_comments(decode_raw_comments(raw), steps, keep=order).where(F.length("cleaned") > 0))
    mentions = explode_keywords(scored, keep=[*order, "probability"])
    last = F.max(F.struct(*order, "pos")).alias("last")
    totals = mentions.groupBy("keyword").agg(F.count_if(F.col("probability") >= 0.5).alias("positive"), F.count(F.lit(1)).alias("total"), last)
    view = with_canonical(totals).groupBy("canonical").agg(F.max_by(F.struct("keyword", "positive", "total"), "last").alias("s"))
    return view.select("canonical", "s.*").withColumn("percent_positive", percent_positive("positive", "total"))


def test_every_job_stops_and_goes_on(spark, data_root, store):
    base, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="tonal-live-")
    steps, model, raw = text_steps(spark, base), load_chosen(spark, store[0]), read_table(spark, base, "raw_messages")
    processed, snapshots = FolderTopic(f"{folder}/processed"), FolderTopic(f"{folder}/snapshots")
    middle = raw.approxQuantile("offset", [0.5], 0.0)[0]
    for part in (raw.where(F.col("offset") >= middle), raw.where(F.col("offset") < middle)):  # later messages come first
        part.repartition(2).write.mode("append").parquet(f"{folder}/raw")
        source = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/raw")
        run_with_restarts(lambda: serving.enrich_to_topic(source, steps, processed, f"{folder}/1"))
        run_with_restarts(lambda: serving.count_to_topic(processed.stream(spark, 3), model, snapshots, f"{folder}/2"))
        run_with_restarts(lambda: serving.serve_snapshots(snapshots.stream(spark, 1), f"{folder}/view", f"{folder}/3"))
    view = serving.served_keywords(spark, f"{folder}/view")
    assert rows_of_spark(view) == rows_of_spark(batch_view(raw, steps, model))
    assert view.where("canonical = ''").count() <= 1


def test_topics_take_each_batch_once(spark):
    folder = tempfile.mkdtemp(prefix="tonal-topic-")
    rows = spark.range(5).selectExpr(
        "encode(string(id), 'UTF-8') AS key", "encode('{}', 'UTF-8') AS value", "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp"
    )
    topic = FolderTopic(f"{folder}/topic")
    broker = BrokerTopic("none", "t", f"{folder}/sent", format="parquet", options={"path": f"{folder}/broker"})  # stands in for a broker
    for batch_id in (0, 0, 1):
        topic.publish(rows, batch_id)
        broker.publish(rows, batch_id)
    seen = []
    topic.stream(spark).writeStream.trigger(availableNow=True).foreachBatch(lambda df, n: seen.append(df.count())).start().awaitTermination()
    assert sum(seen) == 10 and spark.read.parquet(f"{folder}/broker").count() == 10


def test_evaluation_repeats_what_training_reported(spark, data_root, store):
    base, (folder, result) = f"{data_root}/sf0.001", store
    rows = evaluate_saved_classifier(spark, base, folder).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.comments for r in held) == result.holdout_rows
    assert sum(r.comments for r in rows) == result.holdout_rows + result.train_rows
    assert sum(r.loss * r.comments for r in held) / result.holdout_rows == pytest.approx(result.holdout_loss)
    assert all(max(r.labelled_positive, r.scored_positive, r.agreeing) <= r.comments for r in rows)
    with pytest.raises(LookupError):
        evaluate_saved_classifier(spark, base, f"{folder}/none")


def test_another_process_evaluates_without_training(spark, data_root, store):
    base, (folder, _) = f"{data_root}/sf0.001", store
    code = f"""
from pyspark.sql import SparkSession
from tonal.model import classifier
from tonal.plans.model_jobs import evaluate_saved_classifier
classifier.fit = None
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
print("rows", sorted((r.subreddit or "", r.held_out, r.comments, r.agreeing) for r in evaluate_saved_classifier(spark, {base!r}, {folder!r}).collect()))
"""
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, check=True).stdout
    here = sorted((r.subreddit or "", r.held_out, r.comments, r.agreeing) for r in evaluate_saved_classifier(spark, base, folder).collect())
    assert f"rows {here}" in out
