"""Streams equal their batch jobs, whatever the batching, also across a stop and a restart.

Each test splits a topic table into three files by offset range, drains two of them, stops,
adds the third, restarts from the same checkpoint and compares the sink with the batch result.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from tonal.model import classifier
from tonal.operators.enrich import enrich_comments
from tonal.operators.keywords import explode_keywords, keyword_totals, with_percent
from tonal.operators.serving import latest_per_canonical
from tonal.plans.common import text_steps
from tonal.plans.keyword_jobs import keyed_view, trainable
from tonal.plans.serving_jobs import decoded_snapshots
from tonal.plans.stream_jobs import stream_upsert_processed_table
from tonal.sources.tables import read_table, read_table_stream
from tonal.sources.topics import PROCESSED_COLUMNS, decode_processed_comments, decode_raw_comments
from tonal.streaming import queries as q
from tonal.streaming.sinks import read_batches, run_with_restarts


def _split(df, folder, order_col):
    """Three files of the table, by ranges of ``order_col``."""
    bounds = df.approxQuantile(order_col, [1 / 3, 2 / 3], 0.0)
    parts = [
        df.where(F.col(order_col) < bounds[0]),
        df.where((F.col(order_col) >= bounds[0]) & (F.col(order_col) < bounds[1])),
        df.where(F.col(order_col) >= bounds[1]),
    ]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{folder}/staging/part{i}")
    return [f"{folder}/staging/part{i}" for i in range(3)]


def _drain_in_two_runs(spark, table_df, order_col, start):
    """Run ``start(source, run)`` over two files, then again after a third arrives."""
    folder = tempfile.mkdtemp(prefix="tonal-stream-")
    parts = _split(table_df, folder, order_col)
    src = f"{folder}/source"
    schema = table_df.schema

    def copy(i):
        spark.read.parquet(parts[i]).write.mode("append").parquet(src)

    copy(0)
    copy(1)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_with_restarts(lambda: start(source, folder))
    copy(2)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_with_restarts(lambda: start(source, folder))
    return folder


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_enrich_stream_equals_batch(spark, small):
    steps = text_steps(spark, small)
    raw = read_table(spark, small, "raw_messages")
    folder = _drain_in_two_runs(
        spark, raw, "offset", lambda s, f: q.enrich_stream(s, steps, f"{f}/table", f"{f}/topic", f"{f}/ck")
    )
    got = read_batches(spark, f"{folder}/table").select("partition", "offset", *PROCESSED_COLUMNS)
    want = enrich_comments(decode_raw_comments(raw), steps, keep=["partition", "offset"])
    assert rows_of_spark(got) == rows_of_spark(want)
    topic = read_batches(spark, f"{folder}/topic")
    assert topic.count() == want.count()


@pytest.mark.parametrize("compact_every", [0, 1])
def test_upsert_stream_equals_keyed_view(spark, small, compact_every):
    log = read_table(spark, small, "processed_messages")
    folder = _drain_in_two_runs(
        spark, log, "offset", lambda s, f: q.upsert_stream(s, f"{f}/log", f"{f}/ck", compact_every=compact_every)
    )
    got = q.keyed_table_view(spark, f"{folder}/log").select(*PROCESSED_COLUMNS)
    want = keyed_view(decode_processed_comments(log)).select(*PROCESSED_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_serving_stream_resumes_intact(spark, small):
    snaps = read_table(spark, small, "snapshot_messages")
    q.use_rocksdb_state(spark)
    folder = _drain_in_two_runs(spark, snaps, "offset", lambda s, f: q.latest_snapshot_stream(s, f"{f}/serving", f"{f}/ck"))
    got = q.serving_view(spark, f"{folder}/serving")
    decoded = decoded_snapshots(snaps)
    want = latest_per_canonical(decoded.where("kept"))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert q.skipped_snapshot_messages(spark, f"{folder}/serving") == decoded.where(~F.col("kept")).count()


def test_keyword_counter_stream_equals_batch(spark, small):
    log = read_table(spark, small, "processed_messages")
    store = tempfile.mkdtemp(prefix="tonal-model-")
    result = classifier.train_and_save(trainable(decode_processed_comments(log)), store)
    model = classifier.load(result.model_path)
    q.use_rocksdb_state(spark)
    folder = _drain_in_two_runs(
        spark, log, "offset", lambda s, f: q.keyword_totals_stream(s, model, f"{f}/snapshots", f"{f}/ck")
    )
    got = q.current_totals(spark, f"{folder}/snapshots")
    scored = classifier.score(model, decode_processed_comments(log).where(F.length("cleaned") > 0))
    want = with_percent(keyword_totals(explode_keywords(scored, keep=["probability"]), F.col("probability") >= 0.5))
    assert rows_of_spark(got) == rows_of_spark(want.select("keyword", "positive", "total", "percent_positive"))


def test_files_of_a_micro_batch_are_limited_only_on_request(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tonal-files-")
    messages = read_table(spark, sf001, "processed_messages")
    messages.repartition(10, "offset").write.parquet(f"{folder}/processed_messages.parquet")

    def batches(limit):
        seen = []
        source = read_table_stream(spark, folder, "processed_messages", limit)
        query = source.writeStream.trigger(availableNow=True).foreachBatch(lambda df, n: seen.append(df.count()))
        query.start().awaitTermination()
        return [n for n in seen if n]

    assert len(batches(None)) == 1
    assert len(batches(1)) == 10
    together, apart = (stream_upsert_processed_table(spark, folder, limit) for limit in (None, 1))
    assert rows_of_spark(together) == rows_of_spark(apart)
