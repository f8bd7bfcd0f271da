import json
import re
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tonal.model import classifier
from tonal.model.versions import choose_versions
from tonal.model.vocab import SPECIALS, build_vocab, encode_tokens
from tonal.plans import keyword_jobs, model_jobs
from tonal.plans.keyword_jobs import trainable
from tonal.sources.sinks import TopicSink
from tonal.sources.tables import read_table
from tonal.sources.topics import decode_processed_comments


@pytest.fixture(scope="module")
def trained(spark, sf001):
    store = tempfile.mkdtemp(prefix="tonal-model-")
    rows = trainable(decode_processed_comments(read_table(spark, sf001, "processed_messages")))
    return store, rows, classifier.train_and_save(rows, store)


def test_holdout_beats_constant_and_sizes_add_up(trained):
    _, rows, result = trained
    assert result.holdout_loss < result.baseline_loss
    assert result.train_rows + result.holdout_rows == rows.count()


def test_reloaded_model_scores_the_same(spark, trained):
    _, rows, result = trained
    a = classifier.score(classifier.load(result.model_path), rows).select("partition", "offset", "probability")
    b = classifier.score(classifier.load(result.model_path), rows.repartition(3)).select("partition", "offset", "probability")
    joined = a.join(b.withColumnRenamed("probability", "p2"), ["partition", "offset"])
    assert joined.count() == rows.count()
    assert joined.where("probability <> p2").count() == 0
    assert joined.where("probability < 0 OR probability > 1").count() == 0


def test_identical_texts_identical_probabilities(spark, trained):
    _, rows, result = trained
    scored = classifier.score(classifier.load(result.model_path), rows)
    assert scored.groupBy("cleaned").agg(F.countDistinct("probability").alias("n")).where("n > 1").count() == 0


def test_holdout_is_by_id(spark, trained):
    _, rows, _ = trained
    sides = rows.withColumn("h", classifier.is_holdout("id")).groupBy("id").agg(F.countDistinct("h").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_version_rules(spark):
    rows = [
        (0, 1, "latest", 50, 0.69),
        (1, 1, "best", 50, 0.69),
        (2, 1, "latest", 100, 0.66),
        (3, 1, "best", 100, 0.66),
        (4, 1, "latest", 150, 0.66),
        (5, 1, "latest", 200, 0.68),
        (6, 2, "latest", 50, 0.7),
        (7, 3, "final", 90, None),
        (8, 4, "best", 203, 0.54),
        (9, 4, "latest", 203, 0.54),
        (10, 4, "best", 203, 0.50),
    ]
    df = spark.createDataFrame(rows, "save_id bigint, run_id bigint, kind string, step bigint, loss double").withColumn(
        "path", F.concat(F.lit("/m/"), F.col("save_id").cast("string"))
    )
    got = {r.run_id: (r.kind, r.step, r.path) for r in choose_versions(df).collect()}
    assert got == {1: ("best", 100, "/m/3"), 2: ("latest", 50, "/m/6"), 3: ("final", 90, "/m/7"), 4: ("best", 203, "/m/10")}


def test_vocab_and_encoding(spark, sf001):
    log = decode_processed_comments(read_table(spark, sf001, "processed_messages"))
    vocab = build_vocab(log, n=50)
    pieces = {r.piece: r.id for r in vocab.collect()}
    assert pieces["[PAD]"] == 0
    assert set(SPECIALS) <= set(pieces)
    assert sorted(pieces.values()) == list(range(len(pieces)))
    chars = {c for r in log.select("cleaned").collect() if r.cleaned for c in r.cleaned if c != " "}
    assert chars <= set(pieces)
    encoded = encode_tokens(log.where(F.length("cleaned") > 0), vocab).select("cleaned", "input_ids").collect()
    for r in encoded:
        ids = r.input_ids
        assert len(ids) == 64 and ids[0] == pieces["[CLS]"]
        assert pieces["[SEP]"] in ids
        tail = ids[ids.index(pieces["[SEP]"]) + 1 :]
        assert all(i == 0 for i in tail)


def test_long_words_are_encoded_and_empty_tokens_are_no_pieces(spark):
    texts = spark.createDataFrame([("ab" * 5000,), ("a  b",), ("",)], "cleaned string")
    vocab = build_vocab(texts.where("length(cleaned) < 10"), n=5)
    ids = {r.piece: r.id for r in vocab.collect()}
    assert set(ids) == {*SPECIALS, "a", "b"}
    found = {r.cleaned: r.input_ids for r in encode_tokens(texts, vocab).collect()}
    assert found["ab" * 5000] == [ids["[CLS]"], *[ids["a"], ids["b"]] * 31, ids["[SEP]"]]
    assert found["a  b"][:5] == [ids["[CLS]"], ids["a"], ids["b"], ids["[SEP]"], 0]


def test_label_texts_rules(spark, sf001):
    out = model_jobs.label_texts(spark, sf001).collect()
    assert len(out) == read_table(spark, sf001, "prediction_log").count()
    for r in out:
        if r.sentiment is None:
            assert r.label is None and r.confidence is None
        else:
            assert r.label == ("Positive" if r.sentiment > 0.5 else "Negative")
            assert r.confidence == max(r.sentiment, 1 - r.sentiment)


def test_score_and_count_totals_do_not_depend_on_the_model(spark, sf001):
    counted = {r.keyword: r.total for r in model_jobs.score_and_count_keywords(spark, sf001).collect()}
    mentions = keyword_jobs.explode_keywords(spark, sf001).groupBy("keyword").count().collect()
    assert counted == {r.keyword: r["count"] for r in mentions}


def test_versions_of_a_comment_are_sent_in_order(spark):
    folder = tempfile.mkdtemp(prefix="tonal-sent-")
    rows = spark.range(4000).selectExpr("id AS seq", "encode(string(id % 70), 'UTF-8') AS key", "encode(string(id), 'UTF-8') AS value")
    TopicSink(folder).write_in_order(rows.orderBy(F.rand(3)), "seq")  # the folder stands in for a broker: a file for each sending task
    sent = [pq.read_table(path).to_pylist() for path in Path(folder).glob("*.parquet")]
    keys = [{r["key"] for r in part} for part in sent]
    assert sum(map(len, keys)) == 70 and sum(map(len, sent)) == 4000
    for part in sent:
        values = [int(r["value"]) for r in part]
        assert values == sorted(values)


def test_training_passes_read_hashed_texts(spark, tmp_path, monkeypatch):
    read, fit = [], LogisticRegression.fit

    def seen(self, rows):
        read.extend(re.findall(r"InMemoryTableScan \[(.*?)\]", rows._jdf.queryExecution().executedPlan().toString()))
        return fit(self, rows)

    monkeypatch.setattr(LogisticRegression, "fit", seen)
    rows = [(str(n), "good day" if n % 2 else "bad day", n % 2 * 0.8 + 0.1) for n in range(60)]
    classifier.train_and_save(spark.createDataFrame(rows, "id string, cleaned string, sentiment double"), str(tmp_path))
    assert read and all("__features" in columns and "cleaned" not in columns for columns in read)
