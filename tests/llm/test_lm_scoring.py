"""Language-model scores on made-up texts of two kinds."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tonal.llm import lm_scoring
from tonal.llm.lm_scoring import SMOOTHING, count_models, score_documents, unpack


def texts(rng, count):
    """Both kinds use the same words; only their order differs."""
    rows = []
    for _ in range(count):
        wanted = rng.random() < 0.5
        word, out = rng.randrange(50), []
        for _ in range(rng.choice([40, 80])):
            word = (word * 3 + 1 + rng.randrange(3)) % 50 if wanted else (word * 7 + 5 + rng.randrange(3)) % 50
            out.append(f"w{word}")
        rows.append((len(rows), " ".join(out), wanted))
    return rows


def test_unseen_texts_of_the_target_kind_score_lower(spark):
    rows = texts(random.Random(2), 600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").withColumn("score", F.lit("x"))
    known = F.when(F.col("doc_id") < 300, F.col("wanted"))
    scores = {r.doc_id: r for r in score_documents(docs, known).collect()}
    assert sum((scores[i].score < 0) == wanted for i, _, wanted in rows[300:]) >= 290
    seen, unseen = ([scores[i].score for i, _, wanted in rows if wanted and (i < 300) == early] for early in (True, False))
    assert abs(sum(seen) / len(seen) - sum(unseen) / len(unseen)) < 0.1
    assert all(scores[i].n_words == len(text.split()) for i, text, _ in rows)


def test_counts_cover_every_word_and_odd_rows(spark):
    rows = [(1, "a b a", True), (1, "a b a", True), (2, None, False), (3, " \n", None), (4, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    # Each chunk gets the counts of its own words, so one chunk gets every count once.
    totals = count_models(docs.fillna(False).coalesce(1))[1].toArrow()
    counts = [int(sum(part.sum() for part in unpack(totals[name]))) for name in ("in_all", "in_target")]
    assert counts == [14, 12]
    found = sorted(score_documents(docs, F.col("target")).select("doc_id", "n_words").collect())
    assert [tuple(r) for r in found] == [(1, 3), (1, 3), (2, 0), (3, 0), (4, 1)]
    assert score_documents(docs.limit(0), F.col("target")).collect() == []


def test_words_of_one_text_stay_unseen_in_a_large_vocabulary(spark):
    each, count = 20_000, 40
    docs = spark.range(count).selectExpr("id AS doc_id", f"array_join(transform(sequence(1, {each}), n -> concat('w', id, '_', n)), ' ') AS text")
    unseen = SMOOTHING / (each * count) / (each * (count - 1) + SMOOTHING)
    losses = [r.background_loss for r in score_documents(docs, F.lit(False)).collect()]
    assert losses == pytest.approx([-math.log(unseen)] * count, rel=1e-3)


def test_losses_equal_plain_counts_over_many_chunks_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 3_000)
    rows = texts(random.Random(5), 200)
    words, pairs = Counter(), Counter()
    for _, text, _ in rows:
        words.update(text.split())
        pairs.update(zip(["", *text.split()], text.split(), strict=False))
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, wanted boolean"), F.col("wanted")).collect()
    assert len(found) == len(rows)
    for r in found:
        own = rows[r.doc_id][1].split()
        own_words, own_pairs, loss = Counter(own), Counter(zip(["", *own], own, strict=False)), 0.0
        for before, word in zip(["", *own], own, strict=False):
            single = (words[word] - own_words[word] + SMOOTHING / len(words)) / (words.total() - len(own) + SMOOTHING)
            pair = pairs[before, word] - own_pairs[before, word]
            known = max(words[before] - own_words[before] if before else SMOOTHING, pair)
            loss -= math.log((pair + SMOOTHING * single) / (known + SMOOTHING))
        assert r.background_loss == pytest.approx(loss / len(own))
