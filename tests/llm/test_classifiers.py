"""Held-out accuracy of the toxicity and language classifiers on made-up texts, and their odd rows."""

import random

from tonal.llm.language import UNKNOWN, predict_language, sample_languages, train_language
from tonal.llm.toxicity import score_toxicity, train_from_labels

SYLLABLES = {"aa": ["the", "in", "er", "on", "sh"], "bb": ["que", "os", "ci", "ra", "ño"], "cc": ["sch", "ei", "ü", "ung", "au"]}
ODD = [(9001, None), (9002, ""), (9003, "123 !?"), (9004, "x"), (9004, "x")]


def text(rng, lang="aa", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(words))


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for doc_id in range(3000):
        toxic = rng.random() < 0.15
        insult = rng.choice(["zorkig", "blemfax", "quuxed"])  # made-up insults
        docs.append((doc_id, text(rng) + (f" {insult} " if toxic else " ") + text(rng, words=rng.choice([5, 500]))))
        if doc_id % 2:
            labels.append((doc_id, int(toxic)))
        else:
            labels.append((None, 1) if toxic else (doc_id, None))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'a' AS toxicity", "1 AS _text")
    known = spark.createDataFrame([row for row in labels if row[0] is None or row[0] < 2000], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in score_toxicity(frame, train_from_labels(frame, known)).collect()}
    unseen = [(scored[i] >= 0.5) == any(w in t for w in ("zorkig", "blemfax", "quuxed")) for i, t in docs if i >= 2000]
    assert sum(unseen) >= 0.98 * len(unseen)


def test_toxicity_without_training_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_from_labels(docs, labels)
    assert [0 <= r.toxicity < 0.5 for r in score_toxicity(docs, model).collect()] == [True] * len(ODD)
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_texts_are_sent_to_python_once(spark):
    """A second copy of the texts of a batch would double the memory of a task."""
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_from_labels(docs, labels))
    sent = scored._jdf.queryExecution().analyzed().children().head().output()
    assert sent.size() == 2
    assert scored.columns == ["doc_id", "text", "toxicity"]


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.choice([3, 30, 900])), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=900))]
    docs = spark.createDataFrame(rows + [(*row, None) for row in ODD], "doc_id long, text string, lang string")
    model = train_language(sample_languages(docs.where("doc_id < 600")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(docs.selectExpr("*", "1 AS _text", "2 AS _lang"), model).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows[600:]) >= 0.97 * len(rows[600:])
    assert [found[i][0] for i in (9001, 9002, 9003)] == [UNKNOWN] * 3
    assert all(0 <= score <= 1 for _, score in found.values())


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(*row, None) for row in ODD], "doc_id long, text string, lang string")
    model = train_language(sample_languages(docs))
    assert {r.lang_pred for r in predict_language(docs, model).collect()} == {UNKNOWN}
