"""The online trainer on the processed log: parallel steps, repeated batches and failures."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonal.model.classifier import cross_entropy, read_versions
from tonal.model.online import OnlineTrainer, TrainerState, hashed_terms, load_weights, score_online, train_locally
from tonal.model.versions import choose_one
from tonal.sources.tables import read_table
from tonal.sources.topics import decode_processed_comments

DIMS = 1 << 12


@pytest.fixture(scope="module")
def log(spark, data_root):
    rows = decode_processed_comments(read_table(spark, f"{data_root}/sf0.01", "processed_messages"))
    return rows.where((F.length("cleaned") > 0) & F.col("sentiment").isNotNull()).repartition(4, "offset").cache()


def test_state_round_trip():
    state = TrainerState(np.arange(5.0), np.ones(5), step=7, best_loss=0.6, last_batch=3)
    back = TrainerState.from_row(state.to_row())
    assert back.step == 7 and back.last_batch == 3 and np.array_equal(back.weights, state.weights) and np.array_equal(back.squares, state.squares)


def test_a_task_learns_from_its_rows():
    rows = [(np.array([n % 2]), float(n % 2)) for n in range(1000)]
    changes, losses = train_locally(iter(rows), np.zeros(4), np.zeros(4), 64, 0.5)
    moved = dict(zip(changes["idx"], changes["moved"] / changes["seen"]))
    assert moved[1] > 1 > -1 > moved[0] and 2 not in moved
    assert losses["rows"].tolist() == [64] * 15 + [40] and losses["loss"].iloc[-1] / 40 < losses["loss"].iloc[0] / 64


def test_every_row_counts_once_in_spite_of_failures_and_repeats(spark, log, monkeypatch):
    def trainer(store):
        return OnlineTrainer(spark, store, rows_per_step=16, dims=DIMS)

    parts = [log.where("offset % 2 = 0"), log.where("offset % 2 = 1")]
    plain, broken = (trainer(tempfile.mkdtemp(prefix="tonal-online-")) for _ in range(2))
    for n, part in enumerate(parts):
        plain.train_batch(part, n)

    broken.train_batch(parts[0], 0)
    with monkeypatch.context() as patch:
        patch.setattr(OnlineTrainer, "_save_state", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            broken.train_batch(parts[1], 1)
    for resumed in (broken, trainer(broken.store)):
        resumed.train_batch(parts[0], 0)
        resumed.train_batch(parts[1], 1)
        assert np.allclose(resumed.state.weights, plain.state.weights) and resumed.state.step == plain.state.step
    steps = broken.step_losses().collect()
    assert sum(r.rows for r in steps) == log.count() and sorted(r.step for r in steps) == list(range(1, plain.state.step + 1))


def test_the_chosen_version_beats_a_constant(spark, data_root):
    store = tempfile.mkdtemp(prefix="tonal-online-")
    log = decode_processed_comments(read_table(spark, f"{data_root}/sf0.1", "processed_messages").repartition(4)).cache()
    log = log.where((F.length("cleaned") > 0) & F.col("sentiment").isNotNull())
    trainer, seen = OnlineTrainer(spark, store), log.where("offset % 10 < 8")
    for n in range(2):
        trainer.train_batch(seen.where(F.col("offset") % 2 == n), n)
    trainer.finish()
    assert {r.kind for r in read_versions(spark, store).collect()} == {"latest", "best", "final"}
    weights = load_weights(spark, choose_one(read_versions(spark, store))["path"])
    mean = seen.agg(F.avg("sentiment")).first()[0]
    rest = score_online(log.where("offset % 10 >= 8"), weights)
    loss, constant = rest.agg(F.avg(cross_entropy(F.col("probability"), F.col("sentiment"))), F.avg(cross_entropy(F.lit(mean), F.col("sentiment")))).first()
    assert loss < constant


def test_online_scores_match_numpy(spark, log):
    w = np.random.default_rng(5).normal(0, 0.1, DIMS + 1)
    scored = score_online(log, w).select("cleaned", "probability")
    terms = log.select("cleaned", F.split("cleaned", " ").alias("t")).select("cleaned", hashed_terms(F.col("t"), DIMS).alias("idx"))
    want = {r.cleaned: 1 / (1 + np.exp(-(w[-1] + w[np.asarray(r.idx, dtype=int)].sum()))) for r in terms.collect()}
    got = scored.collect()
    assert len(got) == log.count()
    assert all(abs(r.probability - want[r.cleaned]) < 1e-12 for r in got)
