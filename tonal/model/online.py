"""Online training from the processed stream, in parallel.

The model is logistic regression over hashed unigrams and bigrams of the cleaned tokens. For each
micro-batch every task starts from the shared weights and takes its own steps of ``rows_per_step`` rows over the
rows that it holds. Spark then averages what the tasks learned: a weight moves by the mean of its changes, weighted
by how often each task saw its term. One job thus trains on a micro-batch of any size, and only the weights, whose
number is fixed, pass the driver.

After each micro-batch the trainer saves a ``latest`` version, and a ``best`` one when the mean loss of its last steps
is lower than any before. A mean below ``stop_loss`` ends training; running out of input saves a ``final`` version. The
trainer's state is saved last and names the micro-batch, so one that fails midway or is repeated counts once.
"""

from __future__ import annotations

import io
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import shared_path, spread
from .classifier import EPS, record_version

DIMENSIONS = 1 << 17
UPDATES = "idx long, moved double, seen double, squares double, step long, rows long, loss double"


def hashed_terms(toks: Column, dims: int = DIMENSIONS) -> Column:
    """Feature indices of tokens and their bigrams (space-joined), one per occurrence. ``toks``
    must be a column of already split tokens: the lambda reads it once per element."""
    bigrams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(toks) - 2, F.lit(-1))), lambda i: F.concat(toks[i], F.lit(" "), toks[i + 1])
    )
    terms = F.when(F.size(toks) >= 2, F.concat(toks, bigrams)).otherwise(toks)
    return F.transform(terms, lambda t: F.pmod(F.hash(t), F.lit(dims)).cast("int"))


@dataclass(frozen=True)
class TrainerState:
    """Weights with the bias last, the sums of squared slopes that set each weight's rate, and progress."""

    weights: np.ndarray
    squares: np.ndarray
    step: int = 0
    best_loss: float = float("inf")
    last_batch: int = -1
    stopped: bool = False

    @classmethod
    def new(cls, dims: int) -> TrainerState:
        return cls(np.zeros(dims + 1), np.zeros(dims + 1))

    def to_row(self) -> dict:
        meta = {"step": self.step, "best_loss": self.best_loss, "last_batch": self.last_batch, "stopped": self.stopped}
        held = io.BytesIO()
        np.savez(held, weights=self.weights, squares=self.squares)
        return {"meta": json.dumps(meta), "arrays": bytearray(held.getvalue())}

    @classmethod
    def from_row(cls, row) -> TrainerState:
        arrays = np.load(io.BytesIO(bytes(row["arrays"])))
        return cls(arrays["weights"], arrays["squares"], **json.loads(row["meta"]))


def train_locally(rows: Iterator[tuple[np.ndarray, float]], weights: np.ndarray, squares: np.ndarray, size: int, rate: float) -> Iterator[pd.DataFrame]:
    """Take steps of ``size`` rows ``(terms, label)`` from ``weights``; yield the loss of each step and all changes."""
    bias, w, g2 = len(weights) - 1, weights.copy(), squares.copy()
    seen, step, losses = np.zeros(len(weights)), 0, []
    held: list[tuple[np.ndarray, float]] = []

    def learn() -> None:
        terms = [np.append(np.asarray(t, np.int64), bias) for t, _ in held]
        labels, flat = np.array([y for _, y in held]), np.concatenate(terms)
        of = np.repeat(np.arange(len(held)), [len(t) for t in terms])
        p = 1 / (1 + np.exp(-np.clip(np.bincount(of, w[flat], len(held)), -50, 50)))
        q = np.clip(p, EPS, 1 - EPS)
        losses.append((step, len(held), -(labels * np.log(q) + (1 - labels) * np.log(1 - q)).sum()))
        touched, at = np.unique(flat, return_inverse=True)
        slope = np.bincount(at, (p - labels)[of], len(touched)) / len(held)
        g2[touched] += slope**2
        w[touched] -= rate * slope / (np.sqrt(g2[touched]) + 1e-8)
        seen[touched] += np.bincount(at, minlength=len(touched))

    for row in rows:
        held.append(row)
        if len(held) == size:
            learn()
            step, held = step + 1, []
    if held:
        learn()
    touched = np.flatnonzero(seen)
    moved = (w - weights)[touched] * seen[touched]
    yield pd.DataFrame({"idx": touched, "moved": moved, "seen": seen[touched], "squares": (g2 - squares)[touched], "step": -1, "rows": 0, "loss": 0.0})
    steps, counts, sums = zip(*losses) if losses else ((), (), ())
    yield pd.DataFrame({"idx": -1, "moved": 0.0, "seen": 0.0, "squares": 0.0, "step": np.array(steps, int), "rows": np.array(counts, int), "loss": np.array(sums, float)})


class OnlineTrainer:
    """Trains on the micro-batches of a stream and keeps its progress below ``store``."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        rows_per_step: int = 64,
        rate: float = 0.02,
        stop_loss: float = 0.55,
        recent_steps: int = 50,
        dims: int = DIMENSIONS,
    ):
        self.spark = spark
        self.store = store.rstrip("/")
        self.rows_per_step = rows_per_step
        self.rate = rate
        self.stop_loss = stop_loss
        self.recent_steps = recent_steps
        self.state = self._load_state() or TrainerState.new(dims)

    # -- persistence -------------------------------------------------------------------------
    def _load_state(self) -> TrainerState | None:
        path, files = shared_path(self.spark, f"{self.store}/trainer_state")
        if not files.exists(path):
            return None
        states = self.spark.read.schema("meta string, arrays binary, batch_id bigint").option("recursiveFileLookup", "true").parquet(str(path))
        latest = states.orderBy(F.desc("batch_id")).first()
        return TrainerState.from_row(latest) if latest else None

    def _save_state(self, state: TrainerState) -> None:
        row = dict(state.to_row(), batch_id=state.last_batch)
        frame = self.spark.createDataFrame([row], "meta string, arrays binary, batch_id bigint")
        frame.coalesce(1).write.mode("overwrite").parquet(f"{self.store}/trainer_state/batch-{state.last_batch:012d}")

    def _save_version(self, state: TrainerState, kind: str, loss: float | None) -> None:
        path = f"{self.store}/online/{kind}-{state.step:09d}"
        used = np.flatnonzero(state.weights)
        rows = pd.DataFrame({"idx": used.astype(np.int64), "w": state.weights[used]})
        self.spark.createDataFrame(rows, "idx bigint, w double").write.mode("overwrite").parquet(path)
        record_version(self.spark, self.store, kind, state.step, loss, int(time.time()), path, run="online")

    # -- training ------------------------------------------------------------------------------
    def train_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: ``batch`` holds decoded processed comments."""
        state = self.state
        if batch_id <= state.last_batch or state.stopped:
            return
        size, rate, dims = self.rows_per_step, self.rate, len(state.weights) - 1
        labelled = spread(batch).where((F.length("cleaned") > 0) & F.col("sentiment").isNotNull())
        tokens = labelled.select(F.split("cleaned", " ").alias("tokens"), F.col("sentiment").alias("label"))
        rows = tokens.select(hashed_terms(F.col("tokens"), dims).alias("terms"), "label")
        shared = self.spark.sparkContext.broadcast((state.weights, state.squares))

        def train(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return train_locally((row for part in parts for row in zip(part["terms"], part["label"])), *shared.value, size, rate)

        path = f"{self.store}/updates/batch-{batch_id:012d}"
        rows.mapInPandas(train, UPDATES).write.mode("overwrite").parquet(path)
        updates = self.spark.read.schema(UPDATES).parquet(path)
        changes = updates.where("idx >= 0").groupBy("idx").agg((F.sum("moved") / F.sum("seen")).alias("change"), F.sum("squares").alias("squares")).toPandas()
        weights, squares = state.weights.copy(), state.squares.copy()
        weights[changes["idx"]] += changes["change"]
        squares[changes["idx"]] += changes["squares"]

        steps = updates.where("idx < 0").groupBy((F.col("step") + state.step + 1).alias("step")).agg(
            F.sum("rows").alias("rows"), (F.sum("loss") / F.sum("rows")).alias("loss")
        )
        steps.coalesce(1).write.mode("overwrite").parquet(f"{self.store}/step_losses/batch-{batch_id:012d}")
        last = steps.agg(F.max("step")).first()[0]
        new = replace(state, weights=weights, squares=squares, step=last or state.step, last_batch=batch_id)
        if last is not None:
            recent = steps.where(F.col("step") > last - self.recent_steps).agg(F.sum(F.col("loss") * F.col("rows")) / F.sum("rows")).first()[0]
            self._save_version(new, "latest", recent)
            if recent < state.best_loss:
                self._save_version(new, "best", recent)
            new = replace(new, best_loss=min(recent, state.best_loss), stopped=recent < self.stop_loss)
        self._save_state(new)
        self.state = new

    def finish(self) -> None:
        """No more input: save the final version."""
        if not self.state.stopped:
            self._save_version(self.state, "final", None)

    def step_losses(self) -> DataFrame:
        """``step, rows, loss``: mean cross-entropy of each step over all tasks, before its update."""
        return self.spark.read.schema("step long, rows long, loss double").option("recursiveFileLookup", "true").parquet(f"{self.store}/step_losses")


def load_weights(spark: SparkSession, path: str, dims: int = DIMENSIONS) -> np.ndarray:
    """A saved online version as a dense weight vector (bias last). The table has at most
    ``dims + 1`` rows, so it is bounded by the model, not by the data."""
    w = np.zeros(dims + 1)
    for r in spark.read.parquet(path).collect():
        w[r.idx] = r.w
    return w


def score_online(df: DataFrame, weights: np.ndarray, out: str = "probability") -> DataFrame:
    """Add the probability of positive under an online version; ``df`` needs ``cleaned``.

    The weights are broadcast once; each Arrow batch of hashed terms is scored in numpy."""
    spark = df.sparkSession
    dims = len(weights) - 1
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(terms: pd.Series) -> pd.Series:
        w = shared.value
        z = np.fromiter((w[dims] + w[np.asarray(t, dtype=np.int64)].sum() for t in terms), dtype=float, count=len(terms))
        return pd.Series(1.0 / (1.0 + np.exp(-z)), index=terms.index)

    staged = df.withColumn("__toks", F.split("cleaned", " "))
    staged = staged.withColumn("__terms", hashed_terms(F.col("__toks"), dims))
    return staged.withColumn(out, probability(F.col("__terms"))).drop("__toks", "__terms")
