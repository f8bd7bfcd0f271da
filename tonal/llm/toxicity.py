"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Moderation confirms some toxic texts; everything else is unlabelled and holds toxic texts too. A
classifier that took it as clean would learn to miss those. Here the risk of a linear classifier on
unlabelled text is corrected by the class prior: what the known positives say about toxic texts is
subtracted, and the clean part of the risk may not fall below zero, which would be overfitting
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .grams import bounded_sample, gram_buckets
from .stored import discard, stored, unused_name
from .textbytes import TextSlice, text_slices

#: Texts of each kind that the classifier is fitted on, at most about this many.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 6_000
#: Bytes of text whose n-grams are looked at together.
SLICE_BYTES = 1 << 19
#: Length of the character n-grams, and bits of their hash.
GRAM, BITS = 5, 22
#: Number of n-grams with a weight.
FEATURES = 1_000
#: Log-likelihood ratio that an n-gram's excess in toxic texts must exceed; chance alone rarely reaches it.
LEAST_SURPRISE = 12.0


@dataclass
class ToxicityModel:
    """``slots`` gives each hashed n-gram its place in ``weights``, 0 if it has none."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: TextSlice) -> np.ndarray:
        """Probability that each row is toxic, from the n-grams present in the whole row."""
        positions, buckets = gram_buckets(text, GRAM, BITS)
        slots = self.slots[buckets]
        hits = np.flatnonzero(slots)
        rows = np.searchsorted(text.offsets, positions[hits], "right") - 1
        present = np.unique(rows * len(self.weights) + slots[hits])
        sums = np.bincount(present // len(self.weights), self.weights[present % len(self.weights)], len(text))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -50, 50)))


def _distinct_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a batch: their first row, and the row and hash of each distinct n-gram in it."""
    for text in text_slices(batch["text"], SLICE_BYTES):
        positions, buckets = gram_buckets(text, GRAM, BITS)
        rows = np.searchsorted(text.offsets, positions, "right") - 1
        pairs = np.unique(rows << BITS | buckets)
        yield text.first, pairs >> BITS, pairs & ((1 << BITS) - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = batch["known"].to_numpy(zero_copy_only=False)
        for first, rows, grams in _distinct_grams(batch):
            found, place = np.unique(grams, return_inverse=True)
            toxic = np.bincount(place, known[first + rows], len(found)).astype(np.int64)
            other = np.bincount(place, minlength=len(found)) - toxic
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic), pa.array(other)], ["gram", "toxic", "other"])


def choose_features(texts: DataFrame, toxic: int, unlabelled: int) -> np.ndarray:
    """The hashed n-grams whose share among toxic texts is least likely to be chance, most telling first.

    They are counted and ranked in Spark; only those chosen reach the driver.
    """
    counts = texts.mapInArrow(_count_grams, "gram long, toxic long, other long").groupBy("gram").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    share = F.least(F.col("t") / max(toxic, 1), F.lit(1 - 1e-9))
    usual = F.least((F.col("o") + 0.5) / (unlabelled + 1), F.lit(1 - 1e-9))
    surprise = toxic * (F.col("share") * F.ln(F.col("share") / F.col("usual")) + (1 - F.col("share")) * F.ln((1 - F.col("share")) / (1 - F.col("usual"))))
    telling = counts.where("t > 0").select("gram", share.alias("share"), usual.alias("usual")).where("share > usual")
    telling = telling.select("gram", surprise.alias("surprise")).where(F.col("surprise") > LEAST_SURPRISE)
    return np.array([r.gram for r in telling.orderBy(F.desc("surprise"), "gram").limit(FEATURES).collect()], np.int64)


def feature_rows(texts: DataFrame, slots: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``width`` chosen n-grams each toxic and each unlabelled text holds, as 0 and 1."""
    shared = texts.sparkSession.sparkContext.broadcast(slots)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.zeros((len(batch), width + 1), bool)
            for first, rows, grams in _distinct_grams(batch):
                held[first + rows, shared.value[grams]] = True
            packed = [row.tobytes() for row in np.packbits(held[:, 1:], axis=1)]
            yield pa.RecordBatch.from_arrays([batch["known"], pa.array(packed, pa.binary())], ["known", "held"])

    found = texts.mapInArrow(find, "known boolean, held binary").toArrow()
    held = np.frombuffer(b"".join(found["held"].to_pylist()), np.uint8).reshape(len(found), -1)
    held = np.unpackbits(held, axis=1, count=width).astype(np.float32)
    known = found["known"].to_numpy()
    return held[known], held[~known]


def _squashed(scores: np.ndarray, limit: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of scores squashed to within ``limit`` of zero, and the slope of the squashing."""
    bent = np.tanh(scores / limit)
    return 1 / (1 + np.exp(-limit * bent)), 1 - bent**2


def fit_nonnegative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, penalty: float = 1e-4):
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    The loss is logistic on squashed scores. Being bounded, it lets no single text or error in the
    prior outweigh the rest.
    """
    weights = np.zeros(toxic.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    toxic, unlabelled = (np.hstack([rows, np.ones((len(rows), 1), np.float32)]) for rows in (toxic, unlabelled))
    for step in range(1, steps + 1):
        (p, p_bend), (u, u_bend) = (_squashed(rows @ weights) for rows in (toxic, unlabelled))
        clean_slope = (u * u_bend) @ unlabelled / len(unlabelled) - prior * ((p * p_bend) @ toxic) / len(toxic)
        if prior * np.log1p(-p).mean() >= np.log1p(-u).mean():
            slope = clean_slope - prior * (((1 - p) * p_bend) @ toxic) / len(toxic)
        else:
            slope = -clean_slope
        slope[:-1] += penalty * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float) -> ToxicityModel:
    """Fit on bounded samples of ``text`` rows; ``prior`` is the share of toxic texts among all.

    Without any toxic text the model gives every text the prior.
    """
    samples = [rows.select(F.col("text").cast("string").alias("text"), F.lit(known).alias("known")) for rows, known in ((toxic, True), (unlabelled, False))]
    texts = stored(samples[0].union(samples[1]), "toxicity-sample")
    sizes = {r.known: r["count"] for r in texts.groupBy("known").count().collect()}
    prior = min(max(prior, 1e-4), 0.9)
    slots = np.zeros(1 << BITS, np.int16)
    if len(sizes) < 2:
        return ToxicityModel(slots, np.zeros(1), float(np.log(prior / (1 - prior))))
    chosen = choose_features(texts, sizes[True], sizes[False])
    slots[chosen] = np.arange(1, len(chosen) + 1)
    weights, bias = fit_nonnegative(*feature_rows(texts, slots, len(chosen)), prior)
    discard(texts)
    return ToxicityModel(slots, np.concatenate([[0.0], weights]), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each row's probability to be toxic; a null or empty text has the score of a text without signs.

    Texts of any length are read whole, repeated rows get equal scores, and a column of the name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != column))
    schema, width = T.StructType([*rows.schema, T.StructField(column, T.DoubleType())]), len(rows.columns)
    # Texts are most of a row, so they are sent once: as the column that stays, if it is one of strings.
    place = rows.dtypes.index(("text", "string")) if ("text", "string") in rows.dtypes else width
    if place == width:
        rows = docs.select(*(F.col(f"`{c}`") for c in rows.columns), F.col("text").cast("string").alias(unused_name(docs)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text) for text in text_slices(batch.columns[place], SLICE_BYTES)]
            columns = [*batch.columns[:width], pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:width], column])

    return rows.mapInArrow(score, schema)


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs (doc_id, text)`` with the confirmed cases in ``labels (doc_id, toxic)``.

    Only the number of rows labelled 0 is used, for the prior. A document with several labels is
    toxic if one says so; labels without a value or document do not count.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, confirmed = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = bounded_sample(known.where("toxic = 1").select("doc_id"), confirmed, TOXIC_SAMPLE, "doc_id")
    toxic = docs.join(F.broadcast(chosen), "doc_id")
    unlabelled = bounded_sample(docs, docs.select("doc_id").count(), UNLABELLED_SAMPLE, "doc_id")
    return train_toxicity(toxic, unlabelled, confirmed / total if total else 0.0)
