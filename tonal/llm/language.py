"""Language of texts by string kernels.

Two texts are similar when they share many short character strings: the blended-spectrum presence
kernel counts the distinct n-grams of one to four bytes that both hold, normalised by how many each
holds. A set of landmark texts stands for the whole training sample (Nyström approximation), and
kernel ridge regression, one language against the rest, gives a score per language. The kernel is
linear in the n-grams present, so landmarks and regression fold into one matrix, and a batch of
texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .grams import gram_buckets
from .stored import unused_name
from .textbytes import TextSlice, text_slices

#: Training texts per language, at most about this many.
SAMPLE = 400
#: Bytes of sampled text that are cut into pieces at a time.
SAMPLE_SLICE = 64 << 20
#: Bytes of text that are compared at a time; longer texts are scored in pieces and averaged.
PIECE = 1_000
SIZES = (1, 2, 3, 4)
BITS = 18
#: Distinct n-grams that the kernel looks at, and number of landmarks; there are three for each language at least.
VOCABULARY, LANDMARKS = 4_000, 300
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: TextSlice) -> np.ndarray:
        """A score per row and language: the mean over the row's pieces."""
        pieces, owner = cut(text)
        scores = normalised(presence(pieces, self.slots, len(self.weights))) @ self.weights
        lengths = np.diff(pieces.offsets)
        totals = np.bincount(owner, lengths, len(text))
        out = np.zeros((len(text), len(self.languages)))
        for column in range(out.shape[1]):
            out[:, column] = np.bincount(owner, scores[:, column] * lengths, len(text)) / np.maximum(totals, 1)
        return out


def cut(text: TextSlice) -> tuple[TextSlice, np.ndarray]:
    """The rows of a slice in pieces of about equal size, and the row of each."""
    lengths = np.diff(text.offsets)
    parts = np.maximum(-(-lengths // PIECE), 1)
    owner = np.repeat(np.arange(len(text)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = text.offsets[owner] + nth * lengths[owner] // parts[owner]
    return TextSlice(0, np.append(starts, text.offsets[-1]), text.data), owner


def presence(text: TextSlice, slots: np.ndarray, width: int) -> np.ndarray:
    """Which n-grams of the vocabulary each row holds, as 0 and 1."""
    out = np.zeros((len(text), width), np.float32)
    rows = np.repeat(np.arange(len(text)), np.diff(text.offsets))
    for size in SIZES:
        positions, buckets = gram_buckets(text, size, BITS)
        out[rows[positions], slots[buckets]] = 1
    out[:, 0] = 0
    return out


def normalised(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def train_language(sample: pa.Table, ridge: float = 1e-3) -> LanguageModel:
    """Fit on a table of ``text`` and ``lang``; without rows the model knows no language."""
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros(1 << BITS, np.int16), np.zeros((1, 0), np.float32))
    rng = np.random.default_rng(7)
    known = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()])
    texts, labels = [], []
    for text in text_slices(sample["text"].combine_chunks(), SAMPLE_SLICE):
        pieces, owner = cut(text)
        of = known[text.first + owner]
        for n in [n for lang in range(len(languages)) for n in rng.permutation(np.flatnonzero(of == lang))[: 2 * SAMPLE]]:
            texts.append(pieces.data[pieces.offsets[n] : pieces.offsets[n + 1]].copy())
            labels.append(of[n])
    labels = np.array(labels)
    chosen = rng.permutation(np.concatenate([rng.permutation(np.flatnonzero(labels == n))[: 2 * SAMPLE] for n in range(len(languages))]))
    texts, labels = [texts[n] for n in chosen], labels[chosen]
    pieces = TextSlice(0, np.concatenate([[0], np.cumsum([len(t) for t in texts])]), np.concatenate(texts))

    rows = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets))
    seen = np.zeros(1 << BITS, np.int64)
    for size in SIZES:
        positions, buckets = gram_buckets(pieces, size, BITS)
        seen += np.bincount(np.unique(rows[positions] << BITS | buckets) & ((1 << BITS) - 1), minlength=1 << BITS)
    kept = np.argsort(-seen, kind="stable")[:VOCABULARY]
    kept = kept[seen[kept] > 0]
    slots = np.zeros(1 << BITS, np.int16)
    slots[kept] = np.arange(1, len(kept) + 1)

    examples = normalised(presence(pieces, slots, len(kept) + 1)).astype(np.float64)
    landmarks = examples[: max(LANDMARKS, 3 * len(languages))]
    kernel, within = examples @ landmarks.T, landmarks @ landmarks.T
    targets = (labels[:, None] == np.arange(len(languages))).astype(np.float64)
    balance = (1 / np.bincount(labels, minlength=len(languages)))[labels][:, None] * len(labels) / len(languages)
    system = kernel.T @ (balance * kernel) + ridge * len(examples) * (within + 1e-6 * np.eye(len(within)))
    weights = landmarks.T @ np.linalg.solve(system, kernel.T @ (balance * targets))
    return LanguageModel(languages, slots, weights.astype(np.float32))


def sample_languages(labelled: DataFrame) -> pa.Table:
    """A bounded sample of ``labelled (doc_id, text, lang)`` with about equally many texts per language."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    sizes = rows.groupBy("lang").count().select("lang", (SAMPLE / F.col("count")).alias("share"))
    # One scan for all languages: a text is taken by a hash of its id, with the chance that its language needs.
    # The sizes have a row per language.
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = rows.join(F.broadcast(sizes), "lang").where(chance < F.col("share"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text")))
    return wanted.withColumn("turn", turn).where(F.col("turn") <= 2 * SAMPLE).select("text", "lang").toArrow()


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the model
    knows no language. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters, lang, score = (unused_name(docs) + end for end in ("letters", "lang", "score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for text in text_slices(batch.columns[-1]):
                found = known.score(text) if known.languages else np.zeros((len(text), 1))
                best = found.argmax(1)
                names += [known.languages[n] if known.languages else None for n in best]
                scores.append(np.clip(found[np.arange(len(text)), best], 0, 1))
            columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], lang, score])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    text = F.col("text").cast("string")
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias(letters), text.alias(lang))
    found = rows.mapInArrow(predict, rows.drop(lang).schema.add(lang, "string").add(score, "double"))
    clear = F.col(letters) & F.col(lang).isNotNull()
    return found.select(
        *(F.col(f"`{c}`") for c in kept),
        F.when(clear, F.col(lang)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(clear, F.col(score)).otherwise(0.0).alias("score"),
    )
