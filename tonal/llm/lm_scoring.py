"""Cross-entropy difference of documents between a target and a background language model.

Two bigram models are counted over the same words, one on the wanted kind of text and one on all
text. A document whose words are less surprising to the target model than to the background model
resembles the target. Both models have the same vocabulary and smoothing, so their losses per
word compare. Every document is scored as if it had not been counted itself.

Words and pairs of words are counted by 64-bit hashes, every one of them, however large the corpus. No
task holds all counts: texts form chunks of bounded size, each chunk sends its distinct words and pairs with
their counts to the ranges of hashes they belong to, and gets back their counts in the whole corpus.
A frequent word is thus one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from .stored import stored
from .textbytes import BASE, find_words, mix, text_slices

#: Weight of the smoother model, in words: of single words in pairs, and of equal chances in single words.
SMOOTHING = 20.0
#: Bytes of text that are counted and scored together.
CHUNK_BYTES = 12 << 20
#: Bytes of text for each range of hashes.
RANGE_BYTES = 4 << 20

TOTALS = ["chunk", "range", "in_all", "in_target", "distinct_words", "all_words", "target_words"]
NAMES = ["doc_id", "n_words", "target_loss", "background_loss", "score"]


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values with as many bytes each as the largest needs, after a byte with that number."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The values of each row that ``pack`` wrote."""
    found = []
    for row in column:
        data = np.frombuffer(row.as_buffer(), np.uint8)
        planes = data[1:].reshape(data[0], -1)
        values = np.zeros((planes.shape[1], 8), np.uint8)
        values[:, : data[0]] = planes.T
        found.append(values.view("<u8").ravel())
    return found


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its row, its hash (even) and that of the pair with the word before it (odd)."""
    rows, words, pairs = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for text in text_slices(texts):
        found = find_words(text)
        before = np.zeros_like(found.hashes)
        before[1:] = found.hashes[:-1]
        before[found.first[:-1][found.first[:-1] < len(before)]] = 0
        rows.append(text.first + np.repeat(np.arange(len(text)), np.diff(found.first)))
        words.append(found.hashes & ~np.uint64(1))
        pairs.append(mix(before * BASE + found.hashes) | np.uint64(1))
    return np.concatenate(rows), np.concatenate(words), np.concatenate(pairs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of a task's rows, each one value, so that all later steps see the same chunks."""
    chunk = TaskContext.get().partitionId() << 33
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for part in text_slices(batch["text"], CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(part.first, len(part)))
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "docs"])
            chunk += 1


def _docs(chunk: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(chunk.as_buffer()).read_next_batch()


def _count(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of each chunk's distinct words and pairs, by range of hashes."""
    step = 2 * (2**63 // ranges + 1)  # even, so that a hash less the start of its range stays even or odd
    edges = np.array([n * step for n in range(1, ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, packed in ((c, p) for batch in batches for c, p in zip(*batch.columns, strict=True)):
            docs = _docs(packed)
            rows, words, pairs = grams_of(docs["text"])
            wanted = docs["target"].to_numpy(zero_copy_only=False).astype(bool)[rows]
            grams, counts = np.unique(np.concatenate([words, pairs]), return_counts=True)
            some, times = np.unique(np.concatenate([words[wanted], pairs[wanted]]), return_counts=True)
            in_target = np.zeros_like(counts)
            in_target[np.searchsorted(grams, some)] = times
            cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
            found = [(n, slice(a, b)) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            columns = [
                pa.array([chunk.as_py()] * len(found), pa.int64()),
                pa.array([n for n, _ in found], pa.int64()),
                pa.array([pack(np.diff(grams[at], prepend=np.uint64(n * step))) for n, at in found], pa.binary()),
                *(pa.array([pack(values[at]) for _, at in found], pa.binary()) for values in (counts, in_target)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "range", "grams", "in_all", "in_target"])

    return count


def _add(counts: pa.Table) -> pa.Table:
    """Counts of one range over all chunks, for each chunk in the order of its own words and pairs.

    The first row also has the number of distinct words, of all words and of words in target texts.
    """
    grams = [np.cumsum(steps, dtype=np.uint64) for steps in unpack(counts["grams"])]
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    ends = np.cumsum([len(g) for g in grams])[:-1]
    is_word = distinct & np.uint64(1) == 0
    columns, words = [counts["chunk"], counts["range"]], [int(is_word.sum())]
    for name in ("in_all", "in_target"):
        totals = np.bincount(at, np.concatenate(unpack(counts[name])), len(distinct)).astype(np.uint64)
        words.append(int(totals[is_word].sum()))
        columns.append(pa.array([pack(part) for part in np.split(totals[at], ends)], pa.binary()))
    rest = [0] * (len(grams) - 1)
    return pa.table([*columns, *(pa.array([n, *rest], pa.int64()) for n in words)], names=TOTALS)


def count_models(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs (doc_id, text, target)`` in chunks, and what each chunk needs of both models.

    The second table has ``TOTALS``: packed counts of the chunk's distinct words and pairs, by range of hashes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = stored(docs.mapInArrow(_cut, "chunk long, docs binary"), "lm-chunks", **{"parquet.block.size": 2 * CHUNK_BYTES})
    counts = chunks.mapInArrow(_count(size // RANGE_BYTES + 1), "chunk long, range long, grams binary, in_all binary, in_target binary")
    types = "chunk long, range long, in_all binary, in_target binary, distinct_words long, all_words long, target_words long"
    return chunks, stored(counts.groupBy("range").applyInArrow(_add, types), "lm-totals")


def _times(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often the row of each entry holds the same value of ``at``."""
    _, same, counts = np.unique(rows * (at.max(initial=0) + 1) + at, return_inverse=True, return_counts=True)
    return counts[same]


def word_losses(word: np.ndarray, pair: np.ndarray, first: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Loss of each word given the one before it, from counts without the word's own text."""
    before = np.roll(word, 1)
    before[first] = SMOOTHING
    single = (word + SMOOTHING / vocabulary) / (total + SMOOTHING)
    return -np.log((pair + SMOOTHING * single) / (np.maximum(before, pair) + SMOOTHING))


def score_documents(docs: DataFrame, target: Column) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for every row of ``docs (doc_id, text)``.

    ``target`` tells the rows that are of the wanted kind; null counts as no. Losses are mean natural
    logarithms per word; ``score`` is their difference, lower for texts like the target. A text
    without words has losses and score 0.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    chunks, totals = count_models(rows)
    vocabulary, *sizes = (n or 0 for n in totals.agg(*(F.sum(name) for name in TOTALS[4:])).first())

    def score(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        docs = _docs(chunk["docs"][0])
        of, words, pairs = grams_of(docs["text"])
        n_words = np.bincount(of, minlength=len(docs))
        means = np.zeros((2, len(docs)))
        if len(of):
            at = np.unique(np.concatenate([words, pairs]), return_inverse=True)[1]
            word, pair = at[: len(of)], at[len(of) :]
            own_word, own_pair = _times(of, word), _times(of, pair)
            first = np.diff(of, prepend=-1) != 0
            in_target = docs["target"].to_numpy(zero_copy_only=False).astype(np.int64)[of]
            totals = totals.sort_by("range")
            for model, (name, held) in enumerate((("in_all", 1), ("in_target", in_target))):
                counts = np.concatenate(unpack(totals[name])).astype(float)
                others = sizes[model] - n_words[of] * held
                loss = word_losses(counts[word] - own_word * held, counts[pair] - own_pair * held, first, others, vocabulary)
                means[model] = np.bincount(of, loss, len(docs)) / np.maximum(n_words, 1)
        background, target_loss = means
        return pa.table([docs["doc_id"], *map(pa.array, (n_words, target_loss, background, target_loss - background))], names=NAMES)

    types = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, target_loss double, background_loss double, score double"
    return chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, types)
