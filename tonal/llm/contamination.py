"""Benchmark passages in documents, exact or edited, by the q-gram lemma.

A passage of ``m`` bytes that occurs in a text with at most ``k`` edits still shares ``m + 1 - q - k * q``
of its ``q``-byte strings with it, and the pairs of equal strings lie on at most ``k + 1`` neighbouring
diagonals (text position less passage position). So equal strings are counted in overlapping bands
of diagonals, and only bands that reach the bound are aligned, within the band.

Short passages would match other phrases after an edit or inside longer words, so they count only as
exact copies between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .stored import unused_name
from .textbytes import BASE, BYTE_CODES, IS_SPACE, TextSlice, powers, text_slices

#: Length of the strings that are counted.
Q = 8
#: Edits allowed, in hundredths of a passage's length.
EDIT_PERCENT = 8
#: Shorter passages, in bytes, must occur without edits and as whole words.
LEAST_BYTES = 40
#: Bytes of passages that are compared with all texts at a time.
BLOCK_BYTES = 16 << 20
BITS = 22
_STEP = 1 << 32

#: A-Z count as a-z, and any ASCII white space as a space.
ALIKE = np.arange(256, dtype=np.uint8)
ALIKE[65:91] += 32
ALIKE[IS_SPACE] = 32
IS_ALNUM = np.array([chr(n).isalnum() and n < 128 for n in range(256)])

MATCHES = "array<struct<item_id:{},start:bigint,end:bigint,edits:int>>"


def packed(data: np.ndarray) -> np.ndarray:
    """Every 8 consecutive bytes as one integer."""
    codes = data.astype(np.uint64)
    for step in (1, 2, 4):
        if len(codes) <= step:
            return codes[:0]
        codes = codes[:-step] << np.uint64(8 * step) | codes[step:]
    return codes


def _short(codes: np.ndarray) -> np.ndarray:
    return ((codes * BASE) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Passages:
    """Passages with their strings in order: string ``codes[i]`` starts at ``at[i]`` of passage ``of[i]``.

    Short passages come last in ``ids`` and ``texts``; ``short`` has their numbers by length and hash.
    """

    ids: list
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    codes: np.ndarray
    of: np.ndarray
    at: np.ndarray
    known: np.ndarray
    short: dict[int, dict[int, list[int]]]

    @classmethod
    def of_rows(cls, ids: list, texts: list[str]) -> Passages:
        kept = [(i, ALIKE[np.frombuffer(t.strip().encode(), np.uint8)]) for i, t in zip(ids, texts, strict=True)]
        brief = [(i, t) for i, t in kept if 0 < len(t) < LEAST_BYTES]
        kept = [(i, t) for i, t in kept if len(t) >= LEAST_BYTES]
        short: dict[int, dict[int, list[int]]] = {}
        for n, (_, t) in enumerate(brief, len(kept)):
            short.setdefault(len(t), {}).setdefault(int((BYTE_CODES[t] * powers(len(t))).sum()), []).append(n)
        sizes = np.array([len(t) for _, t in kept], np.int64)
        edits = sizes * EDIT_PERCENT // 100
        codes = np.concatenate([np.empty(0, np.uint64), *(packed(t) for _, t in kept)])
        of = np.repeat(np.arange(len(kept)), sizes - Q + 1)
        at = np.concatenate([np.empty(0, np.int64), *(np.arange(n - Q + 1) for n in sizes)])
        order = np.argsort(codes, kind="stable")
        known = np.zeros(1 << BITS, bool)
        known[_short(codes)] = True
        needed = sizes + 1 - Q - edits * Q
        both = [*kept, *brief]
        return cls([i for i, _ in both], [t for _, t in both], edits, needed, codes[order], of[order], at[order], known, short)


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and where that part starts and ends.

    Only diagonals from ``low`` to ``high`` are looked at. Costs carry the start in their low digits.
    """
    diagonals = np.arange(low, high + 1)
    ramp = np.arange(len(diagonals), dtype=np.int64) * _STEP
    far = np.int64(len(passage) + len(text) + 2) * _STEP
    costs = np.where((diagonals >= 0) & (diagonals <= len(text)), np.maximum(diagonals, 0), far)
    for row, byte in enumerate(passage, 1):
        ends = diagonals + row
        valid = (ends >= 1) & (ends <= len(text))
        same = text[np.clip(ends - 1, 0, len(text) - 1)] == byte
        skipped = np.append(costs[1:], far) + _STEP
        costs = np.minimum(costs + np.where(same & valid, 0, np.where(valid, _STEP, far)), skipped)
        costs = np.minimum(np.minimum.accumulate(costs - ramp) + ramp, far)
        costs[(ends < 0) | (ends > len(text))] = far
    best = int(np.argmin(costs))
    return int(costs[best] // _STEP), int(costs[best] % _STEP), int(diagonals[best]) + len(passage)


def _in_word(data: np.ndarray, at: int) -> bool:
    """Whether the characters before and after a place belong to one word; scripts without spaces have no such words."""
    before = data[max(at - 4, 0) : at].tobytes().decode(errors="ignore")[-1:]
    after = data[at : at + 4].tobytes().decode(errors="ignore")[:1]
    return all(c.isalnum() and c < "\u2e80" for c in (before, after))


def find_short(text: TextSlice, data: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """Exact copies of short passages as ``(row, passage, start, end)``."""
    if not passages.short or not len(data):
        return
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(IS_ALNUM[data[1:]] & IS_ALNUM[data[:-1]])
    begins[text.offsets[:-1][text.offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = text.offsets[np.searchsorted(text.offsets, starts, "right")]
    hashes = np.zeros(len(starts), np.uint64)
    for size, power in enumerate(powers(max(passages.short)), 1):
        inside = starts + size <= ends
        starts, ends, hashes = starts[inside], ends[inside], hashes[inside]
        hashes += BYTE_CODES[data[starts + size - 1]] * power
        wanted = passages.short.get(size)
        if not wanted:
            continue
        for hit in np.flatnonzero(np.isin(hashes, np.array(list(wanted), np.uint64))).tolist():
            row = int(np.searchsorted(text.offsets, starts[hit], "right")) - 1
            first = int(text.offsets[row])
            own, start = data[first : int(ends[hit])], int(starts[hit]) - first
            if _in_word(own, start) or _in_word(own, start + size):
                continue
            for n in wanted[int(hashes[hit])]:
                if np.array_equal(own[start : start + size], passages.texts[n]):
                    yield row, n, start, start + size


def find_passages(text: TextSlice, passages: Passages) -> list[set[tuple[int, int, int, int]]]:
    """For each row, the passages in it as ``(passage, start, end, edits)``."""
    found = [set() for _ in range(len(text))]
    data = ALIKE[text.data]
    for row, n, start, end in find_short(text, data, passages):
        found[row].add((n, start, end, 0))
    codes = packed(data)
    if not len(codes) or not len(passages.codes):
        return found
    hits = np.flatnonzero(passages.known[_short(codes)])
    first, last = (np.searchsorted(passages.codes, codes[hits], side) for side in ("left", "right"))
    hits, first, many = hits[last > first], first[last > first], (last - first)[last > first]
    if not len(hits):
        return found
    rows = np.searchsorted(text.offsets, hits, "right") - 1
    inside = hits + Q <= text.offsets[rows + 1]
    hits, first, many, rows = hits[inside], first[inside], many[inside], rows[inside]
    entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first, many)
    of, row = passages.of[entry], np.repeat(rows, many)
    longest = max(len(t) for t in passages.texts)
    diagonal = np.repeat(hits - text.offsets[rows], many) - passages.at[entry] + longest
    width = passages.edits + 1
    cells = int(text.offsets[-1]) + longest + 2
    cell, counts = np.unique((row * len(width) + of) * cells + diagonal // width[of], return_counts=True)
    following = np.zeros(len(cell), np.int64)
    following[:-1] = np.where(cell[1:] == cell[:-1] + 1, counts[1:], 0)
    of = cell // cells % len(width)
    enough = counts + following >= passages.needed[of]
    for key, n in zip(cell[enough].tolist(), of[enough].tolist(), strict=True):
        at, passage, spare = key // cells // len(width), passages.texts[n], int(passages.edits[n])
        low = key % cells * (spare + 1) - longest - spare
        high = low + 2 * (spare + 1) + 2 * spare
        start, end = int(text.offsets[at]), int(text.offsets[at + 1])
        begin = max(low, 0)
        region = data[start + begin : min(start + high + len(passage) + spare, end)]
        edits, a, b = align(passage, region, low - begin, high - begin)
        if edits <= spare:
            found[at].add((n, begin + a, begin + b, edits))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages in blocks of bounded size."""
    rows = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield Passages.of_rows(part["item_id"].to_pylist(), part["text"].to_pylist())


def _matched(docs: DataFrame, passages: Passages, item_type: str) -> DataFrame:
    """``docs`` with their matches as an additional, last column."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)
    added = unused_name(docs)
    rows = docs.select("*", F.col("text").cast("string").alias(added))
    schema = docs.withColumn(added, F.lit(None).cast(MATCHES.format(item_type))).schema

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            matches = []
            for text in text_slices(batch.columns[-1]):
                for found in find_passages(text, known):
                    matches.append([{"item_id": known.ids[n], "start": a, "end": b, "edits": e} for n, a, b, e in sorted(found)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(matches, arrow_type)], batch.schema.names)

    arrow_type = to_arrow_type(schema[added].dataType)
    return rows.mapInArrow(match, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in ``docs (doc_id, text)``: ``doc_id, item_id, start, end, edits``.

    A row per passage of ``benchmark (item_id, text)`` and place, in bytes of the text, where it occurs
    with edits of at most 8% of its length. Upper and lower case and kinds of white space count as
    equal. Passages under 40 bytes must occur without edits and as whole words. Null texts match nothing. Repeated documents repeat their rows.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    parts = [_matched(docs.select("doc_id", "text"), passages, item_type) for passages in _blocks(benchmark)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select("doc_id", F.inline(found.columns[-1]))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    for passages in _blocks(benchmark):
        matched = _matched(docs, passages, item_type)
        docs = matched.where(F.size(matched.columns[-1]) == 0).drop(matched.columns[-1])
    return docs
