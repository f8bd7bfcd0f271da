"""Vectorised reading of Arrow text columns as UTF-8 bytes.

Text steps that run in Python tasks work on numpy views of a whole slice of a batch, never on one
Python string at a time. A slice holds a bounded number of bytes (a longer document is a slice of
its own), so memory stays flat whatever the batch size or document length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Bytes whose hashes are worked out together; each takes dozens of bytes of memory meanwhile.
HASHED_BYTES = 1 << 16

_random = np.random.default_rng(20_240_611)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
#: The same codes with A-Z read as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """BASE**0 .. BASE**(n-1), modulo 2**64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes and where each row starts."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string or binary column; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    if not len(column):
        return
    offsets, data = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield TextSlice(row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]])
        row = end


@dataclass
class Words:
    """Words of a slice: byte positions, and for each row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def find_words(text: TextSlice, codes: np.ndarray = FOLDED_CODES) -> Words:
    """Maximal runs of bytes other than space and 0x09-0x0D within each row, with a 64-bit hash each."""
    data = text.data
    if not len(data):
        empty = np.empty(0, np.int64)
        return Words(empty, empty, np.zeros(len(text) + 1, np.int64), np.empty(0, np.uint64))
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = text.offsets[:-1][text.offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(finishes) + 1
    first = np.searchsorted(starts, text.offsets)
    return Words(starts, ends, first, hash_spans(data, starts, ends, codes))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each span; spans are in order and do not overlap."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        end = max(int(np.searchsorted(ends, starts[first] + HASHED_BYTES, "right")), first + 1)
        hashes[first:end] = _hash_part(data, starts[first:end], ends[first:end], codes)
        first = end
    return hashes


def _hash_part(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    total = np.cumsum(lengths)
    within = np.arange(total[-1]) - np.repeat(total - lengths, lengths)
    at = within + np.repeat(starts, lengths)
    values = codes[data[at]] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, total - lengths) + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, by start position."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for step, power in enumerate(powers(size)):
        out += hashes[step : step + count] * power
    return mix(out)


def shingles_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct word ``size``-grams of one text; a shorter text is one shingle, no words give none."""
    if 0 < len(hashes) < size:
        return mix((hashes * powers(len(hashes))).sum(keepdims=True) + np.uint64(len(hashes)))
    return np.unique(windows(hashes, size))
