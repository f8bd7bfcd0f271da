"""Content-chosen anchors of byte windows.

Of all the ``gram``-byte strings inside a window, the one with the smallest hash is the window's
anchor. Equal windows have equal anchors at equal offsets, wherever they stand, so comparing texts
at their anchors finds every repeated window while looking at about one position in seventy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .textbytes import BASE, BYTE_CODES, TextSlice, mix, powers

INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class RollingHash:
    """Hashes of any substring of a byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(len(data)), out=self.sums[1:])
        self.back = np.full(len(data) + 1, INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position."""
        count = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:count]) * self.back[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by start position."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


@dataclass
class Anchors:
    """Runs of window starts (``start`` and the following ``count - 1``) with one anchor, at ``position``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    position: np.ndarray


def find_anchors(text: TextSlice, hashes: np.ndarray, window: int, gram: int) -> Anchors:
    """Anchors of every ``window``-byte window inside a row; ``hashes`` are those of each ``gram`` bytes."""
    if len(text.data) < window:
        empty = np.empty(0, np.int64)
        return Anchors(empty, empty, empty, empty)
    bits = np.uint64(int(len(hashes)).bit_length())
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    position = (sliding_minimum(ranked, window - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(position) + 1, np.int64)
    long = np.flatnonzero(np.diff(text.offsets) >= window)
    np.add.at(inside, text.offsets[long], 1)
    np.add.at(inside, text.offsets[long + 1] - window + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (position[1:] != position[:-1])
    heads = text.offsets[long]
    begins[heads] = True
    start = np.flatnonzero(begins)
    closes = np.cumsum(inside)
    count = np.diff(np.append(closes[start] - 1, closes[-1]))
    return Anchors(np.searchsorted(text.offsets, start, "right") - 1, start, count, position[start])
