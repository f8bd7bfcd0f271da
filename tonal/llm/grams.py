"""Hashed character n-grams of text slices, and bounded training samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .textbytes import BASE, TextSlice

#: Bytes as classifiers see them: A-Z in lower case; white space, digits and ASCII punctuation as a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = 32
PLAIN[97:123] = PLAIN[65:91] = np.arange(97, 123)


def gram_buckets(text: TextSlice, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ``size``-byte strings inside rows, and a hash of each below ``2**bits``."""
    data = PLAIN[text.data]
    count = max(len(data) - size + 1, 0)
    codes = np.full(count, size, np.uint64)
    for step in range(size):
        codes <<= np.uint64(8)
        codes |= data[step : step + count]
    codes *= BASE
    codes >>= np.uint64(64 - bits)
    inside = np.ones(count, bool)
    ends = text.offsets[1:-1]
    for step in range(1, size):
        inside[ends[(ends >= step) & (ends - step < count)] - step] = False
    positions = np.flatnonzero(inside)
    return positions, codes[positions].astype(np.int64)


def bounded_sample(rows: DataFrame, total: int, wanted: int, *keys: str | Column) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash of ``keys``; all rows when there are fewer."""
    if total <= wanted:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1_000_000)) < int(1_000_000 * wanted / total) + 1).limit(2 * wanted)
