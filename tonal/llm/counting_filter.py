"""Counting quotient filters: compact, exact counters of short sequences of ids.

A sequence of ids is packed into one number, which an invertible permutation scatters evenly. The leading bits of
the result are its shard, the next ones its quotient, and the rest its remainder. A filter keeps the remainders
of a shard in order, each with a count, and for each quotient how many there are. As the remainder is kept in full,
sequence and count come back exactly. Filters of one shard merge by merging their sorted contents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd multipliers of the permutation.
FACTORS = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
WORD = 64


@dataclass(frozen=True)
class Layout:
    """How sequences of ``length`` ids below ``2**id_bits`` are split between ``2**shard_bits`` shards."""

    length: int
    id_bits: int
    shard_bits: int

    @classmethod
    def of(cls, length: int, ids: int, shards: int) -> Layout:
        """A layout for ``ids`` ids and about ``shards`` shards; more when keys would not fit in 64 bits."""
        id_bits = max(int(ids - 1).bit_length(), 1)
        shard_bits = max(int(shards - 1).bit_length(), length * id_bits - WORD, 0)
        return cls(length, id_bits, min(shard_bits, id_bits))

    @property
    def key_bits(self) -> int:
        return self.length * self.id_bits - self.shard_bits

    def _mask(self, bits: int) -> np.uint64:
        return np.uint64((1 << bits) - 1)

    def _shard_noise(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(31))) * FACTORS[0]
        return (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1] >> np.uint64(WORD - self.shard_bits) if self.shard_bits else keys * np.uint64(0)

    def scatter(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Shards and keys of sequences, given as one array of ids for each place."""
        first, width = ids[0].astype(np.uint64), np.uint64(self.id_bits)
        rest = np.uint64(self.id_bits - self.shard_bits)
        shards, keys = first >> rest, first & self._mask(self.id_bits - self.shard_bits)
        for values in ids[1:]:
            keys = keys << width | values.astype(np.uint64)
        shards ^= self._shard_noise(keys)
        half, mask = np.uint64((self.key_bits + 1) // 2), self._mask(self.key_bits)
        for factor in FACTORS:
            keys = keys * factor & mask
            keys ^= keys >> half
        return shards, keys

    def gather(self, shards: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """The ids that ``scatter`` was given."""
        half, mask = np.uint64((self.key_bits + 1) // 2), self._mask(self.key_bits)
        for factor in reversed(FACTORS):
            keys = keys ^ (keys >> half)
            keys = keys * np.uint64(pow(int(factor), -1, 1 << WORD)) & mask
        shards = shards ^ self._shard_noise(keys)
        ids = []
        for _ in range(self.length - 1):
            ids.append(keys & self._mask(self.id_bits))
            keys = keys >> np.uint64(self.id_bits)
        ids.append(shards << np.uint64(self.id_bits - self.shard_bits) | keys)
        return [values.astype(np.int64) for values in reversed(ids)]


def merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their summed counts, from parts that are each in order."""
    every, count = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    if not len(every):
        return every, count
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[first], np.add.reduceat(count[order], first)


def write(keys: np.ndarray, counts: np.ndarray, key_bits: int) -> bytes:
    """A filter of distinct ``keys`` in order: its quotients' run lengths, the remainders and the counts."""
    quotient_bits = min(int(len(keys)).bit_length(), key_bits)
    remainder_bits = key_bits - quotient_bits
    shift = np.uint64(min(remainder_bits, WORD - 1))
    runs = np.bincount((keys >> shift).astype(np.int64) if remainder_bits < WORD else np.zeros(len(keys), np.int64), minlength=1 << quotient_bits)
    remainders = keys & np.uint64((1 << remainder_bits) - 1)
    head = np.array([len(keys), quotient_bits, remainder_bits], "<i8")
    return head.tobytes() + _pack(runs) + _pack(remainders) + _pack(counts)


def read(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a filter."""
    size, quotient_bits, remainder_bits = np.frombuffer(data, "<i8", 3).tolist()
    runs, at = _unpack(data, 24, 1 << quotient_bits)
    remainders, at = _unpack(data, at, size)
    counts, _ = _unpack(data, at, size)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), runs.astype(np.int64))
    return quotients << np.uint64(min(remainder_bits, WORD - 1)) | remainders, counts


def _pack(values: np.ndarray) -> bytes:
    """Values with as many bytes each as the largest needs, after a byte with that number."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, at: int, size: int) -> tuple[np.ndarray, int]:
    width, end = data[at], at + 1 + data[at] * size
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8, end - at - 1, at + 1).reshape(size, width)
    return values.view("<u8").ravel(), end
