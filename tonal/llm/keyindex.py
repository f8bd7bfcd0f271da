"""Minimal perfect hash of 64-bit keys, with a fingerprint and values per key.

Each level hashes the keys that earlier levels could not place into a bit array; a key alone in its
slot sets the bit. The number of set bits before a key's bit is its place, so ``n`` keys get the places
0 to ``n - 1`` with about three bits a key and no stored keys. A fingerprint per place tells unknown keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .textbytes import mix


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class KeyIndex:
    """Places of keys: ``sizes`` of the levels, their ``bits`` in a row, and a fingerprint per place."""

    sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct ``keys``."""
        left, sizes, levels = keys, [], []
        while len(left):
            size = max(2 * len(left), 8)
            slots = _slots(left, len(sizes), size)
            taken = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(taken)
            left = left[~taken[slots]]
        bits = np.concatenate([*levels, np.zeros(0, bool)])
        index = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), np.uint32))
        index.fingerprints[index.places(keys, verify=False)] = _fingerprints(keys)
        return index

    def places(self, keys: np.ndarray, verify: bool = True) -> np.ndarray:
        """The place of each key, or -1 for a key that is not in the index."""
        before = np.cumsum(self.bits) - self.bits
        found = np.full(len(keys), -1, np.int64)
        first = 0
        for level, size in enumerate(self.sizes.tolist()):
            open_keys = np.flatnonzero(found < 0)
            at = first + _slots(keys[open_keys], level, size)
            hit = self.bits[at]
            found[open_keys[hit]] = before[at[hit]]
            first += size
        if verify and len(self.fingerprints):
            found[(found >= 0) & (self.fingerprints[found] != _fingerprints(keys))] = -1
        return found
