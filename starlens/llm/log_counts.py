"""Counts of many keys in a Bloom filter, rounded on a logarithmic scale.

A key is stored once per level: its count lies between two neighbouring powers of
``STEP``, and the key is entered together with every level up to that one.  Reading probes
level after level until one is missing, so a count costs a few bits, whatever
the size of the key, and its level is never read too low.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starlens.llm.words import mix, seeded

STEP = 2**0.5          # a count read back is off by a factor of at most the root of this
BITS = 20              # per key and level; about one key in 900 that is not stored is found by chance
PROBES = 4


def _places(keys: np.ndarray, level: int, size: int):
    """Bits of keys at a level, one array per probe."""
    place = seeded(keys, 41 + level)
    stride = mix(place)
    for _ in range(PROBES):
        yield place % np.uint64(size)
        place = place + stride


@dataclass(frozen=True)
class LogCounts:
    """Filter bits, how many they are, and the count that each level stands for."""

    bits: np.ndarray
    size: int
    values: np.ndarray

    def read(self, keys: np.ndarray) -> np.ndarray:
        """Counts of keys up to rounding, 0 for those not stored."""
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(len(self.values)):
            hit = np.ones(len(left), bool)
            for place in _places(keys[left], level, self.size):
                hit &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[hit]
            found[left] = level + 1
        return np.r_[0.0, self.values][found]


def log_counts(keys: np.ndarray, counts: np.ndarray) -> LogCounts:
    """Store distinct 64-bit keys with their counts, all at least 1."""
    if not len(keys):
        return LogCounts(np.zeros(1, np.uint8), 8, np.empty(0))
    least = counts.min()
    levels = np.floor(np.log(counts / least) / np.log(STEP) + 1e-9).astype(np.int64)
    size = int((levels + 1).sum()) * BITS
    bits = np.zeros(size, bool)
    for level in range(levels.max() + 1):
        for place in _places(keys[levels >= level], level, size):
            bits[place] = True
    bounds = np.ceil(least * STEP ** np.arange(levels.max() + 2) - 1e-6)
    return LogCounts(np.packbits(bits, bitorder="little"), size, np.sqrt(bounds[:-1] * np.maximum(bounds[1:] - 1, bounds[:-1])))
