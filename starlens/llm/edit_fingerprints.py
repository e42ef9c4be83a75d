"""Text fingerprints that follow edit distance, by order min-hashing.

Every character k-mer of a text is numbered among its equals, so repeated
text counts as often as it occurs.  Each of many random orders selects the few
smallest numbered k-mers; they are put back into text order and hashed
together.  Two texts agree in a slot when they share those k-mers and their
order, so moving text lowers the likeness, which plain min-hashing misses.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.words import mix, seeded

KMER = 8       # characters
TUPLE = 2      # k-mers selected per slot
SLOTS = 64
_HEX = 4       # hexadecimal digits kept per slot
_BLOCK = 1 << 17  # ranks held at a time

_MULTIPLIERS = (seeded(np.arange(SLOTS, dtype=np.uint64), 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeded(np.arange(SLOTS, dtype=np.uint64), 12) >> np.uint64(32)).astype(np.uint32)


def _numbered_kmers(text: str) -> np.ndarray:
    """A hash per k-mer occurrence, different for each repetition of the same k-mer."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = min(KMER, len(points))
    n = len(points) - size + 1
    kmers = np.zeros(n, np.uint64)
    for i in range(size):
        kmers = kmers * np.uint64(1_000_003) + points[i:i + n]
    kmers = mix(kmers)
    # Sort hash and place as one number: equal k-mers come together, in text order.
    bits = np.uint64(n.bit_length())
    ordered = np.sort((kmers >> bits << bits) | np.arange(n, dtype=np.uint64))
    order = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered >>= bits
    places = np.arange(n)
    first = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], places, 0))
    repeat = np.empty(n, np.uint64)
    repeat[order] = places - first
    return mix(kmers + repeat * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=32)
def fingerprint(text: str) -> str:
    """The text's fingerprint: a fixed-length string of hexadecimal digits, one group per slot.

    Texts shorter than a k-mer count as one k-mer; the empty text has a
    fingerprint of its own, which only other empty texts are like.
    """
    if not text:
        return "-" * (_HEX * SLOTS)
    kmers = _numbered_kmers(text)
    low = (kmers >> np.uint64(32)).astype(np.uint32)
    places = np.empty((SLOTS, TUPLE), np.int64)
    together = max(1, _BLOCK // len(low))
    for start in range(0, SLOTS, together):
        slots = slice(start, start + together)
        ranks = low * _MULTIPLIERS[slots, None] + _SHIFTS[slots, None]
        for i in range(TUPLE):
            at = places[slots, i] = ranks.argmin(axis=1)
            ranks[np.arange(len(at)), at] = 0xFFFFFFFF
    places.sort(axis=1)
    chosen = kmers[places]
    joined = seeded(np.arange(SLOTS, dtype=np.uint64), 13)
    for i in range(TUPLE):
        joined = mix(joined + chosen[:, i])
    return (joined >> np.uint64(64 - 4 * _HEX)).astype(">u2").tobytes().hex()


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace text columns by fingerprint columns: ``columns`` maps text column to new name.

    A null text counts as empty.  A text that neighbouring rows share is
    fingerprinted once.
    """
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = T.StructType([*kept, *[T.StructField(name, T.StringType()) for name in columns.values()]])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {name: [None] * len(batch) for name in columns.values()}
            for i, row in enumerate(zip(*[batch[c] for c in columns])):
                for name, text in zip(columns.values(), row):
                    out[name][i] = fingerprint(text or "")
            yield batch[[f.name for f in kept]].assign(**out)

    return df.mapInPandas(apply, schema)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    same = F.filter(slots, lambda i: F.substring(one, i * _HEX + 1, F.lit(_HEX))
                    == F.substring(other, i * _HEX + 1, F.lit(_HEX)))
    return F.size(same) / F.lit(float(SLOTS))
