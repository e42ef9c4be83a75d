"""Words, word hashes and hashes of word windows, computed for many texts at once.

A word is a run of bytes other than ASCII white space, which is exactly what
``bytes.split`` returns.  Words are hashed once; the hash of a window of
words is then a polynomial over word hashes, so it costs a few vector
operations per text whatever the window's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

# The same words as a regular expression, for use in Spark SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

# Text bytes whose words are held as arrays at a time.
CHUNK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def seeded(x: np.ndarray, seed: int) -> np.ndarray:
    """One of many independent hashes of 64-bit values."""
    return mix(x + np.uint64(seed * int(_BASE) % 2**64))


def chunks(batches: Iterable[pd.DataFrame], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """Split batches into runs of rows holding about ``limit`` bytes of text; null texts become empty."""
    for batch in batches:
        if not len(batch):
            continue
        texts = batch[text].map(lambda t: b"" if t is None else t)
        run = texts.map(len).cumsum().to_numpy() // limit
        batch = batch.assign(**{text: texts})
        for start, end in zip(*runs(run)):
            yield batch.iloc[start:end].reset_index(drop=True)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of runs of equal neighbours."""
    if not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.r_[0, cuts], np.r_[cuts, len(values)]


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and how many words each text has.

    Only one text is held in split form at a time, as words take many times their bytes.
    """
    counts = []

    def words() -> Iterator[list[bytes]]:
        for text in texts:
            split = text.split()
            counts.append(len(split))
            yield split

    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words())), np.uint64)
    return hashes, np.array(counts, np.int64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes (none if there are fewer)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Hashes of windows of 1, 2, 4, ... words are joined by the binary digits of the length.
    power, width, part, out, done = _BASE | np.uint64(1), 1, hashes, None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & width:
                piece = part[done:done + n]
                out = piece.copy() if out is None else out * power + piece
                done += width
            if done == length:
                break
            part = part[:-width] * power + part[width:]
            power = power * power
            width *= 2
        return mix(out + np.uint64(length))


def text_windows(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text: hash, index of the text, position of the first word in it."""
    out = window_hashes(hashes, length)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = (start + length <= np.repeat(counts, counts))[:len(out)]
    return out[inside], text[:len(out)][inside], start[:len(out)][inside]
