"""Packing documents into training windows of a fixed number of tokens, by minimum bin slack.

A document's tokens and an end marker first fill as many whole windows as they
can.  What remains of each document is packed by length: the multiset of
remaining lengths that comes closest to filling a window is found by a
subset-sum search over bitsets, taken as often as the lengths last, and the
search is repeated.  Remainders of which no choice fills a window are laid end
to end and cut at window boundaries; the last tokens make windows of smaller
powers of two.  So no window needs padding, and few documents are cut again.

Documents are packed with others of the same group of texts (some megabytes),
in the task that reads them: nothing is shuffled, and a lost task can be
repeated alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.byte_pairs import TextEncoder
from starlens.llm.words import chunks

PACKED_BYTES = 4_000_000     # text whose documents may share windows
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def closest_fill(counts: Counter[int], capacity: int) -> Counter[int]:
    """The multiset of lengths with the largest sum up to ``capacity``, with the largest length among them.

    Bit ``s`` of ``sums`` says that some choice of the lengths seen so far adds up to
    ``s``.  Long lengths come first, so that short ones are left for later windows,
    and the search ends as soon as the window can be filled.
    """
    lengths = sorted((n for n, count in counts.items() if count and n <= capacity), reverse=True)
    if not lengths:
        return Counter()
    longest = lengths[0]
    within = (1 << capacity + 1) - 1
    sums = 1 << longest
    steps = []
    for n in lengths:
        spare = min(counts[n] - (n == longest), (capacity - longest) // n)
        before, times = sums, 1
        while spare > 0:            # 1, 2, 4, ... copies reach every number of copies
            times = min(times, spare)
            sums |= sums << n * times & within
            spare -= times
            times *= 2
        steps.append((n, before))
        if sums >> capacity:
            break
    rest, taken = sums.bit_length() - 1, Counter({longest: 1})
    for n, before in reversed(steps):
        while not before >> rest & 1:
            rest -= n
            taken[n] += 1
    return taken


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows for items of the given lengths (each up to ``capacity``), as lists of (item, start in it, length).

    Every window holds ``capacity`` tokens but for the last ones, whose sizes are smaller powers of two.
    """
    items: dict[int, list[int]] = {}
    for i in reversed(range(len(lengths))):
        items.setdefault(lengths[i], []).append(i)
    counts = Counter({n: len(found) for n, found in items.items()})
    windows = []
    while fill := closest_fill(counts, capacity):
        if sum(n * k for n, k in fill.items()) < capacity:
            counts[max(fill)] = 0       # nothing completes a window for these; they are cut below
            continue
        times = min(counts[n] // k for n, k in fill.items())
        for _ in range(times):
            windows.append([(items[n].pop(), 0, n) for n, k in fill.items() for _ in range(k)])
        for n, k in fill.items():
            counts[n] -= k * times

    left = [(i, n) for n, found in sorted(items.items(), reverse=True) for i in reversed(found)]
    tokens = sum(n for _, n in left)
    sizes = [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(capacity.bit_length()))
                                                  if tokens % capacity >> b & 1]
    at, start = 0, 0
    for size in sizes:
        window = []
        while size:
            i, n = left[at]
            taken = min(size, n - start)
            window.append((i, start, taken))
            size, start = size - taken, start + taken
            if start == n:
                at, start = at + 1, 0
        windows.append(window)
    return windows


def pack_tokens(documents: list[np.ndarray], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of token arrays in windows: (document, start, length, window, offset in the window)."""
    window = 0
    tails = []
    for d, ids in enumerate(documents):
        whole = len(ids) // capacity
        for k in range(whole):
            yield d, k * capacity, capacity, window, 0
            window += 1
        if len(ids) % capacity:
            tails.append((d, whole * capacity, len(ids) % capacity))
    for pieces in pack_lengths([n for _, _, n in tails], capacity):
        offset = 0
        for i, start, length in pieces:
            yield tails[i][0], tails[i][1] + start, length, window, offset
            offset += length
        window += 1


def packed_documents(docs: DataFrame, rank_file: str, capacity: int = 1024, end: int = 0) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``) in windows of ``capacity`` tokens.

    A document is its text's token ids and the id ``end``; null and empty texts
    have that id only, and repeated rows are documents of their own.  Each piece
    has its ``ids`` (little-endian 32-bit numbers), its ``start`` in the document of
    ``doc_tokens`` ids, its window ``sequence_id`` and its ``offset`` there.  Every
    id lies in one piece, and pieces follow each other in a window without a gap.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(ranks.value)
        columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        first = TaskContext.get().partitionId() << 33     # windows are numbered within each task
        for part in chunks(batches, limit=PACKED_BYTES):
            ids = [np.append(encoder.ids(t.decode(errors="replace")), end).astype("<u4") for t in part.text]
            rows = [(part.doc_id[d], start, length, ids[d][start:start + length].tobytes(), len(ids[d]),
                     first + window, offset) for d, start, length, window, offset in pack_tokens(ids, capacity)]
            yield pd.DataFrame(rows, columns=columns)
            first = rows[-1][5] + 1

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(apply, PIECE_SCHEMA)
