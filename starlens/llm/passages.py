"""Removing passages that an earlier document already holds.

A passage repeats if a window of consecutive words also starts in a document
with a smaller ``doc_id``.  Windows are compared by 64-bit hashes in three
passes that each read the texts once:

1. Short hashes of all windows are gathered to find which values occur in more
   than one place.  They are marked in a bitmap of fixed size.
2. Windows whose value is marked are gathered with their document and
   position; those not in their smallest document are reported back.
3. Reported windows are joined to the texts, and the words they cover are cut.

A full bitmap would only send more windows to the second pass, never lose one.
Within a task's batch only the smallest document of a window asks for the
others, so a passage held by very many documents does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.parts import pack, part_bits, part_of, part_of_ids, unpack
from starlens.llm.words import chunks, runs, text_windows, word_hashes

BITMAP_BITS = 28


def _window_values(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple]:
    for part in chunks(batches):
        hashes, text, start = text_windows(*word_hashes(part.text), length)
        yield part, hashes, text, start


def _short_hashes(length: int, bits: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, hashes, _, _ in _window_values(batches, length):
            hashes.sort()
            # The 32 bits after the part's; equal neighbours are kept twice at most.
            short = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
            spare = np.r_[False, False, (short[2:] == short[1:-1]) & (short[1:-1] == short[:-2])] \
                if len(short) > 2 else np.zeros(len(short), bool)
            yield pack(part_of(hashes[~spare], bits), hashes=short[~spare])

    return apply


def _mark(bits: int):
    def apply(group: pd.DataFrame) -> pd.DataFrame:
        """The group's part of the bitmap, with a bit for every short hash that occurs repeatedly."""
        values = np.sort(unpack(group, hashes=np.uint32)[0])
        repeated = values[1:][values[1:] == values[:-1]]
        marks = np.zeros(1 << (BITMAP_BITS - bits), bool)
        marks[repeated >> np.uint32(32 - (BITMAP_BITS - bits))] = True
        return pd.DataFrame({"part": [group.part.iloc[0]], "marks": [np.packbits(marks).tobytes()]})

    return apply


def repeated_windows(texts: DataFrame, length: int, bits: int) -> bytearray:
    """Bitmap over the first bits of window hashes: set where a window may occur more than once.

    It has ``2**BITMAP_BITS`` bits (32 MB) whatever the input's size.
    """
    marked = (texts.mapInPandas(_short_hashes(length, bits), "part int, hashes binary")
              .groupBy("part").applyInPandas(_mark(bits), "part int, marks binary"))
    size = 1 << (BITMAP_BITS - bits - 3)
    out = bytearray(size << bits)
    for part, marks in marked.toLocalIterator():
        out[part * size:(part + 1) * size] = marks
    return out


_ASKED = "part int, hashes binary, docs binary, starts binary"
_FOUND = "part int, docs binary, starts binary"


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows are not in the smallest document of their hash; both arrays are sorted, by hash first."""
    first = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    return docs != docs[np.maximum.accumulate(np.where(first, np.arange(len(docs)), 0))]


def _ask(length: int, bitmap, bits: int):
    """Windows that may repeat, dealt by hash; those already known to repeat are dealt by document, without hash."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.frombuffer(bitmap.value, np.uint8)
        for part, hashes, text, start in _window_values(batches, length):
            at = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
            may = (marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            hashes, docs, start = hashes[may], part.doc_id.to_numpy()[text[may]], start[may].astype(np.uint32)
            order = np.lexsort((docs, hashes))
            known = np.empty(len(docs), bool)
            known[order] = _later(hashes[order], docs[order])
            yield pack(part_of_ids(docs[known], bits), docs=docs[known], starts=start[known]).assign(hashes=b"")
            asked = ~known
            yield pack(part_of(hashes[asked], bits), hashes=hashes[asked], docs=docs[asked], starts=start[asked])

    return apply


def _answer(bits: int):
    def apply(group: pd.DataFrame) -> pd.DataFrame:
        """Windows of the group that a smaller document than their own also has, dealt by document."""
        known = group.hashes.map(len) == 0
        hashes, docs, starts = unpack(group[~known], hashes=np.uint64, docs=np.int64, starts=np.uint32)
        order = np.lexsort((docs, hashes))
        later = order[_later(hashes[order], docs[order])]
        known_docs, known_starts = unpack(group[known], docs=np.int64, starts=np.uint32)
        docs, starts = np.r_[docs[later], known_docs], np.r_[starts[later], known_starts]
        return pack(part_of_ids(docs, bits), docs=docs, starts=starts)

    return apply


def _by_document(group: pd.DataFrame) -> pd.DataFrame:
    docs, starts = unpack(group, docs=np.int64, starts=np.uint32)
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    return pd.DataFrame([(docs[a], starts[a:b].tobytes()) for a, b in zip(*runs(docs))], columns=["doc_id", "starts"])


def cut_words(text: bytes, starts: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """The text without words covered by windows at ``starts``, its word count and the words removed.

    The white space before a removed word goes with it; text without
    repetition stays as it is.
    """
    n = len(text.split())
    if not len(starts):
        return text, n, 0
    change = np.zeros(n + length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    covered = np.cumsum(change)[:n] > 0
    letters = np.frombuffer(text, np.uint8)
    inside = ~((letters == 32) | ((letters >= 9) & (letters <= 13)))
    begins = np.r_[inside[:1], inside[1:] & ~inside[:-1]]
    # White space counts to the word after it, space at the end to the last word.
    word = np.minimum(np.cumsum(begins) - inside, n - 1)
    kept = letters[~covered[word]].tobytes()
    return (kept.lstrip(b" \t\n\x0b\x0c\r") if covered[0] else kept), n, int(covered.sum())


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    ``docs`` has unique ``doc_id``, ``text`` and any other columns, which stay
    (``n_words`` and ``n_removed`` are replaced).  Every word covered by a window of
    ``length`` words that also starts in a document with a smaller ``doc_id``
    goes.  Windows are judged on the input, so of several copies the one in the
    smallest document stays whole.  Null texts stay null and have no words.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    bits = part_bits(texts)
    bitmap = spark.sparkContext.broadcast(repeated_windows(texts, length, bits))
    found = (texts.mapInPandas(_ask(length, bitmap, bits), _ASKED)
             .groupBy("part").applyInPandas(_answer(bits), _FOUND)
             .groupBy("part").applyInPandas(_by_document, "doc_id long, starts binary"))

    @F.pandas_udf("text binary, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [cut_words(text or b"", np.frombuffer(at or b"", np.uint32).astype(np.int64), length)
                for text, at in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    # The row travels as one column, so that no name of it can clash.
    rows = docs.select("doc_id", F.struct(*columns).alias("row")).join(found, "doc_id", "left")
    rows = rows.select("row", cut(F.col("row.text").cast("binary"), "starts").alias("cut"))
    return rows.select(*[F.when(F.col("row.text").isNotNull(), F.col("cut.text").cast("string")).alias(c)
                         if c == "text" else F.col("row")[c].alias(c) for c in columns], "cut.n_words", "cut.n_removed")
