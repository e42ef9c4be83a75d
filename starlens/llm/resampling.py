"""Drawing documents that resemble a target corpus, by importance resampling without replacement.

Runs of words are hashed into a fixed number of buckets.  A bucket's gain is the
scaled log ratio of its smoothed share in the target texts to that in the
corpus, and a document's weight is the mean gain of its features.  Adding Gumbel
noise, fixed by the document's id, to the weights and drawing the highest sums
is the same as drawing without replacement in proportion to the exponentiated
weights.

The place of the last drawn document is found by a distributed quickselect:
random documents of the range still in question serve as pivots, exact counts
around them narrow the range, and no sort is needed.  Only the drawn documents
are sorted, to rank them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.words import chunks
from starlens.operators.ranking import number_rows

# Upper case becomes lower case; ASCII characters other than letters and digits part words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

# Pivots compared in one pass over the documents.
PIVOTS = 32


def features(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """Buckets of all runs of 1 to ``longest`` words joined by a space, and the number of words."""
    words = text.translate(_WORD_BYTES).split()
    sums = [crc32(w) for w in words]
    found = list(sums)
    following = [b" " + w for w in words] if longest > 1 else []
    for length in range(1, longest):
        sums = list(map(crc32, following[length:], sums))    # a checksum goes on from that of the run before
        found += sums
    return np.array(found, np.int64) % buckets, len(words)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for part in chunks(batches):
            found = np.concatenate([features(text, longest, buckets)[0] for text in part.text])
            total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    rows = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(apply, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())     # one row per bucket at most
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    ratio = ((target + 1.0) * (corpus.sum() + float(len(corpus)))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a document's features."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in chunks(batches):
            rows = []
            for text in part.text:
                found, words = features(text, longest, len(gain))
                rows.append((words, len(found), int(gain[found].sum()) // len(found) if len(found) else 0))
            yield part[["doc_id"]].join(pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]))

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(apply, "doc_id long, n_words long, n_features long, weight long"))


def gumbel(doc_id: Column | str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id and the seed."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def smallest(rows: DataFrame, key: Column, k: int) -> tuple | None:
    """The ``k``-th smallest value (from 1) of a struct ``key`` over all rows; None if ``k`` is 0.

    Every pass draws up to ``PIVOTS`` rows at random from the range that holds the
    value and counts the rows below and at each of them, so the range shrinks
    by about that factor each time.  ``rows`` must give the same rows every time.
    """
    if k < 1:
        return None
    rows = rows.select(key.alias("key"))
    kind = rows.schema["key"].dataType
    left, below, turn = rows, 0, 0
    while True:
        # The rows with the smallest hashes are a random choice; a range smaller than it is taken whole.
        drawn = left.select("key").orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()
        pivots = sorted({tuple(r.key) for r in drawn}, key=lambda p: [(v is not None, v) for v in p])
        marks = [F.struct(*[F.lit(v).cast(f.dataType) for v, f in zip(p, kind.fields)]).cast(kind) for p in pivots]
        counts = left.agg(*[F.count_if(F.col("key") < m) for m in marks],
                          *[F.count_if(F.col("key") == m) for m in marks]).first()
        low = high = None
        for i, pivot in enumerate(pivots):
            before, same = counts[i], counts[len(pivots) + i]
            if below + before >= k:
                high = marks[i]
                break
            if below + before + same >= k:
                return pivot
            low, passed = marks[i], before + same
        if low is not None:
            below += passed
            left = left.where(F.col("key") > low)
        if high is not None:
            left = left.where(F.col("key") < high)
        turn += 1


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10000,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weights of all ``docs`` towards the texts of ``target``, and the rank of those drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent (rounded
    down) are drawn, by ``score`` and then by smaller ``doc_id``.  The result has one
    row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which is null for documents not drawn.  Null and empty texts have no features
    and weight 0; an empty target makes rare words weigh more than common ones.
    Repeated rows are documents of their own.  Scores are checkpointed, as the
    selection reads them several times.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = with_weights(docs, gain, longest)
    scored = scored.withColumn("score", F.col("weight") + gumbel("doc_id", seed)).checkpoint()
    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id"))
    able = F.col("n_words") >= least_words
    k = scored.where(able).count() * percent // 100
    last = smallest(scored.where(able), key, k)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cut = F.struct(F.lit(last[0]).cast("long").alias("score"), F.lit(last[1]).cast("long").alias("doc_id"))
    drawn = number_rows(scored.where(able & (key <= cut)).select(*columns), [F.desc("score"), F.asc("doc_id")], "rank")
    # Copies of the last drawn row may go beyond the number to draw.
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.unionByName(scored.where(~able | (key > cut)).select(*columns, F.lit(None).cast("long").alias("rank")))
