"""Text quality by ordinal regression on graded ratings.

Features describe how a text is written rather than what it says: the endings of
its words reduced to character classes, each with the share of words that
have it, and how much of the text is repetition.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starlens.llm.ordinal import OrdinalModel, fit_on_labels

WIDTH = 1 << 16
_ENDING = 3

# Letters become a or A by case, digits 0, other than ASCII x; punctuation stays.
_CLASSES = bytes(ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 else ord("0") if 48 <= c <= 57
                 else ord("x") if c > 127 else c for c in range(256))


def writing_style(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word-ending classes with their share of the words, and the level of repetition."""
    words = text.split()
    if not words:
        return np.array([xxh3_64_intdigest(b"no words") % WIDTH]), np.ones(1)
    shapes = Counter(w[-_ENDING:] for w in text.translate(_CLASSES).split())
    # Texts of few words repeat none; the expected share of distinct words falls slowly with length.
    distinct = len(set(words)) / len(words) ** 0.9
    features = {b"repetition %d" % min(8, int(8 * distinct)): 1.0}
    features.update((shape, 4 * n / len(words)) for shape, n in shapes.items())
    summed: dict[int, float] = {}
    for name, value in features.items():
        at = xxh3_64_intdigest(name) % WIDTH
        summed[at] = summed.get(at, 0.0) + value
    return np.fromiter(summed, np.int64, len(summed)), np.fromiter(summed.values(), float, len(summed))


def fit_quality(docs: DataFrame, labels: DataFrame, grade: str = "quality", sample: int = 4000) -> OrdinalModel:
    """Quality model from graded documents."""
    return fit_on_labels(docs, labels, grade, writing_style, WIDTH, sample, penalty=1e-5)


def with_quality(docs: DataFrame, model: OrdinalModel, threshold: float = 0.1) -> DataFrame:
    """``docs`` with ``quality`` (expected grade), ``p_good`` (chance of more than the lowest grade) and ``keep``.

    A document goes only if it is of the lowest grade with a chance above 90 per cent.
    With a single known grade nothing is told apart and every document is kept.
    """
    score = model.score("text")
    p_good = F.coalesce(F.get(F.col("__score.tails"), F.lit(0)), F.lit(1.0))
    columns = [c for c in docs.columns if c not in ("quality", "p_good", "keep")]
    return docs.withColumn("__score", score).select(
        *columns, F.col("__score.expected").alias("quality"), p_good.alias("p_good"),
        (p_good >= threshold).alias("keep"))
