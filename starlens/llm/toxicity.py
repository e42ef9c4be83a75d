"""Toxicity severity by ordinal regression on the words of a text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.ordinal import OrdinalModel, fit_on_labels
from starlens.llm.words import word_hashes

WIDTH = 1 << 18
_MARKS = b".,;:!?\"'()[]*$%&#"


def word_presence(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words without case and punctuation, hashed; each has the value 1.

    Presence, not frequency, keeps one insult visible in a long text.
    """
    hashes, _ = word_hashes([text.lower().translate(None, _MARKS)])
    index = np.unique(hashes % np.uint64(WIDTH)).astype(np.int64)
    return index, np.ones(len(index))


def fit_toxicity(docs: DataFrame, labels: DataFrame, grade: str = "toxic", sample: int = 4000) -> OrdinalModel:
    """Severity model from graded documents; only words with clear evidence count."""
    return fit_on_labels(docs, labels, grade, word_presence, WIDTH, sample, penalty=1e-4, evidence=4.0)


def toxicity(docs: DataFrame, model: OrdinalModel, threshold: float = 0.5) -> DataFrame:
    """Per document the expected ``severity``, the chance ``p_toxic`` of any, and whether that reaches the threshold."""
    scored = docs.select("doc_id", model.score("text").alias("s"))
    p_toxic = F.coalesce(F.get("s.tails", F.lit(0)), F.lit(0.0))
    return scored.select("doc_id", F.col("s.expected").alias("severity"), p_toxic.alias("p_toxic"),
                         (p_toxic >= threshold).alias("toxic"))
