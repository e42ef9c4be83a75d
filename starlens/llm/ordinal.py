"""Cumulative-link ordinal regression on sparse text features.

One weight vector is shared by all grades; ordered thresholds cut its score
into grades: P(grade <= k) = logistic(threshold_k - weights . features).  The
model is fitted in the driver on a bounded sample of graded texts and scores
any number of texts in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a text's features: distinct feature numbers below the model's width, and their values.
Featurizer = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted weights, thresholds between neighbouring grades, and the grades' values."""

    features: Featurizer
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, text: bytes) -> np.ndarray:
        """Probability that the text's grade is above the first, second, ... grade."""
        index, values = self.features(text)
        return _logistic((self.weights[index] * values).sum() - self.thresholds)

    def expected(self, tails: np.ndarray) -> float:
        """Mean grade under the tail probabilities."""
        return float(self.grades[0] + (np.diff(self.grades) * tails).sum())

    def score(self, text: Column | str) -> Column:
        """Struct of ``expected`` grade and ``tails`` probabilities; null text counts as empty."""
        model = self

        @F.pandas_udf("expected double, tails array<double>")
        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                tails = [model.tails(t or b"") for t in texts]
                yield pd.DataFrame({"expected": [model.expected(t) for t in tails], "tails": tails})

        text = F.col(text) if isinstance(text, str) else text
        return apply(text.cast("binary"))


def fit(texts: list[bytes], grades: np.ndarray, features: Featurizer, width: int,
        penalty: float = 1e-4, steps: int = 300, rate: float = 0.1, evidence: float = 0.0) -> OrdinalModel:
    """Fit weights and thresholds by Adam on the mean log-likelihood, grades weighing equally.

    Only features count whose texts have a mean grade at least ``evidence``
    standard errors away from the mean over all grades.

    Thresholds are kept in order by fitting the first and the logarithms of
    the gaps.  With one grade in the sample, every text gets that grade.
    """
    values = np.unique(grades)
    level = np.searchsorted(values, grades)
    cuts = len(values) - 1
    if cuts < 1:
        return OrdinalModel(features, np.zeros(width), np.empty(0), values.astype(float) if len(values) else np.zeros(1))
    rows = [features(t) for t in texts]
    lengths = np.array([len(i) for i, _ in rows])
    index = np.concatenate([i for i, _ in rows])
    value = np.concatenate([v for _, v in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    balance = 1 / (len(values) * np.bincount(level)[level])
    mass = np.bincount(index, balance[row], width) * len(rows)
    grade_mean, grade_spread = (balance * level).sum(), np.sqrt((balance * level**2).sum() - (balance * level).sum()**2)
    shift = np.bincount(index, (balance * (level - grade_mean))[row], width) * len(rows)
    told = np.abs(shift) >= evidence * grade_spread * np.sqrt(np.maximum(mass, 1e-9))
    row, value, index = row[told[index]], value[told[index]], index[told[index]]
    used, index = np.unique(index, return_inverse=True)

    params = np.zeros(len(used) + cuts)
    params[len(used) + 1:] = 0.5
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, raw = params[:len(used)], params[len(used):]
        gaps = np.exp(raw[1:])
        bounds = np.r_[-np.inf, np.r_[raw[0], raw[0] + np.cumsum(gaps)], np.inf]
        score = np.bincount(row, weights[index] * value, len(rows))
        above, below = _logistic(bounds[level + 1] - score), _logistic(bounds[level] - score)
        chance = np.maximum(above - below, 1e-12)
        slope_above, slope_below = above * (1 - above), below * (1 - below)
        to_score = balance * (slope_above - slope_below) / chance      # of the loss
        to_bounds = np.zeros(cuts + 2)
        np.add.at(to_bounds, level + 1, -balance * slope_above / chance)
        np.add.at(to_bounds, level, balance * slope_below / chance)
        inner = to_bounds[1:-1]
        later = np.cumsum(inner[::-1])[::-1]
        slope = np.r_[np.bincount(index, to_score[row] * value, len(used)) + penalty * weights,
                      later[0], later[1:] * gaps]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    full = np.zeros(width)
    full[used] = params[:len(used)]
    raw = params[len(used):]
    return OrdinalModel(features, full, np.r_[raw[0], raw[0] + np.cumsum(np.exp(raw[1:]))], values.astype(float))


def fit_on_labels(docs: DataFrame, labels: DataFrame, grade: str, features: Featurizer, width: int,
                  sample: int = 4000, **options: float) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents per grade, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the ``grade`` column.  Null grades and
    labels without a document are left out.  The sample bounds what reaches the
    driver; it is the same at every run.
    """
    graded = labels.select("doc_id", F.col(grade).alias("grade")).where(F.col("grade").isNotNull()).distinct()
    chosen = None
    for (value,) in sorted(graded.select("grade").distinct().collect()):
        part = graded.where(F.col("grade") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return fit([], np.empty(0), features, width)
    texts = docs.select(F.col("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    return fit([t or b"" for t in rows.text], rows.grade.to_numpy(), features, width, **options)
