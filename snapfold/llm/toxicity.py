"""Toxicity as a severity grade, by cumulative-link ordinal regression.

The features of a text are its words and the beginnings of longer words,
which catch inflected forms. One weight per feature is shared by all grades:
P(grade > k) = sigmoid(weights . features - threshold k), with ascending
thresholds. The sum of these probabilities is the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import HashIndex, as_bytes, hashed_words, labelled_texts

PREFIXES = (5, 7, 9)


def features(data: bytes) -> np.ndarray:
    """Hashes of the words and word beginnings of a text."""
    words, heads = hashed_words(data, PREFIXES)
    return np.concatenate([words, *heads])


@dataclass
class Model:
    """Selected features, their shared weights and the ascending thresholds."""

    index: HashIndex
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, data: bytes | None) -> np.ndarray:
        """P(grade > k) for every threshold k."""
        _, key = self.index.find(features(data or b""))
        used = np.bincount(key, minlength=len(self.weights)) if len(key) else np.zeros(len(self.weights))
        return _sigmoid(float(np.log1p(used) @ self.weights) - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def select_features(rows: list[np.ndarray], flags: np.ndarray, most: int = 3000, least_texts: int = 4) -> np.ndarray:
    """Features whose presence tells flagged texts from others best, by chi-square."""
    distinct = [np.unique(r) for r in rows]
    keys, which = np.unique(np.concatenate(distinct), return_inverse=True)
    owner = np.repeat(flags, [len(d) for d in distinct])
    total, hot = np.bincount(which, minlength=len(keys)), np.bincount(which[owner], minlength=len(keys))
    n, p = len(rows), flags.mean()
    gap = (hot - total * p) ** 2 / np.maximum(total * p * (1 - p) * (1 - total / (n + 1)), 1e-9)
    gap[total < least_texts] = 0
    best = np.argsort(-gap, kind="stable")[:most]
    return keys[best[gap[best] > 8]]  # beyond what chance gives a feature


def fit_ordinal(x: np.ndarray, grades: np.ndarray, weight_decay: float = 1e-4, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades.

    Gradient ascent with a step size of its own for every weight (Adam), so
    that features of few texts learn as fast as common ones.
    """
    n, width = x.shape
    levels = int(grades.max())
    share = np.array([(grades > k).mean() for k in range(levels)])
    values = np.concatenate([np.zeros(width), np.log((1 - share) / share)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    row, lower, upper = np.arange(n), grades > 0, grades < levels
    for at in range(1, rounds + 1):
        score = x @ values[:width].astype(np.float32)
        # P(grade = g) = P(> g-1) - P(> g), with P(> -1) = 1 and P(> levels-1) = 0.
        above = np.column_stack([np.ones(n), *(_sigmoid(score - t) for t in values[width:]), np.zeros(n)])
        slope = above * (1 - above)
        chance = np.maximum(above[row, grades] - above[row, grades + 1], 1e-9)
        below, beyond = slope[row, grades] / chance, slope[row, grades + 1] / chance
        up = np.bincount(grades[upper], beyond[upper], levels) - np.bincount(grades[lower] - 1, below[lower], levels)
        up = np.concatenate([((below - beyond).astype(np.float32) @ x) / n - weight_decay * values[:width], up / n])
        mean, spread = 0.9 * mean + 0.1 * up, 0.99 * spread + 0.01 * up**2
        values = values + 0.05 * (mean / (1 - 0.9**at)) / (np.sqrt(spread / (1 - 0.99**at)) + 1e-8)
        values[width:] = np.maximum.accumulate(values[width:])
    return values[:width], values[width:]


def grade_by_amount(x: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from flags: a flagged text is severe if it has more telling features than most flagged ones.

    A feature is telling when most texts that have it are flagged.
    """
    telling = (x[flags] > 0).sum(axis=0) > (x[~flags] > 0).sum(axis=0)
    amount = x[:, telling].sum(axis=1)
    return np.where(flags, 1 + (amount > np.median(amount[flags])), 0)


def fit(texts: list[bytes], grades: np.ndarray, flags_only: bool = False) -> Model:
    """Model from texts with grades 0, 1, 2, ...

    With ``flags_only`` the grades are just 0 or 1, and ``grade_by_amount``
    tells mild from severe.
    """
    if len(texts) == 0 or not (grades > 0).any() or (grades > 0).all():
        certain = 60.0 if len(texts) == 0 or not (grades > 0).any() else -60.0
        return Model(HashIndex(np.zeros(0, np.uint64)), np.zeros(0), np.array([certain]))
    found = [features(t) for t in texts]
    index = HashIndex(select_features(found, grades > 0))
    x = np.zeros((len(texts), len(index.keys)), np.float32)
    for i, hashes in enumerate(found):
        x[i] = np.log1p(np.bincount(index.find(hashes)[1], minlength=x.shape[1])) if x.shape[1] else 0
    if flags_only:
        grades = grade_by_amount(x, grades > 0)
    return Model(index, *fit_ordinal(x, grades))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2500) -> Model:
    """Model from about ``per_class`` training documents of either label (1 is toxic).

    Without a flagged row every text is clean, without a clean one none is.
    """
    texts, known, _ = labelled_texts(docs, labels, label, per_class)
    return fit(texts, np.array(known, int), flags_only=True)


def toxicity(model: Model, text: Column) -> Column:
    """Struct (toxic: P(grade > 0), severity: expected grade). Null counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        above = [model.above(x) for x in as_bytes(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([float(a[0]) for a in above], pa.float64()), pa.array([float(a.sum()) for a in above], pa.float64())], ["toxic", "severity"]
        )

    return F.arrow_udf(compute, "struct<toxic:double,severity:double>").asNondeterministic()(text)
