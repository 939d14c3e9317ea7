"""Text quality by supervised subword embeddings.

A document is the average of learned vectors: one for each hashed byte
n-gram, word and pair of neighbouring words in it. A softmax layer turns the
average into class probabilities. Vectors and layer are trained together by
stochastic gradient descent. Averaging and the layer are both linear, so a
fitted model needs just one number per hash bucket to score a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import as_bytes, blocks, hashed_words, labelled_texts

BUCKET_BITS = 17


def buckets(data: bytes):
    """Hash buckets of a text's features, block by block."""
    shift32, shift64 = np.uint32(32 - BUCKET_BITS), np.uint64(64 - BUCKET_BITS)
    for block in blocks(data):
        codes = np.frombuffer(block, np.uint8).astype(np.uint32)
        if len(codes) > 3:
            pairs = codes[:-1] | (codes[1:] << np.uint32(8))
            yield (pairs * np.uint32(0x9E3779B1) + np.uint32(0x51ED270B)) * np.uint32(0x85EBCA77) >> shift32
            fours = pairs[:-2] | (pairs[2:] << np.uint32(16))
            yield (fours ^ (fours >> np.uint32(15))) * np.uint32(0xC2B2AE3D) >> shift32
    words = hashed_words(data)[0]
    yield words >> shift64
    if len(words) > 1:
        follows = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        follows[words[:-1] == words[1:]] = 0  # a word said twice in a row is one feature, whatever the word
        yield follows * np.uint64(0xD6E8FEB86659FD93) >> shift64


def counted(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its features in each."""
    found = np.concatenate([b.astype(np.int64) for b in buckets(data)])
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    ids, counts = np.unique(found, return_counts=True)
    return ids, (counts / counts.sum()).astype(np.float32)


def fit(texts: list[bytes], labels: np.ndarray, prior: np.ndarray, dim: int = 8, epochs: int = 8, rate: float = 40.0) -> np.ndarray:
    """Class scores of every bucket, (classes, buckets), with the bias in an extra last column.

    ``prior`` holds the classes' shares in the whole labelled table; it
    replaces their shares in the sample.
    """
    rng = np.random.default_rng(7)
    classes = len(prior)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (classes, dim)).astype(np.float32), np.zeros(classes, np.float32)
    rows = [counted(t) for t in texts]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            ids, share = rows[i]
            mean = share @ vectors[ids]
            score = layer @ mean + bias
            error = np.exp(score - score.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ layer
            layer -= 0.01 * step * np.outer(error, mean)
            bias -= 0.0005 * step * error
            vectors[ids] -= step * share[:, None] * back
    seen = np.bincount(labels, minlength=classes) / max(len(labels), 1)
    bias = bias + np.log(np.maximum(prior, 1e-9) / np.maximum(seen, 1e-9))
    return np.concatenate([layer @ vectors.T, bias[:, None]], axis=1).astype(np.float32)


def score_texts(model: np.ndarray, texts: list[bytes | None]) -> np.ndarray:
    """Probability of the last class for each text."""
    gain = model[-1] - np.logaddexp.reduce(model[:-1], axis=0) if len(model) == 2 else None
    out = np.zeros(len(texts))
    for i, data in enumerate(texts):
        if gain is not None:
            total, n = 0.0, 0
            for ids in buckets(data or b""):
                total += float(gain[ids].sum(dtype=np.float64))
                n += len(ids)
            out[i] = 1 / (1 + np.exp(-(gain[-1] + total / max(n, 1))))
        else:
            total, n = np.zeros(len(model)), 0
            for ids in buckets(data or b""):
                total += model[:, ids].sum(axis=1, dtype=np.float64)
                n += len(ids)
            score = model[:, -1] + total / max(n, 1)
            out[i] = np.exp(score[-1] - np.logaddexp.reduce(score))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2500) -> np.ndarray:
    """Model from about ``per_class`` training documents of either label (1 is good).

    Without rows of both labels the model gives the prior of the one it saw
    (one half if it saw none).
    """
    texts, known, counts = labelled_texts(docs, labels, label, per_class)
    prior = np.array([counts.get(0, 0) + 1.0, counts.get(1, 0) + 1.0])
    return fit(texts, np.array(known, int), prior / prior.sum())


def quality_score(model: np.ndarray, text: Column) -> Column:
    """Probability, 0 to 1, that a text belongs to class 1. Null counts as empty, which gets the prior."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, as_bytes(texts)), pa.float64())

    return F.arrow_udf(compute, "double").asNondeterministic()(text)
