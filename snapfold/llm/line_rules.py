"""Quality rules: counting rules for whole texts, and a line labeller for what they miss.

Lines are labelled content or boilerplate by a linear-chain conditional random
field. What a line looks like (its length, its kinds of characters, its words)
speaks for either label, and so do the labels of its neighbours. Viterbi
decoding finds the most likely labels of all lines together. A text is kept if
content lines hold enough of its words.

The field learns from texts with a quality label. Such labels mark whole texts,
so training pages are made of several texts, one after the other: that is
where the field learns how often one label follows the other.
"""

from __future__ import annotations

import itertools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import as_bytes, labelled_texts

_SPACE = b" \t\n\r\v\f"
_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = bytes([*_SPACE, *range(0x80, 0xC0)])  # spaces and the inner bytes of a character

# Kinds of bytes whose share of a line is a feature.
_KINDS = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b".,;:?'\"()-", b"!", _SYMBOLS, _SPACE]
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _i
_N_KINDS = len(_KINDS) + 1
_BINS = 8
_PAGE_TEXTS = 4

CHECKED = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,content_share:double>"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of consecutive words which occurs at least twice."""
    if len(words) < window:
        return 0
    ids = np.fromiter(map({}.setdefault, words, itertools.count()), np.int64, len(words))
    starts = len(ids) - window + 1
    rank = ids[:starts]
    for step in range(1, window):
        _, rank, n = np.unique(rank * len(ids) + ids[step : step + starts], return_inverse=True, return_counts=True)
    change = np.zeros(len(ids) + 1, np.int64)
    again = np.flatnonzero(n[rank] > 1)
    change[again] += 1
    change[again + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of numbers per line; every line has a word."""
    size = np.array([len(x) for x in lines])
    codes = _KIND[np.frombuffer(b"".join(lines), np.uint8)]
    kinds = np.bincount(np.repeat(np.arange(len(lines)) * _N_KINDS, size) + codes, minlength=len(lines) * _N_KINDS).reshape(-1, _N_KINDS)
    words = [x.split() for x in lines]
    n = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    stuck = np.array([sum(map(operator.eq, w, itertools.islice(w, 1, None))) for w in words])
    seen: set[bytes] = set()
    again = np.array([x in seen or seen.add(x) is not None for x in lines])
    return np.column_stack([kinds / size[:, None], np.log(size), np.log(n), distinct / n, stuck / n, size / n, again])


@dataclass
class LineField:
    """Bin edges of the features, their weights for content, and weights of label pairs."""

    edges: np.ndarray  # features x (bins - 1)
    weights: np.ndarray  # features x bins, for content over boilerplate
    follow: np.ndarray  # 2 x 2: label before, label after (1 is content)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return (features[:, :, None] > self.edges[None]).sum(axis=2)

    def emissions(self, lines: list[bytes]) -> np.ndarray:
        return self.weights[np.arange(len(self.edges)), self.bins(line_features(lines))].sum(axis=1)


def viterbi(emissions: list[float], follow: np.ndarray) -> np.ndarray:
    """The labels with the highest sum of weights; content wins a tie."""
    (bb, bc), (cb, cc) = follow.tolist()
    boiler, content, back = 0.0, emissions[0], []
    for e in emissions[1:]:
        from_b, from_c = boiler + bc > content + cc, boiler + bb > content + cb
        back.append((not from_c, not from_b))  # the label before boilerplate, before content
        boiler, content = max(boiler + bb, content + cb), max(boiler + bc, content + cc) + e
    label = content >= boiler
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return np.array(labels[::-1], bool)


def _gradient(field: LineField, bins: np.ndarray, labels: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean log-likelihood per line over padded pages (pages x lines x features)."""
    pages, length, n_features = bins.shape
    score = np.zeros((pages, length, 2))
    score[..., 1] = field.weights[np.arange(n_features), bins].sum(axis=2) * inside
    ahead = np.zeros((pages, length, 2))
    ahead[:, 0] = score[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.follow, axis=1) + score[:, t]
        ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    behind = np.zeros((pages, length, 2))
    pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        onward = field.follow + (score[:, t + 1] + behind[:, t + 1])[:, None, :]
        behind[:, t] = np.where(inside[:, t + 1, None], np.logaddexp.reduce(onward, axis=2), 0)
        both = np.exp(ahead[:, t, :, None] + onward - total[:, None, None]) * inside[:, t + 1, None, None]
        pairs -= both.sum(axis=0)
        np.add.at(pairs, (labels[:, t][inside[:, t + 1]], labels[:, t + 1][inside[:, t + 1]]), 1)
    expected = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
    missing = ((labels - expected) * inside)[..., None]
    weights = np.zeros_like(field.weights)
    for f in range(n_features):
        weights[f] = np.bincount(bins[..., f].ravel(), missing.ravel(), minlength=weights.shape[1])
    return weights / inside.sum(), pairs / inside.sum()


def train_field(texts: list[list[bytes]], labels: list[int], steps: int = 300, rate: float = 0.05, page_lines: int = 60) -> LineField:
    """Fit a field to texts (lists of lines) whose lines all carry the text's label."""
    features = [line_features(lines[:page_lines]) for lines in texts]
    table = np.concatenate(features)
    # Bins follow the distinct values, or the many lines without a symbol would leave no bins for the others.
    edges = np.array([np.quantile(np.unique(column), np.arange(1, _BINS) / _BINS) for column in table.T])
    field = LineField(edges, np.zeros((len(edges), _BINS)), np.zeros((2, 2)))
    order = np.random.default_rng(7).permutation(len(texts))
    groups = [order[i : i + _PAGE_TEXTS] for i in range(0, len(order), _PAGE_TEXTS)]
    length = max(sum(len(features[i]) for i in g) for g in groups)
    bins = np.zeros((len(groups), length, len(edges)), np.int64)
    truth, inside = np.zeros((len(groups), length), np.int64), np.zeros((len(groups), length), bool)
    for page, group in enumerate(groups):
        rows = field.bins(np.concatenate([features[i] for i in group]))
        bins[page, : len(rows)], inside[page, : len(rows)] = rows, True
        truth[page, : len(rows)] = np.concatenate([np.full(len(features[i]), labels[i]) for i in group])
    parts = [field.weights, field.follow]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        for i, slope in enumerate(_gradient(field, bins, truth, inside)):
            slope = slope - 1e-4 * parts[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            parts[i] += rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
    return field


def fit_lines(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> LineField | None:
    """Learn from about ``per_class`` texts of either quality; None unless there are both.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 is good).
    """
    texts, marks, _ = labelled_texts(docs, labels, "quality", per_class)
    pages = [([line for line in t.split(b"\n") if line.strip(_SPACE)], y) for t, y in zip(texts, marks)]
    pages = [(lines, y) for lines, y in pages if lines]
    if len({y for _, y in pages}) < 2:
        return None
    return train_field([lines for lines, _ in pages], [y for _, y in pages])


def check_text(field: LineField | None, data: bytes) -> dict:
    """What the rules look at in one text; without a field all lines are content."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    share = 1.0 if lines else 0.0
    if lines and field is not None:
        content = viterbi(field.emissions(lines).tolist(), field.follow)
        share = sum(len(x.split()) for x in itertools.compress(lines, content)) / len(words)
    return {
        "n_words": len(words),
        "word_chars": len(data.translate(None, _NOT_COUNTED)),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "content_share": share,
    }


def check_lines(field: LineField | None, text: Column) -> Column:
    """Struct of counts and of the share of words in content lines.

    Words are what ASCII white space leaves. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in runs of
    three that occur at least twice. A null text has no words; without words
    ``content_share`` is 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        rows = [check_text(field, data or b"") for data in as_bytes(texts)]
        kinds = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("content_share", pa.float64())])
        return pa.array(rows, kinds)

    return F.arrow_udf(compute, CHECKED).asNondeterministic()(text)


def apply_rules(docs: DataFrame, field: LineField | None, text: str = "text", least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5, out: str = "rules") -> DataFrame:
    """``docs`` with a struct ``out``: the counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words, or with
    over ``most_repeated`` % of them in repeated runs. Others are kept if at
    least ``least_content`` of their words are in content lines.
    """
    found = docs.withColumn(out, check_lines(field, F.col(text)))
    counts = F.col(out)
    failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])
    return found.withColumn(out, counts.withField("base_failed", failed).withField("kept", ~failed & (counts["content_share"] >= least_content)))
