"""Language identification by a byte convolutional network.

A text is read in windows of fixed length. Filters two, three and four bytes
wide slide over a window, the strongest response of each filter is kept, and a
softmax layer scores the languages. A document gets the mean of its windows'
probabilities. For applying a trained network, neighbouring bytes are looked
up in pairs, so a filter costs one or two table reads per place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import LOWER, as_bytes, labelled_sample

WINDOW = 256
FILTERS = 16
SYMBOLS = 128
# Windows scored at once.
_BATCH = 64


def _symbols() -> np.ndarray:
    """Byte values to 128 symbols: letters a-z, one for other ASCII, and the bytes of other scripts."""
    out = np.zeros(256, np.int64)
    for b in range(256):
        low = LOWER[b]
        if 97 <= low <= 122:
            out[b] = low - 96
        elif 0x80 <= b < 0xC0:
            out[b] = 32 + b - 0x80
        elif b >= 0xC0:
            out[b] = 96 + b % 32
    return out


def windows(data: bytes, symbols: np.ndarray) -> np.ndarray:
    """A text's windows as symbols (n, WINDOW), the last one filled up with separators."""
    codes = symbols[np.frombuffer(data, np.uint8)]
    count = max(1, -(-len(codes) // WINDOW))
    out = np.zeros((count, WINDOW), np.int64)
    out.ravel()[: len(codes)] = codes
    return out


def _spread_windows(data: bytes, most: int) -> bytes:
    """Up to ``most`` whole windows from all over a text, one after the other."""
    count = max(1, -(-len(data) // WINDOW))
    chosen = range(count) if count <= most else np.linspace(0, count - 2, most).astype(int)
    return b"".join(data[i * WINDOW : (i + 1) * WINDOW] for i in chosen)


@dataclass
class Network:
    """Filter weights by width, the output layer, and the languages it tells apart."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, SYMBOLS, FILTERS)
    layer: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Responses to byte pairs: all widths' first two bytes, then the rest of widths 3 and 4."""
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(SYMBOLS * SYMBOLS, FILTERS)
        two, three, four = self.filters[2], self.filters[3], self.filters[4]
        first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        return first.astype(np.float32), three[2].astype(np.float32), pair(four[2], four[3]).astype(np.float32)


def _responses(net_tables, seen: np.ndarray) -> np.ndarray:
    """Every filter's strongest response in each window."""
    first, third, rest = net_tables
    pairs = seen[:, :-1] * SYMBOLS + seen[:, 1:]
    out = np.take(first, pairs[:, :-2], axis=0)
    out[:, :, FILTERS : 2 * FILTERS] += np.take(third, seen[:, 2:-1], axis=0)
    out[:, :, 2 * FILTERS :] += np.take(rest, pairs[:, 2:], axis=0)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(texts: list[bytes], labels: list[str], epochs: int = 6, rate: float = 0.05, batch: int = 32) -> Network:
    """Train filters and output layer on all windows of labelled texts by stochastic gradient descent."""
    rng = np.random.default_rng(11)
    languages = sorted(set(labels))
    symbols = _symbols()
    found = [windows(t, symbols) for t in texts]
    x = np.concatenate(found) if found else np.zeros((0, WINDOW), np.int64)
    y = np.repeat([languages.index(v) for v in labels], [len(f) for f in found]).astype(int)
    net = Network(
        languages, {w: rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)) for w in (2, 3, 4)}, rng.normal(0, 0.1, (3 * FILTERS, len(languages))), np.zeros(len(languages))
    )
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(x))
        for low in range(0, len(order), batch):
            at = order[low : low + batch]
            seen = x[at]
            places, peaks = [], []
            for w, f in net.filters.items():
                response = sum(f[j][seen[:, j : WINDOW - w + 1 + j]] for j in range(w))
                places.append(response.argmax(axis=1))
                peaks.append(np.take_along_axis(response, places[-1][:, None, :], axis=1)[:, 0])
            pooled = np.concatenate(peaks, axis=1)
            error = _softmax(pooled @ net.layer + net.bias)
            error[np.arange(len(at)), y[at]] -= 1
            back = error @ net.layer.T
            net.layer -= step * pooled.T @ error / len(at)
            net.bias -= step * error.mean(axis=0)
            row = np.arange(len(at))[:, None]
            for n, (w, f) in enumerate(net.filters.items()):
                for j in range(w):  # only the strongest place of each filter learns
                    np.add.at(f[j], (seen[row, places[n] + j], np.arange(FILTERS)[None, :]), -step * back[:, n * FILTERS : (n + 1) * FILTERS])
    return net


def identify(net: Network, texts: list[bytes | None]) -> tuple[list[int], list[float]]:
    """Number and probability of each text's likeliest language, from all its windows."""
    symbols, tables = _symbols(), net.tables()
    total, count = np.zeros((len(texts), len(net.languages))), np.zeros(len(texts))
    waiting, owner, size = [], [], 0

    def flush():
        seen, own = np.concatenate(waiting), np.repeat([o for o, _ in owner], [n for _, n in owner])
        for low in range(0, len(seen), _BATCH):
            chance = _softmax(_responses(tables, seen[low : low + _BATCH]).max(axis=1) @ net.layer + net.bias)
            np.add.at(total, own[low : low + _BATCH], chance)
            np.add.at(count, own[low : low + _BATCH], 1)

    for i, data in enumerate(texts):
        data = data or b""
        for low in range(0, max(len(data), 1), WINDOW * 4096):
            part = windows(data[low : low + WINDOW * 4096], symbols)
            waiting.append(part)
            owner.append((i, len(part)))
            size += len(part)
            if size >= 4096:
                flush()
                waiting, owner, size = [], [], 0
    if size:
        flush()
    mean = total / np.maximum(count, 1)[:, None]
    return mean.argmax(axis=1).tolist(), np.clip(mean.max(axis=1), 0, 1).tolist()


def fit_language(rows: DataFrame, per_language: int = 1200, text: str = "text", lang: str = "lang", per_text: int = 3) -> Network:
    """Network from rows (doc_id, text, lang), about ``per_language`` of each language.

    Of each text at most ``per_text`` windows reach the driver, under a kilobyte
    by default. Rows without text or language are not learned from.
    """

    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([_spread_windows(x, per_text) for x in as_bytes(texts)], pa.binary())

    sample, _ = labelled_sample(rows, lang, per_language)
    seen = sample.where(F.length(text) > 0).select("doc_id", lang, F.arrow_udf(cut, "binary")(text).alias("seen"))
    got = sorted((r["doc_id"], r[lang], bytes(r["seen"])) for r in seen.collect())
    return fit([t for _, _, t in got], [v for _, v, _ in got])


def language(net: Network, text: Column) -> Column:
    """Struct (lang, score); lang is ``und`` with score 0 where the text is null or has no letter."""

    def compute(texts: pa.Array) -> pa.Array:
        if not net.languages:
            best, score = [None] * len(texts), [0.0] * len(texts)
        else:
            numbers, score = identify(net, as_bytes(texts))
            best = [net.languages[n] for n in numbers]
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(compute, "struct<lang:string,score:double>").asNondeterministic()(text)
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(known & found["lang"].isNotNull(), found).otherwise(none)
