"""Helpers shared by the text operators: word hashes, sampling, worker caches."""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are hashed in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEPARATOR = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
_ODD = 0x9E3779B97F4A7C15


def worker_cache(name: str, make: Callable[[], object]):
    """An object that one Python process makes once and keeps between tasks.

    Task code is unpickled afresh for every task, so its own globals cannot
    carry a word cache from one task to the next.
    """
    module = sys.modules.setdefault("snapfold_worker", types.ModuleType("snapfold_worker"))
    if name not in module.__dict__:
        module.__dict__[name] = make()
    return module.__dict__[name]


def _powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers 0 .. n - 1, modulo 2**64."""
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hash_tables(n: int = 2 * BLOCK_BYTES) -> dict[str, np.ndarray]:
    """What hashing blocks of up to ``n`` bytes needs."""
    rng = np.random.default_rng(20240611)
    letters = rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    return {
        "letters": letters[np.frombuffer(LOWER, np.uint8)],
        "power": _powers(_ODD, n),
        "inverse": _powers(pow(_ODD, -1, 1 << 64), n),
        "is_word": np.array([not _SEPARATOR.match(bytes([b])) for b in range(256)]),
    }


def blocks(data: bytes, size: int = BLOCK_BYTES, separator: re.Pattern = _SEPARATOR) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, each ending at a separator.

    A run without a separator stays whole, however long it is.
    """
    if len(data) <= size:
        yield data
        return
    at = 0
    while at < len(data):
        found = separator.search(data, at + size)
        end = found.end() if found else len(data)
        yield data[at:end]
        at = end


def word_bounds(codes: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of word bytes."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = is_word[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashed_words(data: bytes, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """64-bit hashes of a text's words in order, and of the words' prefixes.

    A word is a run of digits, letters and non-ASCII bytes; A-Z count as a-z.
    Every prefix length gives one array over the words that are longer. The
    hash of any span is a difference of prefix sums, so the words cost one
    pass over the bytes however many lengths are asked for.
    """
    usual = worker_cache("hash_tables", _hash_tables)
    words, heads = [], [[] for _ in prefixes]
    for block in blocks(data):
        codes = np.frombuffer(block, np.uint8)
        t = usual if len(codes) < len(usual["power"]) else _hash_tables(len(codes) + 1)
        start, end = word_bounds(codes, t["is_word"])
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(t["letters"][codes] * t["power"][: len(codes)], out=sums[1:])
        words.append(mix((sums[end] - sums[start]) * t["inverse"][start]))
        for out, length in zip(heads, prefixes):
            long = start[end - start > length]
            out.append(mix((sums[long + length] - sums[long]) * t["inverse"][long] + np.uint64(length)))
    return np.concatenate(words), [np.concatenate(h) for h in heads]


class HashIndex:
    """Exact lookup of 64-bit hashes, with a small table that rules out most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are keys, and which key each one is."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def as_bytes(column) -> list[bytes | None]:
    """The values of an Arrow string column as UTF-8 bytes."""
    import pyarrow as pa

    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def training_rows(rows: DataFrame, key: str = "doc_id") -> Column:
    """True for rows a model may learn from: two thirds, chosen by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 != 1


def labelled_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id", max_classes: int = 500) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each label value, and the rows each value has.

    Rows are chosen by a hash of their key, so the sample is the same on every
    run and at most ``per_class`` x ``max_classes`` rows are expected. Rows
    without a label are left out, and so are labels beyond the ``max_classes``
    most frequent ones.
    """
    counts = {
        r[label]: r["count"]
        for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    }
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(label).isNotNull() & (draw < share)), counts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 100_000) -> tuple[list[bytes], list[int], dict]:
    """Texts and labels to learn from, and how many training rows have each label.

    ``docs`` has doc_id and text, ``labels`` has doc_id and ``label`` (0 or 1).
    Labels are sampled before they meet the texts. The sample is at most about
    two times ``per_class`` ids, so it is broadcast and no text is shuffled.
    Texts over ``max_chars`` are not learned from, which bounds the driver's
    memory.
    """
    known = labels.where(training_rows(labels)).select("doc_id", F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    sample, counts = labelled_sample(known, "_label", per_class)
    short = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = short.join(F.broadcast(sample.groupBy("doc_id").agg(F.max("_label").alias("_label"))), "doc_id").collect()
    rows = sorted((r["doc_id"], r["_label"], r["text"]) for r in rows)
    return [t.encode() for _, _, t in rows], [y for _, y, _ in rows], counts
