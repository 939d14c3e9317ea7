"""Benchmark passages inside documents, found by a prefix-filtered join.

Every benchmark item gives windows of ``window`` consecutive words (a shorter
item is one window). A document contains a window only if it contains the
window's rarest word, so the join needs that one word per window: the prefix
of the window once its words are ordered by rarity. The word's place in the
window fixes where the window would lie in the document. Places that do not
fit within the document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import HashIndex, as_bytes, hashed_words

# Benchmark text held by a task at a time. Larger benchmarks are joined in
# several blocks, one after the other.
BLOCK_CHARS = 8_000_000
# Candidate places verified at once.
_CHUNK = 200_000

HITS = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


class WindowIndex:
    """The windows of benchmark items, reachable by each window's rarest word."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        texts = [(name, hashed_words(text)[0]) for name, text in items]
        texts = [(name, words) for name, words in texts if len(words)]
        self.names = [name for name, _ in texts]
        self.words = np.concatenate([w for _, w in texts] + [np.zeros(window, np.uint64)])
        distinct, which, uses = np.unique(self.words, return_inverse=True, return_counts=True)
        uses = uses[which]
        start, offset, length, item = [], [], [], []
        at = 0
        for i, (_, words) in enumerate(texts):
            size = min(window, len(words))
            count = len(words) - size + 1
            views = np.lib.stride_tricks.sliding_window_view(uses[at : at + len(words)], size)
            start.append(at + np.arange(count))
            offset.append(views.argmin(axis=1))
            length.append(np.full(count, size))
            item.append(np.full(count, i))
            at += len(words)
        start, offset, length, item = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (start, offset, length, item))
        rarest = self.words[start + offset]
        order = np.argsort(rarest, kind="stable")
        self.start, self.offset, self.length, self.item = start[order], offset[order], length[order], item[order]
        self.prefix = HashIndex(rarest)
        self.first = np.append(np.searchsorted(rarest[order], self.prefix.keys), len(order))

    def search(self, words: np.ndarray) -> tuple[list[tuple[int, int]], list[str]]:
        """Merged spans of document words that lie in some window, and the items hit."""
        place, key = self.prefix.find(words)
        change, items = np.zeros(len(words) + 1, np.int64), set()
        many = self.first[key + 1] - self.first[key]
        ends = np.cumsum(many)
        for low in range(0, int(ends[-1]) if len(ends) else 0, _CHUNK):
            nth = np.arange(low, min(low + _CHUNK, ends[-1]))
            use = np.searchsorted(ends, nth, side="right")
            window = self.first[key[use]] + nth - (ends[use] - many[use])
            at = place[use] - self.offset[window]
            fits = (at >= 0) & (at + self.length[window] <= len(words))
            at, window = at[fits], window[fits]
            for step in range(self.window):  # most places fail at the first words
                same = (words[np.minimum(at + step, len(words) - 1)] == self.words[self.start[window] + step]) | (step >= self.length[window])
                at, window = at[same], window[same]
            np.add.at(change, at, 1)
            np.add.at(change, at + self.length[window], -1)
            items.update(np.unique(self.item[window]).tolist())
        inside = np.concatenate(([0], np.cumsum(change[:-1]) > 0, [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(inside))
        return list(zip(edges[0::2].tolist(), edges[1::2].tolist())), sorted({self.names[i] for i in items} - {None})


def _search(index: WindowIndex):
    def compute(texts: pa.Array) -> pa.Array:
        out = []
        for data in as_bytes(texts):
            words = hashed_words(data or b"")[0]
            spans, items = index.search(words)
            out.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": items})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(compute, HITS).asNondeterministic()


def _words_inside(parts: Column) -> Column:
    """Words covered by the union of possibly overlapping spans."""
    start = F.struct(F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(parts),
        start,
        lambda s, x: F.struct(
            F.greatest(s["reached"], x["end"]).alias("reached"),
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["reached"], x["start"]))).alias("n"),
        ),
        lambda s: s["n"],
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10, out: str = "hits"
) -> DataFrame:
    """``docs`` with a struct ``out``: n_words, n_hit, spans of hit words, items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z as
    a-z. A null text has no words, an item without words has no windows, and
    rows with the same item id count as one item. Items without an id are
    searched too: their words count in n_hit, but ``items`` cannot name them.
    A benchmark beyond ``BLOCK_CHARS`` characters is searched in blocks chosen
    by a hash of id and text. Each block reads the documents again, and only
    what it finds is stored.
    """
    usable = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_CHARS + 1

    def search(i: int) -> Column:
        rows = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == i).collect()
        items = sorted(((r["item"], r["text"].encode()) for r in rows), key=lambda x: (x[0] or "", x[1]))
        return _search(WindowIndex(items, window))(F.col(text))

    if n_blocks == 1:
        found, hits = docs.withColumn(out, search(0)), F.col(out)
    else:
        columns, row = docs.columns, f"{out}_row"
        numbered = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
        parts = None
        for i in range(n_blocks):
            part = numbered.select(row, search(i).alias("_part"))
            # The first block gives every row's words, the others only rows with hits.
            part = (part if i == 0 else part.where(F.size("_part.spans") > 0)).checkpoint()
            parts = part if parts is None else parts.unionByName(part)
        merged = parts.groupBy(row).agg(
            F.struct(
                F.max("_part.n_words").alias("n_words"),
                F.flatten(F.collect_list("_part.spans")).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("_part.items")))).alias("items"),
            ).alias(out)
        )
        found, hits = numbered.drop(out).join(merged, row).select(*[c for c in columns if c != out], out), F.col(out)
    counted = F.struct(hits["n_words"].alias("n_words"), _words_inside(hits["spans"]).alias("n_hit"), hits["spans"].alias("spans"), hits["items"].alias("items"))
    return found.withColumn(out, counted)
