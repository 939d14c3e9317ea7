"""Phrases whose words occur together far more often than apart, per language.

Every word of a text starts one window: itself and the next four words, padded
with nulls where a piece of text ends. Only these longest windows are counted.
Rolling the counts up over (lang, w1, .. w5) sums them over ever shorter
beginnings, which gives the exact frequency of every phrase of one to five
words, and of each language's words in all, without listing shorter phrases.

A phrase can be frequent only if each word pair and triple in it is. So hashed
pairs are counted first, then triples made of frequent pairs, and a window ends
where a rare one begins. The frequent ones are kept as bitmaps of fixed size.
Where two share a bit a window stays longer than it must, which costs time but
changes no count.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.llm.text import as_bytes, blocks, mix

LONGEST = 5
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
# Lower-cases A-Z, and turns every byte that ends a piece into a full stop.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_STOP = re.compile(rb"\.")
# Bytes of text that a task cuts into words at a time.
_GROUP_BYTES = 2 << 20
# Windows of two and of three words are filtered; of longer ones few are left.
_FILTERED_SIZES = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(lang, distinct words, word numbers in text order) for groups of whole pieces.

    Number 0 is the end of a piece. Texts of a language are taken together
    while they are short, and a long text is cut between pieces.
    """
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}

    def words(lang: str) -> tuple[str, list[bytes], np.ndarray]:
        size.pop(lang)
        found = b" ".join([b".", *waiting.pop(lang), b"."]).replace(b".", b" . ").split()
        first = np.fromiter(map({}.setdefault, found, itertools.count()), np.int64, len(found))
        distinct, ids = np.unique(first, return_inverse=True)
        return lang, [found[i] for i in distinct], ids

    for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
        for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            for block in blocks((text or b"").translate(_PLAIN), _GROUP_BYTES, _STOP):
                waiting.setdefault(lang, []).extend((block, b"."))
                size[lang] = size.get(lang, 0) + len(block)
                if size[lang] >= _GROUP_BYTES:
                    yield words(lang)
    for lang in list(waiting):
        yield words(lang)


class WindowFilter:
    """Which windows of two words, three words and so on may be frequent.

    Each size has a bitmap of 2**bits bits, in which the hash of every frequent
    window of that size sets one bit.
    """

    def __init__(self, bits: int, bitmaps: list[np.ndarray] | None = None):
        self.bits = bits
        self.bitmaps = bitmaps or []

    def apply(self, lang: str, distinct: list[bytes], ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Where windows of each known size may be frequent, and hashes of the next longer ones whose parts may be."""
        import xxhash

        seed = xxhash.xxh32_intdigest(lang.encode())
        words = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))[ids]
        hashes, fits, known = words, ids > 0, []
        for size, bitmap in enumerate([*self.bitmaps, None], 2):
            hashes = mix(hashes[:-1] * _FACTOR + words[size - 1 :])
            fits = fits[:-1] & fits[1:]
            if bitmap is not None:
                place = hashes >> np.uint64(64 - self.bits)
                fits &= (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
                known.append(fits)
        return known, hashes[fits]

    def add_size(self, texts: DataFrame, least: int) -> None:
        """Count the next longer windows and keep a bitmap of the frequent ones."""
        shared, bits = texts.sparkSession.sparkContext.broadcast(self.bitmaps), self.bits  # plain arrays: executors may lack this package

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = WindowFilter(bits, shared.value)
            for group in _word_groups(batches):
                found, n = np.unique(known.apply(*group)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["window", "n"])

        frequent = texts.mapInArrow(count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        place = F.shiftrightunsigned("window", 64 - self.bits)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        rows = frequent.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
        bitmap = np.zeros(1 << (self.bits - 6), np.int64)
        bitmap[rows["word"].to_numpy()] = rows["set"].to_numpy()
        self.bitmaps.append(bitmap.view(np.uint64))


def lead_windows(texts: DataFrame, known: WindowFilter) -> DataFrame:
    """(lang, w1 .. w5, n): longest windows, counted within each group of texts."""
    shared, bits = texts.sparkSession.sparkContext.broadcast(known.bitmaps), known.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = WindowFilter(bits, shared.value)
        for lang, distinct, ids in _word_groups(batches):
            steps = [np.append(fits, np.zeros(2 * LONGEST, bool)) for fits in rare.apply(lang, distinct, ids)[0]]
            start = np.flatnonzero(steps[0])
            single = np.bincount(ids[(ids > 0) & ~steps[0][: len(ids)]], minlength=len(distinct))
            columns, rank, open_ = [ids[start]], ids[start], np.ones(len(start), bool)
            for step in range(1, LONGEST):
                size = min(step - 1, len(steps) - 1)  # the longest known window that ends with this word
                open_ = open_ & steps[size][start + step - 1 - size]
                columns.append(np.where(open_, ids[np.minimum(start + step, len(ids) - 1)], 0))
                _, rank = np.unique(rank * len(distinct) + columns[-1], return_inverse=True)
            _, first, n = np.unique(rank, return_index=True, return_counts=True)
            alone = np.flatnonzero(single)
            names = pa.array(distinct, pa.binary()).cast(pa.string())
            out = [pa.array([lang]).take(pa.array(np.zeros(len(alone) + len(first), np.int64)))]
            for i, column in enumerate(columns):
                chosen = np.concatenate([alone if i == 0 else np.zeros(len(alone), np.int64), column[first]])
                out.append(names.take(pa.array(chosen, mask=chosen == 0)))
            out.append(pa.array(np.concatenate([single[alone], n])))
            yield pa.RecordBatch.from_arrays(out, names=["lang", *WORDS, "n"])

    return texts.mapInArrow(count, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(texts: DataFrame, least: int, bits: int = 26) -> DataFrame:
    """(lang, size, phrase, f) for phrases with f >= ``least``; size 0 holds each language's words in all.

    ``texts`` has lang (not null) and text. Written to the checkpoint folder.
    """
    known = WindowFilter(bits)
    for _ in range(_FILTERED_SIZES):
        known.add_size(texts, least)
    windows = lead_windows(texts, known)
    # Equal windows meet before the roll-up, which copies every row once per size.
    distinct = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    rolled = distinct.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # A roll-up to k words has level 2**(5 - k) - 1. Its last word is null if the windows ended before.
    size = sum((F.when(F.col("level") < (1 << (LONGEST - k)), 1).otherwise(0) for k in range(1, LONGEST + 1)), F.lit(0))
    return (
        rolled.withColumn("size", size)
        .where(F.col("level") < (1 << LONGEST))
        .withColumn("phrase", F.concat_ws(" ", *WORDS))
        .where((F.col("size") == 0) | ((F.col("f") >= least) & (F.size(F.array_compact(F.array(*WORDS))) == F.col("size"))))
        .select("lang", "size", "phrase", "f")
        .checkpoint()
    )


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact beyond 64 bits."""
    whole = "decimal(18,0)"
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a.cast(whole) * n.cast("decimal(16,0)"), left.cast(whole) * right.cast(whole))


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for every phrase of two or more words in ``counts``.

    A phrase is cut after each of its words but the last. Its lowest-scoring
    cut counts, the first of equal ones.
    """
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    parts = counts.where("size > 0").select("lang", "phrase", "f")
    words = F.split("phrase", " ")
    cuts = (
        counts.where("size > 1")
        .select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"), F.array_join(F.slice("words", F.col("k") + 1, LONGEST), " ").alias("tail"))
    )
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .join(totals, "lang")
    )
    best = F.min(F.struct(_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r", "a", "n"))
    return scored.groupBy("lang", "phrase").agg(best.alias("b")).select("lang", "phrase", "b.a", "b.l", "b.r", "b.n", "b.score")


def without_parts(counts: DataFrame, scored: DataFrame, percent: int = 100) -> DataFrame:
    """``scored`` without phrases that lie in a longer one at least ``percent`` % as frequent.

    It is enough to look one word further: a phrase between two others is at
    least as frequent as the longer one.
    """
    words = F.split("phrase", " ")
    inner = F.explode(F.array(F.slice(words, 1, F.col("size") - 1), F.slice(words, 2, F.col("size") - 1)))
    longer = (
        counts.where("size > 2").select("lang", "f", inner.alias("inner"))
        .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("f").alias("longer"))
    )
    return scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to five words, best first.

    A text is cut at full stops, commas, semicolons, colons, exclamation and
    question marks and line ends; words are what spaces and tabs leave, with
    A-Z as a-z. A null text has no words, and rows without a language count as
    ``und``. Repeated rows count each time. Ties in score go to the more
    frequent phrase, then to the first in byte order. Output: lang, rank,
    phrase, a (its frequency), l and r (those of its parts), n (the language's
    words) and score.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = phrase_counts(texts, least)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so its best are first sought in 64 parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    found = (
        without_parts(counts, score_phrases(counts))
        .withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= top)
    )
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
