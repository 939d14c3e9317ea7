"""Licence notices in documents, by Dice similarity of word bigrams.

Texts and templates are reduced to words. A passage matches a template when
2 x shared bigrams / (bigrams of both) reaches the threshold. That bounds the
size of a passage from both sides and the number of bigrams it must share. So
a template is compared only where enough of its bigrams lie close together.
Notices of related licences differ in a word or two, so a passage must also
have the same telling words as the template: version, Lesser, NoDerivatives.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.llm.notices import GENERAL, TELLING, TEMPLATES
from snapfold.llm.text import HashIndex, as_bytes, hashed_words

MATCHES = "array<struct<license:string,start:long,end:long,similarity:double>>"


def bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]


class TemplateIndex:
    """Templates prepared for scanning at one threshold; ``general`` ones count only where no other matches."""

    def __init__(self, templates: dict[str, list[str]], threshold: float, general: dict[str, list[str]] | None = None):
        self.threshold = threshold
        meanings = {int(hashed_words(word.encode())[0][0]): meaning for word, meaning in TELLING.items()}
        self.telling = HashIndex(np.array(list(meanings), np.uint64))
        self.meanings = [meanings[int(key)] for key in self.telling.keys]
        self.templates = []  # (general, licence, bigrams, telling words)
        for rank, group in enumerate((templates, general or {})):
            for name, texts in group.items():
                for words in (hashed_words(t.encode())[0] for t in texts):
                    if len(words) > 1:
                        self.templates.append((rank, name, bigrams(words), self._told(words)[1]))
        self.index = HashIndex(np.concatenate([t[2] for t in self.templates] or [np.zeros(0, np.uint64)]))
        self.owns = np.array([np.isin(self.index.keys, t[2]) for t in self.templates], bool).reshape(len(self.templates), -1).T
        self.needed = np.array([self._needed(len(t[2])) for t in self.templates], np.int64)

    def _told(self, words: np.ndarray) -> tuple[list[int], list[str]]:
        """Places of the telling words, and what they stand for."""
        places, keys = self.telling.find(words)
        return places.tolist(), [self.meanings[k] for k in keys.tolist()]

    def _needed(self, size: int) -> int:
        """Bigrams that a passage must share with a template of ``size`` to reach the threshold."""
        return int(np.ceil(size * self.threshold / (2 - self.threshold) - 1e-9))

    def _best(self, grams: np.ndarray, template: np.ndarray, places: np.ndarray) -> list[tuple[float, int, int]]:
        """Passages similar enough to one template, given where its bigrams occur."""
        t, size = self.threshold, len(template)
        longest = int(size * (2 - t) / t)  # a longer passage cannot reach the threshold
        needed = self._needed(size)
        first = np.flatnonzero(places[needed - 1 :] - places[: len(places) - needed + 1] < longest) if len(places) >= needed else []
        have, found = Counter(template.tolist()), []
        for i in first:
            left, shared = have.copy(), 0
            for place in places[i : np.searchsorted(places, places[i] + longest)]:
                gram = int(grams[place])
                if left[gram] > 0:
                    left[gram] -= 1
                    shared += 1
                    length = int(place - places[i]) + 1
                    score = 2 * shared / (size + length)
                    if score >= t:
                        found.append((score, int(places[i]), int(place) + 2))
        return found

    def scan(self, words: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Non-overlapping matches (licence, first word, word after the last, similarity), best first where they compete."""
        if len(words) < 2:
            return []
        grams = bigrams(words)
        places, keys = self.index.find(grams)
        seen, times = np.unique(keys, return_counts=True)
        found = []
        told_at, told = self._told(words) if len(seen) else ([], [])
        for owner in np.flatnonzero(times @ self.owns[seen] >= self.needed) if len(seen) else ():
            rank, name, template, telling = self.templates[owner]
            for score, start, end in self._best(grams, template, places[self.owns[keys, owner]]):
                if told[bisect_left(told_at, start) : bisect_left(told_at, end)] == telling:
                    found.append((rank, -score, start - end, start, end, name))
        taken, out = np.zeros(len(words), bool), []
        for _, score, _, start, end, name in sorted(found):
            if not taken[start:end].any():
                taken[start:end] = True
                out.append((name, start, end, -score))
        return sorted(out, key=lambda m: m[1])


def find_licenses(text: Column, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.8, general: dict[str, list[str]] = GENERAL) -> Column:
    """Licence passages of a text column: array of (license, start, end, similarity), in text order.

    ``start`` and ``end`` count words. Null, empty and one-word texts have none.
    A notice that leaves the version or variant open is named after its family
    in ``general``, such as GPL or BSD.
    """
    index = TemplateIndex(templates, threshold, general)

    def compute(texts: pa.Array) -> pa.Array:
        fields = ("license", "start", "end", "similarity")
        out = [[dict(zip(fields, m)) for m in index.scan(hashed_words(x or b"")[0])] for x in as_bytes(texts)]
        kind = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return F.arrow_udf(compute, MATCHES).asNondeterministic()(text)
