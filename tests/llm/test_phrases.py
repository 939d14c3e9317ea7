"""Phrase mining against a version that counts every n-gram by itself."""

from __future__ import annotations

import collections
import random
import re

import pytest

from snapfold.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(rows, least, top):
    """All phrases counted one by one, with whole numbers of any size."""
    f = collections.defaultdict(collections.Counter)
    n = collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    f[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = set()
        for q, many in candidates.items():
            for size in range(2, len(q)):
                inside |= {q[i : i + size] for i in range(len(q) - size + 1) if many >= counts[q[i : i + size]]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_texts(seed, n=150):
    """Random texts over few words, so that phrases repeat; some words hold odd characters."""
    rng = random.Random(seed)
    words = ["Ab", "ab", "É", "é", "c#", " ", "漢字", "x\x1fy", "d", "e", "f"]
    ends = [" ", " ", "  ", "\t", " ", ". ", ",", "\n", "\r\n", " ;", "\x0b"]
    set_phrase = "one two three four five six "
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(1, 30))) + set_phrase * rng.randrange(3) for _ in range(n)]
    rows = [(t, rng.choice(["en", "en", "en", "de", None])) for t in texts]
    return rows + rows[:20] + [(None, "en"), ("", "en"), (" \t. ,", "fr"), (None, None), ("alone", "und")]


def mined(spark, rows, **options):
    df = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in phrases.mine_phrases(df, **options).collect())


@pytest.mark.parametrize(("seed", "least", "top"), [(1, 5, 2000), (2, 3, 2000), (3, 8, 7)])
def test_phrases_match_a_count_of_every_ngram(spark, seed, least, top):
    rows = made_up_texts(seed)
    expected = brute_force(rows, least, top)
    assert len(expected) > 10
    assert mined(spark, rows, least=least, top=top) == expected


def test_a_full_bitmap_changes_no_count(spark):
    rows = made_up_texts(4, 60)
    df = spark.createDataFrame([(lang or "und", t) for t, lang in rows], "lang string, text string")
    counts = [sorted(map(tuple, phrases.phrase_counts(df, 4, bits).collect())) for bits in (6, 26)]
    assert counts[0] == counts[1]


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_GROUP_BYTES", 50)  # tasks read the value that the function was pickled with
    rows = [("one two three four five. " * 40 + "one two three four five " * 40, "en")]
    groups = list(phrases._word_groups(iter([spark.createDataFrame([(b, a) for a, b in rows], "lang string, text string").toArrow().to_batches()[0]])))
    assert len(groups) > 5
    assert sum(int((ids > 0).sum()) for _, _, ids in groups) == 400
    assert mined(spark, rows, least=40) == brute_force(rows, 40, 2000)


def test_no_texts_give_no_phrases(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(None, None), ("", "en")]) == []


def test_scores_are_exact_beyond_64_bits(spark):
    big = {"a": 3_000_000_000_017, "b": 2_999_999_999_999, "a b": 2_500_000_000_003}
    n = 9_000_000_000_000_001
    rows = [("en", 0, "", n)] + [("en", len(p.split()), p, f) for p, f in big.items()]
    found = phrases.score_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, f long")).collect()
    assert found[0]["score"] == 1000 * big["a b"] * n // (big["a"] * big["b"])
