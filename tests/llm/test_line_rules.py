"""Counting rules against plain counts, the line labeller against all labelings, and held-out texts."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfold.llm import line_rules, queries
from snapfold.llm.text import training_rows


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside))


def made_up_texts():
    """Random texts with repeats, odd spaces and characters of several bytes."""
    rng = random.Random(5)
    words = ["a", "b", "c#", "é", "漢字", "<b>", " ", " x", "\x1c", "😀"]
    spaces = [" ", " ", "\n", "\n", "\t", "\r\n", "\v", "\f", "  "]
    return ["".join(rng.choice(words) + rng.choice(spaces) for _ in range(rng.randrange(60))) for _ in range(200)] + [None, "", " \n ", "a a a a", "x\nx\nx"]


def test_counts_match_plain_counts(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = line_rules.apply_rules(df, None).orderBy("doc_id").collect()
    assert [tuple(r["rules"][:5]) for r in rows] == [plain_counts(t) for t in texts]
    for r in rows:
        n, repeated = r["rules"]["n_words"], r["rules"]["n_repeat_words"]
        assert r["rules"]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert r["rules"]["kept"] == (not r["rules"]["base_failed"])  # without a field all lines are content


def labelings(emissions, follow):
    """(labels, weight) of every possible labeling."""
    for labels in itertools.product((0, 1), repeat=len(emissions)):
        yield labels, sum(e for e, y in zip(emissions, labels) if y) + sum(follow[a, b] for a, b in itertools.pairwise(labels))


def test_viterbi_finds_the_best_of_all_labelings():
    rng = np.random.default_rng(1)
    for length in [1, 2, 3, 8] * 20:
        emissions, follow = rng.normal(size=length) * 2, rng.normal(size=(2, 2))
        found = line_rules.viterbi(emissions.tolist(), follow)
        assert tuple(found.astype(int)) == max(labelings(emissions, follow), key=lambda x: x[1])[0]


def test_gradient_matches_the_likelihood_over_all_labelings():
    rng = np.random.default_rng(2)
    field = line_rules.LineField(np.zeros((2, 2)), rng.normal(size=(2, 3)), rng.normal(size=(2, 2)))
    bins, labels = rng.integers(0, 3, (3, 5, 2)), rng.integers(0, 2, (3, 5))
    lengths = [5, 1, 3]
    inside = np.arange(5) < np.array(lengths)[:, None]

    def likelihood():
        total = 0.0
        for page, n in enumerate(lengths):
            emissions = field.weights[[0, 1], bins[page, :n]].sum(axis=1)
            weights = dict(labelings(emissions, field.follow))
            total += weights[tuple(labels[page, :n])] - np.logaddexp.reduce(list(weights.values()))
        return total / inside.sum()

    for part, slope in zip((field.weights, field.follow), line_rules._gradient(field, bins, labels, inside)):
        for at in np.ndindex(part.shape):
            part[at] += 1e-5
            above = likelihood()
            part[at] -= 2e-5
            below = likelihood()
            part[at] += 1e-5
            assert abs((above - below) / 2e-5 - slope[at]) < 1e-7


def test_verdicts_on_texts_not_learned_from(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = queries.table(spark, folder, "labels")
    labels = labels.where(~training_rows(labels))
    rows = queries.quality_rules(spark, folder).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r["quality"]: r["kept"] for r in rows}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_content_between_boilerplate_is_told_apart(spark, data_dir):
    """Lines of a good and a bad text in one page get different labels."""
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels")
    field = line_rules.fit_lines(docs, labels)
    held = docs.join(labels.where(~training_rows(labels)), "doc_id").where("length(text) between 500 and 5000").orderBy("doc_id").collect()
    good = [r["text"].encode() for r in held if r["quality"] == 1][:40]
    bad = [r["text"].encode() for r in held if r["quality"] == 0][:40]
    right = []
    for a, b in zip(good, bad):
        shares = [line_rules.check_text(field, x)["content_share"] for x in (a, b, b + b"\n" + a)]
        right.append(shares[0] > 0.5 > shares[1] and 0.05 < shares[2] < 0.95)
    assert np.mean(right) > 0.9


@pytest.mark.parametrize("rows", [[], [(1, 1)]])
def test_too_few_labels_give_no_field(spark, rows):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert line_rules.fit_lines(docs, spark.createDataFrame(rows, "doc_id long, quality int")) is None
