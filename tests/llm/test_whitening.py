"""Whitened embeddings against a plain eigendecomposition, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfold.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"
UNUSABLE = [(900, None), (901, [1.0, None, 2.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [math.inf, 1.0, 1.0, 1.0, 1.0]), (904, []), (905, [1.0])]


def rows_of(matrix):
    return [(i, [float(v) for v in row]) for i, row in enumerate(matrix)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)


@pytest.fixture
def matrix():
    """Five dimensions far from the origin whose variances differ by a factor of 10^8; two depend on each other."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 5)) * [1000, 30, 3, 0.1, 0] + [5000, -7000, 3, 0, 0]
    base[:, 4] = 2.0
    base[7] = base[6]
    return base.astype(np.float32)


def test_components_match_a_plain_eigendecomposition(spark, matrix):
    df = frame(spark, rows_of(matrix) + UNUSABLE)
    model = whitening.fit_whitening(df)
    grid = np.floor(64 * matrix.astype(float)).astype(int) + 1_000_000
    assert model.n == len(grid) and model.sums == grid.sum(axis=0).tolist()

    covariance = np.cov(grid.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]  # the constant dimension gives no component
    assert np.allclose(model.eigenvalues, values, rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1, atol=1e-9)
    assert math.isclose(model.trace, np.trace(covariance), rel_tol=1e-12)
    assert model.identity_error < 1e-9

    found = df.withColumn("w", whitening.whiten(model, F.col("embedding"))).where("w is not null").collect()
    assert {r["vec_id"] for r in found} == set(range(len(grid))) and found[0]["n"] == "x"
    white = np.zeros((len(grid), 4))
    for r in found:
        away = [model.n * int(x) - s for x, s in zip(grid[r["vec_id"]], model.sums)]
        assert r["w"]["deviation"] == sum(a * a for a in away)
        white[r["vec_id"]] = r["w"]["whitened"]
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9


def test_a_deviation_beyond_64_bits_is_null(spark):
    model = whitening.fit_whitening(frame(spark, [(1, [1e9, 0.0]), (2, [-1e9, 1.0])]))
    found = frame(spark, [(1, [1e9, 0.0]), (2, [0.0, 0.5])]).select("vec_id", whitening.whiten(model, F.col("embedding")).alias("w")).orderBy("vec_id").collect()
    assert found[0]["w"]["deviation"] is None and found[1]["w"]["deviation"] is not None


@pytest.mark.parametrize("rows", [[], UNUSABLE[:4]])
def test_no_usable_vectors_give_no_model(spark, rows):
    assert whitening.fit_whitening(frame(spark, rows)) is None


@pytest.mark.parametrize("rows", [[(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]])
def test_equal_vectors_have_no_components(spark, rows):
    model = whitening.fit_whitening(frame(spark, rows))
    found = frame(spark, rows).select(whitening.whiten(model, F.col("embedding")).alias("w")).collect()
    assert [(r["w"]["deviation"], r["w"]["whitened"]) for r in found] == [(0, [])] * len(rows)


def test_the_most_frequent_length_counts(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 0.0]), (3, [5.0]), (4, [7.0]), (5, [1.0, 1.0, 1.0])]
    assert len(whitening.fit_whitening(frame(spark, rows)).sums) == 2


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_small_eigenvalues_keep_their_precision(size):
    rng = np.random.default_rng(size)
    scale = 10.0 ** -np.arange(size).clip(0, 9)
    turned = rng.normal(size=(3 * size + 3, size)) @ np.diag(scale)
    values, vectors = whitening.principal_components(turned.T @ turned)
    exact = np.linalg.svd(turned, compute_uv=False) ** 2
    assert np.allclose(values, exact, rtol=1e-8)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-8)
