"""Exact quantiles against plain sorting, over values that are hard to tell apart by their leading bits."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from snapfold.operators import quantiles

ODD = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, -5e-324, 1e308, -1e308, 1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0)]
PS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def plain(values, p):
    values = sorted(v for v in values if v is not None and not math.isnan(v))
    at = p * (len(values) - 1)
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high


def test_bits_sort_like_their_doubles():
    values = np.array(sorted({v for v in ODD if v is not None and not math.isnan(v)}))
    bits = quantiles.sortable_bits(values)
    assert (np.diff(bits.astype(object)) > 0).all()
    assert [quantiles._value_of(int(b)) for b in bits] == values.tolist()


@pytest.mark.parametrize("small", [3, 10_000])
def test_quantiles_match_plain_sorting(spark, monkeypatch, small):
    monkeypatch.setattr(quantiles, "_SMALL", small)  # few values left for the last pass: more passes
    rng = random.Random(9)
    n = 1001
    table = {
        "odd": [rng.choice(ODD) for _ in range(n)],
        "close": [1 + rng.randrange(50) * 2.0**-50 for _ in range(n)],
        "wide": [rng.choice([-1, 1]) * 10.0 ** rng.uniform(-12, 15) for _ in range(n)],
        "hot": [7.5] * (n - 5) + [None] * 3 + [1.0, 2.0],
        "none": [None] * n,
    }
    df = spark.createDataFrame(list(zip(*table.values())), ", ".join(f"`{c}` double" for c in table)).repartition(7)
    found = quantiles.exact_quantile_values(df, list(table), PS)
    expected = {(c, p): plain(v, p) for c, v in table.items() if c != "none" for p in PS}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == value or (math.isnan(value) and math.isnan(found[key])), key


def test_no_rows_and_no_columns_give_no_quantiles(spark):
    df = spark.createDataFrame([], "a double, b int")
    assert quantiles.exact_quantile_values(df, ["a", "b"], [0.5]) == {}
    assert quantiles.exact_quantile_values(df, [], [0.5]) == {}


def test_whole_numbers_are_read_as_doubles(spark):
    df = spark.createDataFrame([(i,) for i in (5, 1, 9, 9)], "a int")
    assert quantiles.exact_quantile_values(df, ["a"], [0.5]) == {("a", 0.5): 7.0}
