"""Distributed row numbers and running totals against a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapfold.operators.sequence import global_row_number, running_total


def test_row_numbers_follow_the_global_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        ((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("v")
    )
    got = sorted((r["ord"], r["k"]) for r in global_row_number(df, ["k"]).collect())
    assert got == [(i + 1, i) for i in range(5000)]


def test_running_total_matches_cumulative_sum(spark):
    rows = [(i, (i * 37) % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v long").repartition(5)
    got = {r["k"]: r["total"] for r in running_total(df, ["k"], "v", "total").collect()}
    acc = 0
    for k, v in rows:
        acc += v
        assert got[k] == acc


def test_row_numbers_with_nulls_and_repeated_keys(spark):
    rows = [(None if i % 13 == 0 else i % 17, i % 4) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(6)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc()]
    got = sorted((r["ord"], r["k"], r["v"]) for r in global_row_number(df, order).collect())
    assert [o for o, _, _ in got] == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(k, v) for _, k, v in got] == expected
