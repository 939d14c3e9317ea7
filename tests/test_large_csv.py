"""CSV files cut into small splits give back exactly what was written."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from snapfold.sources.large_csv import read_large_csv
from snapfold.storage import CSV_OPTIONS

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("note", T.StringType())])
# Made-up fields that a reader may stumble over.
FIELDS = [None, "", " edge ", "N/A", "a,b", 'say "hi"', '"', '""', "two\nlines", "\n", "\n\n,\"\n", "\\", "\\n", "漢字 \U0001F600", "\r\n", "tab\t", "x" * 300, "line\n" * 60, "plain", "plain"]


@pytest.fixture
def small_splits(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_records_survive_any_cut(spark, scratch_dir, small_splits, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice(FIELDS), rng.choice([None, 0.1, 1e-10, float("inf"), 3.0]), rng.choice(FIELDS)) for i in range(150)]
    rows += rows[:5]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{scratch_dir}/csv")
    found = read_large_csv(spark, f"{scratch_dir}/csv", SCHEMA)
    assert spark.read.text(f"{scratch_dir}/csv").rdd.getNumPartitions() > 20
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, rows))


def test_each_file_has_its_own_header_and_line_ends(spark, scratch_dir, small_splits):
    import os

    os.makedirs(f"{scratch_dir}/in")
    files = {"a.csv": 'id,text,other\r\n1,"x\r\ny",z\r\n\r\n2,b,\r\n', "b.csv": '﻿text,id\n"c",3\n,4', "empty.csv": ""}
    for name, body in files.items():
        with open(f"{scratch_dir}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(body)
    found = read_large_csv(spark, f"{scratch_dir}/in", SCHEMA).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, "x\r\ny", None, None), (2, "b", None, None), (3, "c", None, None), (4, None, None, None)]
