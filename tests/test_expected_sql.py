"""Every query that has expected-result SQL equals it, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from snapfold.plans import clean, enrich, ingest, keys
from snapfold.plans import sql as expected_sql
from tests.support import assert_same_rows, duckdb_rows, spark_rows

_MODULES = [ingest, clean, enrich, keys]


def _query(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql.names())
def test_query_matches_expected_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    actual = spark_rows(_query(name)(spark, tables))
    expected = duckdb_rows(tables, expected_sql.load(name))
    assert_same_rows(actual, expected)
