"""Physical plans: pushdown, pruning, top-k, no Python outside the workbook scan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from snapfold.operators import clean as C
from snapfold.operators import enrich as E
from snapfold.operators import keys as K
from snapfold.operators import rank as R
from snapfold.operators.upsert import stamp_batch, upsert_by_key
from snapfold.plans import common
from snapfold.plans.jobs import enriched_plan


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = _plan(C.filter_positive(common.coins(spark, tables)).select("id", "current_price"))
    assert "PushedFilters: [IsNotNull(current_price), GreaterThan(current_price,0.0)]" in plan
    assert "ReadSchema: struct<id:string,current_price:double>" in plan


def test_cleaning_and_upsert_run_without_python(spark, tables):
    coins = common.coins(spark, tables)
    batch = stamp_batch(common.landed_batch(common.snapshots(spark, tables)), "t")
    for df in (C.clean_table(coins), upsert_by_key(coins, batch), K.reconcile_keys(batch, coins)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_only_the_workbook_scan_uses_python(spark, tables):
    files = common.lookup_files(spark, tables)
    for kind in common.SCANNERS:
        plan = _plan(common.scan_lookup(files, kind))
        assert ("MapIn" in plan) == (kind == "project")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(E.enrich_from_sources(C.clean_table(common.coins(spark, tables)), common.lookups(files)))
    assert "MapIn" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scored, _ = enriched_plan(C.clean_table(common.coins(spark, tables)), files)
    assert "MapInPandas" not in _plan(scored)


def test_top_k_is_not_a_full_sort(spark, tables):
    coins = common.coins(spark, tables)
    top = R.top_k_by_rank(coins, ["market_cap_rank", "name", "id"], 10, then=["name"])
    assert "TakeOrderedAndProject" in _plan(top)
    scored = E.weighted_score(spark.createDataFrame(
        [("a", 1.0, 0.1, 3, 4)], "id string, risk_score double, sentiment_score double, github_commits_30d bigint, partnerships_count bigint"
    ))
    assert "TakeOrderedAndProject" in _plan(R.top_k_by_score(scored, ["id", "investment_score"]))
