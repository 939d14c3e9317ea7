"""Audit sections agree with the queries they summarise; approximate results stay in bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.operators import clean as C
from snapfold.operators import profile as P
from snapfold.plans import clean as plan_clean
from snapfold.plans import common
from snapfold.plans import enrich as plan_enrich
from snapfold.plans import ingest as plan_ingest


def _audit(df):
    return {(r["section"], r["metric"]): (r["value"], r["detail"]) for r in df.collect()}


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_clean_audit_sections(spark, odd):
    audit = _audit(plan_clean.clean_audit(spark, odd))
    for r in plan_clean.null_profile(spark, odd).collect():
        assert audit[("before.nulls", r["column_name"])][0] == r["missing"]
    steps = plan_clean.step_row_counts(spark, odd).first()
    assert audit[("steps", "duplicates_removed")][0] == steps["duplicates_removed"]
    assert audit[("steps", "nonpositive_removed")][0] == steps["nonpositive_removed"]
    assert audit[("after", "rows")][0] == steps["rows_after"]
    assert audit[("after", "columns")][0] == 17
    assert audit[("after", "removed")][0] == steps["rows_before"] - steps["rows_after"]
    for r in plan_clean.tier_distribution(spark, odd).collect():
        assert audit[("tier", r["tier"])][0] == r["cnt"]
    labels = {r["ord"]: r["label"] for r in plan_clean.format_row_labels(spark, odd).collect()}
    for ord_, label in labels.items():
        assert audit[("top10", f"{ord_:02d}")][1] == label
    for r in plan_clean.describe_quartiles(spark, odd).collect():
        for stat in ("cnt", "mean", "stddev", "min", "q25", "q50", "q75", "max"):
            got = audit[("stats", f"{r['column_name']}.{stat}")][0]
            assert (got is None and r[stat] is None) or math.isclose(got, r[stat], rel_tol=1e-12)
    assert all(d is None for (s, _), (_, d) in audit.items() if s != "top10")


def test_enrich_audit_sections(spark, odd):
    audit = _audit(plan_enrich.enrich_audit(spark, odd))
    assert audit[("counts", "columns_before")][0] == 17
    assert audit[("counts", "columns_after")][0] == 40
    for r in plan_enrich.join_coverage(spark, odd).collect():
        assert audit[("coverage", f"{r['source']}.matched")][0] == r["matched"]
        assert audit[("coverage", f"{r['source']}.source_rows")][0] == r["source_rows"]
        assert audit[("coverage", f"{r['source']}.cols_added")][0] == r["cols_added"]
    for r in plan_enrich.sector_distribution(spark, odd).collect():
        assert audit[("sector", r["sector"])][0] == r["cnt"]
    for r in plan_enrich.top_k_by_score(spark, odd).collect():
        value, detail = audit[("top10", f"{r['ord']:02d}")]
        assert value == r["investment_score"]
        risk = "null" if r["risk_score"] is None else repr(r["risk_score"])
        assert detail == f"{r['name']} | {r['sentiment_label'] or 'null'} | {risk}"


def test_ingest_audit_sections(spark, odd):
    audit = _audit(plan_ingest.ingest_audit(spark, odd))
    status = plan_ingest.validate_api_pages(spark, odd)
    assert audit[("counts", "failed_pages")][0] == status.filter(F.col("status") != "ok").count()
    assert audit[("counts", "batch_records")][0] == plan_ingest.scan_api_pages(spark, odd).count()
    assert audit[("counts", "table_rows")][0] == plan_ingest.ingest_run(spark, odd).count()
    in_both, only_b, only_t = (audit[("keys", m)][0] for m in ("in_both", "only_in_batch", "only_in_table"))
    assert only_b == 0 and audit[("keys", "ok")][0] == float(only_t == 0)
    ids = {r["id"] for r in plan_ingest.scan_api_pages(spark, odd).select("id").distinct().collect()}
    assert in_both == len(ids)
    assert len([k for k in audit if k[0] == "top10"]) == 10


def test_approx_medians_are_values_within_rank_bound(spark, odd):
    deduped = C.dedupe_by_key(common.coins(spark, odd)).toPandas()
    for r in plan_clean.approx_column_medians(spark, odd).collect():
        values = sorted(v for v in deduped[r["column_name"]] if v is not None and not math.isnan(v))
        assert r["non_missing"] == len(values)
        if not values:
            assert r["median_approx"] is None
            continue
        n = len(values)
        ranks = [i for i, v in enumerate(values) if v == r["median_approx"]]
        assert ranks, "the approximate median must be one of the values"
        assert min(abs(i - n / 2) for i in ranks) <= max(0.001 * n, 1)


def test_approx_clean_run_agrees_with_exact_outside_filled_values(spark, odd):
    exact = {r["id"]: r for r in plan_clean.clean_run(spark, odd).collect()}
    approx = {r["id"]: r for r in plan_clean.approx_clean_run(spark, odd).collect()}
    raw = {r["id"] or "unknown": r for r in C.dedupe_by_key(common.coins(spark, odd)).collect()}
    for key in set(exact) & set(approx):
        a, e = approx[key], exact[key]
        for c in ("symbol", "name", "market_cap_rank", "last_updated", "ingested_at", "tier"):
            assert a[c] == e[c]
        for c in schemas.MEASURES:
            v = raw[key][c]
            if v is not None and not math.isnan(v) and c != "price_change_pct_24h":
                assert a[c] == e[c]


def test_approx_quartiles_are_ordered_within_range(spark, odd):
    for r in plan_clean.approx_describe_quartiles(spark, odd).collect():
        assert r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"]
    exact = {r["column_name"]: r for r in P.describe_quartiles(C.clean_table(common.coins(spark, odd))).collect()}
    for r in plan_clean.approx_describe_quartiles(spark, odd).collect():
        assert r["cnt"] == exact[r["column_name"]]["cnt"]
