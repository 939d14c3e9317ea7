"""Stage jobs: the enrichment base fallback and stopping after a failed stage."""

from __future__ import annotations

import datetime as dt

import pytest

from snapfold import schemas, storage
from snapfold.plans import jobs as J
from tests.rows import raw_rows

_T = dt.datetime(2031, 2, 1, 6, 0, 0)


def _pages(spark):
    # Made-up API response body for the test.
    body = '[{"id": "a", "symbol": "aa", "name": "A", "current_price": 2.0, "market_cap_rank": 1}]'
    return spark.createDataFrame([("p1.json", _T, body)], schemas.API_PAGES_SCHEMA)


def _files(spark, sentiment_body):
    rows = [
        ("s/categories.json", "categories", "json", _T, '[{"id": "a", "sector": "DeFi"}]', None),
        ("s/risk.csv", "risk", "csv", _T, "id,risk_score,volatility_30d,sharpe_ratio,beta\na,2,,,\n", None),
        ("s/reg.xml", "regulatory", "xml", _T, '<regulatory_data><coin id="a"><regulated>Yes</regulated></coin></regulatory_data>', None),
        ("s/sent.txt", "sentiment", "txt", _T, sentiment_body, None),
        ("s/list.html", "listings", "html", _T, "<table><tr><th>id</th><th>listing_year</th></tr><tr><td>a</td><td>2020</td></tr></table>", None),
    ]
    return spark.createDataFrame(rows, schemas.LOOKUP_FILES_SCHEMA)


def test_fallback_reads_cleaned_only_when_it_exists(spark, scratch_dir):
    warehouse = J.Warehouse(spark, scratch_dir)
    raw = raw_rows(spark, [{"id": "a", "current_price": 1.0}, {"id": "a", "current_price": 1.0}])
    assert J.scan_with_fallback(warehouse, raw).columns == schemas.RAW_COLUMNS
    J.run_clean(warehouse, raw)
    base = J.scan_with_fallback(warehouse, raw)
    assert base.columns == schemas.CLEANED_SCHEMA.fieldNames() and base.count() == 1


def test_a_failed_stage_stops_later_stages_and_keeps_earlier_outputs(spark, scratch_dir):
    warehouse = J.Warehouse(spark, scratch_dir)
    stored = raw_rows(spark, [{"id": "b", "name": "B", "current_price": 3.0, "ingested_at": "2031-01-01T00:00:00"}])
    with pytest.raises(Exception):
        J.run_daily_refresh(warehouse, _pages(spark), stored, _files(spark, "a|oops|Positive|3\n"))
    assert warehouse.coins.exists() and warehouse.cleaned.exists()
    assert not warehouse.table("enriched").exists()
    assert warehouse.coins.read(schemas.RAW_SCHEMA).count() == 2

    ok = J.Warehouse(spark, f"{scratch_dir}/ok")
    enriched = J.run_daily_refresh(ok, _pages(spark), stored, _files(spark, "a|0.5|Positive|3\n"))
    assert len(enriched.columns) == 40
    row = {r["id"]: r for r in enriched.collect()}["a"]
    assert (row["sector"], row["risk_score"], row["regulated"], row["sentiment_score"], row["listing_year"]) == (
        "DeFi", 2.0, "Yes", 0.5, 2020.0
    )
    stages = {r["stage"] for r in storage.read_audits(spark, ok.root).collect()}
    assert stages == {"ingest", "clean", "enrich"}
