"""Price history, source checks and the enriched export against plain Python."""

from __future__ import annotations

import collections
import math
import os

import pytest

from snapfold.functions import parse_utc_timestamp
from snapfold.plans import common
from snapfold.plans import enrich as plan_enrich
from snapfold.plans import ingest as plan_ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_history_matches_a_record_by_record_fold(spark, folder):
    found = {(r["id"], str(r["day"])): tuple(r)[2:] for r in plan_ingest.market_history_run(spark, folder).collect()}
    records = common.snapshots(spark, folder).withColumn("t", parse_utc_timestamp("last_updated")).collect()
    distinct = {(r["batch_file"], r["position"]): r for r in records}
    number = lambda x: None if x is None or math.isnan(x) else x
    days = collections.defaultdict(list)
    for r in distinct.values():
        if r["id"] is not None and r["t"] is not None and (number(r["current_price"]) or 0) > 0:
            days[r["id"], str(r["t"].date())].append(r)
    expected = {}
    for key, rows in days.items():
        rows.sort(key=lambda r: (r["t"], r["landed_at"], r["batch_file"], r["position"]))
        prices = [r["current_price"] for r in rows]
        last = rows[-1]
        expected[key] = (prices[0], max(prices), min(prices), prices[-1], number(last["market_cap"]), number(last["total_volume"]), len(rows))
    assert found == expected


def test_source_check_matches_plain_counts(spark, folder):
    found = {(r["source"], r["id"]): tuple(r)[2:] for r in plan_enrich.source_check_run(spark, folder).collect()}
    base = {r["id"] for r in plan_enrich._cleaned(spark, folder).select("id").collect()} - {None}
    expected = {}
    for lookup in common.lookups(common.lookup_files(spark, folder)):
        rows = collections.defaultdict(list)
        for r in lookup.rows.collect():
            rows[r["id"]].append(repr(r))
        for key, entries in rows.items():
            if len(entries) > 1 or key not in base:
                expected[lookup.name, key] = (len(entries), len(set(entries)) > 1, key in base)
    assert found == expected


def test_the_enriched_export_reads_back_unchanged(spark, folder):
    exported = plan_enrich.export_round_trip_enriched(spark, folder)
    scored, _ = plan_enrich._enriched(spark, folder)
    assert len(exported.columns) == 40
    assert sorted(map(repr, exported.collect())) == sorted(map(repr, scored.collect()))
