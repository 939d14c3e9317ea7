"""Whole-job checks against brute-force versions run on one machine."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
import pandas as pd

from snapfold import schemas
from snapfold.plans import common
from snapfold.plans import enrich as plan_enrich
from snapfold.plans import keys as plan_keys
from snapfold.plans.jobs import enriched_plan
from snapfold.operators import clean as C
from snapfold.operators.upsert import stamp_batch, upsert_by_key
from snapfold.streaming.incremental import incremental_ingest_tables
from tests import plain_parsers as ref


def test_batch_reconcile_history_replays_files_in_order(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = {r["batch_file"]: r for r in plan_keys.batch_reconcile_history(spark, tables).collect()}
    con = duckdb.connect()
    snaps = con.sql(f"SELECT batch_file, landed_at, id FROM read_parquet('{tables}/market_snapshots.parquet')").fetchall()
    stored = {r[0] for r in con.sql(f"SELECT id FROM read_parquet('{tables}/coins.parquet')").fetchall()}
    files: dict[str, tuple] = {}
    for batch_file, landed_at, key in snaps:
        at, ids = files.get(batch_file, (landed_at, set()))
        ids.add(key)
        files[batch_file] = (min(at, landed_at), ids)
    table = set(stored)
    for batch_file, (landed_at, ids) in sorted(files.items(), key=lambda kv: (kv[1][0], kv[0])):
        table |= ids
        row = got[batch_file]
        assert (row["batch_keys"], row["table_keys"]) == (len(ids), len(table))
        assert row["only_in_table"] == len(table - ids) and row["ok"] == (table == ids)
    assert len(got) == len(files)


@pytest.mark.parametrize("base_kind", ["cleaned", "raw"])
def test_enrichment_and_score_match_pandas(spark, data_dir, base_kind):
    tables = os.path.join(data_dir, "odd")
    coins = common.coins(spark, tables)
    cleaned = C.clean_table(coins) if base_kind == "cleaned" else coins
    base = cleaned.toPandas()
    scored, _ = enriched_plan(cleaned, common.lookup_files(spark, tables))
    got = scored.toPandas()

    con = duckdb.connect()
    files = con.sql(f"SELECT kind, body FROM read_parquet('{tables}/lookup_files.parquet')").fetchall()
    parsers = {"categories": ref.json_rows, "risk": ref.csv_rows, "regulatory": ref.xml_rows,
               "sentiment": ref.sentiment_rows, "listings": ref.html_rows}
    frame = base
    for kind, schema in schemas.LOOKUP_ORDER:
        cols = [f.name for f in schema.fields]
        if kind == "project":
            lookup = common.scan_lookup(common.lookup_files(spark, tables), kind).toPandas()
        else:
            lookup = pd.DataFrame([r for k, b in files if k == kind for r in parsers[kind](b)], columns=cols)
        lookup = lookup[lookup["id"].notna()]
        frame = frame.merge(lookup, on="id", how="left")
    assert len(frame) == len(got)

    c = frame["github_commits_30d"].astype("float64")
    p = frame["partnerships_count"].astype("float64")
    score = ((1 - frame["risk_score"].astype("float64").fillna(5.0) / 10) * 0.3
             + frame["sentiment_score"].astype("float64").fillna(0.0) * 0.3
             + c.fillna(0) / c.max() * 0.2
             + p.fillna(0) / p.max() * 0.2)
    frame["expected"] = np.round(score, 4)
    keys = ["id", "category", "risk_score", "legal_status", "sentiment_score", "whitepaper_year", "listed_exchanges"]

    def signature(df, col):
        return sorted(
            tuple("null" if (v is None or (isinstance(v, float) and math.isnan(v))) else str(v) for v in row)
            for row in df[keys + [col]].itertuples(index=False)
        )

    assert signature(got, schemas.SCORE_COLUMN) == signature(frame, "expected")


def test_streaming_ingest_equals_batch_upsert_but_for_ingest_time(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    streamed = incremental_ingest_tables(spark, tables).drop("ingested_at")
    # A file landed twice is applied once, so compare with its records taken once.
    records = common.snapshots(spark, tables).dropDuplicates(["batch_file", "position"])
    batch = upsert_by_key(
        common.coins(spark, tables), stamp_batch(common.landed_batch(records), "run")
    ).drop("ingested_at")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_top_scored_assets_are_the_enriched_top_ten(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    top = plan_enrich.top_scored_assets(spark, tables).collect()
    enriched = plan_enrich.enrich_run(spark, tables).toPandas()
    ranked = enriched.sort_values(["investment_score", "id"], ascending=[False, True], na_position="last")
    assert [r["id"] for r in top] == list(ranked["id"][:10])
    assert [r["investment_score"] for r in top] == list(ranked["investment_score"][:10])


def _replay_upsert(stored_rows, records, run_ts):
    """Apply records one at a time to a list of stored rows, as a row-by-row store would."""
    table = [dict(r) for r in stored_rows]
    index: dict[str, list[int]] = {}
    for i, r in enumerate(table):
        if r["id"] is not None:
            index.setdefault(r["id"], []).append(i)
    for rec in records:
        row = dict(rec, ingested_at=run_ts)
        if rec["id"] is None:
            table.append(row)
        elif rec["id"] in index:
            for i in index[rec["id"]]:
                keep = {c: table[i][c] for c in ("id", "symbol", "name")}
                table[i] = {**row, **keep}
        else:
            index[rec["id"]] = [len(table)]
            table.append(row)
    return table


def test_ingest_run_matches_row_by_row_replay(spark, data_dir):
    from snapfold.plans import ingest as plan_ingest

    tables = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    pages = con.sql(f"SELECT file_name, landed_at, body FROM read_parquet('{tables}/api_pages.parquet')").fetchall()
    records = []
    for file_name, landed_at, body in sorted(pages, key=lambda p: (p[1], p[0])):
        for _, _, rec in ref.api_records(file_name, landed_at, body):
            out = {}
            for c in schemas.RAW_COLUMNS[:-1]:
                src = "price_change_percentage_24h" if c == "price_change_pct_24h" else c
                v = rec.get(src)
                if c in ("id", "symbol", "name", "last_updated"):
                    out[c] = v if v is None or isinstance(v, str) else str(v)
                elif c == "market_cap_rank":
                    num = _number(v)
                    out[c] = int(num) if num is not None and num == int(num) else None
                else:
                    out[c] = _number(v)
            records.append(out)
    stored = [dict(zip(schemas.RAW_COLUMNS, r)) for r in con.sql(f"SELECT * FROM read_parquet('{tables}/coins.parquet')").fetchall()]
    expected = _replay_upsert(stored, records, common.DEFAULT_RUN_TS)
    got = plan_ingest.ingest_run(spark, tables).collect()

    def key(r):
        return repr(tuple(r[c] for c in schemas.RAW_COLUMNS))

    assert sorted(map(key, got)) == sorted(map(key, expected))


def _number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if isinstance(v, str) and ref.DECIMAL.match(v) else None


def test_sentiment_lines_are_numbered_per_file(spark, data_dir):
    from snapfold.plans import enrich as plan_enrich

    tables = os.path.join(data_dir, "odd")
    got = sorted((r["path"], r["line_no"], r["line"]) for r in plan_enrich.filter_data_lines(spark, tables).collect())
    con = duckdb.connect()
    expected = []
    for path, body in con.sql(f"SELECT path, body FROM read_parquet('{tables}/lookup_files.parquet') WHERE kind = 'sentiment'").fetchall():
        for i, line in enumerate(body.replace("\r\n", "\n").split("\n"), start=1):
            s = line.strip()
            if s and not s.startswith("#") and len(s.split("|")) == 4:
                expected.append((path, i, s))
    assert got == sorted(expected)
