"""Scans of the landed formats against plain-Python parsers of the same files."""

from __future__ import annotations

import math
import os
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from snapfold import sources
from snapfold.sources import lookups
from tests import plain_parsers as ref
from tests.support import assert_same_rows


def _files(folder: str, kind: str):
    con = duckdb.connect()
    return con.sql(
        f"SELECT path, body FROM read_parquet('{folder}/lookup_files.parquet') WHERE kind = '{kind}'"
    ).fetchall()


def _spark_files(spark, folder, kind):
    files = sources.read_lookup_files(spark, sources.table_path(folder, "lookup_files"))
    return sources.files_of_kind(files, kind)


FOLDERS = ["odd", "sf0.1"]

CASES = [
    ("categories", sources.scan_json, ref.json_rows),
    ("risk", sources.scan_csv, ref.csv_rows),
    ("regulatory", sources.scan_xml, ref.xml_rows),
    ("sentiment", sources.scan_delimited_text, ref.sentiment_rows),
    ("listings", sources.scan_html_table, ref.html_rows),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kind,scan,parse", CASES, ids=[c[0] for c in CASES])
def test_scan_matches_python_parser(spark, data_dir, folder, kind, scan, parse):
    tables = os.path.join(data_dir, folder)
    df = scan(_spark_files(spark, tables, kind))
    expected_rows = [row for _, body in _files(tables, kind) for row in parse(body)]
    actual = (df.columns, [tuple(r) for r in df.collect()])
    assert_same_rows(actual, (df.columns, expected_rows))


def _number(text):
    if text is None:
        return None
    if isinstance(text, (int, float)) and not isinstance(text, bool):
        return float(text)
    if isinstance(text, str) and ref.DECIMAL.match(text):
        return float(text)
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_api_pages_match_python_json(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    pages = sources.read_api_pages(spark, sources.table_path(tables, "api_pages"))
    got = {
        (r["file_name"], r["position"]): r
        for r in sources.scan_api_pages(pages).collect()
    }
    con = duckdb.connect()
    bodies = con.sql(f"SELECT file_name, landed_at, body FROM read_parquet('{tables}/api_pages.parquet')").fetchall()
    expected = [x for f, t, b in bodies for x in ref.api_records(f, t, b)]
    assert len(got) == len(expected)
    for file_name, pos, rec in expected:
        row = got[(file_name, pos)]
        for field in ("id", "symbol", "name", "last_updated"):
            want = rec.get(field)
            assert row[field] == (want if want is None or isinstance(want, str) else str(want))
        for field in ("current_price", "market_cap", "ath", "price_change_percentage_24h"):
            want = _number(rec.get(field))
            have = row[field]
            assert (want is None and have is None) or math.isclose(have, want, rel_tol=1e-15)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_status_counts(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    pages = sources.read_api_pages(spark, sources.table_path(tables, "api_pages"))
    status = {r["file_name"]: r for r in sources.validate_api_pages(pages).collect()}
    con = duckdb.connect()
    for file_name, body in con.sql(f"SELECT file_name, body FROM read_parquet('{tables}/api_pages.parquet')").fetchall():
        import json

        try:
            data = json.loads(body.strip())
            kind = "ok" if isinstance(data, list) and all(isinstance(x, dict) for x in data) else ("error" if isinstance(data, dict) else "invalid")
        except ValueError:
            data, kind = None, "invalid"
        assert status[file_name]["status"] == kind
        assert status[file_name]["records"] == (len(data) if kind == "ok" else 0)
        if kind == "error":
            code = (data.get("status") or {}).get("error_code")
            assert status[file_name]["error_code"] == code


def test_cells_without_a_span_cost_little_more_than_their_search(spark):
    """A failed cast raises an error inside Spark, which once took most of the time of an HTML scan."""
    cells = spark.range(0, 300_000, 1, 1).select(F.concat(F.lit("<td>"), "id", F.lit("</td>")).alias("cell"))

    def seconds(value):
        start = time.perf_counter()
        cells.agg(F.count(value)).collect()
        return time.perf_counter() - start

    searched = F.transform(F.array("cell"), lambda c: F.regexp_extract(c, r"(?i)^<t[dh]\b[^>]*\browspan\s*=\s*([0-9]+)", 1))[0]
    spanned = F.transform(F.array("cell"), lambda c: lookups._spanned(c, "row"))[0]
    assert min(seconds(spanned) for _ in range(3)) < 4 * min(seconds(searched) for _ in range(3)) + 0.2
