"""Inputs that once crashed a scan or were read wrongly; all are made up for the tests."""

from __future__ import annotations

import datetime as dt
import html

import pytest
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.operators.enrich import max_normalize
from snapfold.operators.keys import renamed_assets
from snapfold.operators.upsert import upsert_by_key
from snapfold.sources import scan_api_pages, scan_csv, scan_html_table, validate_api_pages
from snapfold.sources.api_pages import rejected_pages
from snapfold.sources.lookups import decode_html_entities

BODIES = {
    '[{"current_price":NaN}]': "invalid",
    '[{"current_price":-Infinity}]': "invalid",
    '{"a":NaN}': "invalid",
    '[{"name":"NaN"}]': "ok",
    ' [{"id": "a"}] ': "ok", "[]": "ok", '[{"id": "a", "roi": {"x": [1, "]"]}}, {}]': "ok", '[{"id": "a"}] trailing': "invalid",
    '[{"id": "a"}][{"id": "b"}]': "invalid", '[{"id": "a"}], [{"id": "b"}]': "invalid", '[{"id": "a"}]]': "invalid", "[null]": "invalid",
    '[{"id": "a"}, null]': "invalid", '[{"id": "a"}, 3]': "invalid", "[[]]": "invalid", '[{"id": "a"': "invalid", "": "invalid", "null": "invalid",
    "3": "invalid", '"x"': "invalid", "{}": "error", '{"status": {"error_code": 429}}': "error", '{"a": 1} x': "invalid", '{"a": 1}}': "invalid",
    "[{'id': 'a'}]": "invalid",
}


def test_only_whole_json_arrays_of_objects_load(spark):
    rows = [(f"f{i}", dt.datetime(2031, 1, 1), body) for i, body in enumerate(BODIES)]
    pages = spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")
    status = {r["file_name"]: r["status"] for r in validate_api_pages(pages).collect()}
    assert {body: status[name] for name, _, body in rows} == BODIES
    loaded = {r["file_name"] for r in scan_api_pages(pages).collect()}
    rejected = {r["file_name"]: r["body"] for r in rejected_pages(pages).collect()}
    assert not loaded & set(rejected)
    assert rejected == {name: body for name, _, body in rows if BODIES[body] != "ok"}


@pytest.mark.parametrize("size", [5_000, 100_000])
def test_csv_fields_may_be_long_and_hold_quotes(spark, size):
    long = "x, \n" * (size // 4)
    body = f'id,risk_score\r\n"{long}",1.5\na"b,2\n"c ""d""",3\n,4\n"",5\ne"f"g,6'
    found = {r["id"]: r["risk_score"] for r in scan_csv(spark.createDataFrame([("p", body)], "path string, body string")).select("id", "risk_score").collect()}
    assert found == {long: 1.5, 'a"b': 2.0, 'c "d"': 3.0, None: 5.0, 'e"f"g': 6.0}


def test_html_entities_are_decoded_once(spark):
    texts = ["caf&eacute;", "&#38;lt;", "&amp;eacute;", "&mdash;&#x1F600;&#233;", "a & b &; &nosuch; &#xZZ;", "&NotEqualTilde;", "plain", "&lt;&gt;&amp;&quot;"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_html_entities(F.col("t")).alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == {t: html.unescape(t) for t in texts if "ZZ" not in t} | {texts[4]: texts[4]}


def test_max_normalize_divides_by_the_maximum(spark):
    rows = [("a", 10, 4), ("b", None, 2), ("c", 5, None)]
    frame = spark.createDataFrame(rows, "id string, github_commits_30d long, partnerships_count long")
    assert {tuple(r) for r in max_normalize(frame).collect()} == {("a", 1.0, 1.0), ("b", 0.0, 0.5), ("c", 0.5, 0.0)}


def test_renamed_assets(spark):
    t = dt.datetime(2031, 1, 1)
    feed = [("a", "aa", "New", 0), ("a", None, None, 1), ("b", "bb", "B", 2), ("c", None, None, 3), (None, "x", "x", 4)]
    records = spark.createDataFrame([(i, s, n, t, "f", p) for i, s, n, p in feed], "id string, symbol string, name string, landed_at timestamp, batch_file string, position int")
    table = spark.createDataFrame([("a", "aa", "Old"), ("a", None, "New"), ("b", "bb", "B"), ("c", "c", "C"), (None, "y", "y")], "id string, symbol string, name string")
    found = {tuple(r) for r in renamed_assets(table, records).collect()}
    assert found == {("a", "aa", "Old", "aa", "New"), ("a", None, "New", "aa", "New")}


def test_an_upsert_reduces_its_batch_once(spark):
    empty = spark.createDataFrame([], schemas.RAW_SCHEMA)
    batch = empty.withColumns({"landed_at": F.current_timestamp(), "batch_file": F.lit("f"), "position": F.lit(0)})
    plan = upsert_by_key(empty, batch)._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by" not in plan and "max_by" not in plan


def test_tables_inside_cells_stay_there(spark):
    """Inner tables give no rows, whatever surrounds them and however deep they are."""
    inner = "<TABLE class='x'><tr><th>id</th></tr><tr><td>wrong{}</td></tr></TABLE>"
    row = "<tr><td>a{n}" + inner.format(inner.format("")) + "</td><td>{n}</td></tr>"
    header = "<tr><th>id</th><th>listed_exchanges</th></tr>"
    pages = {
        "nested": f"<p>x</p><table>{header}{row.format(n=1)}{row.format(n=2)}</table><table><tr><td>late</td></tr></table>",
        "plain": f"<table>{header}<tr><td>b</td><td>3</td></tr></table>" + inner,
        "open": f"<table>{header}" + row.format(n=4),
    }
    found = scan_html_table(spark.createDataFrame(list(pages.items()), "path string, body string")).select("id", "listed_exchanges").collect()
    assert sorted(map(tuple, found)) == [("a1", 1), ("a2", 2), ("b", 3)]


def test_an_unfinished_table_with_tables_inside_has_no_rows(spark):
    page = "<table><tr><th>id</th></tr><tr><td><table><tr><td>x</td></tr></table>"
    assert scan_html_table(spark.createDataFrame([("p", page)], "path string, body string")).count() == 0
