"""Rows rendered into each lookup format with standard writers scan back unchanged."""

from __future__ import annotations

import csv
import html
import io
import json
from xml.sax.saxutils import escape, quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapfold import sources

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
# Awkward but printable text: markup and CSV characters, non-ASCII, inner spaces.
TEXT = st.text(
    alphabet=st.sampled_from(list("ab Z09&<>\"',;#-ßé日本​")), min_size=1, max_size=12
)
NUMBER = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)))


def _files(spark, body):
    return spark.createDataFrame([("f", body)], "path string, body string")


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, st.one_of(st.none(), TEXT), st.one_of(st.none(), st.integers(1900, 2100))), min_size=1, max_size=6))
def test_json_round_trip(spark, rows):
    body = json.dumps([{"id": i, "category": c, "founded_year": y} for i, c, y in rows], ensure_ascii=False, indent=1)
    got = [(r["id"], r["category"], r["founded_year"]) for r in sources.scan_json(_files(spark, body)).collect()]
    assert got == rows


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, NUMBER, NUMBER), min_size=1, max_size=6))
def test_csv_round_trip(spark, rows):
    rows = [(i, a, b) for i, a, b in rows if i.strip() == i and i not in ("NA", "None")]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(["id", "beta", "risk_score", "volatility_30d", "sharpe_ratio"])
    for i, a, b in rows:
        writer.writerow([i, "" if a is None else repr(a), "" if b is None else repr(b), "", ""])
    got = [(r["id"], r["beta"], r["risk_score"]) for r in sources.scan_csv(_files(spark, out.getvalue())).collect()]
    assert got == rows


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, st.one_of(st.none(), TEXT), TEXT), min_size=1, max_size=6))
def test_xml_round_trip(spark, rows):
    coins = []
    for i, status, exchange in rows:
        status_xml = "" if status is None else f"<legal_status>{escape(status)}</legal_status>"
        coins.append(f"<coin id={quoteattr(i)}>{status_xml}<main_exchange>{escape(exchange)}</main_exchange></coin>")
    body = "<?xml version='1.0' encoding='UTF-8'?><regulatory_data>" + "".join(coins) + "</regulatory_data>"
    got = [(r["id"], r["legal_status"], r["main_exchange"]) for r in sources.scan_xml(_files(spark, body)).collect()]
    assert got == rows


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, NUMBER), min_size=1, max_size=6))
def test_html_round_trip(spark, rows):
    rows = [(i.strip(), n) for i, n in rows if i.strip()]
    cells = "".join(
        f"<tr><td>{'' if n is None else repr(n)}</td><td>{html.escape(i)}</td></tr>" for i, n in rows
    )
    body = f"<html><body><table><tr><th>trading_pairs</th><th>id</th></tr>{cells}</table></body></html>"
    got = [(r["id"], r["trading_pairs"]) for r in sources.scan_html_table(_files(spark, body)).collect()]
    assert got == rows


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, st.floats(-1, 1).map(lambda x: round(x, 2)), TEXT, st.integers(0, 10**9)), min_size=1, max_size=6))
def test_pipe_text_round_trip(spark, rows):
    rows = [(i, s, lab, m) for i, s, lab, m in rows if not i.lstrip().startswith("#") and i.strip() == i]
    lines = ["# exported"] + [f"{i}|{s}|{lab}|{m}" for i, s, lab, m in rows]
    got = [
        (r["id"], r["sentiment_score"], r["sentiment_label"], r["social_mentions_24h"])
        for r in sources.scan_delimited_text(_files(spark, "\n".join(lines) + "\n")).collect()
    ]
    assert got == rows
