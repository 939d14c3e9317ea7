"""Plain-Python readers of the landed formats, used as brute-force checks.

They parse each file on one machine with the standard library, which is
fine for test-sized tables and independent of the Spark scans under test.
"""

from __future__ import annotations

import csv
import io
import json
import re
from html.parser import HTMLParser
from xml.etree import ElementTree

NULL_TOKENS = {"", "N/A", "NA", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>"}
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def api_records(file_name, landed_at, body):
    try:
        data = json.loads(body.strip())
    except ValueError:
        return []
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        return []
    out = []
    for pos, rec in enumerate(data):
        out.append((file_name, pos, rec))
    return out


def json_rows(body):
    rows = []
    for obj in json.loads(body):
        year = obj.get("founded_year")
        if isinstance(year, bool) or not isinstance(year, (int, str)) or not INTEGER.match(str(year)):
            year = None
        else:
            year = int(year)
        rows.append((_text(obj.get("id")), _text(obj.get("category")), _text(obj.get("sector")), _text(obj.get("consensus")), year))
    return rows


def csv_rows(body):
    reader = csv.reader(io.StringIO(body, newline=""))
    lines = [r for r in reader]
    header = lines[0]
    out = []
    for fields in lines[1:]:
        if not fields:
            continue
        rec = dict(zip(header, fields))

        def val(name, numeric):
            v = rec.get(name)
            if v is None or v in NULL_TOKENS:
                return None
            if numeric:
                try:
                    return float(v)
                except ValueError:
                    return None
            return v

        out.append((val("id", False), val("risk_score", True), val("volatility_30d", True), val("sharpe_ratio", True), val("beta", True)))
    return out


def xml_rows(body):
    root = ElementTree.fromstring(body.encode("utf-8"))
    out = []
    for coin in root.iter("coin"):
        vals = []
        for child in ("legal_status", "regulated", "main_exchange"):
            el = coin.find(child)
            vals.append(None if el is None else (el.text or ""))
        out.append((coin.get("id"), *vals))
    return out


def sentiment_rows(body):
    out = []
    for line in re.split(r"\r?\n", body):
        s = line.strip()
        if not s or s.startswith("#"):
            continue
        parts = s.split("|")
        if len(parts) != 4:
            continue
        if not DECIMAL.match(parts[1]) or not INTEGER.match(parts[3]):
            raise ValueError(f"bad number: {s!r}")
        out.append((parts[0], float(parts[1]), parts[2], int(parts[3])))
    return out


class _FirstTable(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.rows = []
        self.row = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.row = []
        elif self.depth and tag in ("td", "th") and self.row is not None:
            self.cell = [tag, ""]

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0
        elif tag in ("td", "th") and self.cell is not None:
            self.row.append((self.cell[0], self.cell[1].strip()))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1] += data


def html_rows(body):
    p = _FirstTable()
    p.feed(body)
    header = next([c for _, c in r] for r in p.rows if any(t == "th" for t, _ in r))
    out = []
    for r in p.rows:
        if not any(t == "td" for t, _ in r):
            continue
        cells = [c for t, c in r if t == "td"]
        rec = dict(zip(header, cells))

        def num(name):
            v = rec.get(name)
            return float(v) if v is not None and DECIMAL.match(v) else None

        out.append((rec.get("id"), num("listed_exchanges"), num("trading_pairs"), num("listing_year"), num("cmc_rank_2023")))
    return out
