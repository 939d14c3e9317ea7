"""Workbook scan: an exact round trip through a workbook built in the test."""

from __future__ import annotations

import io
import zipfile

from snapfold import schemas, sources

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(first_sheet_part: str, other_part: str) -> bytes:
    """Two sheets; the first one in workbook order is stored as ``first_sheet_part``."""
    shared = ["id", "whitepaper_year", "team_size", "github_commits_30d", "partnerships_count", "alpha", "gamma"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared[:6])
    sst += "<si><r><t>gam</t></r><r><t>ma</t></r></si>"
    projects = (
        f'<worksheet {_NS}><sheetData>'
        '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDE")) + "</row>"
        '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>2015</v></c><c r="C2"><v>12</v></c>'
        '<c r="D2"><v>340</v></c><c r="E2"><v>4</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>beta</t></is></c><c r="B3"><v>2019</v></c>'
        '<c r="E3"><v>7</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>6</v></c><c r="C5"><v>3</v></c><c r="D5"><v>0</v></c></row>'
        "</sheetData></worksheet>"
    )
    notes = f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c></row>' \
        '<row r="2"><c r="A2" t="inlineStr"><is><t>not-an-asset</t></is></c></row></sheetData></worksheet>'
    workbook = (
        f'<workbook {_NS} {_R}><sheets><sheet name="projects" sheetId="1" r:id="rId7"/>'
        '<sheet name="notes" sheetId="2" r:id="rId8"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId8" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="{other_part}"/>'
        f'<Relationship Id="rId7" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="{first_sheet_part}"/>'
        '<Relationship Id="rId9" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr(f"xl/{first_sheet_part}", projects)
        z.writestr(f"xl/{other_part}", notes)
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{sst}</sst>")
    return buf.getvalue()


def test_first_sheet_by_workbook_order(spark):
    files = spark.createDataFrame(
        [
            ("a.xlsx", _workbook("worksheets/sheet2.xml", "worksheets/sheet1.xml")),
            ("b.xlsx", _workbook("worksheets/sheet1.xml", "worksheets/sheet2.xml")),
        ],
        "path string, payload binary",
    )
    rows = sorted(tuple(r) for r in sources.scan_xlsx(files).collect())
    one = [("alpha", 2015, 12, 340, 4), ("beta", 2019, None, None, 7), ("gamma", None, 3, 0, None)]
    assert rows == sorted(one * 2)
    assert sources.scan_xlsx(files).schema == schemas.PROJECT_SCHEMA
