"""Workbook (XLSX) scan: the first sheet of each workbook, first row as header.

An XLSX file is a zip of XML parts. Spark has no reader for it, so each
workbook is decoded inside a ``mapInArrow`` task with the standard library
(``zipfile`` and ``xml.etree``). Parallelism is per workbook: the files are
spread over tasks by path before decoding. A sheet is read as a stream and
handed on some thousand rows at a time, so its length doesn't matter. Only the
workbook's file and its distinct shared texts are in memory.
"""

from __future__ import annotations

import io
import itertools
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from snapfold import schemas

# Ship this module's functions with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_BATCH_ROWS = 10_000
_CELL_REF = re.compile(r"^([A-Za-z]+)(\d*)$")


def _column_index(ref: str) -> int | None:
    m = _CELL_REF.match(ref or "")
    if not m:
        return None
    idx = 0
    for ch in m.group(1).upper():
        idx = idx * 26 + (ord(ch) - ord("A") + 1)
    return idx - 1


def _part_path(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """Every element ``name`` of a part, forgotten after use."""
    with z.open(part) as stream:
        parents: list[ElementTree.Element] = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == _MAIN + name:
                yield element
                parents[-1].remove(element)


def first_sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """Cell texts of the workbook's first sheet, row by row, placed by reference.

    The first sheet is the first ``<sheet>`` of ``workbook.xml`` resolved
    through the workbook relationships, whatever its part name. Shared and
    inline strings are resolved; absent cells are None.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r for r in rels.iter(f"{_PKG_REL}Relationship")}
        sheet = next(workbook.iter(f"{_MAIN}sheet"))
        sheet_part = _part_path("xl", targets[sheet.get(f"{_REL}id")].get("Target"))

        shared: list[str] = []
        shared_part = next(
            (
                _part_path("xl", r.get("Target"))
                for r in targets.values()
                if r.get("Type", "").endswith("/sharedStrings")
            ),
            "xl/sharedStrings.xml",
        )
        if shared_part in names:
            shared = [_text_of(si) for si in _elements(z, shared_part, "si")]

        for row in _elements(z, sheet_part, "row"):
            cells: dict[int, str | None] = {}
            last = -1
            for c in row.iter(f"{_MAIN}c"):
                idx = _column_index(c.get("r"))
                idx = last + 1 if idx is None else idx
                last = idx
                kind = c.get("t")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{_MAIN}is")
                    value = _text_of(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "e":
                    value = None
                else:
                    value = v.text
                cells[idx] = value
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def _typed(text: str | None, kind: T.DataType) -> str | float | int | None:
    """A cell's text as a value of ``kind``; None when it is no such value."""
    if text is None or isinstance(kind, T.StringType):
        return text
    try:
        number = float(text)
    except ValueError:
        return None
    if not math.isfinite(number):
        return None
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return number
    whole = int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else int(number)
    fits = abs(whole) < 1 << (31 if isinstance(kind, T.IntegerType) else 63)
    return whole if fits and number == int(number) else None


def workbook_records(data: bytes, schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Decode one workbook into batches with the columns of ``schema``, mapped by header name."""
    rows = first_sheet_rows(data)
    header = {name: i for i, name in reversed(list(enumerate(next(rows, [])))) if name is not None}
    places = [(header.get(f.name, 1 << 30), f.dataType) for f in schema.fields]
    while some := list(itertools.islice(rows, _BATCH_ROWS)):
        columns = [[_typed(row[i], kind) if i < len(row) else None for row in some] for i, kind in places]
        arrow = to_arrow_schema(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)


def scan_xlsx(files: DataFrame, schema: T.StructType = schemas.PROJECT_SCHEMA) -> DataFrame:
    """First-sheet rows of every workbook in ``payload``, typed by ``schema``.

    Double columns keep decimals. Whole-number columns take cells that hold a
    whole number of their size, and other cells are NULL.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("payload"):
                if data.is_valid:
                    yield from workbook_records(data.as_py(), schema)

    spread = files.select("path", "payload").repartition(F.col("path"))
    return spread.mapInArrow(decode, schema)
