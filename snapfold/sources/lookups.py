"""Scans of the lookup sources, one per file format.

Each scan takes a DataFrame of landed files (one row per file, with ``path``
and the file text in ``body``) and returns the parsed rows with the source's
declared schema. Parsing is done with built-in expressions (``from_json``,
``from_xml``, regular expressions, ``split``), so a folder or table of many
files is parsed in parallel, file by file, with no Python on the executors.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold import schemas
from snapfold.functions import (
    is_strict_decimal,
    is_strict_integer,
    strip_edges,
    to_double_or_null,
)

# Tokens the CSV reader treats as missing, besides the empty field.
CSV_NULL_TOKENS = ["N/A", "NA", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>"]

def files_of_kind(files: DataFrame, kind: str) -> DataFrame:
    """The landed lookup files of one kind (``categories``, ``risk``, ...)."""
    return files.filter(F.col("kind") == kind)


def _lines(body: Column) -> Column:
    return F.split(body, r"\r?\n", -1)


# ---------------------------------------------------------------- JSON


def scan_json(files: DataFrame, schema: T.StructType = schemas.CATEGORIES_SCHEMA) -> DataFrame:
    """Multi-line JSON arrays of flat objects: one row per array element.

    Fields are read as text and then typed, so strings stay exactly as sent
    (``"N/A"`` stays text) and a missing key or JSON null reads as NULL.
    """
    text_schema = T.ArrayType(
        T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    )
    records = files.select(
        F.explode(F.from_json(strip_edges(F.col("body")), text_schema)).alias("r")
    )
    cols = []
    for f in schema.fields:
        text = F.col("r")[f.name]
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            cols.append(
                F.when(is_strict_integer(text), text.try_cast(f.dataType)).alias(f.name)
            )
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return records.select(*cols)


# ---------------------------------------------------------------- CSV


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields; quoted fields are unquoted.

    A field is either a double-quoted string (a doubled quote inside stands
    for one quote) or a run of characters without a comma.
    """
    raw = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(r'("(?:[^"]++|"")*+"|[^,]*+),'), 1
    )

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(x)

    return F.transform(raw, unquote)


def csv_records(body: Column) -> Column:
    """Split CSV text into records at line ends outside double quotes.

    A record is a run of quoted fields (which may hold line breaks) and other
    characters up to an unquoted LF or CRLF. A quote opens a field only at
    the field's start. Possessive quantifiers keep long fields off the stack.
    """
    record = r'((?:(?<![^,\r\n])"(?:[^"]++|"")*+"|[^"\r\n]++|")*+)(?:\r?\n|$)'
    return F.regexp_extract_all(body, F.lit(record), 1)


def scan_csv(files: DataFrame, schema: T.StructType = schemas.RISK_SCHEMA) -> DataFrame:
    """Comma-separated text whose first line is a header: one row per data line.

    Fields are mapped by header name, LF and CRLF line ends are accepted (a
    quoted field may span lines), the empty field and the tokens in
    ``CSV_NULL_TOKENS`` read as NULL, and numeric columns are cast to double
    (unparsable text gives NULL).
    """
    # Per-file arrays are computed once per file, before the explode; an
    # expression next to a generator would be evaluated once per output row.
    per_file = files.select(csv_records(F.col("body")).alias("lines")).select(
        csv_fields(F.element_at(F.col("lines"), 1)).alias("header"), "lines"
    )
    lines = per_file.select("header", F.posexplode("lines").alias("pos", "line")).filter(
        (F.col("pos") > 0) & (F.col("line") != "")
    )
    fields = lines.select("header", csv_fields(F.col("line")).alias("fields"))
    cols = []
    for f in schema.fields:
        value = F.get(F.col("fields"), F.array_position(F.col("header"), f.name) - 1)
        value = F.when(~(value.isin(*CSV_NULL_TOKENS) | (value == "")), value)
        if not isinstance(f.dataType, T.StringType):
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return fields.select(*cols)


# ---------------------------------------------------------------- XML

_XML_COMMENT = r"(?s)<!--.*?-->"


def scan_xml(
    files: DataFrame,
    row_tag: str = "coin",
    schema: T.StructType = schemas.REGULATORY_SCHEMA,
    key_attribute: str = "id",
) -> DataFrame:
    """One row per ``row_tag`` element at any depth of each XML document.

    The key comes from the element's attribute, the other columns from the
    text of its direct children: a missing child is NULL, an empty one the
    empty string, white space is kept and entities are decoded.
    """
    element = rf"(?s)<{row_tag}(?=[\s/>])[^>]*?(?:/>|>.*?</{row_tag}\s*>)"
    xml_schema = T.StructType(
        [
            T.StructField(f"_{f.name}" if f.name == key_attribute else f.name, f.dataType)
            for f in schema.fields
        ]
    )
    fragments = files.select(
        F.explode(
            F.regexp_extract_all(
                F.regexp_replace(F.col("body"), _XML_COMMENT, ""), F.lit(element), 0
            )
        ).alias("fragment")
    )
    parsed = fragments.select(
        F.from_xml(
            F.col("fragment"),
            xml_schema,
            {"ignoreSurroundingSpaces": "false", "rowTag": row_tag, "mode": "PERMISSIVE"},
        ).alias("x")
    )
    return parsed.select(
        *[F.col("x")[xf.name].alias(f.name) for xf, f in zip(xml_schema.fields, schema.fields)]
    )


# ---------------------------------------------------------------- pipe-delimited text


def filter_data_lines(files: DataFrame, delimiter: str = "|", n_fields: int = 4) -> DataFrame:
    """The data lines of delimited text files: (path, line_no, line).

    Lines are numbered from 1 per file and stripped at both ends; blank
    lines, lines starting with ``#`` and lines that do not split into exactly
    ``n_fields`` fields are dropped.
    """
    sep = "\\" + delimiter
    numbered = files.select(
        "path", F.posexplode(_lines(F.col("body"))).alias("pos", "raw")
    ).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip_edges(F.col("raw")).alias("line"),
    )
    return numbered.filter(
        (F.col("line") != "")
        & ~F.col("line").startswith("#")
        & (F.size(F.split(F.col("line"), sep, -1)) == n_fields)
    )


def strip_split(lines: DataFrame, delimiter: str = "|", n_fields: int = 4) -> DataFrame:
    """Split kept lines into raw fields f1..fN, not trimmed."""
    parts = F.split(F.col("line"), "\\" + delimiter, -1)
    return lines.select(
        "path", "line_no", *[F.get(parts, i).alias(f"f{i + 1}") for i in range(n_fields)]
    )


def parse_numeric_strict(fields: DataFrame) -> DataFrame:
    """Type the sentiment fields; any bad number fails the whole job.

    The score must be a decimal number (sign, digits, fraction, exponent) and
    the mention count a whole number. The check is a filter, so it runs even
    when a later step does not read the numeric columns.
    """
    bad = ~is_strict_decimal(F.col("f2")) | ~is_strict_integer(F.col("f4"))
    message = F.concat(
        F.lit("bad number in "),
        F.col("path"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.concat_ws("|", "f1", "f2", "f3", "f4"),
    )
    checked = fields.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(
        "path",
        "line_no",
        F.col("f1").alias("id"),
        F.col("f2").cast("double").alias("sentiment_score"),
        F.col("f3"),
        F.col("f4").cast("bigint").alias("social_mentions_24h"),
    )


def scan_delimited_text(files: DataFrame) -> DataFrame:
    """Sentiment rows from pipe-delimited text: id, score, label, mentions."""
    typed = parse_numeric_strict(strip_split(filter_data_lines(files)))
    return typed.select(
        "id",
        "sentiment_score",
        F.col("f3").alias("sentiment_label"),
        "social_mentions_24h",
    )


# ---------------------------------------------------------------- HTML


def decode_html_entities(text: Column) -> Column:
    """Decode numeric (``&#38;``, ``&#x26;``) and all standard named entities, each once."""
    # Maps are searched from end to end, so names are kept by their first letter.
    names: dict[str, dict[str, str]] = {}
    for name, value in html5.items():
        if name.endswith(";"):
            names.setdefault(name[0], {})[name[:-1]] = value
    named = F.from_json(F.lit(json.dumps(names)), "map<string,map<string,string>>")

    def decode_piece(piece: Column) -> Column:
        digits = F.regexp_extract(piece, r"^&#(?:0*([0-9]{1,7})|[xX]0*([0-9a-fA-F]{1,6}));$", 1)
        hexcode = F.when(digits != "", F.conv(digits, 10, 16)).otherwise(
            F.regexp_extract(piece, r"^&#[xX]0*([0-9a-fA-F]{1,6});$", 1)
        )
        code = F.conv(hexcode, 16, 10).try_cast("int")
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        # Code points are emitted as UTF-32 so that all planes decode.
        char = F.when(valid, F.decode(F.unhex(F.lpad(hexcode, 8, "0")), "UTF-32"))
        name = F.regexp_extract(piece, r"^&([A-Za-z][A-Za-z0-9]*);$", 1)
        by_name = F.try_element_at(F.try_element_at(named, F.substring(piece, 2, 1)), name)
        return F.when(piece.startswith("&#"), F.coalesce(char, piece)).when(piece.startswith("&"), F.coalesce(by_name, piece)).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(r"&#?[A-Za-z0-9]++;|[^&]++|&"), 0)
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, decode_piece), "")).otherwise(text)


def html_cell_text(cell: Column) -> Column:
    """Cell text: inner tags removed, entities decoded, edge white space stripped."""
    text = F.array(F.regexp_replace(cell, r"(?s)<[^>]*>", ""))
    return F.transform(text, lambda t: strip_edges(decode_html_entities(t)))[0]


def _spanned(cell: Column, kind: str) -> Column:
    """How many rows or columns a cell spans; NULL where it does not say."""
    digits = F.regexp_extract(cell, rf"""(?i)^<t[dh]\b[^>]*\b{kind}span\s*=\s*["']?\s*([0-9]+)""", 1)
    # Most cells span nothing, and a failed cast costs far more than the search.
    return F.transform(F.array(digits), lambda d: F.when(d != "", d).try_cast("int"))[0]


def repeat_spanning_cells(rows: Column) -> Column:
    """Table rows (array of HTML) in which a spanning cell stands in every place that it covers.

    As in browsers, a row span of 0 reaches the last row, spans end with the
    table, and a column span counts as at most 1000.
    """

    def own_cells(row: Column) -> Column:
        cells = F.regexp_extract_all(row, F.lit(r"(?is)<t[dh]\b[^>]*>.*?</t[dh]\s*>"), F.lit(0))
        sized = F.transform(cells, lambda c: F.struct(_spanned(c, "row").alias("high"), _spanned(c, "col").alias("wide"), c.alias("cell")))
        height = lambda c: F.when(c["high"] == 0, F.size(rows)).otherwise(F.coalesce(c["high"], F.lit(1)))
        width = lambda c: F.greatest(F.lit(1), F.least(F.lit(1000), F.coalesce(c["wide"], F.lit(1))))
        return F.flatten(F.transform(sized, lambda c: F.array_repeat(F.struct(height(c).alias("left"), c["cell"].alias("cell")), width(c))))

    def line(above: Column, own: Column) -> Column:
        """Cells by column: those that reach down from above, and the row's own in the columns between."""

        def at(column: Column) -> Column:
            covered = F.size(F.filter(F.slice(above, 1, column), lambda c: c["left"] > 0))
            return F.when(F.get(above, column)["left"] > 0, F.get(above, column)).otherwise(F.get(own, column - covered))

        return F.transform(F.sequence(F.lit(0), F.size(above) + F.size(own)), at)

    def add(state: Column, own: Column) -> Column:
        def with_line(cells: Column) -> Column:
            below = F.transform(cells, lambda c: F.struct((F.coalesce(c["left"], F.lit(1)) - 1).alias("left"), c["cell"].alias("cell")))
            reach = F.array_max(F.transform(cells, lambda c, i: F.when(c["left"] > 1, i + 1)))
            filled = F.array_max(F.transform(cells, lambda c, i: F.when(c.isNotNull(), i + 1)))
            plain = F.transform(F.slice(cells, 1, F.coalesce(filled, F.lit(0))), lambda c: F.coalesce(c["cell"], F.lit("<td></td>")))
            return F.struct(
                F.slice(below, 1, F.coalesce(reach, F.lit(0))).alias("above"), F.concat(state["rows"], F.array(F.array_join(plain, ""))).alias("rows")
            )

        return F.transform(F.array(line(state["above"], own)), with_line)[0]

    none = F.array()
    start = F.struct(none.cast("array<struct<left:int,cell:string>>").alias("above"), none.cast("array<string>").alias("rows"))
    spanning = F.exists(rows, lambda r: r.rlike(r"(?i)<t[dh]\b[^>]*\b(rowspan|colspan)\s*="))
    return F.when(spanning, F.aggregate(F.transform(rows, own_cells), start, add, lambda s: s["rows"])).otherwise(rows)


def first_table(body: Column) -> Column:
    """What the first ``<table>`` holds, without the tables inside its cells; NULL unless it ends.

    The page is cut at every tag that opens or closes a table, and the depth is
    counted from one cut to the next.
    """
    pieces = F.filter(F.split(body, r"(?i)(?=</?table\b)"), lambda p: p.rlike(r"(?i)^</?table\b"))

    def step(state: Column, piece: Column) -> Column:
        depth = F.when(state["depth"] < 0, -1).when(piece.startswith("</"), F.when(state["depth"] == 1, -1).otherwise(state["depth"] - 1)).otherwise(state["depth"] + 1)
        own = F.array(F.regexp_replace(piece, r"(?i)^</?table\b[^>]*>", ""))
        return F.struct(depth.alias("depth"), F.when(depth == 1, F.concat(state["kept"], own)).otherwise(state["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))
    outer = F.aggregate(pieces, start, step, lambda s: F.when(s["depth"] < 0, F.array_join(s["kept"], "")))
    plain = F.regexp_extract(body, r"(?is)<table\b[^>]*>(.*?)</table\s*>", 1)
    return F.when(plain.rlike(r"(?i)<table\b"), outer).otherwise(plain)


def html_first_table_rows(files: DataFrame) -> DataFrame:
    """Body rows of the first ``<table>`` of each page, as header/cell arrays.

    Output: path, row_no (1-based body row), header (names from the first
    row that has ``th`` cells) and cells (the row's texts). A cell that spans
    rows or columns counts in each of them. A table inside a cell gives neither
    rows nor columns, and is left out of the cell's text.
    """
    body = F.regexp_replace(F.col("body"), _XML_COMMENT, "")
    checked = files.select("path", first_table(body).alias("table"))
    rows = F.regexp_extract_all(F.col("table"), F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)
    per_page = checked.select("path", rows.alias("rows")).withColumn("rows", repeat_spanning_cells(F.col("rows")))
    # Header and body rows are computed once per page, before the explode;
    # an expression next to a generator would run once per output row.
    header_row = F.get(F.filter("rows", lambda r: r.rlike(r"(?i)<th\b")), 0)
    header = F.transform(
        F.regexp_extract_all(header_row, F.lit(r"(?is)<th\b[^>]*>(.*?)</th\s*>"), 1),
        html_cell_text,
    )
    body_rows = F.filter("rows", lambda r: r.rlike(r"(?i)<td\b"))
    per_page = per_page.select("path", header.alias("header"), body_rows.alias("body_rows"))
    exploded = per_page.select("path", "header", F.posexplode("body_rows").alias("pos", "row"))
    return exploded.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        "header",
        F.transform(
            F.regexp_extract_all(F.col("row"), F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1),
            html_cell_text,
        ).alias("cells"),
    )


def _cell(name: str) -> Column:
    return F.get(F.col("cells"), F.array_position(F.col("header"), name) - 1)


def scan_html_table(
    files: DataFrame, schema: T.StructType = schemas.LISTINGS_SCHEMA, blank_is_null: bool = False
) -> DataFrame:
    """The first HTML table of each page, cells mapped by header name.

    Text columns keep the cell text, or NULL for an empty cell with
    ``blank_is_null``; numeric columns take the cell as a
    number when it is one and NULL otherwise ('abc', a dash, empty).
    """
    rows = html_first_table_rows(files)
    cols = []
    for f in schema.fields:
        text = _cell(f.name)
        if not isinstance(f.dataType, T.StringType):
            text = to_double_or_null(text).cast(f.dataType)
        elif blank_is_null:
            text = F.nullif(text, F.lit(""))
        cols.append(text.alias(f.name))
    return rows.select(*cols)


def coerce_numeric(files: DataFrame, schema: T.StructType = schemas.LISTINGS_SCHEMA) -> DataFrame:
    """Every numeric cell of the first tables, as text and as a number.

    Output: path, row_no, column_name, cell, value (NULL when the cell is
    not a decimal number).
    """
    rows = html_first_table_rows(files)
    numeric = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    per_cell = rows.select(
        "path",
        "row_no",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), _cell(name).alias("cell"))
                    for name in numeric
                ]
            )
        ).alias("c"),
    )
    return per_cell.select(
        "path",
        "row_no",
        F.col("c.column_name").alias("column_name"),
        F.col("c.cell").alias("cell"),
        to_double_or_null(F.col("c.cell")).alias("value"),
    )
