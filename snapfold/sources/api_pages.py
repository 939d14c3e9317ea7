"""Landed market-API responses: validation and record extraction.

A response body should be a JSON array of market objects. Bodies are parsed
with ``from_json`` against an all-text schema, so that a number sent as a JSON
string is still read (and cast afterwards), and every field's type is fixed
by ``snapfold.schemas`` rather than inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold import schemas
from snapfold.functions import is_strict_integer, strip_edges, to_double_or_null

# Every payload field read as text; typed afterwards by ``_typed``.
_TEXT_RECORD = T.ArrayType(
    T.StructType([T.StructField(c, T.StringType()) for c in schemas.PAYLOAD_FIELDS])
)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    as_double = to_double_or_null(text)
    if isinstance(data_type, T.DoubleType):
        return as_double
    whole = F.when(is_strict_integer(text), text.try_cast("bigint"))
    integral = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
    return F.coalesce(whole, integral).cast(data_type)


# JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_whole_json(trimmed: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing before or after it.

    A parser stops at the end of the first value, so the text is parsed as an
    element of a list that ends with the text's own checksum.
    """
    mark = F.md5(trimmed)
    pair = F.from_json(F.concat(F.lit("["), trimmed, F.lit(',"'), mark, F.lit('"]')), T.ArrayType(T.StringType()), _STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, 1) == mark), F.lit(False))


def _parsed_records(trimmed: Column) -> Column:
    """The array of records, or NULL when the text is not a JSON array of objects."""
    records = F.from_json(trimmed, _TEXT_RECORD, _STRICT)
    objects = F.transform(F.array(records), lambda r: F.when(~F.exists(r, lambda x: x.isNull()), r))[0]
    return F.when(trimmed.startswith("[") & _is_whole_json(trimmed), objects)


def parse_api_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every landed page once: status, record count, error code and records.

    Output: file_name, landed_at, status ('ok' / 'error' / 'invalid'),
    records, error_code and ``parsed`` (the array of text records, NULL
    unless the page is ok). ``validate_api_pages`` and ``scan_api_pages`` are
    projections of this, so a job that needs both parses each body once.
    ``keep`` names columns to pass through.
    """
    trimmed = strip_edges(F.col("body"))
    parsed = _parsed_records(trimmed)
    with_parse = pages.select("file_name", "landed_at", *(keep or []), trimmed.alias("_body"), parsed.alias("parsed"))
    is_object = F.col("_body").startswith("{") & _is_whole_json(F.col("_body"))
    ok = F.col("parsed").isNotNull()
    return with_parse.select(
        "file_name",
        "landed_at",
        *(keep or []),
        F.when(ok, F.lit("ok")).when(is_object, F.lit("error")).otherwise(F.lit("invalid")).alias("status"),
        F.when(ok, F.size("parsed")).otherwise(F.lit(0)).cast("int").alias("records"),
        F.when(is_object, F.get_json_object("_body", "$.status.error_code").try_cast("int")).alias("error_code"),
        "parsed",
    )


def records_of(parsed_pages: DataFrame) -> DataFrame:
    """One row per record of the ok pages of ``parse_api_pages`` output, typed."""
    exploded = parsed_pages.select(
        "file_name", "landed_at", F.posexplode("parsed").alias("position", "rec")
    )
    fields = [
        _typed(F.col("rec")[f.name], f.dataType).alias(f.name)
        for f in schemas.PAYLOAD_SCHEMA.fields
    ]
    return exploded.select(
        "file_name", "landed_at", F.col("position").cast("int").alias("position"), *fields
    )


def scan_api_pages(pages: DataFrame) -> DataFrame:
    """One row per array element of every valid page.

    Output: file_name, landed_at, position (0-based), then the 15 payload
    fields with their declared types. Error objects, invalid or truncated
    JSON give no rows; missing fields and JSON nulls read as NULL.
    """
    return records_of(parse_api_pages(pages))


def validate_api_pages(pages: DataFrame) -> DataFrame:
    """Classify every landed page as ``ok``, ``error`` or ``invalid``.

    ``ok``: a JSON array whose elements are all objects (an empty array
    included); ``error``: a JSON object such as a rate-limit response;
    ``invalid``: anything else. ``records`` is the array length for ``ok``
    pages, else 0; ``error_code`` is the integer at ``status.error_code``.
    """
    return parse_api_pages(pages).drop("parsed")


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that load nothing: file_name, landed_at, status, error_code and the body as received."""
    status = parse_api_pages(pages, keep=["body"]).filter(F.col("status") != "ok")
    return status.select("file_name", "landed_at", "status", "error_code", "body")
