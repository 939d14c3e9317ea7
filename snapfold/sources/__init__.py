"""Scans: stored tables, landed API pages and the six lookup formats."""

from snapfold.sources.api_pages import (
    parse_api_pages,
    records_of,
    scan_api_pages,
    validate_api_pages,
)
from snapfold.sources.lookups import (
    coerce_numeric,
    files_of_kind,
    filter_data_lines,
    parse_numeric_strict,
    scan_csv,
    scan_delimited_text,
    scan_html_table,
    scan_json,
    scan_xml,
    strip_split,
)
from snapfold.sources.tables import (
    read_api_pages,
    read_landed_binary,
    read_landed_text,
    read_lookup_files,
    read_parquet,
    read_snapshots,
    scan_table,
    table_path,
)
from snapfold.sources.workbook import scan_xlsx

__all__ = [
    "coerce_numeric",
    "files_of_kind",
    "filter_data_lines",
    "parse_api_pages",
    "parse_numeric_strict",
    "read_api_pages",
    "read_landed_binary",
    "read_landed_text",
    "read_lookup_files",
    "read_parquet",
    "read_snapshots",
    "records_of",
    "scan_api_pages",
    "scan_csv",
    "scan_delimited_text",
    "scan_html_table",
    "scan_json",
    "scan_table",
    "scan_xlsx",
    "scan_xml",
    "strip_split",
    "table_path",
    "validate_api_pages",
]
