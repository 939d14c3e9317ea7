"""Column expressions shared by the operators; all run JVM-side."""

from snapfold.functions.columns import (
    format_iso_fixed,
    format_iso_micros,
    format_report_time,
    is_missing,
    is_strict_decimal,
    is_strict_integer,
    nan_to_null,
    parse_utc_timestamp,
    round_half_even,
    round_half_up,
    strip_edges,
    to_double_or_null,
)

__all__ = [
    "format_iso_fixed",
    "format_iso_micros",
    "format_report_time",
    "is_missing",
    "is_strict_decimal",
    "is_strict_integer",
    "nan_to_null",
    "parse_utc_timestamp",
    "round_half_even",
    "round_half_up",
    "strip_edges",
    "to_double_or_null",
]
