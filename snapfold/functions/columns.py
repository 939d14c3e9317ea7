"""Scalar column functions.

Everything here is a composition of built-in Spark expressions, so it stays
inside whole-stage code generation; nothing evaluates in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A whole number as text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+$"
# An ISO text that already carries a zone (Z or an offset).
_ZONED_PATTERN = r"(Z|z|[+-]\d\d(:?\d\d)?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; any other value, NULL included, is unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True for NULL and, in a floating column, NaN."""
    c = _col(c)
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip_edges(c: Column | str) -> Column:
    """Remove white space (Unicode-aware, tabs and CR included) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_strict_decimal(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_strict_integer(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def to_double_or_null(c: Column | str) -> Column:
    """Text that is a decimal number becomes that double; anything else NULL."""
    c = _col(c)
    return F.when(is_strict_decimal(c), c.try_cast("double"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse ISO text to a timestamp; zoneless text is read as UTC.

    Accepts ``2031-01-02T03:04:05.678Z``, ``2031-01-02T03:04:05Z``,
    ``2031-01-02T03:04:05.123456`` and ``2031-01-02T03:04:05``. NULL, empty
    or unparsable text gives NULL; nothing fails. Because a zone is always
    appended before parsing, the result does not depend on the session zone.
    """
    c = _col(c)
    zoned = F.when(c.rlike(_ZONED_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(F.length(c) > 0, F.try_to_timestamp(zoned))


def round_half_up(c: Column | str, places: int = 4) -> Column:
    """Round halves away from zero, on the double's shortest decimal text."""
    return F.round(nan_to_null(c), places)


def round_half_even(c: Column | str, places: int = 4) -> Column:
    """Round as NumPy does: scale in double, round halves to even, scale back."""
    scale = float(10**places)
    return F.rint(nan_to_null(c) * F.lit(scale)) / F.lit(scale)


def format_iso_micros(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff``; the fraction and its dot are left out at 0 µs.

    Rendered in the session time zone, which the jobs set to UTC.
    """
    ts = _col(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def format_iso_fixed(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff``, always with six fraction digits (session zone)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def format_report_time(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, the fraction cut rather than rounded."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
