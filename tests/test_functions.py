"""Column functions: timestamp parsing and formats, strict numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapfold.functions import (
    format_iso_fixed,
    format_iso_micros,
    format_report_time,
    is_strict_decimal,
    is_strict_integer,
    parse_utc_timestamp,
    to_double_or_null,
)


def test_timestamps_parse_as_utc_whatever_the_session_zone(spark):
    texts = [
        "2031-01-02T03:04:05.678Z", "2031-01-02T03:04:05Z", "2031-01-02T03:04:05.123456",
        "2031-01-02T03:04:05", "", None, "not a time", "2031-13-40T00:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    base = int(dt.datetime(2031, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [base + 678000, base, base + 123456, base, None, None, None, None]


def test_iso_and_report_formats(spark):
    rows = [(dt.datetime(2031, 1, 2, 3, 4, 5, 120000),), (dt.datetime(2031, 1, 2, 3, 4, 5),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(format_iso_micros("t"), format_iso_fixed("t"), format_report_time("t")).collect()
    assert [tuple(r) for r in got] == [
        ("2031-01-02T03:04:05.120000", "2031-01-02T03:04:05.120000", "2031-01-02 03:04:05"),
        ("2031-01-02T03:04:05", "2031-01-02T03:04:05.000000", "2031-01-02 03:04:05"),
    ]


def test_strict_number_patterns(spark):
    texts = ["1", "-2.5", "+.5", "3.", "1e5", "-1.5E-3", " 1", "1 ", "NaN", "inf", "0x10", "1_000", "", "--1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_strict_decimal("t"), is_strict_integer("t"), to_double_or_null("t")).collect()
    decimal = [r[0] for r in got]
    assert decimal == [True, True, True, True, True, True] + [False] * 8
    assert [r[1] for r in got][:3] == [True, False, False]
    assert [r[2] for r in got][:6] == [1.0, -2.5, 0.5, 3.0, 1e5, -1.5e-3]
    assert all(v is None for v in [r[2] for r in got][6:])
