"""Builders of small invented tables with the stored schemas."""

from __future__ import annotations

from snapfold import schemas


def raw_rows(spark, rows: list[dict]):
    """A stored-table DataFrame; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in schemas.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_SCHEMA)


def batch_rows(spark, rows: list[dict]):
    """An upsert batch: raw columns plus the arrival order columns."""
    import datetime as dt

    from pyspark.sql import types as T

    schema = T.StructType(
        list(schemas.RAW_SCHEMA.fields)
        + [
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("batch_file", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    base = dt.datetime(2031, 1, 1)
    data = []
    for i, r in enumerate(rows):
        values = [r.get(c) for c in schemas.RAW_COLUMNS]
        data.append((*values, r.get("landed_at", base), r.get("batch_file", "f1"), r.get("position", i)))
    return spark.createDataFrame(data, schema)
