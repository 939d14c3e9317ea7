"""Versioned tables and the CSV export round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapfold import schemas, storage
from snapfold.operators import rank as R
from snapfold.operators.upsert import upsert_by_key
from tests.rows import batch_rows, raw_rows


def test_latest_version_wins_and_nothing_is_deleted(spark, scratch_dir):
    table = storage.VersionedTable(spark, f"{scratch_dir}/t")
    assert table.latest() is None
    first = table.write(spark.createDataFrame([(1,)], "x int"))
    second = table.write(spark.createDataFrame([(2,), (3,)], "x int"), batch_id=7)
    assert table.latest()["version"] == 2 and table.latest()["batch_id"] == 7
    assert sorted(r["x"] for r in table.read(spark.createDataFrame([], "x int").schema).collect()) == [2, 3]
    assert first != second
    assert spark.read.parquet(f"{first}/data").count() == 1


def test_csv_export_reads_back_unchanged(spark, scratch_dir):
    # Made-up cleaned rows with awkward text for the test.
    ts = dt.datetime(2031, 1, 2, 3, 4, 5, 123456)
    rows = [
        ("a", 'Q"uote, comma', "  edge spaces  ", 1.5, None, 3, 0.1, 1e-14, 9e14, None, 2.4, None, None, 1.0, ts, ts, "Top 10"),
        ("b", "", "日本語 ß​", 0.00073607, 2.0, None, None, None, None, None, None, None, None, None, None, ts, "Top 100"),
        ("c", "multi\nline", None, 3.0, 1.0, 11, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, ts, None, "Top 50"),
    ]
    df = spark.createDataFrame(rows, schemas.CLEANED_SCHEMA)
    table = storage.VersionedTable(spark, f"{scratch_dir}/export")
    storage.write_csv_export(table, df.orderBy(*R.export_order(df)))
    back = storage.read_csv_export(table, schemas.CLEANED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    storage.write_csv_export(table, df.limit(1))
    assert storage.read_csv_export(table, schemas.CLEANED_SCHEMA).count() == 1


def test_audits_replace_one_stage_only(spark, scratch_dir):
    audit = spark.createDataFrame([("s", "m", 1.0, None)], schemas.AUDIT_SCHEMA)
    storage.write_audit(spark, scratch_dir, "ingest", audit)
    storage.write_audit(spark, scratch_dir, "clean", audit)
    storage.write_audit(spark, scratch_dir, "ingest", spark.createDataFrame([("s", "m", 2.0, None)], schemas.AUDIT_SCHEMA))
    got = {(r["stage"], r["value"]) for r in storage.read_audits(spark, scratch_dir).collect()}
    assert got == {("ingest", 2.0), ("clean", 1.0)}


def _market(first: int, last: int, price: float) -> list[dict]:
    """Made-up market rows."""
    return [{"id": f"id{i}", "name": f"N{i}", "current_price": price} for i in range(first, last)]


def _fold(spark, table, initial, rows):
    """Upsert made-up rows into the buckets they touch; returns the rows that a plain upsert gives."""
    batch = batch_rows(spark, rows)
    whole = table.read(schemas.RAW_SCHEMA) if table.exists() else initial
    expected = sorted(map(repr, upsert_by_key(whole, batch).collect()))
    touched = table.touched_by(batch)
    current = table.read(schemas.RAW_SCHEMA, touched=touched) if table.exists() else initial
    updated = upsert_by_key(current, batch)
    table.write_touched({"data": (updated.select(*schemas.RAW_COLUMNS), touched)})
    return expected


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch_dir):
    table = storage.VersionedTable(spark, f"{scratch_dir}/t", rows_per_bucket=10)
    initial = raw_rows(spark, [{"id": "id0"}, {"id": "id0", "name": "again"}, {"id": None}])
    steps = [
        _market(0, 150, 1.0),  # written whole: nothing is stored yet
        _market(5, 10, 2.0),  # written whole, in buckets
        _market(7, 8, 3.0),
        [{"id": "new", "current_price": 4.0}, {"id": None, "current_price": 5.0}],
        [],
        _market(100, 1200, 6.0),
        _market(0, 1, 7.0),  # makes new buckets, as the old ones are outgrown
        _market(3, 4, 8.0),
    ]
    written = []
    for rows in steps:
        expected = _fold(spark, table, initial, rows)
        reader = storage.VersionedTable(spark, table.root)
        assert sorted(map(repr, reader.read(schemas.RAW_SCHEMA).collect())) == expected
        assert reader.latest()["metrics"]["rows"] == len(expected)
        written.append(sum(p["path"] == table.latest()["path"] for p in table.parts()))
    assert written[0] == 0 and written[1] > 10
    assert written[2] == 1 and 1 <= written[3] <= 2 and written[4] == 0
    assert written[6] > 100 and written[7] == 1


def test_a_whole_write_keeps_the_side_datasets_of_a_table_in_buckets(spark, scratch_dir):
    table = storage.VersionedTable(spark, f"{scratch_dir}/t", rows_per_bucket=10)
    ids = spark.range(100).select(F.col("id").cast("string"))
    table.write(ids)
    table.write_touched({"data": (ids, table.touched_by(ids)), "seen": (ids.limit(7), table.touched_by(ids, "seen"))})
    table.write(ids.limit(50))
    assert (table.read(ids.schema).count(), table.read(ids.schema, "seen").count()) == (50, 7)
    table.write(ids.limit(0))
    assert (table.read(ids.schema).count(), table.read(ids.schema, "seen").count()) == (0, 7)
