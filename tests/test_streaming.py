"""Streaming ingest: restarts, repeated and late files give the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapfold import schemas, storage
from snapfold.functions import format_iso_fixed
from snapfold.operators.upsert import upsert_by_key
from snapfold.plans.common import landed_batch
from snapfold.streaming.incremental import apply_batch, read_quarantine, run_incremental_ingest, stream_versions
from tests.rows import raw_rows

_T0 = dt.datetime(2031, 3, 1, 12, 0, 0)


def _records(batch_file, landed_minutes, recs):
    landed = _T0 + dt.timedelta(minutes=landed_minutes, microseconds=250 if landed_minutes else 0)
    out = []
    for pos, (key, name, price) in enumerate(recs):
        row = {f.name: None for f in schemas.SNAPSHOT_SCHEMA.fields}
        row.update(batch_file=batch_file, position=pos, landed_at=landed, id=key, name=name,
                   symbol=(name or "x")[:3], current_price=price, last_updated="2031-03-01T11:00:00.000Z")
        out.append(row)
    return out


def _write(folder, file_name, rows):
    arrays = {f.name: [r[f.name] for r in rows] for f in schemas.SNAPSHOT_SCHEMA.fields}
    types = {"batch_file": pa.string(), "position": pa.int32(), "landed_at": pa.timestamp("us", tz="UTC"),
             "market_cap_rank": pa.int64()}
    fields = []
    for f in schemas.SNAPSHOT_SCHEMA.fields:
        t = types.get(f.name, pa.float64() if f.dataType.typeName() == "double" else pa.string())
        fields.append(pa.field(f.name, t))
    pq.write_table(pa.table(arrays, schema=pa.schema(fields)), f"{folder}/{file_name}")


def test_stream_with_restart_equals_batch_upsert(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    import os

    os.makedirs(landing)
    f1 = _records("markets/f1.json", 0, [("a", "Alpha", 1.0), ("b", "Beta", 2.0)])
    f2 = _records("markets/f2.json", 10, [("a", "Alpha 2.0", 3.0), ("c", "Gamma", 4.0), ("a", "Alpha", 5.0)])
    late = _records("markets/f0-late.json", 30, [("b", "Beta", 6.0), ("c", None, None)])
    f4 = _records("markets/f4.json", 20, [(None, "Nameless", 7.0), ("d", "Delta", 8.0)])
    _write(landing, "001.parquet", f1)
    _write(landing, "002.parquet", f2 + f2)  # a file landed twice: every row repeated
    initial = raw_rows(spark, [{"id": "a", "name": "Stored A"}, {"id": "z", "name": "Stale"}, {"id": None}])

    root, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    first = run_incremental_ingest(spark, landing, root, initial, checkpoint, files_per_trigger=1)
    assert {r["id"]: r["current_price"] for r in first.collect() if r["id"]}["a"] == 5.0

    _write(landing, "003.parquet", f4)
    _write(landing, "004.parquet", late)
    _write(landing, "005.parquet", f1)  # f1 delivered again later: must not re-apply
    final = run_incremental_ingest(spark, landing, root, initial, checkpoint, files_per_trigger=2)

    records = spark.createDataFrame(
        [tuple(r[f.name] for f in schemas.SNAPSHOT_SCHEMA.fields) for r in f1 + f2 + f4 + late],
        schemas.SNAPSHOT_SCHEMA,
    )
    expected = upsert_by_key(
        initial, landed_batch(records).withColumn("ingested_at", format_iso_fixed("landed_at"))
    )
    assert sorted(map(repr, final.collect())) == sorted(map(repr, expected.collect()))
    by_id = {r["id"]: r for r in final.collect() if r["id"]}
    assert (by_id["a"]["name"], by_id["a"]["current_price"]) == ("Stored A", 5.0)
    assert (by_id["c"]["name"], by_id["c"]["current_price"]) == ("Gamma", None)
    assert by_id["c"]["ingested_at"] == "2031-03-01T12:30:00.000250"
    assert by_id["b"]["ingested_at"] == "2031-03-01T12:30:00.000250"
    assert {r["ingested_at"] for r in final.collect() if r["id"] == "z"} == {None}
    assert final.filter(F.col("id").isNull()).count() == 2


def test_a_replayed_micro_batch_is_skipped(spark, scratch_dir):
    table = storage.VersionedTable(spark, f"{scratch_dir}/t")
    initial = raw_rows(spark, [{"id": "a", "current_price": 1.0}])
    recs = spark.createDataFrame(
        [tuple(r[f.name] for f in schemas.SNAPSHOT_SCHEMA.fields) for r in _records("f", 0, [("a", "A", 2.0)])],
        schemas.SNAPSHOT_SCHEMA,
    )
    assert apply_batch(table, initial, recs, 0) is True
    assert apply_batch(table, initial, recs, 0) is False
    assert table.latest()["version"] == 1


def test_page_stream_folds_landed_json_files(spark, scratch_dir):
    import os

    from snapfold.sources import read_landed_text, scan_api_pages
    from snapfold.streaming.incremental import start_page_stream

    landing = f"{scratch_dir}/pages"
    os.makedirs(landing)
    # Made-up API response bodies for the test.
    bodies = {
        "p1.json": '[{"id": "a", "name": "A", "current_price": 1.0}, {"id": "b", "name": "B", "current_price": "2.5"}]',
        "p2.json": '{"status": {"error_code": 429}}',
        "p3.json": ' [{"id": "a", "name": "A2", "current_price": 3.0}, {"id": null, "current_price": 4.0}] ',
    }
    for i, (name, body) in enumerate(bodies.items()):
        path = f"{landing}/{name}"
        with open(path, "w", encoding="utf-8") as out:
            out.write(body)
        os.utime(path, (1_900_000_000 + i * 60, 1_900_000_000 + i * 60))
    initial = raw_rows(spark, [{"id": "b", "name": "Stored B", "current_price": 0.5}])
    query = start_page_stream(spark, landing, f"{scratch_dir}/t", initial, f"{scratch_dir}/cp", files_per_trigger=1)
    query.awaitTermination()
    table = storage.VersionedTable(spark, f"{scratch_dir}/t").read(schemas.RAW_SCHEMA)

    records = scan_api_pages(read_landed_text(spark, f"{landing}/*.json")).withColumnRenamed("file_name", "batch_file")
    expected = upsert_by_key(
        initial, landed_batch(records).withColumn("ingested_at", format_iso_fixed("landed_at"))
    )
    assert sorted(map(repr, table.collect())) == sorted(map(repr, expected.collect()))
    by_id = {r["id"]: r for r in table.collect() if r["id"]}
    assert (by_id["a"]["name"], by_id["a"]["current_price"]) == ("A", 3.0)
    assert (by_id["b"]["name"], by_id["b"]["current_price"]) == ("Stored B", 2.5)
    quarantine = read_quarantine(storage.VersionedTable(spark, f"{scratch_dir}/t"))
    rejected = [
        (r["file_name"].rsplit("/", 1)[-1], r["status"], r["error_code"]) for r in quarantine.collect()
    ]
    assert rejected == [("p2.json", "error", 429)]


def _rows(spark, records):
    names = schemas.SNAPSHOT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in records], schemas.SNAPSHOT_SCHEMA)


def _as_batch_job(spark, initial, records):
    return upsert_by_key(initial, landed_batch(_rows(spark, records)).withColumn("ingested_at", format_iso_fixed("landed_at")))


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_a_file_split_over_micro_batches_is_applied_whole(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    records = _records("markets/big.json", 0, [(f"id{i}", f"N{i}", float(i)) for i in range(40)])
    _write(landing, "1.parquet", records[:25])
    _write(landing, "2.parquet", records[20:])  # overlaps the first part
    initial = raw_rows(spark, [{"id": "id3", "name": "Stored"}])
    final = run_incremental_ingest(spark, landing, f"{scratch_dir}/t", initial, f"{scratch_dir}/cp", files_per_trigger=1)
    assert _same(final, _as_batch_job(spark, initial, records))
    found = [tuple(r) for r in stream_versions(storage.VersionedTable(spark, f"{scratch_dir}/t")).orderBy("version").collect()]
    assert [r[2:] for r in found] == [(1, 25, 25), (0, 15, 40)]


@pytest.mark.parametrize("split", ["shuffled", "reversed"])
def test_the_table_does_not_depend_on_how_records_are_grouped(spark, scratch_dir, data_dir, split):
    """Part files out of arrival order, one at a time and with a restart, give the batch job's rows."""
    from snapfold.plans import common

    source, landing = f"{data_dir}/sf0.001", f"{scratch_dir}/landing"
    initial = common.coins(spark, source)
    records = common.snapshots(spark, source)
    order = F.xxhash64("batch_file", "position") if split == "shuffled" else -F.unix_micros("landed_at")
    parts = records.withColumn("part", F.ntile(5).over(Window.orderBy(order))).cache()
    for part in (1, 2, 3, 4, 5):
        if part == 4:  # stop after three files, then go on
            run_incremental_ingest(spark, landing, f"{scratch_dir}/t", initial, f"{scratch_dir}/cp", files_per_trigger=1)
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
    final = run_incremental_ingest(spark, landing, f"{scratch_dir}/t", initial, f"{scratch_dir}/cp", files_per_trigger=1)

    once = records.dropDuplicates(["batch_file", "position"])
    assert _same(final, upsert_by_key(initial, landed_batch(once).withColumn("ingested_at", format_iso_fixed("landed_at"))))
    found = stream_versions(storage.VersionedTable(spark, f"{scratch_dir}/t")).orderBy("version").collect()
    assert len(found) == 5 and found[-1]["table_rows"] == final.count()
    assert sum(r["records"] for r in found) == once.count()
    assert sum(r["files"] for r in found) == once.select("batch_file").distinct().count()


def test_batches_out_of_order_fold_right_into_a_table_in_buckets(spark, scratch_dir):
    """Late records meet their id's arrivals, whichever version holds its bucket; a batch job comes in between."""
    initial, table = raw_rows(spark, [{"id": "id1", "name": "Stored"}]), storage.VersionedTable(spark, f"{scratch_dir}/t", rows_per_bucket=5)
    files = [_records(f"{n}.json", n, [(f"id{i}", f"N{i} of {n}", float(n)) for i in range(n % 3, 40, n)]) for n in range(1, 7)]
    for batch_id, n in enumerate([3, 0, 2]):
        assert apply_batch(table, initial, _rows(spark, files[n]), batch_id)
    table.write(table.read(schemas.RAW_SCHEMA))
    for batch_id, n in enumerate([1, 4, 5], start=3):
        assert apply_batch(table, initial, _rows(spark, files[n]), batch_id)
    assert len({p["path"] for p in table.parts("arrivals")}) > 1
    assert _same(table.read(schemas.RAW_SCHEMA), _as_batch_job(spark, initial, sum(files, [])))


def test_a_new_checkpoint_and_a_batch_job_in_between_lose_nothing(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    first, second = _records("a.json", 0, [("a", "A", 1.0)]), _records("b.json", 5, [("b", "B", 2.0), (None, "N", 3.0)])
    initial, root = raw_rows(spark, [{"id": "z"}]), f"{scratch_dir}/t"
    _write(landing, "1.parquet", first)
    run_incremental_ingest(spark, landing, root, initial, f"{scratch_dir}/cp1")
    table = storage.VersionedTable(spark, root)
    between = upsert_by_key(table.read(schemas.RAW_SCHEMA), _as_batch_job(spark, initial.limit(0), _records("c", 2, [("c", "C", 9.0)])).withColumns(
        {"landed_at": F.lit(_T0), "batch_file": F.lit("c"), "position": F.lit(0)}))
    table.write(between.select(*schemas.RAW_COLUMNS))
    _write(landing, "2.parquet", second)
    final = run_incremental_ingest(spark, landing, root, initial, f"{scratch_dir}/cp2")
    assert sorted((r["id"] or "", r["current_price"]) for r in final.collect()) == [("", 3.0), ("a", 1.0), ("b", 2.0), ("c", 9.0), ("z", None)]


@pytest.mark.parametrize("parts", [1, 4])
def test_the_landed_table_may_be_a_file_or_a_folder(spark, scratch_dir, data_dir, parts):
    import shutil

    from snapfold.plans import common
    from snapfold.streaming.incremental import incremental_ingest_tables

    source, folder = f"{data_dir}/sf0.001", f"{scratch_dir}/tables"
    os.makedirs(folder)
    shutil.copy(f"{source}/coins.parquet", folder)
    if parts == 1:
        shutil.copy(f"{source}/market_snapshots.parquet", folder)
    else:
        common.snapshots(spark, source).repartition(parts).write.parquet(f"{folder}/market_snapshots.parquet")
    records = common.snapshots(spark, source).dropDuplicates(["batch_file", "position"])
    expected = upsert_by_key(common.coins(spark, source), landed_batch(records).withColumn("ingested_at", format_iso_fixed("landed_at")))
    assert _same(incremental_ingest_tables(spark, folder), expected)


def test_streamed_pages_equal_the_batch_ingest(spark, data_dir):
    from snapfold.plans.ingest import ingest_run
    from snapfold.streaming.incremental import page_stream_tables

    folder = f"{data_dir}/sf0.001"
    streamed = page_stream_tables(spark, folder)
    assert streamed.columns == schemas.RAW_COLUMNS
    assert _same(streamed.drop("ingested_at"), ingest_run(spark, folder).drop("ingested_at"))
    assert streamed.filter("ingested_at is not null").select("ingested_at").distinct().count() > 1


def test_streaming_a_missing_table_fails(spark, scratch_dir):
    from snapfold.streaming.incremental import incremental_ingest_tables

    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        incremental_ingest_tables(spark, scratch_dir)
