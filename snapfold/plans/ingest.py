"""Ingest queries over a tables folder: landed pages, batches and upserts.

Each function takes ``(spark, folder)``, where ``folder`` holds the landed
and stored tables as ``<name>.parquet``, and returns a DataFrame. Functions
that run a job write into a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold import schemas, storage
from snapfold.functions import format_iso_micros, format_report_time
from snapfold.operators import keys as K
from snapfold.operators import rank as R
from snapfold.operators import upsert as U
from snapfold.operators.history import market_history
from snapfold.plans import common
from snapfold.plans.jobs import Warehouse, run_ingest
from snapfold.sources import scan_api_pages as _scan_api_pages
from snapfold.sources import validate_api_pages as _validate_api_pages
from snapfold.sources.api_pages import rejected_pages


def _stamped_snapshots(spark: SparkSession, folder: str, run_ts: str) -> DataFrame:
    return U.stamp_batch(common.landed_batch(common.snapshots(spark, folder)), run_ts)


def scan_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One record per array element of every valid landed API page."""
    common.use_utc(spark)
    return _scan_api_pages(common.api_pages(spark, folder))


def validate_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Status (ok / error / invalid), record count and error code per landed page.

    Pages that are not ok are written to the warehouse's quarantine table.
    """
    common.use_utc(spark)
    status = _validate_api_pages(common.api_pages(spark, folder)).checkpoint()
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "validate"))
    warehouse.table("quarantine").write(status.filter(F.col("status") != "ok"))
    return status


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages that ingest rejects, with reason and body, as written for inspection."""
    common.use_utc(spark)
    quarantine = Warehouse(spark, storage.new_run_folder(spark, "quarantine")).table("quarantine")
    rejected = rejected_pages(common.api_pages(spark, folder))
    quarantine.write(rejected)
    return quarantine.read(rejected.schema)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 payload fields of every landed record, percentage renamed."""
    common.use_utc(spark)
    return U.project_rename(common.snapshots(spark, folder))


def stamp_batch(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """Landed records stamped with one ingest time for the whole batch."""
    common.use_utc(spark)
    return U.stamp_batch(U.project_rename(common.snapshots(spark, folder)), run_ts)


def upsert_by_key(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """Every landed record folded into the stored table, written as a new version."""
    common.use_utc(spark)
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "upsert"))
    batch = _stamped_snapshots(spark, folder, run_ts)
    updated = U.upsert_by_key(common.coins(spark, folder), batch)
    warehouse.coins.write(updated.select(*schemas.RAW_COLUMNS))
    return warehouse.coins.read(schemas.RAW_SCHEMA)


def rebuild_current_state(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """The current-state table rebuilt from an empty table and every landed record."""
    common.use_utc(spark)
    empty = spark.createDataFrame([], schemas.RAW_SCHEMA)
    return U.upsert_by_key(empty, _stamped_snapshots(spark, folder, run_ts))


def ingest_run(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """The daily ingest job; returns the stored table after the run."""
    common.use_utc(spark)
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "ingest"))
    return run_ingest(warehouse, common.api_pages(spark, folder), common.coins(spark, folder), run_ts)


def ingest_audit(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """The ingest job's audit, as written."""
    common.use_utc(spark)
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "ingest"))
    run_ingest(warehouse, common.api_pages(spark, folder), common.coins(spark, folder), run_ts)
    return storage.audit_table(spark, warehouse.root, "ingest").read(schemas.AUDIT_SCHEMA)


def sample_first_n(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 stored rows by rank, also written as the ingest sample (CSV with header)."""
    common.use_utc(spark)
    sample = R.sample_first_n(common.coins(spark, folder)).checkpoint()
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "sample"))
    storage.write_csv_export(warehouse.table("sample"), sample.drop("ord"))
    return sample


def renamed_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored assets whose symbol or name the feed has since changed."""
    common.use_utc(spark)
    return K.renamed_assets(common.coins(spark, folder), common.snapshots(spark, folder))


def ingest_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-ranked stored rows: ord, market_cap_rank, name, id."""
    common.use_utc(spark)
    return R.top_k_by_rank(common.coins(spark, folder), ["market_cap_rank", "name", "id"], 10, then=["name"])


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's arrival time as ISO text and as a report label."""
    common.use_utc(spark)
    files = common.snapshots(spark, folder).groupBy("batch_file").agg(F.min("landed_at").alias("t"))
    return files.select(
        "batch_file",
        format_iso_micros("t").alias("landed_iso"),
        format_report_time("t").alias("landed_label"),
    )


def reconcile_after_upsert(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """Landed ids against the stored ids after upserting every landed record."""
    common.use_utc(spark)
    records = common.snapshots(spark, folder)
    updated = U.upsert_by_key(common.coins(spark, folder), _stamped_snapshots(spark, folder, run_ts))
    return K.reconcile_keys(records, updated, names=("batch", "table"))


def market_history_run(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price history of every asset from all landed records, as written."""
    common.use_utc(spark)
    history = Warehouse(spark, storage.new_run_folder(spark, "history")).table("history")
    days = market_history(common.snapshots(spark, folder))
    history.write(days)
    return history.read(days.schema)
