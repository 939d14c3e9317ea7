"""Key reconciliation queries: landed records (source) against the stored table (target)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.operators import keys as K
from snapfold.plans import common


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    common.use_utc(spark)
    return common.snapshots(spark, folder), common.coins(spark, folder)


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.distinct_keys(*_sides(spark, folder))


def keys_only_in_source(spark: SparkSession, folder: str) -> DataFrame:
    return K.keys_only_in_source(*_sides(spark, folder))


def keys_only_in_target(spark: SparkSession, folder: str) -> DataFrame:
    return K.keys_only_in_target(*_sides(spark, folder))


def keys_in_both(spark: SparkSession, folder: str) -> DataFrame:
    return K.keys_in_both(*_sides(spark, folder))


def reconcile_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.reconcile_keys(*_sides(spark, folder))


def mismatch_examples(spark: SparkSession, folder: str) -> DataFrame:
    return K.mismatch_examples(*_sides(spark, folder))


def stale_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose id no landed record lists."""
    records, stored = _sides(spark, folder)
    return K.stale_rows(stored, records)


def batch_reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, its ids against the table right after applying it."""
    records, stored = _sides(spark, folder)
    return K.batch_reconcile_history(stored, records)
