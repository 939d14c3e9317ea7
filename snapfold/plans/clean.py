"""Cleaning and profiling queries over the stored table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold import schemas, storage
from snapfold.functions import parse_utc_timestamp
from snapfold.functions import round_half_even as _round_half_even
from snapfold.functions import round_half_up as _round_half_up
from snapfold.operators import clean as C
from snapfold.operators import profile as P
from snapfold.operators import rank as R
from snapfold.plans import common
from snapfold.plans.jobs import Warehouse, run_clean

# Columns requested by the projection query; ``website`` is not stored.
REQUESTED_COLUMNS = ["id", "name", "current_price", "market_cap_rank", "website"]


def _coins(spark: SparkSession, folder: str) -> DataFrame:
    common.use_utc(spark)
    return common.coins(spark, folder)


def _cleaned(spark: SparkSession, folder: str, approx: bool = False) -> DataFrame:
    return C.clean_table(_coins(spark, folder), approx=approx)


def clean_run(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job; returns the cleaned table as written."""
    coins = _coins(spark, folder)
    return run_clean(Warehouse(spark, storage.new_run_folder(spark, "clean")), coins)


def approx_clean_run(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job with approximate (sketch) medians for imputation."""
    coins = _coins(spark, folder)
    return run_clean(Warehouse(spark, storage.new_run_folder(spark, "clean")), coins, approx=True)


def clean_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job's audit, as written."""
    coins = _coins(spark, folder)
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "clean"))
    run_clean(warehouse, coins)
    return storage.audit_table(spark, warehouse.root, "clean").read(schemas.AUDIT_SCHEMA)


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table's CSV export, read back with the cleaned schema."""
    coins = _coins(spark, folder)
    warehouse = Warehouse(spark, storage.new_run_folder(spark, "clean"))
    run_clean(warehouse, coins)
    return storage.read_csv_export(warehouse.table("cleaned_csv"), schemas.CLEANED_SCHEMA)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return _coins(spark, folder)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    common.use_utc(spark)
    return P.table_shape(
        {
            "market_snapshots": common.snapshots(spark, folder),
            "api_pages": common.api_pages(spark, folder),
            "coins": common.coins(spark, folder),
            "lookup_files": common.lookup_files(spark, folder),
        }
    )


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return C.dedupe_by_key(_coins(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_count(_coins(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_profile(_coins(spark, folder))


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.cast_columns(_coins(spark, folder))


def uppercase(spark: SparkSession, folder: str) -> DataFrame:
    coins = _coins(spark, folder)
    return coins.select("id", "symbol", F.upper("symbol").alias("symbol_upper"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    coins = _coins(spark, folder)
    return coins.select(
        "id",
        parse_utc_timestamp("last_updated").alias("last_updated_ts"),
        parse_utc_timestamp("ingested_at").alias("ingested_at_ts"),
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return C.impute_median(C.dedupe_by_key(_coins(spark, folder)).checkpoint())


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_defaults(_coins(spark, folder).select("id", "symbol", "name"))


def bucket_tier(spark: SparkSession, folder: str) -> DataFrame:
    return C.bucket_tier(_coins(spark, folder).select("id", "market_cap_rank"))


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_positive(_coins(spark, folder))


def filter_missing(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_missing(_coins(spark, folder))


def select_present(spark: SparkSession, folder: str) -> DataFrame:
    return C.select_present(_coins(spark, folder), REQUESTED_COLUMNS)


def round_half_up(spark: SparkSession, folder: str) -> DataFrame:
    coins = _coins(spark, folder)
    pct = F.nanvl("price_change_pct_24h", F.lit(None).cast("double"))
    return coins.select("id", pct.alias("price_change_pct_24h"), _round_half_up(pct, 4).alias("rounded"))


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    coins = _coins(spark, folder)
    pct = F.nanvl("price_change_pct_24h", F.lit(None).cast("double"))
    return coins.select("id", pct.alias("price_change_pct_24h"), _round_half_even(pct, 4).alias("rounded"))


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_medians(C.dedupe_by_key(_coins(spark, folder)).checkpoint())


def approx_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_medians(C.dedupe_by_key(_coins(spark, folder)).checkpoint(), approx=True)


def describe_basic(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_basic(_coins(spark, folder))


def describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_quartiles(_cleaned(spark, folder))


def approx_describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_quartiles(_cleaned(spark, folder), approx=True)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.value_counts(_cleaned(spark, folder), schemas.TIER_COLUMN)


def step_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    coins = _coins(spark, folder)
    return P.step_row_counts(coins, C.clean_table(coins))


def sort_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.sort_by_rank(_cleaned(spark, folder))


def clean_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_k_by_rank(
        _cleaned(spark, folder), ["market_cap_rank", "name", "current_price", "tier", "id"], 10
    )


def format_row_labels(spark: SparkSession, folder: str) -> DataFrame:
    top = R.top_k_by_rank(
        _cleaned(spark, folder), ["market_cap_rank", "name", "current_price", "tier", "id"], 10
    )
    return R.format_row_labels(top)


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_table(_coins(spark, folder))
