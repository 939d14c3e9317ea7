"""Lookup-source and enrichment queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold import schemas, sources, storage
from snapfold.operators import clean as C
from snapfold.operators import enrich as E
from snapfold.operators import profile as P
from snapfold.operators import rank as R
from snapfold.plans import common
from snapfold.plans import jobs as J


def _files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    common.use_utc(spark)
    return sources.files_of_kind(common.lookup_files(spark, folder), kind)


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_json(_files(spark, folder, "categories"))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_csv(_files(spark, folder, "risk"))


def scan_xml(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_xml(_files(spark, folder, "regulatory"))


def scan_delimited_text(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_delimited_text(_files(spark, folder, "sentiment"))


def scan_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_xlsx(_files(spark, folder, "project"))


def scan_html_table(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_html_table(_files(spark, folder, "listings"))


def filter_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sources.filter_data_lines(_files(spark, folder, "sentiment"))


def strip_split(spark: SparkSession, folder: str) -> DataFrame:
    return sources.strip_split(sources.filter_data_lines(_files(spark, folder, "sentiment")))


def parse_numeric_strict(spark: SparkSession, folder: str) -> DataFrame:
    lines = sources.filter_data_lines(_files(spark, folder, "sentiment"))
    return sources.parse_numeric_strict(sources.strip_split(lines)).drop("f3")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return sources.coerce_numeric(_files(spark, folder, "listings"))


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    common.use_utc(spark)
    return C.clean_table(common.coins(spark, folder))


def _enriched(spark: SparkSession, folder: str) -> tuple[DataFrame, list[E.Lookup]]:
    return J.enriched_plan(_cleaned(spark, folder), common.lookup_files(spark, folder))


def left_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table left-joined with the risk source."""
    columns = schemas.lookup_columns(schemas.RISK_SCHEMA)
    risk = E.Lookup("risk", sources.scan_csv(_files(spark, folder, "risk")).checkpoint(), columns)
    return E.left_lookup_join(_cleaned(spark, folder), risk.rows, columns, hot=E.hot_keys([risk])["risk"])


def enrich_from_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table joined with all six sources, before scoring."""
    return E.enrich_from_sources(_cleaned(spark, folder), common.lookups(common.lookup_files(spark, folder)))


def weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _enriched(spark, folder)
    return scored.select(
        "id",
        "risk_score",
        "sentiment_score",
        "github_commits_30d",
        "partnerships_count",
        schemas.SCORE_COLUMN,
    )


def max_normalize(spark: SparkSession, folder: str) -> DataFrame:
    joined = enrich_from_sources(spark, folder).select(schemas.KEY, E.COMMITS_INPUT[0], E.PARTNERSHIPS_INPUT[0])
    return E.max_normalize(joined.checkpoint())  # read twice: for the maxima and for the rows


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _cleaned(spark, folder)
    lookups = common.lookups(common.lookup_files(spark, folder))
    return E.join_coverage(lookups, E.enrich_from_sources(cleaned, lookups))


def sector_distribution(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _enriched(spark, folder)
    return P.value_counts(scored, "sector")


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _enriched(spark, folder)
    return P.value_counts(scored, "sentiment_label")


def top_k_by_score(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _enriched(spark, folder)
    return R.top_k_by_score(
        scored, ["name", schemas.SCORE_COLUMN, "sentiment_label", "risk_score", "id"]
    )


def top_scored_assets(spark: SparkSession, folder: str) -> DataFrame:
    """After cleaning and enrichment, the ten assets that score highest."""
    scored, _ = _enriched(spark, folder)
    top = R.top_k_by_score(
        scored, ["id", "name", "tier", schemas.SCORE_COLUMN, "sentiment_label", "risk_score"]
    )
    return top.drop("ord")


def enrich_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean then enrich, each stage writing its table, export and audit."""
    common.use_utc(spark)
    warehouse = J.Warehouse(spark, storage.new_run_folder(spark, "enrich"))
    coins = common.coins(spark, folder)
    J.run_clean(warehouse, coins)
    base = J.scan_with_fallback(warehouse, coins)
    return J.run_enrich(warehouse, base, common.lookup_files(spark, folder))


def enrich_audit(spark: SparkSession, folder: str) -> DataFrame:
    common.use_utc(spark)
    warehouse = J.Warehouse(spark, storage.new_run_folder(spark, "enrich"))
    coins = common.coins(spark, folder)
    J.run_clean(warehouse, coins)
    J.run_enrich(warehouse, J.scan_with_fallback(warehouse, coins), common.lookup_files(spark, folder))
    return storage.audit_table(spark, warehouse.root, "enrich").read(schemas.AUDIT_SCHEMA)


def scan_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment base in a fresh warehouse, where no cleaned table exists yet."""
    common.use_utc(spark)
    warehouse = J.Warehouse(spark, storage.new_run_folder(spark, "enrich"))
    return J.scan_with_fallback(warehouse, common.coins(spark, folder))


def enrich_raw_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment of the raw stored table, as when no cleaned table exists."""
    common.use_utc(spark)
    warehouse = J.Warehouse(spark, storage.new_run_folder(spark, "enrich"))
    base = J.scan_with_fallback(warehouse, common.coins(spark, folder))
    return J.run_enrich(warehouse, base, common.lookup_files(spark, folder))


def daily_refresh(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """Ingest, clean and enrich in order; returns the enriched table."""
    common.use_utc(spark)
    warehouse = J.Warehouse(spark, storage.new_run_folder(spark, "daily"))
    return J.run_daily_refresh(
        warehouse,
        common.api_pages(spark, folder),
        common.coins(spark, folder),
        common.lookup_files(spark, folder),
        run_ts,
    )


def write_audit(spark: SparkSession, folder: str, run_ts: str = common.DEFAULT_RUN_TS) -> DataFrame:
    """Each stage's audit persisted to one warehouse, then all read back.

    Ingest runs on the landed pages and the stored table, cleaning on the
    stored table and enrichment on that cleaned table.
    """
    common.use_utc(spark)
    warehouse = J.Warehouse(spark, storage.new_run_folder(spark, "audit"))
    coins = common.coins(spark, folder)
    J.run_ingest(warehouse, common.api_pages(spark, folder), coins, run_ts)
    cleaned = J.run_clean(warehouse, coins)
    J.run_enrich(warehouse, cleaned, common.lookup_files(spark, folder))
    return warehouse.audits()


def source_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the six sources that would multiply enriched rows or match no asset."""
    return E.check_sources(common.lookups(common.lookup_files(spark, folder)), _cleaned(spark, folder))


def export_round_trip_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table exported as CSV in rank order, and read back."""
    scored, _ = _enriched(spark, folder)
    export = J.Warehouse(spark, storage.new_run_folder(spark, "export")).table("enriched_csv")
    storage.write_csv_export(export, scored.orderBy(F.asc_nulls_first("market_cap_rank"), F.asc_nulls_first("id")))
    return storage.read_csv_export(export, scored.schema)
