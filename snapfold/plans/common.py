"""Loading the landed and stored tables of a tables folder, and job settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold import schemas, sources
from snapfold.operators.enrich import Lookup

# Scheduled run time used when replaying the landed data (the daily run at
# 06:00 UTC after the last fetch); a live run passes its own time.
DEFAULT_RUN_TS = "2031-07-05T06:00:00.000000"

# Parser of each lookup-file kind.
SCANNERS = {
    "categories": sources.scan_json,
    "risk": sources.scan_csv,
    "regulatory": sources.scan_xml,
    "sentiment": sources.scan_delimited_text,
    "project": sources.scan_xlsx,
    "listings": sources.scan_html_table,
}


def use_utc(spark: SparkSession) -> None:
    """Jobs read and render timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def coins(spark: SparkSession, folder: str) -> DataFrame:
    return sources.scan_table(spark, sources.table_path(folder, "coins"))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_snapshots(spark, sources.table_path(folder, "market_snapshots"))


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_api_pages(spark, sources.table_path(folder, "api_pages"))


def lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    return sources.read_lookup_files(spark, sources.table_path(folder, "lookup_files"))


def scan_lookup(files: DataFrame, kind: str) -> DataFrame:
    """Parsed rows of one lookup kind."""
    return SCANNERS[kind](sources.files_of_kind(files, kind))


def lookups(files: DataFrame) -> list[Lookup]:
    """The six lookup sources in join order.

    Each source is parsed once and its rows are stored in the checkpoint
    folder, where joins, checks and row counts read them.
    """
    return [
        Lookup(kind, scan_lookup(files, kind).checkpoint(), schemas.lookup_columns(schema))
        for kind, schema in schemas.LOOKUP_ORDER
    ]


def landed_batch(snapshot_records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Landed market records as an upsert batch: renamed payload plus arrival order."""
    return snapshot_records.select(
        *[
            snapshot_records[c].alias(schemas.PAYLOAD_RENAMES.get(c, c))
            for c in schemas.PAYLOAD_FIELDS
        ],
        *(extra if extra is not None else schemas.ARRIVAL_ORDER),
    )
