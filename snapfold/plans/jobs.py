"""The three stage jobs and the daily refresh that chains them.

Every job reads its inputs, builds one lazy plan per output, writes each
output once as a new committed version in the warehouse, and returns the
written table read back (which also cuts the lineage for the next stage).
A failing stage raises before anything later runs; earlier outputs stay.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold import schemas, storage
from snapfold.operators import audit as A
from snapfold.operators import clean as C
from snapfold.operators import enrich as E
from snapfold.operators import rank as R
from snapfold.operators import upsert as U
from snapfold.plans import common
from snapfold.sources.api_pages import parse_api_pages, records_of, scan_api_pages
from snapfold.sources.large_csv import read_large_csv


@dataclass(frozen=True)
class Warehouse:
    """Named versioned tables under one root folder."""

    spark: SparkSession
    root: str
    _tables: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> storage.VersionedTable:
        if name not in self._tables:
            self._tables[name] = storage.VersionedTable(self.spark, f"{self.root.rstrip('/')}/{name}")
        return self._tables[name]

    @property
    def coins(self) -> storage.VersionedTable:
        return self.table("coins")

    @property
    def cleaned(self) -> storage.VersionedTable:
        return self.table("cleaned")

    @property
    def enriched(self) -> storage.VersionedTable:
        return self.table("enriched")

    def write_audit(self, stage: str, audit: DataFrame) -> str:
        return storage.write_audit(self.spark, self.root, stage, audit)

    def audits(self) -> DataFrame:
        return storage.read_audits(self.spark, self.root)


def stored_table(warehouse: Warehouse, initial: DataFrame, touched: storage.Buckets | None = None) -> DataFrame:
    """The latest committed current-state table (or its ``touched`` buckets), or ``initial`` before the first run."""
    if warehouse.coins.exists():
        return warehouse.coins.read(schemas.RAW_SCHEMA, touched=touched)
    return initial


def _as_batch(records: DataFrame, run_ts: str) -> DataFrame:
    batch = common.landed_batch(records, extra=["landed_at", "file_name", "position"])
    return U.stamp_batch(batch, run_ts)


def ingest_batch(pages: DataFrame, run_ts: str) -> DataFrame:
    """Records of the valid pages as an upsert batch, stamped with ``run_ts``."""
    return _as_batch(scan_api_pages(pages), run_ts)


def run_ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    initial: DataFrame,
    run_ts: str = common.DEFAULT_RUN_TS,
) -> DataFrame:
    """Daily ingest: landed pages -> upserted current-state table, sample, audit.

    Pages that are not JSON arrays of objects load nothing; they are listed
    in the ``quarantine`` table and counted in the audit.
    """
    # Parse the page bodies once: status, quarantine, upsert and audit all read it.
    parsed = parse_api_pages(pages).checkpoint(eager=True)
    status = parsed.drop("parsed")
    warehouse.table("quarantine").write(status.filter(F.col("status") != "ok"))
    batch = _as_batch(records_of(parsed), run_ts)
    touched = warehouse.coins.touched_by(batch)
    current = stored_table(warehouse, initial, touched)
    updated = U.upsert_by_key(current, batch, order_by=["landed_at", "file_name", "position"])
    warehouse.coins.write_touched({"data": (updated.select(*schemas.RAW_COLUMNS), touched)})
    table = warehouse.coins.read(schemas.RAW_SCHEMA)
    storage.write_csv_export(warehouse.table("sample"), R.sample_first_n(table).drop("ord"))
    warehouse.write_audit("ingest", A.ingest_audit(batch, table, status))
    return table


def run_archive_import(warehouse: Warehouse, path: str, schema: T.StructType) -> DataFrame:
    """Load landed CSV archives, each of any size, as the ``archive`` table."""
    warehouse.table("archive").write(read_large_csv(warehouse.spark, path, schema))
    return warehouse.table("archive").read(schema)


def run_clean(warehouse: Warehouse, raw: DataFrame, approx: bool = False) -> DataFrame:
    """Clean the stored table; write the table, its rank-sorted CSV export and the audit."""
    steps = C.clean_steps(raw, approx=approx)
    warehouse.cleaned.write(steps["cleaned"])
    cleaned = warehouse.cleaned.read(schemas.CLEANED_SCHEMA)
    export = cleaned.orderBy(*R.export_order(cleaned))
    storage.write_csv_export(warehouse.table("cleaned_csv"), export)
    warehouse.write_audit("clean", A.clean_audit(raw, steps["filled"], cleaned, approx))
    return cleaned


def scan_with_fallback(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """The enrichment base: the cleaned table if one was written, else ``raw``.

    Only an absent cleaned table triggers the fallback; a committed one that
    cannot be read fails the job.
    """
    if warehouse.cleaned.exists():
        return warehouse.cleaned.read(schemas.CLEANED_SCHEMA)
    return raw


def enriched_plan(base: DataFrame, files: DataFrame) -> tuple[DataFrame, list[E.Lookup]]:
    """The scored enrichment of ``base`` and the lookups it used.

    The joined rows are checkpointed before scoring: the score's maxima and
    the scored rows then read them instead of parsing and joining twice.
    """
    lookups = common.lookups(files)
    joined = E.enrich_from_sources(base, lookups).checkpoint(eager=True)
    return E.weighted_score(joined), lookups


def run_enrich(warehouse: Warehouse, base: DataFrame, files: DataFrame) -> DataFrame:
    """Join the six sources, score, write the table, its CSV export and the audit."""
    scored, lookups = enriched_plan(base, files)
    warehouse.enriched.write(scored)
    enriched = warehouse.enriched.read(scored.schema)
    storage.write_csv_export(warehouse.table("enriched_csv"), enriched)
    warehouse.write_audit("enrich", A.enrich_audit(base, enriched, lookups))
    return enriched


def run_daily_refresh(
    warehouse: Warehouse,
    pages: DataFrame,
    initial: DataFrame,
    files: DataFrame,
    run_ts: str = common.DEFAULT_RUN_TS,
) -> DataFrame:
    """Ingest, then clean what ingest wrote, then enrich what cleaning wrote."""
    stored = run_ingest(warehouse, pages, initial, run_ts)
    run_clean(warehouse, stored)
    return run_enrich(warehouse, scan_with_fallback(warehouse, stored), files)
