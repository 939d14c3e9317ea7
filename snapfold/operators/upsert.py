"""Folding landed market records into the current-state table.

The stored table has one row per asset id (repeats and null ids tolerated).
An upsert is set-based: the batch is reduced to one row per id with
``min_by``/``max_by`` over the arrival order. Stored rows take their
updates through a left join; ids new to the table are found with a left
anti join against the distinct stored ids (an id-only scan). Both
aggregates combine map-side, so an id that holds a large share of the
batch is reduced before the shuffle, and adaptive execution can split a
stored id that holds many rows, which a full outer join would not allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold import schemas


def project_rename(records: DataFrame) -> DataFrame:
    """Keep the 15 payload fields; store the percentage under its table name."""
    return records.select(
        *[F.col(c).alias(schemas.PAYLOAD_RENAMES.get(c, c)) for c in schemas.PAYLOAD_FIELDS]
    )


def stamp_batch(batch: DataFrame, run_ts: str, column: str = "ingested_at") -> DataFrame:
    """Stamp every record with the same ingest time ``run_ts`` (text).

    ``run_ts`` is an argument rather than the clock, so a run can be repeated.
    """
    return batch.withColumn(column, F.lit(run_ts).cast("string"))


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    order_by: list[str] | None = None,
    key: str = schemas.KEY,
    kept: list[str] | None = None,
) -> DataFrame:
    """Fold ``batch`` into ``target`` by ``key``, in the order ``order_by``.

    * A stored row whose non-null key occurs in the batch keeps ``key`` and
      the ``kept`` columns and takes every other column from the last batch
      record with that key, NULLs included (no recency test, no coalescing).
      Every stored row with that key is updated; none is merged or deleted.
    * A key new to the table becomes one row: ``kept`` columns from its first
      record, the others from its last.
    * Batch records with a NULL key are appended as they are.

    ``batch`` carries the target's columns plus the ``order_by`` columns.
    """
    order_by = order_by or schemas.ARRIVAL_ORDER
    kept = kept if kept is not None else schemas.KEPT_ON_UPDATE
    columns = target.columns
    updated = [c for c in columns if c != key and c not in kept]
    arrival = F.struct(*order_by)

    per_key = (
        batch.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*kept), arrival).alias("_first"),
            F.max_by(F.struct(*updated), arrival).alias("_last"),
        )
        .checkpoint()  # both joins below read this instead of reducing the batch twice
    )
    # Stored rows: a left join, so adaptive execution can split a stored key
    # that holds many rows (full outer joins cannot be split).
    in_batch = F.col("_last").isNotNull()
    stored = target.join(per_key.select(key, "_last"), on=key, how="left").select(
        *[
            F.col(c) if c == key or c in kept else F.when(in_batch, F.col("_last")[c]).otherwise(F.col(c)).alias(c)
            for c in columns
        ]
    )
    # New keys: batch keys absent from the stored ids (distinct, so a hot id is one row).
    stored_keys = target.select(key).filter(F.col(key).isNotNull()).distinct()
    inserted = per_key.join(stored_keys, on=key, how="left_anti").select(
        *[
            F.col(key) if c == key else (F.col("_first")[c] if c in kept else F.col("_last")[c]).alias(c)
            for c in columns
        ]
    )
    appended = batch.filter(F.col(key).isNull()).select(*columns)
    return stored.unionByName(inserted).unionByName(appended)


def fold_by_arrival(
    target: DataFrame,
    arrivals: DataFrame,
    batch: DataFrame,
    order_by: list[str] | None = None,
    key: str = schemas.KEY,
    kept: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``upsert_by_key`` for batches that may come in any order; returns the table and its new ``arrivals``.

    ``arrivals`` holds, for each key that some batch has touched, the arrival
    (a struct of the ``order_by`` columns) of its ``last`` applied record and of
    the one that ``named`` it. The latter is NULL for keys that the table had
    before any batch. A record older than ``last`` changes no measures, and one
    older than ``named`` gives its names. So any split of the same records over
    batches ends in the same table. Records with a NULL key are appended.
    """
    order_by = order_by or schemas.ARRIVAL_ORDER
    kept = kept if kept is not None else schemas.KEPT_ON_UPDATE
    columns = target.columns
    updated = [c for c in columns if c != key and c not in kept]
    arrival = F.struct(*order_by)

    per_key = (
        batch.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*kept), arrival).alias("_first"),
            F.min(arrival).alias("_first_at"),
            F.max_by(F.struct(*updated), arrival).alias("_last"),
            F.max(arrival).alias("_last_at"),
        )
    )
    stored_keys = target.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_stored", F.lit(True))
    touched = per_key.join(arrivals, key, "left").join(stored_keys, key, "left").checkpoint()

    newer = F.col("last").isNull() | (F.col("_last_at") > F.col("last"))
    renames = F.col("_first_at") < F.col("named")
    changes = touched.select(key, F.when(newer, F.col("_last")).alias("_last"), F.when(renames, F.col("_first")).alias("_first"))
    stored = target.join(changes, key, "left").select(
        *[
            F.col(c) if c == key else F.when(F.col(source).isNotNull(), F.col(source)[c]).otherwise(F.col(c)).alias(c)
            for c, source in ((c, "_first" if c in kept else "_last") for c in columns)
        ]
    )
    new = F.col("_stored").isNull()
    inserted = touched.filter(new).select(*[F.col(key) if c == key else F.col("_first" if c in kept else "_last")[c].alias(c) for c in columns])
    appended = batch.filter(F.col(key).isNull()).select(*columns)

    named = F.when(new, F.col("_first_at")).when(F.col("named").isNotNull(), F.least("named", "_first_at"))
    seen = touched.select(key, named.alias("named"), F.greatest("last", "_last_at").alias("last"))
    return stored.unionByName(inserted).unionByName(appended), arrivals.join(touched.select(key), key, "left_anti").unionByName(seen)
