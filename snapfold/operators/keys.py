"""Key reconciliation between a landed batch and the stored table.

Both sides are tagged and unioned, then grouped once by key; every key-set
result (differences, intersection, sizes, examples) is a filter or an
aggregate over that one per-key table. NULL is one key value on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.operators.sequence import running_total


def key_flags(source: DataFrame, target: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """One row per distinct key of either side: key, in_source, in_target."""
    tagged = source.select(
        F.col(key), F.lit(True).alias("in_source"), F.lit(False).alias("in_target")
    ).unionByName(
        target.select(F.col(key), F.lit(False).alias("in_source"), F.lit(True).alias("in_target"))
    )
    return tagged.groupBy(key).agg(
        F.bool_or("in_source").alias("in_source"), F.bool_or("in_target").alias("in_target")
    )


def distinct_keys(source: DataFrame, target: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """(side, id) for every distinct key of each side; side 'source' or 'target'."""
    flags = key_flags(source, target, key)
    sides = F.filter(
        F.array(
            F.when(F.col("in_source"), F.lit("source")),
            F.when(F.col("in_target"), F.lit("target")),
        ),
        lambda s: s.isNotNull(),
    )
    return flags.select(F.explode(sides).alias("side"), F.col(key))


def keys_only_in_source(source: DataFrame, target: DataFrame, key: str = schemas.KEY) -> DataFrame:
    flags = key_flags(source, target, key)
    return flags.filter(F.col("in_source") & ~F.col("in_target")).select(key)


def keys_only_in_target(source: DataFrame, target: DataFrame, key: str = schemas.KEY) -> DataFrame:
    flags = key_flags(source, target, key)
    return flags.filter(~F.col("in_source") & F.col("in_target")).select(key)


def keys_in_both(source: DataFrame, target: DataFrame, key: str = schemas.KEY) -> DataFrame:
    flags = key_flags(source, target, key)
    return flags.filter(F.col("in_source") & F.col("in_target")).select(key)


def reconcile_keys(
    source: DataFrame,
    target: DataFrame,
    key: str = schemas.KEY,
    names: tuple[str, str] = ("source", "target"),
) -> DataFrame:
    """Sizes of both key sets, their intersection and differences, and a verdict.

    ``ok`` is true only when both differences are empty.
    """
    s, t = names
    flags = key_flags(source, target, key)
    return flags.agg(
        F.count_if("in_source").alias(f"{s}_keys"),
        F.count_if("in_target").alias(f"{t}_keys"),
        F.count_if(F.col("in_source") & F.col("in_target")).alias("in_both"),
        F.count_if(F.col("in_source") & ~F.col("in_target")).alias(f"only_in_{s}"),
        F.count_if(~F.col("in_source") & F.col("in_target")).alias(f"only_in_{t}"),
    ).withColumn("ok", (F.col(f"only_in_{s}") == 0) & (F.col(f"only_in_{t}") == 0))


def mismatch_examples(
    source: DataFrame,
    target: DataFrame,
    key: str = schemas.KEY,
    names: tuple[str, str] = ("source", "target"),
    k: int = 10,
) -> DataFrame:
    """Per side of the mismatch: n (non-null keys) and the ``k`` smallest, joined by ', '."""
    flags = key_flags(source, target, key).filter(F.col(key).isNotNull())
    frames = []
    for name, cond in (
        (names[0], F.col("in_source") & ~F.col("in_target")),
        (names[1], ~F.col("in_source") & F.col("in_target")),
    ):
        side = flags.filter(cond)
        n = side.agg(F.count(F.lit(1))).scalar()
        examples = side.select(key).orderBy(key).limit(k)
        frames.append(
            examples.agg(
                F.array_join(F.sort_array(F.collect_list(key)), ", ").alias("examples")
            ).select(
                F.lit(f"only_in_{name}").alias("side"),
                n.alias("n"),
                F.coalesce(F.col("examples"), F.lit("")).alias("examples"),
            )
        )
    return frames[0].unionByName(frames[1])


def stale_rows(target: DataFrame, source: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """Stored rows with a non-null key that no landed record carries (repeats kept)."""
    landed = source.select(key).filter(F.col(key).isNotNull()).distinct()
    return target.filter(F.col(key).isNotNull()).join(landed, key, "left_anti").select(
        *target.columns
    )


def batch_reconcile_history(
    target: DataFrame,
    records: DataFrame,
    key: str = schemas.KEY,
    batch: str = "batch_file",
    arrival: str = "landed_at",
) -> DataFrame:
    """Reconcile each landed file's keys against the table right after applying it.

    Files apply in (arrival, batch) order and rows are never deleted, so the
    table's keys after file i are the stored keys plus the keys of files 1..i.
    Each key is assigned to the first file that brings it; a distributed
    running total over files then gives the table's key count after each
    file, without replaying the files one by one.
    """
    files = records.groupBy(batch).agg(F.min(arrival).alias(arrival))
    file_keys = records.select(batch, key).distinct()
    batch_keys = file_keys.groupBy(batch).agg(F.count(F.lit(1)).alias("batch_keys"))

    first_file = F.struct(F.col(arrival), F.col(batch))
    keyed = file_keys.join(files, batch).select(key, first_file.alias("_first"), F.lit(False).alias("_stored"))
    no_file = F.lit(None).cast(keyed.schema["_first"].dataType)
    stored = target.select(key).distinct().select(key, no_file.alias("_first"), F.lit(True).alias("_stored"))
    per_key = keyed.unionByName(stored).groupBy(key).agg(
        F.bool_or("_stored").alias("_stored"), F.min("_first").alias("_first")
    )
    base_keys = per_key.agg(F.count_if("_stored")).scalar()
    new_per_file = (
        per_key.filter(~F.col("_stored"))
        .groupBy(F.col("_first")[batch].alias(batch))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    per_file = (
        files.join(batch_keys, batch)
        .join(new_per_file, batch, "left")
        .withColumn("_new", F.coalesce("_new", F.lit(0)).cast("bigint"))
    )
    totals = running_total(per_file, [arrival, batch], "_new", "_added")
    table_keys = (base_keys + F.col("_added")).cast("bigint")
    return totals.select(
        batch,
        arrival,
        F.col("batch_keys").cast("bigint").alias("batch_keys"),
        table_keys.alias("table_keys"),
        F.col("batch_keys").cast("bigint").alias("in_both"),
        F.lit(0).cast("bigint").alias("only_in_batch"),
        (table_keys - F.col("batch_keys")).alias("only_in_table"),
        (table_keys == F.col("batch_keys")).alias("ok"),
    )


def renamed_assets(table: DataFrame, records: DataFrame) -> DataFrame:
    """Stored rows whose symbol or name differs from the feed's last non-null one.

    The upsert keeps both as first stored, so a rename shows only here.
    Repeated stored rows each count; rows and records without an id do not.
    """
    arrival = F.struct(*schemas.ARRIVAL_ORDER)

    def last(column: str):
        return F.max_by(column, F.when(F.col(column).isNotNull(), arrival)).alias(f"feed_{column}")

    feed = records.where("id is not null").groupBy("id").agg(last("symbol"), last("name"))
    changed = [F.col(f"feed_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"feed_{c}")) for c in ("symbol", "name")]
    return table.select("id", "symbol", "name").join(feed, "id").where(changed[0] | changed[1])
