"""Profiles of a table: shape, duplicates, missing values and statistics.

Every profile is a single aggregate over the table (all columns at once),
unpivoted afterwards into one row per column; the table is scanned once
per profile, not once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold import schemas
from snapfold.functions import nan_to_null
from snapfold.operators.clean import APPROX_RELATIVE_ERROR
from snapfold.operators.quantiles import exact_quantiles

# Measures summarised before cleaning, and after cleaning with quartiles.
DESCRIBE_BASIC_COLUMNS = [
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_pct_24h",
    "ath",
]
DESCRIBE_QUARTILE_COLUMNS = [
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_pct_24h",
    "ath",
]
BASIC_STATS = ["cnt", "mean", "stddev", "min", "max"]
QUARTILE_STATS = ["cnt", "mean", "stddev", "min", "q25", "q50", "q75", "max"]


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, column) else c.isNull()


def unpivot_struct_row(row: DataFrame, entries: list[tuple[str, list[tuple[str, Column]]]], key: str) -> DataFrame:
    """Turn a one-row aggregate into one row per entry.

    ``entries`` is [(key value, [(field, expression over the row), ...])].
    """
    structs = [
        F.struct(F.lit(name).alias(key), *[expr.alias(field) for field, expr in fields])
        for name, fields in entries
    ]
    return row.select(F.inline(F.array(*structs)))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count, column_count."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_count(df: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """row_count, distinct_ids (NULL keys count as one) and duplicates."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(key)).alias("distinct_ids"),
    ).withColumn("duplicates", F.col("row_count") - F.col("distinct_ids"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: col_no, column_name, missing.

    NULL is missing everywhere; NaN is missing in floating columns; the
    empty string is not missing.
    """
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    entries = [
        (c, [("col_no", F.lit(i + 1).cast("int")), ("missing", F.col(c).cast("bigint"))])
        for i, c in enumerate(df.columns)
    ]
    return unpivot_struct_row(counts, entries, "column_name").select(
        "col_no", "column_name", "missing"
    )


def _counts_per_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, non_missing) for every column, from one aggregate."""
    row = df.agg(*[F.count(nan_to_null(c)).alias(c) for c in columns])
    entries = [(c, [("non_missing", F.col(c))]) for c in columns]
    return unpivot_struct_row(row, entries, "column_name")


def column_medians(df: DataFrame, columns: list[str] | None = None, approx: bool = False) -> DataFrame:
    """column_name, non_missing and the (exact or approximate) median."""
    columns = columns or schemas.MEASURES
    if approx:
        accuracy = int(round(10 / APPROX_RELATIVE_ERROR))
        row = df.agg(
            *[F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(c) for c in columns]
        )
        medians = unpivot_struct_row(
            row, [(c, [("median_approx", F.col(c).cast("double"))]) for c in columns], "column_name"
        )
        name = "median_approx"
    else:
        medians = exact_quantiles(df, columns, [0.5]).select(
            "column_name", F.col("value").alias("median")
        )
        name = "median"
    counts = _counts_per_column(df, columns)
    return counts.join(F.broadcast(medians), "column_name", "left").select(
        "column_name", "non_missing", name
    )


def describe(
    df: DataFrame,
    columns: list[str],
    quartiles: bool = False,
    approx: bool = False,
) -> DataFrame:
    """Summary statistics per column over values that are neither NULL nor NaN.

    cnt, mean, sample stddev (NULL below two values), min and max; with
    ``quartiles``, q25/q50/q75 interpolated at p*(n-1) (exact, by a
    distributed selection) or, with ``approx``, column values within the
    rank error bound (mergeable sketches).
    """
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs += [
            F.count(v).alias(f"{c}__cnt"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
        if quartiles and approx:
            accuracy = int(round(10 / APPROX_RELATIVE_ERROR))
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    row = df.agg(*aggs)
    entries = []
    for c in columns:
        fields = [
            ("cnt", F.col(f"{c}__cnt")),
            ("mean", F.col(f"{c}__mean")),
            ("stddev", F.col(f"{c}__stddev")),
            ("min", F.col(f"{c}__min")),
            ("max", F.col(f"{c}__max")),
        ]
        if quartiles and approx:
            fields += [
                ("q25", F.col(f"{c}__q")[0].cast("double")),
                ("q50", F.col(f"{c}__q")[1].cast("double")),
                ("q75", F.col(f"{c}__q")[2].cast("double")),
            ]
        entries.append((c, fields))
    stats = unpivot_struct_row(row, entries, "column_name")
    if quartiles and not approx:
        q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
        wide = q.groupBy("column_name").agg(
            *[
                F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
                for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
            ]
        )
        stats = stats.join(F.broadcast(wide), "column_name", "left")
    order = ["column_name", "cnt", "mean", "stddev", "min"]
    if quartiles:
        order += ["q25", "q50", "q75"]
    return stats.select(*order, "max")


def describe_basic(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return describe(df, columns or DESCRIBE_BASIC_COLUMNS)


def describe_quartiles(df: DataFrame, columns: list[str] | None = None, approx: bool = False) -> DataFrame:
    return describe(df, columns or DESCRIBE_QUARTILE_COLUMNS, quartiles=True, approx=approx)


def value_counts(df: DataFrame, column: str, out: str = "cnt") -> DataFrame:
    """Rows per non-null value of ``column``, values compared exactly."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(out))
    )


def step_row_counts(raw: DataFrame, cleaned: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """Rows before, removed by the one-row-per-id step, by the price filter, and after."""
    before = raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.struct(key)).alias("_deduped"),
    )
    rows_after = cleaned.agg(F.count(F.lit(1))).scalar()
    return before.withColumn("rows_after", rows_after).select(
        "rows_before",
        (F.col("rows_before") - F.col("_deduped")).alias("duplicates_removed"),
        (F.col("_deduped") - F.col("rows_after")).alias("nonpositive_removed"),
        "rows_after",
    )


def _long_rows(row: DataFrame, entries: list[tuple[str, str, Column]]) -> DataFrame:
    """(section, metric, value, detail) rows from expressions over a one-row frame."""
    structs = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(metric).alias("metric"),
            value.cast("double").alias("value"),
            F.lit(None).cast("string").alias("detail"),
        )
        for section, metric, value in entries
    ]
    return row.select(F.inline(F.array(*structs)))


def profile_table(df: DataFrame, key: str = schemas.KEY, stat_columns: list[str] | None = None) -> DataFrame:
    """Shape, duplicate ids, missing values per column and basic statistics.

    One aggregate pass for all columns, and one over the ids alone: a distinct
    count in the same aggregate would shuffle every partial result once per id.
    Output rows: (section, metric, value, detail).
    """
    stat_columns = stat_columns or DESCRIBE_BASIC_COLUMNS
    distinct = df.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_null_{c}") for c in df.columns]
    for c in stat_columns:
        v = nan_to_null(c)
        aggs += [
            F.count(v).alias(f"{c}__cnt"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).withColumn("_distinct", distinct)
    entries = [
        ("shape", "rows", F.col("_rows")),
        ("shape", "columns", F.lit(len(df.columns))),
        ("duplicates", "duplicate_ids", F.col("_rows") - F.col("_distinct")),
    ]
    entries += [("nulls", c, F.col(f"_null_{c}")) for c in df.columns]
    entries.append(
        ("nulls", "total", sum((F.col(f"_null_{c}") for c in df.columns), F.lit(0)))
    )
    for c in stat_columns:
        entries += [("stats", f"{c}.{s}", F.col(f"{c}__{s}")) for s in BASIC_STATS]
    return _long_rows(row, entries)
