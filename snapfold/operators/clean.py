"""Cleaning operators for the stored current-state table.

Each operator is one projection, filter or aggregate; ``clean_table``
composes them in the job's fixed order. Column medians are computed as a
scalar subquery over the deduplicated rows, so no cross join and no
round trip of rows through the Spark driver is needed to fill gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.functions import nan_to_null, parse_utc_timestamp, round_half_up
from snapfold.operators.quantiles import quantile_struct

# Constants that stand in for missing text keys and labels.
TEXT_DEFAULTS = {"symbol": "UNKNOWN", "name": "Unknown", "id": "unknown"}

# Market-cap tiers: (highest rank in the tier, label); anything else is the default.
TIER_BOUNDS = [(10, "Top 10"), (50, "Top 50")]
TIER_DEFAULT = "Top 100"

# Rows are dropped unless this measure is a positive number.
PRICE_COLUMN = "current_price"

# Rank error allowed for approximate medians and quartiles, as a share of n.
APPROX_RELATIVE_ERROR = 0.001

_LONG_MAX = (1 << 63) - 1


def dedupe_by_key(df: DataFrame, key: str = schemas.KEY, recency: str = "ingested_at") -> DataFrame:
    """One row per ``key`` (all NULL keys form one group): the latest stored.

    The survivor has the latest ``recency`` read as a UTC timestamp (NULL,
    empty or unparsable text counts as earliest); ties go to the row that is
    smallest comparing the remaining columns in table order (NULLs first,
    NaN above every number, text by code point). This is a ``min_by``
    aggregate, so a key with very many rows is reduced map-side.
    """
    columns = df.columns
    recency_rank = F.coalesce(-F.unix_micros(parse_utc_timestamp(recency)), F.lit(_LONG_MAX))
    others = [c for c in columns if c != recency]
    order = F.struct(recency_rank.alias("_recency"), *others, F.col(recency))
    survivor = df.groupBy(key).agg(F.min_by(F.struct(*columns), order).alias("_row"))
    return survivor.select(*[F.col("_row")[c].alias(c) for c in columns])


def cast_columns(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Measures to double with NaN as NULL, rank to int, id to string.

    Uses ``try_cast`` so that no value fails the job.
    """
    measures = measures or schemas.MEASURES
    changes = {c: nan_to_null(F.col(c).try_cast("double")) for c in measures}
    changes["market_cap_rank"] = F.col("market_cap_rank").try_cast("int")
    changes[schemas.KEY] = F.col(schemas.KEY).cast("string")
    return df.withColumns(changes)


def uppercase_symbol(df: DataFrame, column: str = "symbol") -> DataFrame:
    """Upper-case by full Unicode rules ('ß' becomes 'SS'); NULL stays NULL."""
    return df.withColumn(column, F.upper(F.col(column)))


def parse_timestamps(df: DataFrame, columns: tuple[str, ...] = ("last_updated", "ingested_at")) -> DataFrame:
    """ISO texts to UTC timestamps; NULL, empty or unparsable text gives NULL."""
    return df.withColumns({c: parse_utc_timestamp(c) for c in columns})


def column_medians_row(df: DataFrame, columns: list[str], approx: bool = False) -> Column:
    """A struct holding each column's median (exact or approximate).

    Exact medians average the two middle values of an even count and are
    selected by a distributed sort (``snapfold.operators.quantiles``); the
    approximate ones return a column value within ``APPROX_RELATIVE_ERROR``
    of the median's rank and combine partial sketches map-side.
    """
    if not approx:
        return quantile_struct(df, columns, 0.5)
    accuracy = int(round(10 / APPROX_RELATIVE_ERROR))
    fields = [F.percentile_approx(nan_to_null(c), 0.5, accuracy).alias(c) for c in columns]
    return df.select(F.struct(*fields).alias("m")).scalar()


def impute_median(df: DataFrame, measures: list[str] | None = None, approx: bool = False) -> DataFrame:
    """Replace missing values (NULL or NaN) with the column's median.

    The median is taken over ``df`` itself; an all-missing column stays NULL.
    """
    measures = measures or schemas.MEASURES
    medians = column_medians_row(df, measures, approx=approx)
    return df.withColumns({c: F.coalesce(nan_to_null(c), medians[c]) for c in measures})


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Missing text keys and labels become fixed defaults; empty strings stay."""
    defaults = defaults or TEXT_DEFAULTS
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns}
    )


def tier_of(rank: Column | str, bounds=None, default: str = TIER_DEFAULT) -> Column:
    """Tier label from a rank: the first bound it does not exceed, else ``default``."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    bounds = bounds or TIER_BOUNDS
    expr = None
    for upper, label in bounds:
        expr = (F.when if expr is None else expr.when)(rank <= upper, F.lit(label))
    return expr.otherwise(F.lit(default))


def bucket_tier(df: DataFrame, rank: str = "market_cap_rank", out: str = schemas.TIER_COLUMN) -> DataFrame:
    return df.withColumn(out, tier_of(rank))


def filter_positive(df: DataFrame, column: str = PRICE_COLUMN) -> DataFrame:
    """Keep rows whose ``column`` is a number greater than 0 (NULL, NaN, 0 and below dropped)."""
    c = F.col(column)
    return df.filter((c > 0) & ~F.isnan(c))


def filter_missing(df: DataFrame, column: str = PRICE_COLUMN) -> DataFrame:
    """Keep rows whose ``column`` is NULL or NaN."""
    c = F.col(column)
    return df.filter(c.isNull() | F.isnan(c))


def select_present(df: DataFrame, columns: list[str], key: str = schemas.KEY) -> DataFrame:
    """The key plus those requested columns that exist, in request order."""
    present = [c for c in columns if c in df.columns and c != key]
    return df.select(key, *present)


def clean_steps(raw: DataFrame, approx: bool = False) -> dict[str, DataFrame]:
    """The cleaning job's intermediate tables, in order.

    ``deduped``: one row per id; ``filled``: typed, upper-cased, parsed,
    imputed, defaulted, rounded and tiered; ``cleaned``: ``filled`` rows
    with a positive price. Medians come from the deduplicated rows, before
    the price filter, so non-positive prices take part in them. The typed
    rows are checkpointed (``spark.checkpoint.dir`` must be set).
    """
    deduped = dedupe_by_key(raw)
    # The typed rows feed both the medians and the output: checkpoint them to
    # the shared folder once rather than shuffle the raw table twice.
    typed = parse_timestamps(uppercase_symbol(cast_columns(deduped))).checkpoint(eager=True)
    filled = impute_median(typed, approx=approx)
    filled = fill_defaults(filled)
    filled = filled.withColumn("price_change_pct_24h", round_half_up("price_change_pct_24h", 4))
    filled = bucket_tier(filled)
    cleaned = filter_positive(filled).select(*schemas.CLEANED_SCHEMA.fieldNames())
    return {"deduped": deduped, "filled": filled, "cleaned": cleaned}


def clean_table(raw: DataFrame, approx: bool = False) -> DataFrame:
    """Raw stored table (16 columns) to the cleaned table (17 columns)."""
    return clean_steps(raw, approx=approx)["cleaned"]
