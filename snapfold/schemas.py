"""Declared schemas of every table the jobs read or write.

Scans always pass one of these schemas, so no job depends on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "id"

# The ten numeric measures that cleaning types, imputes and profiles.
MEASURES = [
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "circulating_supply",
    "total_supply",
    "ath",
]

# Columns of the stored current-state table, in table order.
RAW_COLUMNS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "circulating_supply",
    "total_supply",
    "ath",
    "last_updated",
    "ingested_at",
]

# Columns an upsert keeps from the stored row when the key already exists.
KEPT_ON_UPDATE = ["symbol", "name"]

# Columns an upsert overwrites from the incoming record (13 of them).
UPDATED_ON_UPSERT = [c for c in RAW_COLUMNS if c not in (KEY, *KEPT_ON_UPDATE)]

# Market fields of one API record, in payload order, with the API's names.
PAYLOAD_FIELDS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "ath",
    "last_updated",
]

# The API calls the percentage field differently from the stored table.
PAYLOAD_RENAMES = {"price_change_percentage_24h": "price_change_pct_24h"}

_STRING_COLUMNS = {"id", "symbol", "name", "last_updated", "ingested_at"}


def _raw_type(name: str) -> T.DataType:
    if name in _STRING_COLUMNS:
        return T.StringType()
    if name == "market_cap_rank":
        return T.LongType()
    return T.DoubleType()


RAW_SCHEMA = T.StructType([T.StructField(c, _raw_type(c)) for c in RAW_COLUMNS])

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, _raw_type(PAYLOAD_RENAMES.get(c, c))) for c in PAYLOAD_FIELDS]
)

# One landed market record per row; arrival order is (landed_at, batch_file, position).
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        *PAYLOAD_SCHEMA.fields,
    ]
)

ARRIVAL_ORDER = ["landed_at", "batch_file", "position"]

# Raw landed API response bodies, one row per file.
API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw lookup files, one row per file; text in body, workbook bytes in payload.
LOOKUP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

TIER_COLUMN = "tier"


def _cleaned_type(name: str) -> T.DataType:
    if name == "market_cap_rank":
        return T.IntegerType()
    if name in ("last_updated", "ingested_at"):
        return T.TimestampType()
    return _raw_type(name)


CLEANED_SCHEMA = T.StructType(
    [T.StructField(c, _cleaned_type(c)) for c in RAW_COLUMNS]
    + [T.StructField(TIER_COLUMN, T.StringType())]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("consensus", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

RISK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("volatility_30d", T.DoubleType()),
        T.StructField("sharpe_ratio", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
    ]
)

REGULATORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("legal_status", T.StringType()),
        T.StructField("regulated", T.StringType()),
        T.StructField("main_exchange", T.StringType()),
    ]
)

SENTIMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("social_mentions_24h", T.LongType()),
    ]
)

PROJECT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("whitepaper_year", T.IntegerType()),
        T.StructField("team_size", T.LongType()),
        T.StructField("github_commits_30d", T.LongType()),
        T.StructField("partnerships_count", T.LongType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("listed_exchanges", T.DoubleType()),
        T.StructField("trading_pairs", T.DoubleType()),
        T.StructField("listing_year", T.DoubleType()),
        T.StructField("cmc_rank_2023", T.DoubleType()),
    ]
)

# The lookup sources in join order: (kind, schema).
LOOKUP_ORDER = [
    ("categories", CATEGORIES_SCHEMA),
    ("risk", RISK_SCHEMA),
    ("regulatory", REGULATORY_SCHEMA),
    ("sentiment", SENTIMENT_SCHEMA),
    ("project", PROJECT_SCHEMA),
    ("listings", LISTINGS_SCHEMA),
]

SCORE_COLUMN = "investment_score"

# Audits are long tables so that every stage's report is queryable.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)


def lookup_columns(schema: T.StructType) -> list[str]:
    """Columns a lookup adds to the base table (all but the key)."""
    return [f.name for f in schema.fields if f.name != KEY]


def enriched_columns(base_columns: list[str]) -> list[str]:
    cols = list(base_columns)
    for _, schema in LOOKUP_ORDER:
        cols += lookup_columns(schema)
    return cols + [SCORE_COLUMN]
