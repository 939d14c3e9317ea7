"""Daily price history from the archive of landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.functions import nan_to_null, parse_utc_timestamp


def market_history(records: DataFrame) -> DataFrame:
    """One row per id and UTC day: open, high, low, close, last market cap and volume, records.

    A day is that of the record's own time (``last_updated``), however late it
    landed. Copies of a record (same file and position) count once. Records
    without an id, a readable time or a positive price are left out.
    """
    time = parse_utc_timestamp("last_updated")
    price = nan_to_null("current_price")
    order = F.struct("_time", *schemas.ARRIVAL_ORDER)
    usable = (
        records.dropDuplicates(["batch_file", "position"])
        .withColumns({"_time": time, "_price": price})
        .where("id is not null and _time is not null and _price > 0")
    )
    last = F.max_by(F.struct("_price", nan_to_null("market_cap").alias("market_cap"), nan_to_null("total_volume").alias("total_volume")), order)
    days = usable.groupBy("id", F.to_date("_time").alias("day")).agg(
        F.min_by("_price", order).alias("open"),
        F.max("_price").alias("high"),
        F.min("_price").alias("low"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("records"),
    )
    return days.select(
        "id", "day", "open", "high", "low", F.col("_last._price").alias("close"), "_last.market_cap", "_last.total_volume", "records"
    )
