"""Global row numbers and running totals without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
Here the rows are range-partitioned on the order instead; each partition
numbers (or sums) its own rows, the per-partition totals (one row per
partition, so bounded by the partition count) are turned into offsets and
broadcast back. The partitioned rows are checkpointed to the shared folder
first, so both uses read the very same partition assignment.

Row numbers need no second shuffle: once each range partition is sorted,
``monotonically_increasing_id`` (partition index in the upper bits, row
index within the partition in the lower 33) already holds the local
position. Running sums of a column use a window per partition instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_total(
    df: DataFrame,
    order: list[Column | str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    ``order`` must be a total order over the rows (ties are broken
    arbitrarily otherwise).
    """
    order_cols = _order_columns(order)
    ranged = (
        df.repartitionByRange(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.sum(value).over(
                Window.partitionBy("_part")
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .checkpoint(eager=True)
    )
    return _add_offsets(ranged, ranged.groupBy("_part").agg(F.sum(value).alias("_part_total")), out)


def _add_offsets(ranged: DataFrame, per_part: DataFrame, out: str) -> DataFrame:
    """``out`` = local value + the totals of all earlier partitions.

    ``per_part`` has one row per range partition, so its window and the
    broadcast of the offsets are bounded by the partition count.
    """
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_part_total").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def global_row_number(df: DataFrame, order: list[Column | str], out: str = "ord") -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order``, over all rows."""
    order_cols = _order_columns(order)
    part = F.spark_partition_id().cast("bigint")
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part, 33) + 1)
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.max("_local").alias("_part_total"))
    return _add_offsets(ranged, per_part, out)
