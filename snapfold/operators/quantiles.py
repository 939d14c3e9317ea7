"""Exact quantiles by radix selection, without moving the values.

Spark's exact ``percentile``/``median`` aggregate merges a map of every
distinct value into a single final task. Here each double is read as a 64-bit
number that sorts like it. A pass over the table counts the values of every
column by their leading bits. The counts say which group of values holds the
wanted rank, and the next pass looks at the following bits of that group only.
Once a group is small, the last pass counts its whole remaining bits, which
spell out the values. A pass ships at most a few thousand counts per column
and task, and no value is shuffled, gathered or written. Two passes do for
tables of any usual size; billions of rows take one or two more.

Interpolation follows the usual rule: quantile p sits at 0-based position
p*(n-1) of the sorted values, between the values at its floor and ceiling.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The functions below run in tasks, so they travel with them: executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits that a pass looks at, and the size at which a group is counted to the last bit.
_DIGIT = 12
_SMALL = 10_000
_TOP = 1 << 63

# A group of values: column number, known leading bits, and how many bits are still open.
Group = tuple[int, int, int]


def sortable_bits(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned numbers in the same order; both zeros are one number."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(_TOP))


def _value_of(bits: int) -> float:
    bits = bits ^ _TOP if bits & _TOP else bits ^ (2 * _TOP - 1)
    return float(np.array([bits], np.uint64).view(np.float64)[0])


def _count_digits(values: DataFrame, groups: dict[Group, int]) -> dict[Group, dict[int, int]]:
    """For every group, how many of its values have which next bits (``groups``: how many bits to read)."""
    order = sorted(groups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict[int, int]] = [{} for _ in order]
        for batch in batches:
            columns: dict[int, np.ndarray] = {}
            for at, group in enumerate(order):
                column, known, open_ = group
                if column not in columns:
                    numbers = batch.column(column).drop_null().to_numpy(zero_copy_only=False)
                    columns[column] = sortable_bits(numbers[~np.isnan(numbers)])
                bits = columns[column]
                if open_ < 64:
                    bits = bits[bits >> np.uint64(open_) == np.uint64(known)] & np.uint64((1 << open_) - 1)
                for digit, n in zip(*(x.tolist() for x in np.unique(bits >> np.uint64(open_ - groups[group]), return_counts=True))):
                    found[at][digit] = found[at].get(digit, 0) + n
        rows = [(at, digit - _TOP, n) for at, counts in enumerate(found) for digit, n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)], names=["at", "digit", "n"])

    out: dict[Group, dict[int, int]] = {group: {} for group in order}
    for r in values.mapInArrow(count, "at long, digit long, n long").groupBy("at", "digit").agg(F.sum("n").alias("n")).collect():
        out[order[r["at"]]][r["digit"] + _TOP] = r["n"]
    return out


def exact_quantile_values(df: DataFrame, columns: list[str], probabilities: list[float]) -> dict[tuple[str, float], float]:
    """{(column, p): value} for each column with at least one value; NULL and NaN are not values.

    ``df`` is read once per pass.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    first = _count_digits(values, {(i, 0, 64): _DIGIT for i in range(len(columns))}) if columns else {}
    sizes = {columns[i]: sum(counts.values()) for (i, _, _), counts in first.items() if counts}
    positions = {(c, p): p * (n - 1) for c, n in sizes.items() for p in probabilities}
    # Each wanted rank: its group so far, and its place among the group's values.
    wanted = {(c, rank): ((columns.index(c), 0, 64), rank) for (c, _), at in positions.items() for rank in (math.floor(at), math.ceil(at))}
    counted, read = first, dict.fromkeys(first, _DIGIT)
    while True:
        groups: dict[Group, int] = {}
        for key, (group, rank) in wanted.items():
            column, known, open_ = group
            if not open_:
                continue
            for digit, n in sorted(counted[group].items()):
                if rank < n:
                    break
                rank -= n
            left = open_ - read[group]
            group = (column, known << read[group] | digit, left)
            wanted[key] = (group, rank)
            if left:
                groups[group] = left if n <= _SMALL else min(_DIGIT, left)
        if not groups:
            break
        counted, read = _count_digits(values, groups), groups

    out = {}
    for (c, p), at in positions.items():
        low, high = (_value_of(wanted[c, rank][0][1]) for rank in (math.floor(at), math.ceil(at)))
        out[c, p] = low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high
    return out


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> DataFrame:
    """(column_name, p, value) for each column with at least one value."""
    found = exact_quantile_values(df, columns, probabilities)
    rows = [(c, float(p), float(v)) for (c, p), v in sorted(found.items())]
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double")


def quantile_struct(df: DataFrame, columns: list[str], p: float) -> Column:
    """Each column's exact quantile p as a struct of literals (NULL if no values)."""
    found = exact_quantile_values(df, columns, [p])
    return F.struct(*[F.lit(found.get((c, p))).cast("double").alias(c) for c in columns])
