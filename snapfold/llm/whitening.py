"""Whitening of embedding vectors: principal components with unit variance.

Entries are put on an integer grid (floor(64 * entry) + 1000000), so counts and
sums are exact whatever the order in which tasks finish. The scatter of the
centred vectors is summed by Spark and only that matrix, whose size depends on
the dimensions alone, reaches the driver. A pivoted Cholesky factorisation
turns it into a triangular factor, and one-sided Jacobi rotations make the
factor's columns orthogonal. Their squared norms are the eigenvalues and the
normalised columns the components. Small eigenvalues keep their relative
precision this way, which dividing by their roots needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = float(np.finfo(float).eps)
_LARGEST = float(1 << 62)

WHITENED = "struct<deviation:long,whitened:array<double>>"


@dataclass
class Whitening:
    """Count and per-dimension sums of the fitted vectors, and their components (one per column)."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def grid_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of usable vectors with ``dims`` entries, and their entries on the integer grid."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(lengths == dims)
    if not len(at) or not dims:
        return at[:0], np.zeros((0, dims), np.int64)
    flat = column.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    fine = np.isfinite(flat).all(axis=1)  # null entries read as NaN
    grid = np.floor(np.clip(64 * flat[fine], -_LARGEST, _LARGEST)).astype(np.int64) + 1_000_000
    return at[fine], grid


def centred(grid: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Vectors minus the mean: the whole part of the mean goes before anything is rounded."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([(s % n) / n for s in sums])
    return (grid - whole).astype(float) - rest


def _column_sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """{dimensions: (vectors, sum of each entry)} over all usable vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            column = batch.column(0)
            for dims in pc.unique(pc.drop_null(pc.list_value_length(column))).to_pylist():
                _, grid = grid_vectors(column, dims)
                if len(grid):
                    n, total = found.get(dims, (0, np.zeros(dims, object)))
                    high, low = grid >> 32, grid & 0xFFFFFFFF  # neither half can overflow a sum
                    found[dims] = [n + len(grid), total + high.sum(axis=0).astype(object) * (1 << 32) + low.sum(axis=0)]
        rows = [(dims, i, n, str(s)) for dims, (n, total) in found.items() for i, s in enumerate(total)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], names=["dims", "i", "n", "total"])

    parts = vectors.mapInArrow(sums, "dims long, i long, n long, total string")
    rows = parts.groupBy("dims", "i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found: dict[int, tuple[int, list[int]]] = {}
    for r in sorted(rows, key=lambda r: (r["dims"], r["i"])):
        found.setdefault(r["dims"], (r["n"], []))[1].append(int(r["total"]))
    return found


def _scatter(vectors: DataFrame, n: int, sums: list[int], projection: np.ndarray | None = None) -> np.ndarray:
    """Mean outer product of the centred (and projected) vectors."""
    width = len(sums) if projection is None else projection.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(grid_vectors(batch.column(0), len(sums))[1], n, sums)
            rows = rows if projection is None else rows @ projection
            total += rows.T @ rows
        i, j = np.triu_indices(width)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "v"])

    out = np.zeros((width, width))
    for r in vectors.mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["v"] / n
    return out


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """F with F @ F.T = a, triangular once its rows are put in pivot order.

    The largest remaining diagonal entry comes next. One that is no more than
    rounding error of its first value depends on earlier rows and is left out.
    """
    left = a.diagonal().copy()
    first, open_ = left.copy(), np.ones(len(a), bool)
    columns: list[np.ndarray] = []
    while open_.any():
        pivot = int(np.argmax(np.where(open_, left, -np.inf)))
        open_[pivot] = False
        if left[pivot] <= 4 * len(a) * _EPS * first[pivot]:
            continue
        column = a[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(a)))
        column = np.where(open_, column, 0) / np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        left = left - column**2
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal.

    In each step the columns form disjoint pairs, which are rotated together;
    after one sweep every column has met every other.
    """
    rows = np.vstack([factor.T, np.zeros((factor.shape[1] % 2, factor.shape[0]))])
    order = np.arange(len(rows))
    half = len(rows) // 2
    for _ in range(max_sweeps):
        rotated = False
        for _ in range(max(len(rows) - 1, 0)):
            p, q = order[:half], order[half:][::-1]
            a, b = rows[p], rows[q]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            turn = np.abs(ab) > 4 * _EPS * np.sqrt(aa * bb)
            if turn.any():
                rotated = True
                zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
                tan = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
                cos = (1 / np.hypot(1, tan))[:, None]
                sin = cos * tan[:, None]
                rows[p], rows[q] = cos * a - sin * b, sin * a + cos * b
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not rotated:
            break
    return rows[: factor.shape[1]].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero in falling order, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], (columns / np.sqrt(values))[:, order]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Learn the first ``components`` components from all vectors of ``column``.

    Vectors that are null or hold null, NaN or infinite entries are left out.
    All vectors need one length: the most frequent one counts, the longer on a
    tie, and vectors of other lengths are left out too. Directions in which the
    vectors do not vary give no component. None without usable vectors.
    """
    only = vectors.select(column)
    lengths = _column_sums(only)
    if not lengths:
        return None
    n, sums = lengths[max(lengths, key=lambda d: (lengths[d][0], d))]
    covariance = _scatter(only, n, sums)
    values, directions = principal_components(covariance)
    fitted = Whitening(n, sums, directions[:, :components], values[:components], float(np.trace(covariance)))
    if len(fitted.eigenvalues):
        fitted.identity_error = float(np.abs(_scatter(only, n, sums, fitted.projection) - np.eye(len(fitted.eigenvalues))).max())
    return fitted


def whiten(model: Whitening, vector: Column) -> Column:
    """Struct of ``deviation`` and ``whitened`` for a vector column; null for vectors that fitting leaves out.

    ``whitened`` has one number per component. ``deviation`` is the exact sum of
    (n * entry - sum of the entries)^2 on the integer grid, and null where it
    does not fit a long.
    """
    n, sums, projection = model.n, model.sums, model.projection
    wrapped = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    def compute(column: pa.Array) -> pa.Array:
        at, grid = grid_vectors(column, len(sums))
        rows = centred(grid, n, sums)
        away = np.int64(n) * grid - wrapped  # right modulo 2**64, so exact where the result fits
        exact = (away * away).sum(axis=1)
        fits = ((rows * n) ** 2).sum(axis=1) < 2.0**63
        values = pa.array((rows @ projection).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * projection.shape[1], pa.int32()), values)
        found = pa.StructArray.from_arrays([pa.array(exact, mask=~fits), lists], names=["deviation", "whitened"])
        place = np.full(len(column), -1)
        place[at] = np.arange(len(at))
        return found.take(pa.array(place, mask=place < 0))

    return F.arrow_udf(compute, WHITENED)(vector)
