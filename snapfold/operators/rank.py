"""Orderings, top-k reports and report labels.

Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a
map-side top-k (``TakeOrderedAndProject``), never a full sort. Numbering
every row of a table uses the distributed ``global_row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.operators.sequence import global_row_number

RANK = "market_cap_rank"

# Fixed-width report label: '#', rank in 3, name in 20, '$' price in 14 with
# thousands separators and 2 decimals, tier in brackets, two spaces between.
NAME_WIDTH = 20


def _number_top(df: DataFrame, order: list[Column], k: int, out: str = "ord") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (a bounded window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def export_order(df: DataFrame) -> list[Column]:
    """Rank ascending with NULLs first, then id: the export and sample order."""
    return [F.col(RANK).asc_nulls_first(), F.col(schemas.KEY).asc_nulls_first()]


def sort_by_rank(df: DataFrame) -> DataFrame:
    """Every row numbered ``ord`` from 1 by rank (NULLs first), then id."""
    numbered = global_row_number(df, export_order(df), "ord")
    return numbered.select("ord", *df.columns)


def sample_first_n(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by rank (NULLs first), id, then every other column."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in (RANK, schemas.KEY)]
    top = _number_top(df, export_order(df) + rest, n)
    return top.select("ord", *df.columns)


def top_k_by_rank(df: DataFrame, columns: list[str], k: int = 10, then: list[str] | None = None) -> DataFrame:
    """The ``k`` best-ranked rows (NULL ranks last), ties by id then ``then``."""
    order = [F.col(RANK).asc_nulls_last(), F.col(schemas.KEY).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in then or []]
    top = _number_top(df, order, k)
    return top.select("ord", *columns)


def top_k_by_score(
    df: DataFrame,
    columns: list[str],
    score: str = schemas.SCORE_COLUMN,
    k: int = 10,
) -> DataFrame:
    """The ``k`` highest scores (NULLs last), ties by id then the other output columns."""
    order = [F.col(score).desc_nulls_last(), F.col(schemas.KEY).asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in columns if c not in (score, schemas.KEY)]
    top = _number_top(df, order, k)
    return top.select("ord", *columns)


def _pad_right(text: Column, width: int) -> Column:
    """Pad with spaces to ``width`` code points; longer text is kept whole."""
    return F.when(F.length(text) >= width, text).otherwise(F.rpad(text, width, " "))


def row_label(rank: Column, name: Column, price: Column, tier: Column) -> Column:
    """'#  1  Aurex                 $     48,000.00  [Top 10]'-style label.

    The name is padded by code points (``rpad`` counts code points but would
    cut longer names, so those are kept as they are).
    """
    return F.concat(
        F.format_string("#%3d  ", rank),
        _pad_right(F.coalesce(name, F.lit("null")), NAME_WIDTH),
        F.format_string("  $%,14.2f  [%s]", price, tier),
    )


def format_row_labels(top: DataFrame) -> DataFrame:
    """ord and the fixed-width label of each top-ten row."""
    return top.select(
        "ord",
        row_label(F.col(RANK), F.col("name"), F.col("current_price"), F.col("tier")).alias("label"),
    )
