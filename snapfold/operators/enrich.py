"""Enrichment: left lookup joins on the asset id and the investment score.

Lookups are plain left equi-joins; Spark chooses broadcast or sort-merge
from their measured size. All joins are on the same key, so the base table is
shuffled once and the later joins reuse its partitioning. Adaptive execution
splits a key with many base rows, but not one with many lookup rows. Rows of
such hot lookup keys are joined apart, spread over several tasks. Maxima for the score are scalar subqueries over the
joined rows, so lookup rows that matched nothing never count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold import schemas
from snapfold.functions import round_half_even
from snapfold.operators.clean import select_present

# Score inputs and their weights: (column, weight, default when NULL).
RISK_INPUT = ("risk_score", 0.3, 5.0)
SENTIMENT_INPUT = ("sentiment_score", 0.3, 0.0)
COMMITS_INPUT = ("github_commits_30d", 0.2, 0.0)
PARTNERSHIPS_INPUT = ("partnerships_count", 0.2, 0.0)
RISK_SCALE = 10.0


@dataclass(frozen=True)
class Lookup:
    """One lookup source: its name, parsed rows and the columns it adds."""

    name: str
    rows: DataFrame
    columns: list[str]

    @property
    def first_column(self) -> str:
        return self.columns[0]


# Lookup rows of one key that a task joins at most, and how many hot keys are split.
SPLIT_ROWS = 100_000
_MOST_HOT = 1000


def hot_keys(lookups: list[Lookup], key: str = schemas.KEY, split_rows: int = SPLIT_ROWS) -> dict[str, dict]:
    """Per lookup name, its keys with over ``split_rows`` rows and into how many parts each is split.

    The 1,000 most frequent ones are split, so every other key of a lookup has
    less than a thousandth of all rows. One job counts all lookups.
    """
    counts = None
    for lk in lookups:
        ids = lk.rows.select(F.lit(lk.name).alias("name"), F.col(key).alias("key")).where(F.col(key).isNotNull())
        counts = ids if counts is None else counts.unionByName(ids)
    found: dict[str, dict] = {lk.name: {} for lk in lookups}
    if counts is not None:
        many = counts.groupBy("name", "key").count().where(F.col("count") > split_rows)
        for r in many.orderBy(F.desc("count"), "name", "key").limit(_MOST_HOT).collect():
            found[r["name"]][r["key"]] = -(-r["count"] // split_rows)
    return found


def left_lookup_join(base: DataFrame, lookup: DataFrame, columns: list[str], key: str = schemas.KEY, hot: dict | None = None) -> DataFrame:
    """Left-join ``lookup`` on ``key``, adding those of ``columns`` it has.

    Unmatched rows get NULLs; a key present k times in the lookup yields k
    rows; NULL keys never match. Base columns keep their order. The lookup rows
    of ``hot`` keys (from ``hot_keys``) are dealt over the given number of
    parts, and each part meets its own copy of the base rows.
    """
    side = select_present(lookup, columns, key)
    added = [c for c in side.columns if c != key]
    clash = set(added) & set(base.columns)
    if clash:
        raise ValueError(f"lookup columns already in the base table: {sorted(clash)}")
    if not hot:
        return base.join(side, key, "left").select(*base.columns, *added)

    kind = side.schema[key].dataType.simpleString()
    parts = F.broadcast(base.sparkSession.createDataFrame(list(hot.items()), f"`{key}` {kind}, _parts int"))
    names = parts.select(key)
    rest = base.join(names, key, "left_anti").join(side.join(names, key, "left_anti"), key, "left")
    # Rows are dealt out by their place in stored files, so a repeated task deals them alike.
    stored = side.join(parts, key).checkpoint().withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.col("_parts")).cast("int"))
    copies = base.join(parts, key).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    split = copies.drop("_parts").join(stored.drop("_parts"), [key, "_part"])
    return rest.select(*base.columns, *added).unionByName(split.select(*base.columns, *added))


def enrich_from_sources(base: DataFrame, lookups: list[Lookup], key: str = schemas.KEY, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Left-join every lookup in order."""
    hot = hot_keys(lookups, key, split_rows)
    out = base
    for lookup in lookups:
        out = left_lookup_join(out, lookup.rows, lookup.columns, key, hot[lookup.name])
    return out


def _maxima(df: DataFrame, columns: list[str]) -> Column:
    return df.select(F.struct(*[F.max(c).alias(c) for c in columns])).scalar()


def _normalised(c: Column, maximum: Column) -> Column:
    """``c`` (0 when NULL) over the maximum; NULL when the maximum is NULL or 0."""
    return F.when(maximum != 0, F.coalesce(c, F.lit(0)).cast("double") / maximum.cast("double"))


def max_normalize(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """id and each column divided by its maximum over ``df``.

    Output names: commits_norm and partnerships_norm for the score inputs.
    """
    columns = columns or [COMMITS_INPUT[0], PARTNERSHIPS_INPUT[0]]
    names = {COMMITS_INPUT[0]: "commits_norm", PARTNERSHIPS_INPUT[0]: "partnerships_norm"}
    maxima = _maxima(df, columns)
    return df.select(
        schemas.KEY,
        *[_normalised(F.col(c), maxima[c]).alias(names.get(c, f"{c}_norm")) for c in columns],
    )


def score_expression(df: DataFrame) -> Column:
    """The unrounded score, terms summed left to right in a fixed order.

    (1 - risk/10)*0.3 + sentiment*0.3 + commits/max*0.2 + partnerships/max*0.2,
    risk defaulting to 5 and the others to 0. NULL when a maximum is NULL or 0.
    """
    risk, w_risk, d_risk = RISK_INPUT
    sent, w_sent, d_sent = SENTIMENT_INPUT
    commits, w_commits, _ = COMMITS_INPUT
    partners, w_partners, _ = PARTNERSHIPS_INPUT
    maxima = _maxima(df, [commits, partners])
    r = F.coalesce(F.col(risk).cast("double"), F.lit(d_risk))
    s = F.coalesce(F.col(sent).cast("double"), F.lit(d_sent))
    term_risk = (F.lit(1.0) - r / F.lit(RISK_SCALE)) * F.lit(w_risk)
    term_sent = s * F.lit(w_sent)
    term_commits = _normalised(F.col(commits), maxima[commits]) * F.lit(w_commits)
    term_partners = _normalised(F.col(partners), maxima[partners]) * F.lit(w_partners)
    return ((term_risk + term_sent) + term_commits) + term_partners


def weighted_score(df: DataFrame, out: str = schemas.SCORE_COLUMN) -> DataFrame:
    """Add the investment score, rounded to 4 places with halves to even."""
    return df.withColumn(out, round_half_even(score_expression(df), 4))


def join_coverage(lookups: list[Lookup], enriched: DataFrame) -> DataFrame:
    """Per source: rows read, enriched rows it matched, columns it added.

    A row counts as matched when the source's first column is non-null in
    it, so fan-out rows count each time.
    """
    matched = enriched.agg(*[F.count(F.col(lk.first_column)).alias(lk.name) for lk in lookups])
    # One row of counts, turned into a row per source without planning the joins again.
    rows = [
        F.struct(
            F.lit(lk.name).alias("source"),
            lk.rows.agg(F.count(F.lit(1))).scalar().alias("source_rows"),
            F.col(lk.name).cast("bigint").alias("matched"),
            F.lit(len([c for c in lk.columns if c in enriched.columns])).cast("int").alias("cols_added"),
        )
        for lk in lookups
    ]
    return matched.select(F.inline(F.array(*rows)))


def check_sources(lookups: list[Lookup], base: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """Ids that a source lists more than once, or that match no row of ``base``.

    Output: source, id, entries, conflicting (its rows differ in some other
    column) and in_base. A repeated id would multiply enriched rows. Null ids
    of a source form one group, which matches nothing.
    """
    known = base.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True)).checkpoint()
    out = None
    for lk in lookups:
        rest = F.struct(*[c for c in lk.rows.columns if c != key])
        ids = lk.rows.groupBy(key).agg(F.count(F.lit(1)).alias("entries"), (~F.min(rest).eqNullSafe(F.max(rest))).alias("conflicting"))
        found = ids.join(known, key, "left").select(
            F.lit(lk.name).alias("source"), key, "entries", "conflicting", F.coalesce("_known", F.lit(False)).alias("in_base")
        )
        out = found if out is None else out.unionByName(found)
    return out.where("entries > 1 or not in_base")


def text_or_null(c: Column) -> Column:
    """Text of a value for a report detail; NULL is written 'null'."""
    return F.coalesce(c.cast(T.StringType()), F.lit("null"))
