"""Stage audits as long tables (section, metric, value, detail).

An audit is the union of small aggregates and top-k reports over the stage's
inputs and outputs, so it can be written as a table and queried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold import schemas
from snapfold.operators import keys as K
from snapfold.operators import profile as P
from snapfold.operators import rank as R
from snapfold.operators.enrich import Lookup, join_coverage, text_or_null


def _rows(df: DataFrame, section: Column, metric: Column, value: Column, detail: Column | None = None) -> DataFrame:
    return df.select(
        section.cast("string").alias("section"),
        metric.cast("string").alias("metric"),
        value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _ord_label(ord_col: str = "ord") -> Column:
    return F.lpad(F.col(ord_col).cast("string"), 2, "0")


def _counts(df: DataFrame, section: str, metrics: dict[str, Column]) -> DataFrame:
    row = df.agg(*[v.alias(k) for k, v in metrics.items()])
    structs = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(k).alias("metric"),
            F.col(k).cast("double").alias("value"),
            F.lit(None).cast("string").alias("detail"),
        )
        for k in metrics
    ]
    return row.select(F.inline(F.array(*structs)))


def ingest_audit(batch: DataFrame, table: DataFrame, pages_status: DataFrame) -> DataFrame:
    """Audit of an ingest run.

    ``batch``: records loaded; ``table``: the stored table after the run;
    ``pages_status``: the page validation (status per file).
    """
    batch_rows = batch.agg(F.count(F.lit(1))).scalar()
    table_rows = table.agg(F.count(F.lit(1))).scalar()
    counts = pages_status.agg(F.count_if(F.col("status") != "ok").alias("failed")).select(
        F.inline(
            F.array(
                F.struct(F.lit("batch_records").alias("metric"), batch_rows.cast("double").alias("value")),
                F.struct(F.lit("table_rows").alias("metric"), table_rows.cast("double").alias("value")),
                F.struct(F.lit("failed_pages").alias("metric"), F.col("failed").cast("double").alias("value")),
            )
        )
    )
    counts = _rows(counts, F.lit("counts"), F.col("metric"), F.col("value"))

    recon = K.reconcile_keys(batch, table, names=("batch", "table"))
    key_rows = recon.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("in_both", "only_in_batch", "only_in_table")
                ],
                F.struct(F.lit("ok").alias("metric"), F.col("ok").cast("int").cast("double").alias("value")),
            )
        )
    )
    key_rows = _rows(key_rows, F.lit("keys"), F.col("metric"), F.col("value"))

    examples = K.mismatch_examples(batch, table, names=("batch", "table"))
    examples = _rows(examples, F.lit("examples"), F.col("side"), F.col("n"), F.col("examples"))

    top = R.top_k_by_rank(table, ["market_cap_rank", "name", "id"], 10, then=["name"])
    top = _rows(
        top,
        F.lit("top10"),
        _ord_label(),
        F.col("market_cap_rank"),
        F.concat(text_or_null(F.col("name")), F.lit(" | "), text_or_null(F.col("id"))),
    )
    return _union([counts, key_rows, examples, top])


def clean_audit(raw: DataFrame, filled: DataFrame, cleaned: DataFrame, approx: bool = False) -> DataFrame:
    """Audit of a cleaning run.

    ``raw``: the stored table; ``filled``: rows after imputation (before the
    price filter); ``cleaned``: the output. ``approx`` takes quartiles from
    mergeable sketches.
    """
    before = P.profile_table(raw).withColumn("section", F.concat(F.lit("before."), F.col("section")))

    steps = P.step_row_counts(raw, cleaned)
    missing_after = filled.agg(
        sum((F.count_if(F.col(c).isNull() | F.isnan(F.col(c))) for c in schemas.MEASURES), F.lit(0))
    ).scalar()
    step_rows = steps.select(
        F.inline(
            F.array(
                F.struct(F.lit("steps").alias("section"), F.lit("duplicates_removed").alias("metric"), F.col("duplicates_removed").cast("double").alias("value")),
                F.struct(F.lit("steps").alias("section"), F.lit("nonpositive_removed").alias("metric"), F.col("nonpositive_removed").cast("double").alias("value")),
                F.struct(F.lit("steps").alias("section"), F.lit("missing_after_fill").alias("metric"), missing_after.cast("double").alias("value")),
                F.struct(F.lit("after").alias("section"), F.lit("rows").alias("metric"), F.col("rows_after").cast("double").alias("value")),
                F.struct(F.lit("after").alias("section"), F.lit("columns").alias("metric"), F.lit(len(cleaned.columns)).cast("double").alias("value")),
                F.struct(F.lit("after").alias("section"), F.lit("removed").alias("metric"), (F.col("rows_before") - F.col("rows_after")).cast("double").alias("value")),
            )
        )
    )
    step_rows = _rows(step_rows, F.col("section"), F.col("metric"), F.col("value"))

    tiers = P.value_counts(cleaned, schemas.TIER_COLUMN)
    tiers = _rows(tiers, F.lit("tier"), F.col(schemas.TIER_COLUMN), F.col("cnt"))

    top = R.top_k_by_rank(cleaned, ["market_cap_rank", "name", "current_price", "tier", "id"], 10)
    labels = top.select(
        "ord",
        "market_cap_rank",
        R.row_label(F.col("market_cap_rank"), F.col("name"), F.col("current_price"), F.col("tier")).alias("label"),
    )
    labels = _rows(labels, F.lit("top10"), _ord_label(), F.col("market_cap_rank"), F.col("label"))

    stats = P.describe_quartiles(cleaned, approx=approx)
    stat_rows = stats.select(
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                    for s in P.QUARTILE_STATS
                ]
            )
        ),
    )
    stat_rows = _rows(
        stat_rows, F.lit("stats"), F.concat(F.col("column_name"), F.lit("."), F.col("stat")), F.col("value")
    )
    return _union([before, step_rows, tiers, labels, stat_rows])


def enrich_audit(base: DataFrame, enriched: DataFrame, lookups: list[Lookup]) -> DataFrame:
    """Audit of an enrichment run."""
    base_rows = base.agg(F.count(F.lit(1))).scalar()
    counts = enriched.agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(
            F.array(
                F.struct(F.lit("base_rows").alias("metric"), base_rows.cast("double").alias("value")),
                F.struct(F.lit("enriched_rows").alias("metric"), F.col("n").cast("double").alias("value")),
                F.struct(F.lit("columns_before").alias("metric"), F.lit(float(len(base.columns))).alias("value")),
                F.struct(F.lit("columns_after").alias("metric"), F.lit(float(len(enriched.columns))).alias("value")),
            )
        )
    )
    counts = _rows(counts, F.lit("counts"), F.col("metric"), F.col("value"))

    coverage = join_coverage(lookups, enriched).select(
        "source",
        F.inline(
            F.array(
                F.struct(F.lit("source_rows").alias("m"), F.col("source_rows").cast("double").alias("v")),
                F.struct(F.lit("matched").alias("m"), F.col("matched").cast("double").alias("v")),
                F.struct(F.lit("cols_added").alias("m"), F.col("cols_added").cast("double").alias("v")),
            )
        ),
    )
    coverage = _rows(coverage, F.lit("coverage"), F.concat(F.col("source"), F.lit("."), F.col("m")), F.col("v"))

    top = R.top_k_by_score(
        enriched, ["name", schemas.SCORE_COLUMN, "sentiment_label", "risk_score", "id"]
    )
    top = _rows(
        top,
        F.lit("top10"),
        _ord_label(),
        F.col(schemas.SCORE_COLUMN),
        F.concat(
            text_or_null(F.col("name")),
            F.lit(" | "),
            text_or_null(F.col("sentiment_label")),
            F.lit(" | "),
            text_or_null(F.col("risk_score")),
        ),
    )
    frames = [counts, coverage, top]
    for column, section in (("sector", "sector"), ("sentiment_label", "sentiment")):
        if column in enriched.columns:
            vc = P.value_counts(enriched, column)
            frames.append(_rows(vc, F.lit(section), F.col(column), F.col("cnt")))
    return _union(frames)
