"""Edge cases of the operators on small invented rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from snapfold import schemas, sources
from snapfold.functions import round_half_even, round_half_up
from snapfold.operators import clean as C
from snapfold.operators import enrich as E
from snapfold.operators import keys as K
from snapfold.operators import profile as P
from snapfold.operators.upsert import upsert_by_key
from tests.rows import batch_rows, raw_rows


def test_upsert_keeps_names_and_takes_last_values(spark):
    target = raw_rows(spark, [
        {"id": "a", "name": "Alpha", "current_price": 1.0, "ingested_at": "old"},
        {"id": "b", "name": "Beta", "current_price": 2.0, "ingested_at": "old"},
    ])
    batch = batch_rows(spark, [
        {"id": "a", "name": "Renamed", "current_price": None, "ingested_at": "new"},
        {"id": "c", "name": "First", "current_price": 3.0, "ingested_at": "new"},
        {"id": "c", "name": "Second", "current_price": 4.0, "ingested_at": "new"},
    ])
    out = {r["id"]: r for r in upsert_by_key(target, batch).collect()}
    assert (out["a"]["name"], out["a"]["current_price"], out["a"]["ingested_at"]) == ("Alpha", None, "new")
    assert (out["b"]["name"], out["b"]["current_price"], out["b"]["ingested_at"]) == ("Beta", 2.0, "old")
    assert (out["c"]["name"], out["c"]["current_price"]) == ("First", 4.0)
    assert len(out) == 3


def test_upsert_appends_null_keys_and_updates_every_repeat(spark):
    target = raw_rows(spark, [{"id": "a", "current_price": 1.0}, {"id": "a", "current_price": 9.0}, {"id": None}])
    batch = batch_rows(spark, [{"id": None, "current_price": 5.0}, {"id": "a", "current_price": 2.0}])
    rows = upsert_by_key(target, batch).collect()
    assert sorted((r["id"] or "", r["current_price"] or 0.0) for r in rows) == [
        ("", 0.0), ("", 5.0), ("a", 2.0), ("a", 2.0)
    ]


def test_upsert_replaying_the_batch_changes_nothing(spark):
    target = raw_rows(spark, [{"id": "a", "name": "A", "current_price": 1.0}])
    batch = batch_rows(spark, [{"id": "a", "current_price": 3.0}, {"id": "b", "name": "B", "current_price": 4.0}])
    once = upsert_by_key(target, batch)
    twice = upsert_by_key(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_reconcile_after_upsert_is_not_ok_with_stale_rows(spark):
    target = raw_rows(spark, [{"id": "a"}, {"id": "b"}])
    batch = batch_rows(spark, [{"id": "a"}, {"id": "c"}, {"id": "c"}])
    table = upsert_by_key(target, batch)
    r = K.reconcile_keys(batch, table, names=("batch", "table")).first()
    assert (r["in_both"], r["only_in_batch"], r["only_in_table"], r["ok"]) == (2, 0, 1, False)


def test_error_page_loads_nothing(spark):
    # Made-up response bodies for the test.
    pages = spark.createDataFrame(
        [("p1", None, '{"status": {"error_code": 429}}'), ("p2", None, ' [{"id": "x", "current_price": "1.5"}] ')],
        schemas.API_PAGES_SCHEMA,
    )
    recs = sources.scan_api_pages(pages).collect()
    assert [(r["file_name"], r["id"], r["current_price"]) for r in recs] == [("p2", "x", 1.5)]
    status = {r["file_name"]: r for r in sources.validate_api_pages(pages).collect()}
    assert status["p1"]["status"] == "error" and status["p1"]["error_code"] == 429


def test_dedupe_null_keys_form_one_group(spark):
    df = raw_rows(spark, [{"id": "a"}, {"id": "a"}, {"id": None}, {"id": None}])
    assert P.duplicate_count(df).first()["duplicates"] == 2
    assert C.dedupe_by_key(df).count() == 2


def test_dedupe_prefers_latest_then_smallest(spark):
    df = raw_rows(spark, [
        {"id": "a", "name": "old", "ingested_at": "2031-01-01T00:00:00"},
        {"id": "a", "name": "z", "ingested_at": "2031-01-02T00:00:00.5"},
        {"id": "a", "name": "b", "ingested_at": "2031-01-02T00:00:00.500000"},
        {"id": "a", "name": "first", "ingested_at": ""},
    ])
    assert C.dedupe_by_key(df).first()["name"] == "b"


def test_nan_counts_as_missing_and_median_skips_it(spark):
    df = raw_rows(spark, [{"id": str(i), "current_price": v} for i, v in enumerate([1.0, 2.0, float("nan"), None, 10.0])])
    prof = {r["column_name"]: r["missing"] for r in P.null_profile(df).collect()}
    assert prof["current_price"] == 2
    med = {r["column_name"]: r["median"] for r in P.column_medians(df, ["current_price"]).collect()}
    assert med["current_price"] == 2.0


def test_medians_are_taken_before_the_price_filter(spark):
    df = raw_rows(spark, [{"id": str(i), "current_price": v} for i, v in enumerate([-4.0, 0.0, 2.0, 10.0, None])])
    prices = sorted(r["current_price"] for r in C.clean_table(df).collect())
    assert prices == [1.0, 2.0, 10.0]


def test_all_missing_column_stays_null(spark):
    df = raw_rows(spark, [{"id": "a", "current_price": 1.0}, {"id": "b", "current_price": 2.0}])
    assert [r["ath"] for r in C.impute_median(df).collect()] == [None, None]


def test_tiers(spark):
    df = raw_rows(spark, [{"id": str(r), "market_cap_rank": r} for r in [10, 11, 50, 51, 5000, None]])
    tiers = [r["tier"] for r in C.bucket_tier(df).orderBy(F.col("market_cap_rank").asc_nulls_last()).collect()]
    assert tiers == ["Top 10", "Top 50", "Top 50", "Top 100", "Top 100", "Top 100"]


def test_quartiles_interpolate(spark):
    df = raw_rows(spark, [{"id": str(v), "current_price": v} for v in [1.0, 2.0, 3.0, 10.0]])
    q = P.describe_quartiles(df, ["current_price"]).first()
    assert (q["q25"], q["q50"], q["q75"]) == (1.75, 2.5, 4.75)


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(0.00005,), (0.00015,), (0.00025,), (-0.00005,)], "x double")
    rows = df.select(round_half_up("x", 4).alias("up"), round_half_even("x", 4).alias("even")).collect()
    assert [r["up"] for r in rows] == [0.0001, 0.0002, 0.0003, -0.0001]
    assert [r["even"] for r in rows][:3] == [0.0, 0.0001, 0.0002]


def _scored(spark, rows):
    schema = "id string, risk_score double, sentiment_score double, github_commits_30d bigint, partnerships_count bigint"
    return E.weighted_score(spark.createDataFrame(rows, schema))


def test_score_examples(spark):
    out = {r["id"]: r["investment_score"] for r in _scored(spark, [
        ("a", 2.0, 0.5, 100, 10), ("b", 8.0, -0.5, 50, 40), ("c", None, None, None, None)
    ]).collect()}
    assert out == {"a": 0.64, "b": 0.21, "c": 0.15}


def test_score_is_null_when_a_maximum_is_zero(spark):
    out = [r["investment_score"] for r in _scored(spark, [("a", 2.0, 0.5, 0, 10), ("b", 1.0, 0.1, 0, 3)]).collect()]
    assert out == [None, None]


def test_repeated_lookup_ids_multiply_rows(spark):
    base = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    lookup = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 3.0)], "id string, risk_score double")
    joined = E.left_lookup_join(base, lookup, ["risk_score"])
    assert joined.count() == 4
    assert joined.filter(F.col("risk_score").isNotNull()).count() == 2


def _plain_left_join(base_rows, lookups):
    """Left joins in order, row by row: NULL ids never match."""
    out = [tuple(r) for r in base_rows]
    for rows in lookups:
        width = len(rows[0]) - 1
        joined = []
        for r in out:
            hits = [lk[1:] for lk in rows if r[0] is not None and lk[0] == r[0]]
            joined += [r + h for h in hits] if hits else [r + (None,) * width]
        out = joined
    return sorted(out, key=repr)


@pytest.mark.parametrize("split_rows", [100, E.SPLIT_ROWS])
@pytest.mark.parametrize("hot_first", [False, True])
def test_lookup_joins_with_a_hot_id_match_plain_left_joins(spark, hot_first, split_rows):
    """A hot lookup id, split or with skew handling on and tiny partitions, still gives exact left joins."""
    base_rows = [(f"k{i}", i) for i in range(40)] + [("k0", 99), (None, 7), (None, 8)]
    base = spark.createDataFrame(base_rows, "id string, n int").repartition(4)
    # One id holds a third of the first lookup's rows; ids without rows and NULL ids on both sides.
    risk_rows = [("k0", float(j)) for j in range(1500)] + [(f"k{i}", i / 2) for i in range(1, 3000)]
    risk_rows += [(None, -1.0)]
    tags = [(f"k{i}", f"t{i}", i) for i in range(0, 40, 3)] + [("k3", "again", 0), ("zz", "none", 1)]
    risk = E.Lookup("risk", spark.createDataFrame(risk_rows, "id string, risk_score double"), ["risk_score"])
    tag = E.Lookup("tags", spark.createDataFrame(tags, "id string, tag string, w int"), ["tag", "w", "absent"])
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    lookups = [risk, tag] if hot_first else [tag, risk]
    saved = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = E.enrich_from_sources(base, lookups, split_rows=split_rows)
        added = ["risk_score", "tag", "w"] if hot_first else ["tag", "w", "risk_score"]
        assert joined.columns == ["id", "n", *added]
        got = sorted((tuple(r) for r in joined.collect()), key=repr)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == _plain_left_join(base_rows, [risk_rows, tags] if hot_first else [tags, risk_rows])


def test_rows_of_a_hot_lookup_id_are_spread_over_tasks(spark):
    """Half of the lookup rows have one id, and all of them are equal; the result is found in many partitions."""
    rows = [("hot", 1.0)] * 2000 + [(f"k{i}", 2.0) for i in range(2000)]
    lookup = E.Lookup("risk", spark.createDataFrame(rows, "id string, risk_score double"), ["risk_score"])
    base = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "id string, n int")
    assert E.hot_keys([lookup], split_rows=100) == {"risk": {"hot": 20}}
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = E.enrich_from_sources(base, [lookup], split_rows=100)
        tasks = joined.where("id = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 4000
    assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 2000


def test_coverage_counts_first_column_non_null(spark):
    base = spark.createDataFrame([("a",), ("b",)], "id string")
    lookup = spark.createDataFrame([("a", None, 1.0), ("b", 2.0, 1.0), ("z", 5.0, 1.0)], "id string, risk_score double, beta double")
    lk = E.Lookup("risk", lookup, ["risk_score", "beta"])
    cov = E.join_coverage([lk], E.enrich_from_sources(base, [lk])).first()
    assert (cov["source_rows"], cov["matched"], cov["cols_added"]) == (3, 1, 2)


def _files(spark, path, body):
    return spark.createDataFrame([(path, body)], "path string, body string")


def test_text_lines_skip_malformed_and_fail_on_bad_numbers(spark):
    body = "# header\n\n   # indented comment\na|0.5|Positive|10\nb|0.1|x\nc|0.1|x|1|2\n  d |0.2|Neutral|3 \t\r\n"
    rows = sources.scan_delimited_text(_files(spark, "s.txt", body)).collect()
    assert [(r["id"], r["sentiment_score"], r["social_mentions_24h"]) for r in rows] == [("a", 0.5, 10), ("d ", 0.2, 3)]
    bad = _files(spark, "s.txt", "e|abc|Negative|3\n")
    with pytest.raises(Exception):
        sources.scan_delimited_text(bad).collect()
    bad_count = _files(spark, "s.txt", "e|0.1|Negative|3.5\n")
    with pytest.raises(Exception):
        sources.scan_delimited_text(bad_count).select("id").collect()


def test_xml_children_missing_empty_and_padded(spark):
    body = (
        '<?xml version="1.0"?><regulatory_data>'
        '<coin id="a"><legal_status>Legal</legal_status><regulated>  No </regulated></coin>'
        '<group><coin id="b"><legal_status/><regulated></regulated><main_exchange>A &amp; B</main_exchange></coin></group>'
        '<!-- <coin id="hidden"/> --></regulatory_data>'
    )
    rows = {r["id"]: r for r in sources.scan_xml(_files(spark, "r.xml", body)).collect()}
    assert set(rows) == {"a", "b"}
    assert (rows["a"]["regulated"], rows["a"]["main_exchange"]) == ("  No ", None)
    assert (rows["b"]["legal_status"], rows["b"]["regulated"], rows["b"]["main_exchange"]) == ("", "", "A & B")


def test_html_first_table_only_and_bad_numbers_null(spark):
    body = (
        "<html><body><!-- <table><tr><th>x</th></tr></table> -->"
        "<table><thead><tr><th>listing_year</th><th>id</th><th>listed_exchanges</th></tr></thead>"
        "<tbody><tr><td>2020</td><td><b>a</b></td><td>abc</td></tr>"
        "<tr><td>&mdash;</td><td>b&amp;c</td><td> 7 </td></tr></tbody></table>"
        "<table><tr><th>id</th></tr><tr><td>zzz</td></tr></table></body></html>"
    )
    rows = {r["id"]: r for r in sources.scan_html_table(_files(spark, "l.html", body)).collect()}
    assert set(rows) == {"a", "b&c"}
    assert (rows["a"]["listing_year"], rows["a"]["listed_exchanges"]) == (2020.0, None)
    assert (rows["b&c"]["listing_year"], rows["b&c"]["listed_exchanges"], rows["b&c"]["trading_pairs"]) == (None, 7.0, None)


def test_csv_quotes_tokens_and_crlf(spark):
    body = 'id,risk_score,volatility_30d,sharpe_ratio,beta\r\n"a,1",N/A,1.5,,"2"\r\nb,NaN,#N/A,-0.5,x\r\n\r\n'
    rows = sources.scan_csv(_files(spark, "r.csv", body)).collect()
    assert [tuple(r) for r in rows] == [("a,1", None, 1.5, None, 2.0), ("b", None, None, -0.5, None)]


def test_json_keeps_strings_exactly(spark):
    body = '[{"id": "a", "consensus": "N/A", "sector": " defi", "founded_year": 2015, "extra": 1}, {"id": "b"}]'
    rows = [tuple(r) for r in sources.scan_json(_files(spark, "c.json", body)).collect()]
    assert rows == [("a", None, " defi", "N/A", 2015), ("b", None, None, None, None)]


def test_score_term_order_is_fixed(spark):
    out = _scored(spark, [("a", 3.3, 0.7, 7, 3), ("b", 0.1, -0.3, 13, 9)]).collect()
    for r in out:
        c = {"a": 7 / 13, "b": 1.0}[r["id"]]
        p = {"a": 3 / 9, "b": 1.0}[r["id"]]
        s = {"a": 0.7, "b": -0.3}[r["id"]]
        risk = {"a": 3.3, "b": 0.1}[r["id"]]
        raw = (1 - risk / 10) * 0.3 + s * 0.3 + c * 0.2 + p * 0.2
        assert r["investment_score"] == round(raw * 10000) / 10000
        assert not math.isnan(r["investment_score"])


def test_exact_quantiles_match_plain_computation(spark):
    import random

    from snapfold.operators.quantiles import exact_quantiles

    rng = random.Random(7)
    rows = []
    for i in range(3001):
        a = rng.choice([1.0, 1.0, 1.0, 2.5, rng.uniform(-5, 5)])
        b = None if i % 4 == 0 else (float("nan") if i % 7 == 0 else rng.uniform(0, 100))
        rows.append((a, b, None))
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(6)
    got = {(r["column_name"], r["p"]): r["value"] for r in exact_quantiles(df, ["a", "b", "c"], [0.25, 0.5, 0.75]).collect()}
    for name, idx in (("a", 0), ("b", 1)):
        values = sorted(r[idx] for r in rows if r[idx] is not None and not math.isnan(r[idx]))
        for p in (0.25, 0.5, 0.75):
            pos = p * (len(values) - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            want = values[lo] if lo == hi else (hi - pos) * values[lo] + (pos - lo) * values[hi]
            assert math.isclose(got[(name, p)], want, rel_tol=1e-12)
    assert not any(k[0] == "c" for k in got)


def test_row_labels_pad_by_code_points_and_never_cut(spark):
    from snapfold.operators.rank import row_label

    # Made-up names for the test, one with a character outside the BMP.
    rows = [(1, "Aurex", 48000.0, "Top 10"), (11316, "𝔸 long name that exceeds twenty", 0.125, "Top 100"), (7, "日本𝔸", 1234567.005, "Top 10")]
    df = spark.createDataFrame(rows, "r int, n string, p double, t string")
    labels = [r[0] for r in df.select(row_label(F.col("r"), F.col("n"), F.col("p"), F.col("t"))).collect()]
    assert labels[0] == "#  1  Aurex                 $     48,000.00  [Top 10]"
    assert labels[1] == "#11316  𝔸 long name that exceeds twenty  $          0.13  [Top 100]"
    assert labels[2] == f"#  7  {'日本𝔸':<20}  $  1,234,567.01  [Top 10]"


def test_csv_quoted_fields_may_span_lines(spark):
    body = 'id,risk_score,volatility_30d,sharpe_ratio,beta\n"multi\nline id",1.5,,,\r\nb,2,,,\n'
    rows = [tuple(r) for r in sources.scan_csv(_files(spark, "r.csv", body)).collect()]
    assert rows == [("multi\nline id", 1.5, None, None, None), ("b", 2.0, None, None, None)]


def test_html_reads_rows_around_nested_tables(spark):
    nested = "<table><tr><th>id</th></tr><tr><td>a<table><tr><td>x</td></tr></table></td></tr></table>"
    assert [r["id"] for r in sources.scan_html_table(_files(spark, "l.html", nested)).collect()] == ["a"]


def test_html_spanning_cells_count_wherever_they_reach(spark):
    body = """<table><thead><tr><th>id</th><th colspan="2">trading_pairs</th><th>listing_year</th><th>cmc_rank_2023</th></tr></thead>
    <tr><td>a</td><td rowspan=2>7</td><td>x</td><td COLSPAN='2'>2031</td></tr>
    <tr><td>b &amp;lt;</td><td>y</td><td rowspan="0">9</td><td></td></tr>
    <tr><th scope="row"> c&eacute; </th><td colspan="2">5</td><td>3</td></tr>
    <tr></tr>
    <tr><td>d</td></tr></table>"""
    rows = sources.scan_html_table(_files(spark, "l.html", body)).select("id", "trading_pairs", "listing_year", "cmc_rank_2023")
    assert [tuple(r) for r in rows.collect()] == [
        ("a", 7.0, 2031.0, 2031.0), ("b &lt;", 7.0, 9.0, None), ("cé", 5.0, 9.0, 3.0), ("", None, 9.0, None), ("d", None, 9.0, None),
    ]
