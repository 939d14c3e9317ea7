"""Properties of the upsert and key reconciliation on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapfold import schemas
from snapfold.operators import keys as K
from snapfold.operators.upsert import upsert_by_key
from tests.rows import batch_rows, raw_rows

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "A", "a "]))
PRICES = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))
STORED = st.lists(st.tuples(KEYS, st.sampled_from(["s1", "s2", None]), PRICES), max_size=8)
BATCH = st.lists(
    st.tuples(KEYS, st.sampled_from(["n1", "n2", None]), PRICES, st.integers(0, 3), st.sampled_from(["f1", "f2"])),
    max_size=10,
)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


def _replay(stored, batch):
    ordered = sorted(enumerate(batch), key=lambda ir: (ir[1][3], ir[1][4], ir[0]))
    table = [dict(id=k, name=n, current_price=p, ingested_at="old") for k, n, p in stored]
    for _, (k, n, p, _, _) in ordered:
        rec = dict(id=k, name=n, current_price=p, ingested_at="new")
        hits = [r for r in table if k is not None and r["id"] == k]
        if k is None or not hits:
            table.append(rec)
        for r in hits:
            r.update(current_price=p, ingested_at="new")
    return table


def _key(r):
    return repr((r["id"], r["name"], r["current_price"], r["ingested_at"]))


def _frames(spark, stored, batch):
    target = raw_rows(spark, [dict(id=k, name=n, current_price=p, ingested_at="old") for k, n, p in stored])
    base = dt.datetime(2031, 1, 1)
    rows = [
        dict(id=k, name=n, current_price=p, ingested_at="new",
             landed_at=base + dt.timedelta(hours=t), batch_file=f, position=i)
        for i, (k, n, p, t, f) in enumerate(batch)
    ]
    return target, batch_rows(spark, rows)


@SETTINGS
@given(stored=STORED, batch=BATCH)
def test_upsert_equals_row_by_row_replay(spark, stored, batch):
    target, records = _frames(spark, stored, batch)
    got = sorted(_key(r) for r in upsert_by_key(target, records).collect())
    assert got == sorted(_key(r) for r in _replay(stored, batch))


@SETTINGS
@given(stored=STORED, batch=BATCH)
def test_upsert_ignores_partitioning(spark, stored, batch):
    target, records = _frames(spark, stored, batch)
    once = sorted(map(repr, upsert_by_key(target, records).collect()))
    spread = upsert_by_key(target.repartition(5), records.repartition(7, "position"))
    assert sorted(map(repr, spread.collect())) == once


@SETTINGS
@given(stored=STORED, batch=BATCH)
def test_key_sets_partition_the_keys(spark, stored, batch):
    target, records = _frames(spark, stored, batch)
    r = K.reconcile_keys(records, target).first()
    source = {k for k, *_ in batch}
    stored_keys = {k for k, *_ in stored}
    assert r["in_both"] == len(source & stored_keys)
    assert r["only_in_source"] == len(source - stored_keys)
    assert r["only_in_target"] == len(stored_keys - source)
    assert r["ok"] == (source == stored_keys)
