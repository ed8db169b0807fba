"""Effective dating, look-back, upsert, schema sync, marks and the ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prospecta.operators.joins import in_force
from prospecta.operators.loading import DuplicateKeys, merge_upsert, newer_than_mark, sync_schema
from prospecta.plans import loads
from prospecta.plans.attribution import lookback_pairs
from prospecta.sources import read_source


def test_in_force_bounds(spark):
    df = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 0, 0), dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        (dt.datetime(2024, 1, 31, 23, 59), dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        (dt.datetime(2024, 1, 15), dt.date(2024, 1, 1), None),
        (None, dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    ], "at timestamp_ntz, s date, e date")
    got = [r[0] for r in df.select(in_force(F.col("at"), F.col("s"), F.col("e"))).collect()]
    assert [bool(x) for x in got] == [True, True, False, False]


def test_lookback_is_hundred_days_inclusive_and_open_after(spark):
    created = dt.datetime(2024, 5, 1, 12, 0, 0)
    prospects = spark.createDataFrame([(1, "5", created)], "id_prospect long, id_easy_code string, dh_prospect_creation timestamp_ntz")
    leads = spark.createDataFrame([
        (1, 5, created - dt.timedelta(days=100)),
        (2, 5, created - dt.timedelta(days=100, seconds=1)),
        (3, 5, created + dt.timedelta(days=3)),
        (4, 0, created), (5, None, created),
    ], "call_id long, code long, entry timestamp_ntz")
    got = sorted(r.call_id for r in lookback_pairs(prospects, leads, "code", "entry").collect())
    assert got == [1, 3]


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, v string")


def test_merge_upsert_replaces_inserts_and_is_idempotent(spark):
    target = _events(spark, [(1, "a"), (2, "b")])
    delta = _events(spark, [(2, "B"), (3, "c"), (3, "c")])
    once = merge_upsert(target, delta, ["event_id"])
    twice = merge_upsert(once, delta, ["event_id"])
    assert once.columns == target.columns
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_merge_upsert_rejects_conflicting_delta(spark):
    with pytest.raises(DuplicateKeys):
        merge_upsert(_events(spark, [(1, "a")]), _events(spark, [(2, "x"), (2, "y")]), ["event_id"])


def test_sync_schema_adds_drops_and_casts(spark):
    old = spark.createDataFrame([(1, "7", "gone")], "id long, n string, legacy string")
    new = spark.createDataFrame([], "id long, n int, extra string").schema
    out = sync_schema(old, new)
    assert out.schema == new and out.collect()[0].asDict() == {"id": 1, "n": 7, "extra": None}


def test_mark_skips_ties_and_uses_floor_on_empty(spark):
    src = spark.createDataFrame([(1, dt.datetime(2024, 1, 2)), (2, dt.datetime(2024, 1, 3)), (3, None)],
                                "id long, t timestamp_ntz")
    target = spark.createDataFrame([(dt.datetime(2024, 1, 2),)], "t timestamp_ntz")
    assert [r.id for r in newer_than_mark(src, target, "t").collect()] == [2]
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert sorted(r.id for r in newer_than_mark(src, empty, "t").collect()) == [1, 2]


def test_column_tests_count_nulls_and_repeats(spark):
    from prospecta.operators.quality import column_tests
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (3, "c")], "k long, v string")
    got = {(r.column_name, r.test): r.n_failing for r in column_tests(df, "m", ["k", "v"], ["k", "v"]).collect()}
    assert got == {("k", "not_null"): 1, ("v", "not_null"): 1, ("k", "unique"): 1, ("v", "unique"): 1}


def test_published_views_answer_sql(spark, sf001):
    from prospecta.plans.checks import model_tests
    from prospecta.plans.reporting import publish_views
    views = publish_views(spark, sf001)
    n = spark.sql("select count(*) from opportunity_current_state").first()[0]
    assert n == spark.sql("select count(distinct id_prospect) from prospect_consolidated").first()[0]
    report = model_tests(views["opportunity_current_state"], views["prospect_cost_centre"]).collect()
    by = {(r.model, r.column_name, r.test): r for r in report}
    assert by[("opportunity_current_state", "id_prospect", "unique")].passed
    assert by[("prospect_cost_centre", "id_prospect", "not_null")].passed


def test_incremental_load_equals_full_load_when_activity_moves_forward(spark, sf001):
    """Load the messages up to a cut, then all of them: the fact equals one
    full load. Messages without a time are left out, since a NULL time
    counts as newest without moving the high-water mark."""
    import tempfile
    from prospecta.plans import loads
    from prospecta.sources import read_source
    events = read_source(spark, sf001, "crm_events").where(F.col("event_datetime").isNotNull())
    first = events.where(F.col("event_datetime") <= F.lit(dt.datetime(2024, 6, 1)))
    inc_root = tempfile.mkdtemp(prefix="prospecta-inc-")
    loads.load_facts(spark, sf001, inc_root, events=first)
    incremental = loads.load_facts(spark, sf001, inc_root, events=events)[loads.VISIT_FACT]
    full = loads.load_facts(spark, sf001, tempfile.mkdtemp(prefix="prospecta-full-"), events=events)[loads.VISIT_FACT]
    audit = ["int_cre_ts", "int_tec_chg_from_ts", "int_cre_usr"]
    a, b = incremental.drop(*audit), full.drop(*audit)
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parts_of_the_log_by_load_stamp_read_only_the_columns_asked_for(spark, sf001):
    events = read_source(spark, sf001, "crm_events")
    done, rest = loads.delivered_by(events)
    assert done.count() + rest.count() == events.count()
    plan = done.select("event_id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ownership" not in plan
    # De-duplicated, they are the same messages.
    for part, distinct in zip((done, rest), loads.split_by_load_stamp(events)):
        assert part.select("event_id").distinct().count() == distinct.count()
