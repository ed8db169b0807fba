"""Stage history on hand-made messages, and against the current funnel."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import frame, t
from prospecta.plans import funnel, history
from prospecta.sources import read_source


def ev(kind, pid, deal, at, **more):
    return {"event_kind": kind, "number_integration_id": pid, "opportunity_number": deal, "event_datetime": at, **more}


def spans(spark, rows):
    times = history.stage_times(frame(spark, "crm_events", rows).repartition(3))
    return sorted(tuple(r)[1:] for r in history.stage_spans(times).collect())


def by_time(rows):
    return sorted(rows, key=lambda r: r[1])


def test_stage_returns_when_another_deal_takes_over(spark):
    rows = [ev("visit_booked", "1", "A", t(1)), ev("opportunity_created", "1", "A", t(2)), ev("opportunity_closed", None, "A", t(4)),
            ev("opportunity_created", "1", "B", t(6)), ev("opportunity_created", "1", "A", t(8)), ev("opportunity_closed", None, "B", t(9)),
            ev("visit_installed", "1", "A", t(10)), ev("opportunity_created", "1", "A", None), ev("visit_assigned", "1", "A", None)]
    assert by_time(spans(spark, rows + rows[:3])) == [
        ("BOOKED", t(2), t(4)), ("CLOSED", t(4), t(6)), ("BOOKED", t(6), t(8)), ("CLOSED", t(8), t(10)), ("INSTALLED", t(10), None)]


def test_messages_of_one_time_take_effect_together(spark):
    rows = [ev("opportunity_created", "1", "B", t(2), event_id=9), ev("opportunity_created", "1", "A", t(2), event_id=5),
            ev("opportunity_closed", None, "A", t(1)), ev("visit_booked", "1", "A", t(3)), ev("offer_sent", "1", "A", t(3))]
    assert by_time(spans(spark, rows)) == [("CREATED", t(2), t(3)), ("OFFERSENT", t(3), None)]


def test_months_without_messages_are_counted(spark):
    rows = [ev("opportunity_created", "1", "A", t(31, 23, 59, 59, month=1)), ev("visit_booked", "1", "A", t(1, 0, month=4)),
            ev("visit_booked", "2", "A", t(1, month=5))]
    times = history.stage_times(frame(spark, "crm_events", rows))
    got = sorted((r.month.month, r.prospect_status, r.n_prospects) for r in history.month_ends(history.stage_spans(times), times).collect())
    assert got == [(1, "CREATED", 1), (2, "CREATED", 1), (3, "CREATED", 1), (4, "BOOKED", 1), (5, "BOOKED", 1)]
    empty = history.stage_times(frame(spark, "crm_events", []))
    assert history.month_ends(history.stage_spans(empty), empty).count() == 0


def test_open_spans_are_the_current_funnel(spark, sf001):
    dated = read_source(spark, sf001, "crm_events").where(F.col("event_datetime").isNotNull())
    open_spans = history.stage_spans(history.stage_times(dated)).where("valid_to is null").select("id_prospect", "prospect_status")
    assert sorted(map(tuple, open_spans.collect())) == sorted(map(tuple, funnel.funnel_status(dated).collect()))
