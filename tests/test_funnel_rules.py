"""Funnel status, cost centre and current state on hand-made messages."""

from __future__ import annotations

import json

from rows import frame, t
from prospecta.plans import funnel, leads, reporting
from prospecta.streaming import status


def own(owner=None, cc=None):
    d = {}
    if owner is not None:
        d["ownerUserId"] = owner
    if cc is not None:
        d["costCenter"] = cc
    return json.dumps(d)


def ev(kind, pid, opp="OPN1", when=None, **kw):
    return {"event_kind": kind, "number_integration_id": pid, "opportunity_number": opp,
            "event_datetime": when or t(1), **kw}


def _status(spark, rows):
    return {r.id_prospect: r.prospect_status for r in funnel.funnel_status(frame(spark, "crm_events", rows)).collect()}


def test_offer_then_later_close_stays_offer_sent(spark):
    rows = [ev("opportunity_created", "10", when=t(1)), ev("offer_sent", "10", when=t(2)),
            ev("opportunity_closed", None, when=t(3))]
    assert _status(spark, rows) == {10: "OFFERSENT"}


def test_close_without_prospect_id_reaches_by_deal(spark):
    rows = [ev("opportunity_created", " 11 ", opp="OPN2"), ev("opportunity_closed", None, opp="OPN2")]
    assert _status(spark, rows) == {11: "CLOSED"}


def test_no_created_message_is_no_prospect(spark):
    assert _status(spark, [ev("visit_booked", "12")]) == {}


def test_fractional_id_rounds(spark):
    assert _status(spark, [ev("opportunity_created", "12.5")]) == {13: "CREATED"}


def test_current_state_close_only_fills_reason(spark):
    rows = [ev("opportunity_created", "20", opp="OPN3", when=t(1)),
            ev("opportunity_closed", None, opp="OPN3", when=t(5), change_reason="Cliente")]
    st = funnel.current_state(frame(spark, "crm_events", rows)).collect()
    assert len(st) == 1 and st[0].prospect_status == "CLOSED" and st[0].closing_reason == "Cliente"
    assert st[0].dh_closing == t(5)


def test_null_time_counts_as_newest(spark):
    rows = [ev("visit_booked", "30", when=t(1), zip_code="A"),
            {**ev("visit_booked", "30", zip_code="B"), "event_datetime": None},
            ev("opportunity_created", "30", when=t(1))]
    st = funnel.current_state(frame(spark, "crm_events", rows)).collect()[0]
    assert st.zip_code == "B"


def _cost(spark, rows):
    return {r.id_prospect: r for r in funnel.cost_centres(frame(spark, "crm_events", rows)).collect()}


def test_placeholder_89_takes_last_real_code_before_latest_update(spark):
    rows = [ev("opportunity_created", "40", ownership=own("AB1", "89"), when=t(1)),
            ev("opportunity_updated", "40", ownership=own(cc="10"), when=t(2)),
            ev("opportunity_updated", "40", ownership=own(cc="892"), when=t(3)),
            ev("opportunity_updated", "40", ownership=own(cc="20"), when=t(4))]
    r = _cost(spark, rows)[40]
    assert r.actual_cost_center == "89" and r.cost_center == "10" and r.previous_cost_center == "20"


def test_placeholder_892_needs_a_flag(spark):
    base = [ev("opportunity_updated", "50", ownership=own(cc="10"), when=t(2)),
            ev("opportunity_updated", "50", ownership=own(cc="20"), when=t(3))]
    plain = _cost(spark, [ev("opportunity_created", "50", ownership=own("AB1", "892"), when=t(1))] + base)[50]
    flagged = _cost(spark, [ev("opportunity_created", "50", ownership=own("tlvanu", "892"), when=t(1))] + base)[50]
    assert plain.cost_center == "892" and plain.is_tlvanu_flg == 0
    assert flagged.cost_center == "10" and flagged.is_tlvanu_flg == 1


def test_merged_deal_flag_is_distinct(spark):
    rows = [ev("opportunity_created", "60", opp="OPN6", when=t(1)),
            ev("opportunity_created", "60", opp="OPN6", when=t(2)),
            ev("opportunity_closed", "60", opp="OPN6", change_reason="Closed Due to Opp merge"),
            ev("opportunity_closed", "60", opp="OPN6", change_reason="x Due to Opp y")]
    out = funnel.cost_centres(frame(spark, "crm_events", rows)).collect()
    assert len(out) == 1 and out[0].is_due_to_opp_flg == 1


def test_redelivered_rows_change_nothing(spark):
    rows = [ev("opportunity_created", "70", when=t(1), event_id=1), ev("visit_booked", "70", when=t(2), event_id=2)]
    once = funnel.current_state(frame(spark, "crm_events", rows)).collect()
    twice = funnel.current_state(frame(spark, "crm_events", rows + rows)).collect()
    assert once == twice


def test_last_real_code_of_a_prospect_with_many_updates(spark):
    rows = [ev("opportunity_created", "80", ownership=own("AB1", "89"), when=t(1))]
    rows += [ev("opportunity_updated", "80", ownership=own(cc=str(c)), when=t(2, minute=i))
             for i, c in enumerate([10, 892, 30, 89, 40, 892, 50, 89])]
    rows += [ev("opportunity_created", "81", ownership=own("AB1", "89"), when=t(1)),
             ev("opportunity_updated", "81", ownership=own(cc="15"), when=t(2)),
             ev("opportunity_updated", "81", ownership=own(cc="89"), when=t(3))]
    events = frame(spark, "crm_events", rows)
    assert {r.id_prospect: r.cost_center for r in funnel.cost_centres(events.unionAll(events)).collect()} == {80: "50", 81: "15"}
    # The rank limit runs before the shuffle, so no task gets a whole history.
    plan = funnel.previous_valid_cost_centres(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_real_code_in_the_latest_update_is_not_its_own_predecessor(spark):
    rows = [ev("opportunity_updated", "82", ownership=own(cc=c), when=t(2, minute=i)) for i, c in enumerate(["10", "892", "30"])]
    rows += [ev("opportunity_updated", "83", ownership=own(cc="40"), when=t(2), event_id=1)]  # delivered twice
    out = funnel.previous_valid_cost_centres(frame(spark, "crm_events", rows + rows[-1:])).collect()
    assert sorted(map(tuple, out)) == [(82, "30", "10"), (83, "40", None)]


def older_deal_closed():
    """Two deals of one prospect; only the older one is closed."""
    return [ev("opportunity_created", "90", opp="OLD", when=t(1)), ev("opportunity_created", "90", opp="NEW", when=t(5)),
            ev("opportunity_closed", None, opp="OLD", when=t(6)), ev("visit_booked", "90", when=t(2))]


def test_close_of_an_older_deal_does_not_count(spark):
    assert _status(spark, older_deal_closed()) == {90: "BOOKED"}
    state = funnel.current_state(frame(spark, "crm_events", older_deal_closed())).collect()
    assert [r.prospect_status for r in state] == ["BOOKED"]


def _folder(tmp_path, **tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_appointment_counts_in_local_time(spark, tmp_path):
    rows = [ev("opportunity_created", pid, opp=pid, when=t(1)) for pid in ("91", "92")]
    rows += [ev("visit_booked", "91", visit_appointment_date=t(10, 23, month=1)), ev("visit_booked", "92", visit_appointment_date=t(10, 23, month=7))]
    root = _folder(tmp_path, crm_events=frame(spark, "crm_events", rows))
    got = {r.id_prospect: r.dh_foto for r in reporting.snapshot_reporting_date(spark, root).collect()}
    assert got == {91: t(11, 0, month=1), 92: t(11, 1, month=7)}


def test_web_origin_is_normalised(spark):
    form = frame(spark, "web_forms", [{"form_id": 1, "descrct": "X", "origeninternet": " sem Madrid "}])
    origins = leads.clean_origins(frame(spark, "origin_master", []))
    assert [r.ds_origin for r in leads.web_form_leads_of(form, origins).collect()] == ["SEM MADRID"]
