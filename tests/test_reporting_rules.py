"""Snapshot conditions, reporting dates, repeat visits and source cohorts on
hand-made prospects. Names and codes are made up."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from jobs import job
from rows import frame, t
from prospecta.functions import parse_id
from prospecta.plans import reporting
from prospecta.sources import read_source

STATE = ("id_opportunity string, opportunity_number string, id_prospect long, id_unique_intender string, id_easy_code string, "
         "prospect_status string, dh_prospect_creation timestamp_ntz, dh_last_modification timestamp_ntz, segment_subtype string, "
         "assigned_user string, cost_center string, is_tlvanu_flg int, dh_visit_appointment timestamp_ntz, dh_end_construction timestamp_ntz, "
         "ds_origin string, ds_acd string, closing_reason string")
GOOD = dict(id_opportunity="O", opportunity_number="D1", id_prospect=1, id_unique_intender="U", id_easy_code="5", prospect_status="BOOKED",
            dh_prospect_creation=t(5), dh_last_modification=t(6), segment_subtype="CASA", assigned_user="AB1", cost_center="10",
            is_tlvanu_flg=0, dh_visit_appointment=None, dh_end_construction=None, ds_origin="WEB", ds_acd="LINEA RESTD 1", closing_reason=None)


def state(spark, *changes):
    names = [f.split()[0] for f in STATE.split(", ")]
    return spark.createDataFrame([tuple({**GOOD, **c}[n] for n in names) for c in changes], STATE)


def acds(spark, **changes):
    row = {"idacd": "12", "desacd": "700", "nombre": "Linea RESTD 1", "fecha_inicio": dt.date(2023, 1, 1), "fecha_fin": dt.date(2023, 12, 31)}
    return reporting.snapshot_acds(frame(spark, "acd_master", [{**row, **changes}]))


KEPT = [{}, {"closing_reason": "Cliente"}, {"prospect_status": "INSTALLED", "closing_reason": "Duplicado"}, {"segment_subtype": None},
        {"segment_subtype": "Comunidad", "prospect_status": "INSTALLED"}, {"segment_subtype": "COMUNIDAD", "closing_reason": "Instalada"},
        {"cost_center": "892", "is_tlvanu_flg": 1}, {"cost_center": "895", "assigned_user": "tlvcko"}, {"cost_center": None, "is_tlvanu_flg": 1}]
DROPPED = [{"ds_acd": "LINEA 1"}, {"closing_reason": "Duplicado"}, {"closing_reason": "Anulada por Gerente"}, {"ds_origin": "La Caixa"},
           {"ds_origin": "MAPFRE X"}, {"ds_origin": "VISITA TMK ANDORRA"}, {"ds_origin": None}, {"assigned_user": "xCaixa"},
           {"assigned_user": "RAINBOW"}, {"assigned_user": "cenrbe"}, {"assigned_user": None}, {"cost_center": "78"}, {"cost_center": "952"},
           {"cost_center": "892"}, {"cost_center": "895"}, {"cost_center": None}, {"segment_subtype": "COMUNIDAD"},
           {"dh_prospect_creation": t(1, year=2024)}, {"dh_prospect_creation": None}]


def test_each_snapshot_condition_decides_alone(spark):
    rows = [{**c, "id_prospect": i} for i, c in enumerate(KEPT + DROPPED)]
    found = {r.id_prospect for r in reporting.snapshot(state(spark, *rows), None, acds(spark)).collect()}
    assert found == set(range(len(KEPT)))


@pytest.mark.parametrize("changes", [{"desacd": " 66189 "}, {"desacd": "offline te"}, {"nombre": "Telec RESTD 1"}, {"idacd": "A7"}, {"fecha_fin": None}])
def test_excluded_lines_drop_their_prospects(spark, changes):
    row = {"ds_acd": "TELEC RESTD 1"} if "nombre" in changes else {}
    assert reporting.snapshot(state(spark, row), None, acds(spark, **changes)).count() == 0


def test_reporting_dates(spark):
    built, visit, old = t(20, month=4), t(25, month=4), t(1, year=1950)
    community = {"segment_subtype": " comunidad ", "prospect_status": "INSTALLED"}
    cases = [({}, t(5)), ({"dh_visit_appointment": visit}, visit), ({"dh_visit_appointment": visit, "dh_end_construction": built}, built),
             ({"dh_visit_appointment": visit, "dh_end_construction": old}, visit), ({"dh_visit_appointment": old}, t(5)),
             ({**community, "dh_last_modification": t(1, month=4), "dh_end_construction": built}, t(1, month=4)),
             ({**community, "dh_last_modification": t(30)}, t(5)),
             ({"prospect_status": "INSTALLED", "dh_last_modification": t(1, month=4)}, t(5)), ({**community, "dh_last_modification": None}, t(5))]
    rows = state(spark, *[{**c, "id_prospect": i} for i, (c, _) in enumerate(cases)])
    got = {r.id_prospect: (r.dh_foto, r.dh_foto_online, r.is_foto) for r in reporting.snapshot_dates(rows).collect()}
    assert got == {i: (date, t(5), "S") for i, (_, date) in enumerate(cases)}


def test_repeat_visits_count_once_installed(spark):
    late = t(2, month=5)
    snap = reporting.snapshot(state(
        spark, {"id_prospect": 3}, {"id_prospect": 4, "dh_prospect_creation": t(4)}, {"id_prospect": 2, "dh_last_modification": late},
        {"id_prospect": 5, "dh_prospect_creation": t(6), "prospect_status": "INSTALLED", "dh_last_modification": late},
        {"id_prospect": 6, "dh_prospect_creation": t(7), "prospect_status": "INSTALLED", "dh_last_modification": t(9)},
        {"id_prospect": 7, "opportunity_number": "D2", "prospect_status": "INSTALLED", "dh_last_modification": late}), None, acds(spark))
    got = {r.id_prospect: (r.visit_number, r.is_foto, r.dh_foto, r.is_foto_online, r.dh_foto_online) for r in reporting.repeat_visits(snap).collect()}
    assert got == {4: (1, "S", t(4), "S", t(4)), 2: (2, "N", t(5), "N", t(5)), 3: (3, "N", t(5), "N", t(5)), 5: (4, "S", late, "S", late),
                   6: (5, "S", t(7), "S", t(7)), 7: (1, "S", t(5), "S", t(5))}
    undated = snap.withColumn("dh_prospect_creation", snap.dh_visit_appointment)
    assert {r.id_prospect: r.visit_number for r in reporting.repeat_visits(undated).collect()} == {2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohorts_equal_a_count_over_prospects(spark, folder, request):
    root = request.getfixturevalue(folder)
    state_of = {r.id_prospect: r.dh_prospect_creation for r in job("opportunity_current_state")(spark, root).collect()}
    source = {r.id_prospect: r.source_cdm for r in job("lead_source_attribution")(spark, root).collect()}
    times = defaultdict(list)
    for p, kind, at in read_source(spark, root, "crm_events").select(parse_id("number_integration_id"), "event_kind", "event_datetime").collect():
        times[p, kind].append(at)
    first = lambda p, kind: min((x for x in times.get((p, kind), []) if x), default=None)
    groups = defaultdict(list)
    for p, created in state_of.items():
        for kind in ("visit_booked", "visit_assigned", "offer_sent", "visit_installed"):
            days = [(first(p, kind) - first(p, "opportunity_created")) / dt.timedelta(days=1)] if first(p, kind) and first(p, "opportunity_created") else []
            groups[created and created.date().replace(day=1), source.get(p), kind].append(((p, kind) in times, days))
    got = job("source_conversion_by_cohort")(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        members = groups[r.creation_month, r.source_cdm, r.event_kind]
        days = [d for _, ds in members for d in ds]
        assert (r.n_prospects, r.n_reached) == (len(members), sum(reached for reached, _ in members))
        assert r.reach_rate == pytest.approx(r.n_reached / r.n_prospects)
        assert r.median_days == (pytest.approx(statistics.median(days), abs=1e-9) if days else None)
