"""Campaign waterfall and first-touch attribution on hand-made rows."""

from __future__ import annotations

import datetime as dt

from jobs import job
from rows import frame, t
from prospecta.plans import attribution, campaign, leads
from prospecta.plans.attribution import source_attribution


def test_referral_without_referring_campaign_keeps_its_time(spark):
    prof = frame(spark, "contact_profiles", [
        {"id_easycode": 1, "sidprospecto": "7", "scampanacreacionprospecto": " REFERIDO_CLIENTE ",
         "srefercampanaorigen": None, "srscampanaoriginal": "ALT_1", "dfechacreavisita": "2023-01-05 10:00:00"},
        {"id_easycode": 1, "sidprospecto": "7", "scampanacreacionprospecto": "SP_TC_Recall",
         "dfechacreavisita": "2023-01-01 10:00:00"},
    ])
    state = spark.createDataFrame([("OPN", 7, None)], "opportunity_number string, id_prospect long, booker_user string")
    out = campaign.campaign_waterfall(
        state, campaign.profiles_of(prof), frame(spark, "campaign_overrides", []),
        spark.createDataFrame([], "id_user string, campaign_altitude string")).collect()[0]
    assert out.campaign_creation == "ALT_1" and out.campaign_step == "original"
    assert out.dh_visit_crea == dt.datetime(2023, 1, 5, 10)


def test_waterfall_falls_back_to_agent_then_constant(spark):
    state = spark.createDataFrame([("OPN", 8, "ab1"), ("OPN", 9, None)],
                                  "opportunity_number string, id_prospect long, booker_user string")
    agents = spark.createDataFrame([("AB1", "ALT_AGENT")], "id_user string, campaign_altitude string")
    out = {r.id_prospect: r for r in campaign.campaign_waterfall(
        state, campaign.profiles_of(frame(spark, "contact_profiles", [])),
        frame(spark, "campaign_overrides", []), agents).collect()}
    assert out[8].campaign_creation == "ALT_AGENT" and out[9].campaign_creation == "No Identificado"


LEAD = dict(id_num_acd=5, ds_origin="WEB", source_esp="S", source_cdm="C", source_subcategory="X",
            channel_cdm="DIGITAL", company_name="CO", ds_business_model=None, ds_campaign_type="T")


def _lead(spark, rows):
    cols = ("id_prospect long, id_num_acd long, id_easy_code decimal(38,6), source_table string, "
            "campaign_name string, dh_campaign_entry timestamp_ntz, ds_origin string, source_esp string, "
            "source_cdm string, source_subcategory string, channel_cdm string, company_name string, "
            "ds_business_model string, ds_campaign_type string")
    full = [(r.get("id_prospect"), r["id_num_acd"], r["id_easy_code"], r["source_table"], r["campaign_name"],
             r["dh_campaign_entry"], r["ds_origin"], r["source_esp"], r["source_cdm"], r["source_subcategory"],
             r["channel_cdm"], r["company_name"], r["ds_business_model"], r["ds_campaign_type"]) for r in rows]
    return spark.createDataFrame(full, cols)


def test_rule_one_beats_an_earlier_rule_two_lead(spark):
    import decimal
    created = t(10, month=6)
    prospects = spark.createDataFrame([("OPN", 1, "55", created, "A1", "DIGITAL")],
                                      "opportunity_number string, id_prospect long, id_easy_code string, "
                                      "dh_prospect_creation timestamp_ntz, acd_code string, channel_cdm string")
    leads = _lead(spark, [
        {**LEAD, "id_easy_code": decimal.Decimal(55), "source_table": "I", "campaign_name": "LATE",
         "dh_campaign_entry": created + dt.timedelta(days=5)},
        {**LEAD, "id_prospect": 1, "id_easy_code": decimal.Decimal(99), "source_table": "8",
         "campaign_name": "EARLY", "dh_campaign_entry": created - dt.timedelta(days=300)},
    ])
    out = source_attribution(prospects, leads).collect()
    assert len(out) == 1 and out[0].campaign_name == "LATE" and out[0].criteria == "CRITERIA 1"


PROSPECT = ("opportunity_number string, id_prospect long, id_easy_code string, "
            "dh_prospect_creation timestamp_ntz, acd_code string, channel_cdm string")


def test_code_shared_by_many_prospects_and_leads(spark):
    """Each prospect gets the first lead inside its look-back, as a plain search finds it."""
    import decimal
    start = t(1, month=1)
    created = {i: start + dt.timedelta(hours=7 * i) for i in range(1000)}
    entered = {i: start + dt.timedelta(days=40, hours=5 * i, minutes=i % 3) for i in range(1000) if i % 50 < 30}
    prospects = spark.createDataFrame([(f"OPN{i}", i, "55", at, "A1", "DIGITAL") for i, at in created.items()], PROSPECT)
    leads = _lead(spark, [{**LEAD, "id_easy_code": decimal.Decimal(55), "source_table": "I", "campaign_name": f"C{i}",
                           "dh_campaign_entry": at} for i, at in entered.items()])
    found = {r.id_prospect: r.dh_campaign_entry for r in source_attribution(prospects, leads).collect()}
    wanted = {i: min((e for e in entered.values() if e + dt.timedelta(days=100) >= at), default=None) for i, at in created.items()}
    assert found == {i: at for i, at in wanted.items() if at}


def test_look_back_ends_after_exactly_100_days(spark):
    import decimal
    at = t(10, month=6)
    prospects = spark.createDataFrame([("A", 1, "55", at, "A1", "D"), ("B", 2, "56", at, "A1", "D"), ("C", 3, "0", at, "A1", "D")], PROSPECT)
    edge = at - dt.timedelta(days=100)
    leads = _lead(spark, [
        {**LEAD, "id_easy_code": decimal.Decimal(code), "source_table": "I", "campaign_name": "X", "dh_campaign_entry": entry}
        for code, entry in ((55, edge), (56, edge - dt.timedelta(seconds=1)), (0, at), (55, None))])
    assert [(r.id_prospect, r.dh_campaign_entry) for r in source_attribution(prospects, leads).collect()] == [(1, edge)]


LEAD_2 = {**LEAD, "source_table": "I", "campaign_name": "X", "dh_campaign_entry": None}


def test_each_lost_prospect_has_the_step_that_lost_it(spark):
    from decimal import Decimal
    at = t(10, month=6)
    people = spark.createDataFrame([(p, code, at) for p, code in ((1, "11"), (2, "12"), (3, "13"), (4, "14"), (5, "0"), (6, "16"), (7, None))],
                                   "id_prospect long, id_easy_code string, dh_prospect_creation timestamp_ntz")
    eligible = spark.createDataFrame([(p,) for p in (2, 2, 3, 4, 5, 6, 7)], "id_prospect long")
    leads = _lead(spark, [{**LEAD_2, "id_easy_code": Decimal(11)}, {**LEAD_2, "id_easy_code": Decimal(13), "channel_cdm": "RELL"},
                          {**LEAD_2, "id_easy_code": Decimal(14), "source_cdm": None}, {**LEAD_2, "id_easy_code": Decimal(99), "id_prospect": 4},
                          {**LEAD_2, "id_easy_code": Decimal(0), "id_prospect": 5}, {**LEAD_2, "id_easy_code": Decimal(0)}])
    found = attribution.gap_reasons(people, eligible, leads, people.where("id_prospect = 6"))
    assert {r.id_prospect: r.reason for r in found.collect()} == {
        1: "NO_ACD", 2: "NO_LEAD", 3: "UNQUALIFIED", 4: "NO_RULE", 5: "UNQUALIFIED", 7: "NO_LEAD"}


def test_gaps_and_sources_cover_every_prospect_once(spark, sf001):
    gaps = {r.id_prospect: r.reason for r in attribution.attribution_gap_reasons(spark, sf001).collect()}
    sources = {r.id_prospect for r in attribution.lead_source_attribution(spark, sf001).select("id_prospect").collect()}
    state = [r.id_prospect for r in job("opportunity_current_state")(spark, sf001).select("id_prospect").collect()]
    assert not sources & set(gaps) and sorted([*sources, *gaps]) == sorted(state)
    assert set(gaps.values()) == {"NO_ACD", "NO_LEAD", "UNQUALIFIED", "NO_RULE"}


def test_every_step_of_the_waterfall_wins_once(spark):
    """Each prospect lacks the steps above its own; lower steps must not win."""
    own = lambda pid, **more: {"id_easycode": 1, "sidprospecto": pid, "dfechacreavisita": "2023-01-05 10:00:00", **more}
    profiles = frame(spark, "contact_profiles", [
        own("99", srelacionadaprospectid="1", scampanacreacionprospecto="REL_LATE", dfechacreavisita="2023-02-01"),
        own("99", srelacionadaprospectid="1", scampanacreacionprospecto=" REL "), own("98", srelacionadaprospectid="1", scampanacreacionprospecto="SP_TC_Call", dfechacreavisita="2022-01-01"),
        *[own(p, scampanacreacionprospecto="OWN") for p in ("1", "2")],
        own("8", scampanacreacionprospecto="X_REFERIDO", srefercampanaorigen="FRIEND"),
        *[own(p, srscampanaoriginal="ORIGINAL") for p in ("1", "2", "3")],
        *[own(p, campania="OLD") for p in ("1", "2", "3", "4", "5")], *[own(p, campania="NOW", dfechacreavisita="2023-03-01") for p in ("1", "2", "3", "4", "5")],
        own("6", scampanacreacionprospecto="SP_RunScript", srscampanaoriginal="Y_REFERIDO", campania="SP_TS_1"), own("7", campania="")])
    overrides = frame(spark, "campaign_overrides", [{"id_prospecto": p, "campana_crea_real": c} for p in (1, 2, 3, 4) for c in ("MANUAL", "Z", None)])
    agents = campaign.agent_campaigns(
        frame(spark, "agents", [{"matricula": "ab1", "campania_actual": "CC", "ln": "10"}, {"matricula": "AB1", "campania_actual": "BB", "ln": "866"},
                                {"matricula": "AB1", "campania_actual": "AA", "ln": None}, {"matricula": "AB1", "campania_actual": None, "ln": "10"}]),
        frame(spark, "campaign_map", [{"campana_contactcenter": c, "campana_altitude": f"ALT_{c}"} for c in ("AA", "BB", "CC")]))
    state = spark.createDataFrame([("D", p, "Ab1" if p != 7 else None) for p in range(1, 9)], "opportunity_number string, id_prospect long, booker_user string")
    found = {r.id_prospect: (r.campaign_creation, r.campaign_step) for r in
             campaign.campaign_waterfall(state, campaign.profiles_of(profiles), overrides, agents).collect()}
    assert found == {1: ("REL", "related_profile"), 2: ("OWN", "own_creation"), 3: ("ORIGINAL", "original"), 4: ("MANUAL", "override"),
                     5: ("NOW", "current"), 6: ("ALT_CC", "booking_agent"), 7: ("No Identificado", "not_identified"), 8: ("FRIEND", "own_creation")}


def test_contact_centre_gate_and_abandoned_call_override(spark):
    day = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
    line = lambda i, code, phone, **more: {"idacd": str(i), "desacd": code, "nombre": f"L{i}", "medio": f"m{i}", "medio_cdm": f"s{i}", "canal": f"k{i}",
                                           "canal_cdm": f"c{i}", "empresa": f"e{i}", "clasificacion_submedio": f"u{i}", "ds_tipologia_campana": f"t{i}",
                                           "tlf": phone, "fecha_inicio": day[0], "fecha_fin": day[1], **more}
    acds = leads.clean_acds(frame(spark, "acd_master", [
        line(1, "700", "900"), line(2, "710", "901", medio_cdm=None), line(3, "650", "902"), line(4, "720", "X"), line(5, "730", "905", medio="SEGUN ORIGEN"),
        line(6, "740", "906", fecha_fin=dt.date(2023, 2, 1))]))
    origins = leads.clean_origins(frame(spark, "origin_master", [
        {"origen": "web", "medio": "mo", "medio_cdm": "so", "canal": "ko", "canal_cdm": "co", "compania": "eo", "fecha_inicio": day[0], "fecha_fin": day[1]}]))
    campaigns = frame(spark, "campaign_master", [
        {"altitude": c, "linea_de_negocio": "Contact Center" if c != "OTHER" else "Sales", "fecha_inicio": day[0], "fecha_fin": day[1]}
        for c in ("SP_RcvAbandoned", "PLAIN", "SP_AsignMkt", "OTHER")])
    call = lambda i, campaign, phone, acd=1, at=t(5), **more: {
        "call_id": i, "idnumacd": acd, "perfildirectorio": 7, "scampanacreacionprospecto": "C", "campania": campaign, "fentradacampana": at,
        "tr_num_900": phone, "desorigen": " Web ", "origeninternet": "", **more}
    calls = frame(spark, "contact_centre_calls", [
        call(1, "PLAIN", "901"), call(2, "SP_RcvAbandoned", "901"), call(3, "SP_RcvAbandoned", "902"), call(4, "SP_RcvAbandoned", "X"),
        call(5, "SP_AsignMkt", "901"), call(6, "OTHER", "901"), call(7, "PLAIN", None, at=t(5, year=2024)), call(8, "PLAIN", None, acd=5),
        call(9, "PLAIN", None, acd=77), call(10, "SP_RcvAbandoned", "906"), call(11, "PLAIN", None, at=None)])
    found = {r.call_id: (r.source_esp, r.source_cdm, r.channel_cdm) for r in leads.contact_centre_leads_of(calls, acds, origins, campaigns).collect()}
    line_1 = ("M1", "S1", "C1")
    assert found == {1: line_1, 2: ("M2", "S1", "C2"), 3: line_1, 4: line_1, 8: ("MO", "SO", "C5"), 9: ("MO", "SO", "CO"), 10: line_1}
