"""Snapshot criteria, the consolidated prospect record and fact projections."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions import first_of_month, like_any, madrid_from_utc, parse_id
from prospecta.operators.joins import in_force
from prospecta.operators.loading import assert_key, materialise
from prospecta.operators.ranking import number_rows
from prospecta.plans import attribution, campaign, funnel, leads
from prospecta.plans.lifecycle import P, typed_events
from prospecta.rules import SNAPSHOT, SnapshotRules
from prospecta.sources import SourceTables, read_source


def snapshot_acds(acd_master: DataFrame) -> DataFrame:
    """The snapshot's own ACD copy: numeric ids only (fractions allowed),
    code upper-cased and trimmed, name trimmed."""
    return (acd_master.where(F.col("idacd").isNotNull() & parse_id("idacd").isNotNull())
                      .select(F.trim(F.upper("desacd")).alias("abbr_acd"),
                              F.trim("nombre").alias("acd_name"),
                              F.col("fecha_inicio").alias("dt_start_acd"),
                              F.col("fecha_fin").alias("dt_end_acd")))


def _reason(state_status: Column, reason: Column, rules: SnapshotRules) -> Column:
    return F.when(state_status == "INSTALLED", F.lit(rules.installed_reason)).otherwise(reason)


def snapshot_eligible(state: DataFrame, costs: DataFrame | None, acds: DataFrame,
                      rules: SnapshotRules = SNAPSHOT) -> DataFrame:
    """Prospects that count in creation reporting.

    Three-valued logic is kept on purpose: a bare NOT LIKE drops NULL
    origins and owners, and a NULL cost centre passes only with the
    telesales flag or owner. The ACD test is an existence test (semi-join)
    so overlapping ACD periods never multiply a prospect.
    """
    if costs is None:
        # The state already carries its cost-centre columns.
        s = state.withColumn("_cc", F.col("cost_center")).drop("cost_center")
    else:
        s = state.drop("cost_center", "is_tlvanu_flg").join(
            costs.select(P, F.col("cost_center").alias("_cc"), "is_tlvanu_flg"), P)
    reason = _reason(F.col("prospect_status"), F.col("closing_reason"), rules)
    owner = F.upper("assigned_user")
    origin = F.upper("ds_origin")
    subtype = F.upper("segment_subtype")
    cc = F.col("_cc")
    guard = (F.col("is_tlvanu_flg") == 1) | F.upper(F.coalesce("assigned_user", F.lit(""))).isin(*rules.guard_owners)
    s = s.where(F.upper("ds_acd").like(rules.acd_marker)
                & ~F.coalesce(reason, F.lit("")).isin(*rules.void_reasons)
                & ~like_any(origin, rules.excluded_origin_patterns)
                & (F.coalesce("ds_origin", F.lit("")) != rules.excluded_origin)
                & ~like_any(owner, rules.excluded_owner_patterns)
                & (owner != rules.excluded_owner)
                & ~F.coalesce(cc, F.lit("")).isin(*rules.excluded_cost_centres)
                & ~(cc.isin(*rules.guarded_cost_centres) & ~guard)
                & ((subtype.like(rules.community_pattern) & (reason == rules.installed_reason))
                   | ~subtype.like(rules.community_pattern) | F.col("segment_subtype").isNull()))
    a = acds
    acd_ok = (~F.coalesce(F.col("abbr_acd"), F.lit("0")).isin(*rules.excluded_acd_codes)
              & ~F.upper("acd_name").like(rules.excluded_acd_name_pattern))
    cond = ((F.upper(F.col("ds_acd")) == F.upper(F.col("acd_name")))
            & in_force(F.col("dh_prospect_creation"), F.col("dt_start_acd"), F.col("dt_end_acd"))
            & acd_ok)
    return s.join(a, cond, "left_semi").withColumnRenamed("_cc", "cost_center")


def snapshot_dates(df: DataFrame, rules: SnapshotRules = SNAPSHOT) -> DataFrame:
    """Adds the reporting date and flags.

    Installed community prospects changed in a later month than their
    creation report on the last change; others on construction end, then
    appointment (each only after the minimum year), then creation. The
    online date is the creation time. With one row per prospect both flags
    are ``S``.
    """
    later_month = (F.trunc(F.to_date("dh_last_modification"), "month")
                   > F.trunc(F.to_date("dh_prospect_creation"), "month"))
    community = F.upper(F.trim("segment_subtype")).like(rules.community_pattern)
    foto = F.when(community & (F.col("prospect_status") == "INSTALLED") & later_month,
                  F.col("dh_last_modification")).otherwise(
        F.coalesce(F.when(F.year("dh_end_construction") > rules.min_valid_year, F.col("dh_end_construction")),
                   F.when(F.year("dh_visit_appointment") > rules.min_valid_year, F.col("dh_visit_appointment")),
                   F.col("dh_prospect_creation")))
    return df.withColumns({"is_foto": F.lit("S"), "dh_foto": foto, "is_foto_online": F.lit("S"),
                           "dh_foto_online": F.col("dh_prospect_creation")})


SNAPSHOT_COLUMNS = ["id_opportunity", "opportunity_number", P, "id_unique_intender", "id_easy_code",
                    "is_foto", "dh_foto", "is_foto_online", "dh_foto_online", "cost_center",
                    "assigned_user", "prospect_status", "closing_reason", "ds_acd", "ds_origin",
                    "dh_visit_appointment", "dh_last_modification", "dh_end_construction",
                    "dh_prospect_creation"]


def snapshot(state: DataFrame, costs: DataFrame | None, acds: DataFrame,
             rules: SnapshotRules = SNAPSHOT) -> DataFrame:
    """Eligible prospects with reporting dates (19 columns, text trimmed).
    ``costs`` may be None when ``state`` carries the cost-centre columns."""
    df = snapshot_dates(snapshot_eligible(state, costs, acds, rules), rules)
    trimmed = {c: F.trim(c) for c in ("segment_subtype", "assigned_user", "ds_origin", "ds_acd")}
    return df.withColumns(trimmed).select(*SNAPSHOT_COLUMNS)


def repeat_visits(snap: DataFrame) -> DataFrame:
    """``snap`` (the output of :func:`snapshot`) with ``visit_number``, the place of
    a prospect among those of its deal by creation, and the flags and dates of
    repeat visits.

    The first visit reports as it is. Repeats count only once installed, and
    then on their last change if that came in a later month than the creation.
    """
    created = F.col("dh_prospect_creation")
    rows = number_rows(snap, ["opportunity_number"], [F.asc_nulls_last(created), F.asc(P)], F.to_date(created), "visit_number")
    repeat, installed = F.col("visit_number") > 1, F.coalesce(F.col("prospect_status") == "INSTALLED", F.lit(False))
    later = first_of_month("dh_last_modification") > first_of_month(created)
    flag = lambda c: F.when(repeat, F.when(installed, "S").otherwise("N")).otherwise(F.col(c))
    date = lambda c: F.when(repeat & installed & later, F.col("dh_last_modification")).otherwise(F.col(c))
    return rows.withColumns({"visit_number": F.col("visit_number").cast("int"), "is_foto": flag("is_foto"), "dh_foto": date("dh_foto"),
                             "is_foto_online": flag("is_foto_online"), "dh_foto_online": date("dh_foto_online")})


COST_COLUMNS = funnel.COST_COLUMNS
SOURCE_COLUMNS = ["source_cdm", "channel_cdm", "source_esp", "source_subcategory", "company_name",
                  "ds_campaign_type", "ds_origin_lead", "campaign_name", "criteria", "ds_business_model"]
SNAPSHOT_OUT = {"is_foto": "is_foto_criteria", "dh_foto": "dh_foto_criteria",
                "is_foto_online": "is_foto_criteria_online", "dh_foto_online": "dh_foto_criteria_online",
                "closing_reason": "prospect_status_closing_hist", "ds_acd": "abreviation_his"}


def consolidate(state: DataFrame, source: DataFrame, campaigns: DataFrame,
                snap: DataFrame) -> DataFrame:
    """The 50-column prospect record: current state with its cost-centre
    columns plus three left joins, all on id_prospect and all one row per
    prospect. ``state`` is :func:`funnel.current_state` with ``with_costs``."""
    src = source.select(P, *[F.col(c) for c in SOURCE_COLUMNS if c != "ds_origin_lead"],
                        F.col("ds_origin").alias("ds_origin_lead"))
    sn = snap.select(P, *[F.col(k).alias(v) for k, v in SNAPSHOT_OUT.items()])
    out = (state.join(src, P, "left")
                .join(campaigns.select(P, "campaign_creation"), P, "left")
                .join(sn, P, "left"))
    state_cols = [c for c in state.columns if c not in COST_COLUMNS]
    return out.select(*state_cols, *COST_COLUMNS, *SOURCE_COLUMNS, "campaign_creation",
                      *SNAPSHOT_OUT.values())


VISIT_FACT_COLUMNS = [
    "id_opportunity", "opportunity_number", P, "id_unique_intender", "id_easy_code",
    "prospect_status", "dh_prospect_creation", "dh_last_modification", "ownership_channel",
    "ownership_subchannel", "segment", "segment_subtype", "zip_code", "current_alarm_system",
    "booker_user", "assigned_user", "allocator_user", "cost_center", "dh_visit_appointment",
    "dh_end_construction", "installation_code", "dh_installation", "ds_origin", "ds_acd",
    "grupo_ln", "status_name", "dh_status", "closing_reason", "dh_closing", "source_cdm",
    "channel_cdm", "source_esp", "source_subcategory", "company_name", "ds_campaign_type",
    "campaign_name", "campaign_creation", "ds_business_model", "is_foto_criteria",
    "dh_foto_criteria", "is_foto_criteria_online", "dh_foto_criteria_online",
    "prospect_status_closing_hist", "abreviation_his"]

VISIT_CRITERIA_FACT_COLUMNS = [
    "id_opportunity", "opportunity_number", P, "id_unique_intender", "id_easy_code",
    "prospect_status", "dh_prospect_creation", "dh_last_modification", "cost_center",
    "dh_visit_appointment", "dh_end_construction", "dh_installation", "grupo_ln", "dh_status",
    "dh_closing", "source_cdm", "channel_cdm", "source_esp", "source_subcategory",
    "is_foto_criteria", "dh_foto_criteria", "is_foto_criteria_online", "dh_foto_criteria_online",
    "prospect_status_closing_hist", "abreviation_his"]


# Lifecycle columns the prospect-level jobs read once JSON fields are typed.
TYPED_KEEP = ["event_id", "event_kind", "opportunity_id", "opportunity_number", "number_integration_id",
              "unique_intender_id", "status_name", "creation_datetime", "event_datetime",
              "ownership_channel", "ownership_subchannel", "segment", "segment_subtype", "zip_code",
              "lead_generation_datetime", "campaign_standard", "acd_description", "booker_user",
              "visit_appointment_date", "end_construction_date", "asssigned_user", "allocator_user",
              "installation_code", "installation_date", "change_reason", P, "owner_user_id",
              "cost_center", "easy_code", "current_alarm_system"]


def typed_lifecycle(spark: SparkSession, events: DataFrame, write: bool = False) -> DataFrame:
    """The lifecycle log with prospect ids parsed and JSON fields extracted.

    By default this stays lazy: each reduction scans only the columns it
    needs and parses JSON only for the rows its filter keeps (the one
    grouped pass per prospect and the update history), which costs less
    than writing and re-reading the whole log. ``write`` materialises it in
    the shared folder instead, for callers that reduce the log many times.
    """
    typed = typed_events(events).select(*TYPED_KEEP)
    return materialise(typed, spark, "typed_events") if write else typed


def consolidated(tables: SourceTables, matching_leads: Callable[[SourceTables, DataFrame], SourceTables] | None = None,
                 wanted: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Build the consolidated record from the source tables.

    The current state with its cost centre is written once (attribution,
    campaign and snapshot all start from it) and checked for one row per
    prospect. ``matching_leads`` may narrow the lead feeds to the prospects of
    that state, which pays off when there are few. ``wanted`` picks the rows of
    the checked state that get a record; no record depends on another prospect's.
    """
    typed = typed_lifecycle(tables.spark, tables["crm_events"])
    state = materialise(funnel.current_state(typed, with_costs=True), tables.spark, "current_state")
    assert_key(state, P, "current state")
    if wanted:
        state = materialise(wanted(state), tables.spark, "wanted_state")
    if matching_leads:
        tables = matching_leads(tables, state)
    prospects = attribution.attributable(
        state.select(P, "opportunity_number", "id_easy_code", "ds_acd", "dh_prospect_creation"), leads.clean_acds(tables["acd_master"]))
    camp = campaign.campaign_waterfall(state, campaign.profiles_of(tables["contact_profiles"]), tables["campaign_overrides"],
                                       campaign.agent_campaigns(tables["agents"], tables["campaign_map"]))
    return consolidate(state, attribution.source_attribution(prospects, leads.qualified(tables)), camp,
                       snapshot(state, None, snapshot_acds(tables["acd_master"])))


def consolidated_from_sources(spark: SparkSession, root: str, events: DataFrame | None = None,
                              wanted: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The consolidated record of a source folder. ``events`` replaces the
    lifecycle log, e.g. to rebuild as of an earlier load; for ``wanted`` see
    :func:`consolidated`."""
    return consolidated(SourceTables(spark, root, **({} if events is None else {"crm_events": events})), wanted=wanted)


def publish_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the staging results as temporary views of the session, so
    SQL users can query them by name; the current state behind them is
    computed once."""
    events = read_source(spark, root, "crm_events")
    typed = typed_lifecycle(spark, events)
    state = materialise(funnel.current_state(typed, with_costs=True), spark, "current_state")
    costs = state.select(P, "opportunity_number", *COST_COLUMNS, "cost_center")
    acds = leads.clean_acds(read_source(spark, root, "acd_master"))
    views = {
        "prospect_cost_centre": costs,
        "opportunity_current_state": state,
        "lead_source_attribution": attribution.source_attribution(
            attribution.attributable(state, acds), leads.qualified(SourceTables(spark, root))),
        "creating_campaign": campaign.campaign_waterfall(
            state, campaign.profiles_of(read_source(spark, root, "contact_profiles")),
            read_source(spark, root, "campaign_overrides"),
            campaign.agent_campaigns(read_source(spark, root, "agents"),
                                     read_source(spark, root, "campaign_map"))),
        "snapshot_criteria": snapshot(state, costs, snapshot_acds(read_source(spark, root, "acd_master"))),
    }
    views["prospect_consolidated"] = consolidate(
        state, views["lead_source_attribution"], views["creating_campaign"], views["snapshot_criteria"])
    views["opportunity_current_state"] = state.drop(*COST_COLUMNS)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


# ------------------------------------------------------------------ jobs


def snapshot_criteria(spark: SparkSession, root: str) -> DataFrame:
    """Prospects that count in creation reporting, with snapshot flags and dates."""
    state = funnel.current_state(read_source(spark, root, "crm_events"), with_costs=True)
    return snapshot(state, None, snapshot_acds(read_source(spark, root, "acd_master")))


def repeat_visit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot flags and dates when a deal has several reportable visits."""
    return repeat_visits(materialise(snapshot_criteria(spark, root), spark, "snapshot")).select(
        P, "opportunity_number", "visit_number", "prospect_status", "is_foto", "dh_foto", "is_foto_online", "dh_foto_online")


def snapshot_reporting_date(spark: SparkSession, root: str) -> DataFrame:
    """Reporting date of every prospect with a created message.

    Construction end is the newest booking's value as stored, the appointment
    is converted to local time.
    """
    from prospecta.rules import BOOKED, CREATED
    events = read_source(spark, root, "crm_events")
    st = funnel.prospect_stages(events, payload=funnel.minimal_payload(**{
        CREATED: ["lead_generation_datetime", "creation_datetime", "segment_subtype"],
        BOOKED: ["segment_subtype", "end_construction_date", "visit_appointment_date"]}))
    df = st.select(P,
                   funnel.status_expr({k: F.col(k).isNotNull() for k in funnel.KINDS}).alias("prospect_status"),
                   funnel.creation_expr().alias("dh_prospect_creation"),
                   F.coalesce(F.col(f"{CREATED}.segment_subtype"),
                              F.col(f"{BOOKED}.segment_subtype")).alias("segment_subtype"),
                   funnel.last_activity_expr().alias("dh_last_modification"),
                   F.col(f"{BOOKED}.end_construction_date").alias("dh_end_construction"),
                   madrid_from_utc(F.col(f"{BOOKED}.visit_appointment_date")).alias("dh_visit_appointment"))
    return snapshot_dates(df).select(P, "dh_foto", "dh_foto_online", "is_foto", "is_foto_online")


def prospect_consolidated(spark: SparkSession, root: str) -> DataFrame:
    """The wide 50-column prospect record."""
    return consolidated_from_sources(spark, root)
