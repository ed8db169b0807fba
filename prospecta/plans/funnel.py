"""Funnel status, last activity, cost centre and current state per prospect.

The spine is the prospect: the parsed prospect id of an
``opportunity_created`` message. Every other lifecycle kind joins it by
prospect id, except closes, which often lack one and join by opportunity
number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.functions import madrid_from_utc, parse_id
from prospecta.operators.loading import assert_unique, materialise
from prospecta.plans.lifecycle import (
    ID, P, TS, closed_backfill, created_bridge, latest_by_kind, newest_message, with_json_fields, with_prospect,
)
from prospecta.rules import (
    ASSIGNED, BOOKED, CLOSED, COST_CENTRE, CREATED, FUNNEL, INSTALLED, KINDS,
    OFFER_SENT, UPDATED, CostCentreRules, FunnelRules,
)
from prospecta.sources import read_source

# ---------------------------------------------------------------- blocks


@dataclass
class ProspectTables:
    """Reductions of the lifecycle log shared by every prospect-level job.

    ``summary``: one row per prospect with a created message, holding the
    newest message of each prospect-keyed kind (a struct column per kind),
    the telesales flag and the latest own close time. ``opps``: one row per
    opportunity with a close: the newest close, the merged-deal flag and
    the latest close time of closes without a prospect id. ``bridge``:
    distinct (opportunity, prospect) pairs of created messages. ``via_deal``:
    per prospect, what its deals say (a merge, orphan close times).

    Each is one grouped pass with map-side partial aggregation, so a hot
    prospect or deal never lands whole in one task.
    """

    summary: DataFrame
    opps: DataFrame
    bridge: DataFrame
    via_deal: DataFrame

    def materialise(self, spark: SparkSession) -> "ProspectTables":
        """Write the reductions to the shared folder and read them back.

        Consumers prune the summary differently (the stage columns, the
        latest update key, the cost-centre codes), so without a cut Spark
        would rebuild the grouped pass over the log once per consumer. The
        summary holds one row per prospect, far less than the log it
        reduces.
        """
        return ProspectTables(materialise(self.summary, spark, "prospect_summary"),
                              materialise(self.opps, spark, "opportunity_summary"),
                              self.bridge,
                              materialise(self.via_deal, spark, "prospect_deals"))


def minimal_payload(**extra: list[str]) -> dict[str, list[str]]:
    """Per-kind payload carrying only what stage presence, times and the
    deal join need, plus ``extra`` columns per kind."""
    payload = {k: [] for k in CURRENT_STATE_PAYLOAD}
    payload[CREATED] = ["opportunity_number"]
    for kind, cols in extra.items():
        payload[kind] = payload[kind] + [c for c in cols if c not in payload[kind]]
    return payload


def prospect_tables(events: DataFrame, rules: CostCentreRules = COST_CENTRE,
                    payload: dict[str, list[str]] | None = None,
                    telesales: bool = True) -> ProspectTables:
    """The shared reductions. ``payload`` chooses the columns kept from each
    kind's newest message (all current-state columns by default); jobs that
    need only stages and times pass :func:`minimal_payload` and
    ``telesales=False``, so their scan reads a few columns and parses no
    JSON."""
    payload = payload or CURRENT_STATE_PAYLOAD
    ev = with_json_fields(with_prospect(events))
    kind = F.col("event_kind")
    owned = ev.where(F.col(P).isNotNull())
    aggs = [F.max(F.when(kind == k, newest_message(cols))).alias(k) for k, cols in payload.items()]
    if telesales:
        aggs.append(F.max(F.when(kind.isin(CREATED, OFFER_SENT)
                                 & (F.upper(F.col("owner_user_id")) == rules.telesales_owner), 1))
                    .alias("is_tlvanu_flg"))
    aggs.append(F.max(F.when(kind == CLOSED, F.col(TS))).alias("own_close_t"))
    summary = owned.groupBy(P).agg(*aggs).where(F.col(CREATED).isNotNull())
    closes = ev.where(kind == CLOSED)
    opps = closes.groupBy("opportunity_number").agg(
        F.max(newest_message(CLOSE_PAYLOAD)).alias(CLOSED),
        F.max(F.when(F.col("number_integration_id").isNotNull()
                     & F.col("change_reason").like(rules.merge_reason), 1)).alias("merged"),
        F.max(F.when(F.col(P).isNull(), F.col(TS))).alias("orphan_close_t"))
    bridge = created_bridge(ev)
    via_deal = (bridge.join(opps.select("opportunity_number", "merged", "orphan_close_t"), "opportunity_number")
                      .groupBy(P).agg(F.max("merged").alias("merged"), F.max("orphan_close_t").alias("orphan_close_t")))
    return ProspectTables(summary, opps, bridge, via_deal)


def status_expr(present: dict[str, object], rules: FunnelRules = FUNNEL):
    """First present stage by fixed precedence, else the default stage."""
    expr = F.lit(rules.default_status)
    for kind, label in reversed(rules.status_precedence):
        expr = F.when(present[kind], F.lit(label)).otherwise(expr)
    return expr


def funnel_status(events: DataFrame, rules: FunnelRules = FUNNEL,
                  tables: ProspectTables | None = None) -> DataFrame:
    """Funnel stage per prospect with a created message, whatever the order.

    A kind is present when any message of it carries the prospect id; a
    close is present when it carries the opportunity number of the
    prospect's newest created message.
    """
    t = tables or prospect_tables(events, payload=minimal_payload(), telesales=False)
    joined = t.summary.join(t.opps.select(F.col("opportunity_number").alias("_deal"), CLOSED),
                            F.col(f"{CREATED}.opportunity_number") == F.col("_deal"), "left")
    return joined.select(P, status_expr({k: F.col(k).isNotNull() for k in KINDS}, rules).alias("prospect_status"))


def latest_events(events: DataFrame) -> DataFrame:
    """Newest message per (event_kind, id_prospect), NULL time counted newest,
    ties to the greater event id."""
    ev = with_prospect(events).where(F.col(P).isNotNull())
    top = (ev.groupBy("event_kind", P)
             .agg(F.max(F.struct(F.col(TS).isNull().alias("n"), F.col(TS).alias("t"),
                                 F.col(ID).alias("i"), F.col("opportunity_number").alias("o")))
                  .alias("m")))
    return top.select("event_kind", P, F.col("m.i").alias(ID), F.col("m.t").alias(TS),
                      F.col("m.o").alias("opportunity_number"))


# Columns kept from the newest message of each kind for the current state.
CURRENT_STATE_PAYLOAD = {
    CREATED: ["opportunity_id", "opportunity_number", "unique_intender_id", "easy_code",
              "status_name", "creation_datetime", "ownership_channel", "ownership_subchannel",
              "segment", "segment_subtype", "zip_code", "current_alarm_system", "owner_user_id",
              "lead_generation_datetime", "campaign_standard", "acd_description", "cost_center"],
    BOOKED: ["status_name", "segment", "segment_subtype", "zip_code", "booker_user",
             "visit_appointment_date", "end_construction_date"],
    ASSIGNED: ["status_name", "zip_code", "asssigned_user", "allocator_user", "cost_center"],
    UPDATED: ["cost_center"],
    INSTALLED: ["status_name", "owner_user_id", "installation_code", "installation_date"],
    OFFER_SENT: ["status_name", "zip_code"],
}
CLOSE_PAYLOAD = ["status_name", "owner_user_id", "change_reason"]
# The part of the payload the cost centre reads.
COST_PAYLOAD = {CREATED: ["opportunity_number", "ownership_subchannel", "cost_center"],
                ASSIGNED: ["cost_center"], UPDATED: ["cost_center"]}


def prospect_stages(events: DataFrame, tables: ProspectTables | None = None,
                    payload: dict[str, list[str]] | None = None,
                    telesales: bool | None = None) -> DataFrame:
    """One row per prospect with a created message: the newest message of
    every kind as a struct column per kind, the newest close of the created
    message's opportunity (column ``opportunity_closed``), the close
    back-fill parts and what the prospect's deals say. ``payload`` narrows
    the kind columns (see :func:`prospect_tables`)."""
    if telesales is None:
        telesales = payload is None
    t = tables or prospect_tables(events, payload=payload, telesales=telesales)
    return (t.summary.withColumn("opportunity_number", F.col(f"{CREATED}.opportunity_number"))
                     .join(t.via_deal, P, "left")
                     .join(t.opps.select("opportunity_number", CLOSED), "opportunity_number", "left"))


def last_activity_expr(zone: str = FUNNEL.zone):
    """Greatest non-NULL of the newest time of each kind (closes through the
    created message's deal) and the back-filled close times, converted from
    UTC to local wall time."""
    times = [F.col(f"{k}._ts") for k in KINDS] + [F.col("own_close_t"), F.col("orphan_close_t")]
    return madrid_from_utc(F.greatest(*times), zone)


def creation_expr(zone: str = FUNNEL.zone):
    """Lead generation time in local time, else the record creation time as
    stored."""
    c = CREATED
    return F.coalesce(madrid_from_utc(F.col(f"{c}.lead_generation_datetime"), zone),
                      F.col(f"{c}.creation_datetime"))


def last_activity(events: DataFrame, rules: FunnelRules = FUNNEL,
                  tables: ProspectTables | None = None) -> DataFrame:
    """Latest activity per prospect in local time."""
    st = prospect_stages(events, tables, payload=minimal_payload())
    return st.select(P, last_activity_expr(rules.zone).alias("dh_last_modification"))


def telesales_prospects_of(events: DataFrame, rules: CostCentreRules = COST_CENTRE) -> DataFrame:
    """Prospects with a created or offer message owned by the telesales owner
    (case ignored, outer spaces kept)."""
    ev = with_json_fields(with_prospect(events))
    return (ev.where(F.col(P).isNotNull() & F.col("event_kind").isin(CREATED, OFFER_SENT)
                     & (F.upper(F.col("owner_user_id")) == rules.telesales_owner))
              .select(P).distinct())


def merged_opportunity_prospects(events: DataFrame, rules: CostCentreRules = COST_CENTRE) -> DataFrame:
    """(opportunity_number, id_prospect) of deals closed by a merge into
    another opportunity; distinct however many closes match."""
    ev = with_prospect(events)
    merged = (ev.where((F.col("event_kind") == CLOSED) & F.col("number_integration_id").isNotNull()
                       & F.col("change_reason").like(rules.merge_reason))
                .select("opportunity_number").distinct())
    return created_bridge(ev).join(merged, "opportunity_number", "left_semi")


def previous_valid_cost_centres(events: DataFrame, rules: CostCentreRules = COST_CENTRE) -> DataFrame:
    """Latest update's cost centre and the last real one strictly before it,
    for every prospect with an update. Updates are ordered by time (NULL
    last) then event id.

    The two newest updates with a real code and the two newest without one
    settle both. Spark applies that limit in every map task before the
    shuffle, so a prospect with a long history sends a few rows a task.
    """
    ev = with_json_fields(with_prospect(events))
    key = F.struct(F.col(TS).isNull().alias("n"), F.col(TS).alias("t"), F.col(ID).alias("i"))
    updates = ev.where((F.col("event_kind") == UPDATED) & F.col(P).isNotNull()).select(
        P, key.alias("k"), "cost_center",
        F.coalesce(~F.col("cost_center").isin(*rules.placeholders), F.lit(False)).alias("real"))
    newest = F.dense_rank().over(Window.partitionBy(P, "real").orderBy(F.desc("k")))
    update = F.struct("k", "cost_center")
    tops = (updates.withColumn("place", newest).where("place <= 2").groupBy(P)
                   .agg(F.max(update).alias("latest"), F.max(F.when(F.expr("real and place = 1"), update)).alias("first"),
                        F.max(F.when(F.expr("real and place = 2"), update)).alias("second")))
    return tops.select(P, F.col("latest.cost_center").alias("raw_cost_center"),
                       F.when(F.col("first.k") < F.col("latest.k"), F.col("first.cost_center"))
                        .otherwise(F.col("second.cost_center")).alias("prev_cost_center"))


def cost_columns(rules: CostCentreRules = COST_CENTRE) -> dict[str, object]:
    """Cost-centre columns over :func:`prospect_stages` joined with
    :func:`previous_valid_cost_centres`."""
    actual = F.coalesce(F.col(f"{CREATED}.cost_center"), F.col(f"{ASSIGNED}.cost_center"),
                        F.col(f"{UPDATED}.cost_center"))
    tlv = F.coalesce("is_tlvanu_flg", F.lit(0)).cast("int")
    dto = F.coalesce("merged", F.lit(0)).cast("int")
    resolve = (actual == rules.always_resolved) | (
        (actual == rules.resolved_with_flag) & ((tlv == 1) | (dto == 1)))
    return {"actual_cost_center": actual,
            "previous_cost_center": F.col(f"{UPDATED}.cost_center"),
            "is_tlvanu_flg": tlv,
            "is_due_to_opp_flg": dto,
            "cost_center": F.when(resolve, F.coalesce("prev_cost_center", actual)).otherwise(actual)}


def cost_centres(events: DataFrame, rules: CostCentreRules = COST_CENTRE,
                 tables: ProspectTables | None = None) -> DataFrame:
    """Resolved cost centre per prospect with a created message.

    ``actual`` is the first non-NULL of the newest created, assigned and
    updated codes. The always-placeholder code is replaced by the last real
    code before the newest update; the flagged placeholder only for
    telesales or merged-deal prospects.
    """
    ev = with_json_fields(with_prospect(events))
    t = tables or prospect_tables(ev, rules, payload=COST_PAYLOAD)
    st = prospect_stages(ev, t).join(previous_valid_cost_centres(ev, rules), P, "left")
    cols = cost_columns(rules)
    return st.select(P, "opportunity_number",
                     F.col(f"{CREATED}.ownership_subchannel").alias("ownership_subchannel"),
                     *[cols[c].alias(c) for c in ("actual_cost_center", "previous_cost_center",
                                                  "is_tlvanu_flg", "is_due_to_opp_flg", "cost_center")])


COST_COLUMNS = ["actual_cost_center", "previous_cost_center", "is_tlvanu_flg", "is_due_to_opp_flg"]


def current_state(events: DataFrame, costs: DataFrame | None = None,
                  rules: FunnelRules = FUNNEL, tables: ProspectTables | None = None,
                  with_costs: bool = False) -> DataFrame:
    """One row per prospect: the 29-column current state.

    ``costs`` is the output of :func:`cost_centres`; it is computed from the
    same reductions when not given. ``with_costs`` appends the cost-centre
    columns and flags, so one pass serves both.
    """
    ev = with_json_fields(with_prospect(events))
    t = tables or prospect_tables(ev)
    # Only the deal numbers travel to the closes and back: the wide summary meets all else by prospect.
    deals = latest_by_kind(ev, {CREATED: ["opportunity_number"]}).select(P, F.col(f"{CREATED}.opportunity_number").alias("opportunity_number"))
    deal_closes = deals.join(t.opps.select("opportunity_number", CLOSED), "opportunity_number").select(P, CLOSED)
    st = (t.summary.withColumn("opportunity_number", F.col(f"{CREATED}.opportunity_number"))
                   .join(t.via_deal, P, "left").join(deal_closes, P, "left"))
    inline = costs is None
    if inline:
        # One consumer of the per-prospect summary: cost columns are
        # computed in the same projection as the state.
        st = st.join(previous_valid_cost_centres(ev), P, "left")
        cost_cols = cost_columns()
    c, b, a, i, o, x = CREATED, BOOKED, ASSIGNED, INSTALLED, OFFER_SENT, CLOSED
    present = {k: F.col(k).isNotNull() for k in KINDS}
    ds_acd = F.upper(F.col(f"{c}.acd_description"))
    df = st.select(
        F.col(f"{c}.opportunity_id").alias("id_opportunity"),
        "opportunity_number",
        P,
        F.col(f"{c}.unique_intender_id").alias("id_unique_intender"),
        F.col(f"{c}.easy_code").alias("id_easy_code"),
        status_expr(present, rules).alias("prospect_status"),
        creation_expr(rules.zone).alias("dh_prospect_creation"),
        last_activity_expr(rules.zone).alias("dh_last_modification"),
        F.col(f"{c}.ownership_channel").alias("ownership_channel"),
        F.col(f"{c}.ownership_subchannel").alias("ownership_subchannel"),
        F.coalesce(F.col(f"{c}.segment"), F.col(f"{b}.segment")).alias("segment"),
        F.coalesce(F.col(f"{c}.segment_subtype"), F.col(f"{b}.segment_subtype")).alias("segment_subtype"),
        F.coalesce(F.col(f"{c}.zip_code"), F.col(f"{b}.zip_code"), F.col(f"{a}.zip_code"),
                   F.col(f"{o}.zip_code")).alias("zip_code"),
        F.col(f"{c}.current_alarm_system").alias("current_alarm_system"),
        F.col(f"{b}.booker_user").alias("booker_user"),
        F.coalesce(F.col(f"{c}.owner_user_id"), F.col(f"{b}.booker_user"),
                   F.col(f"{i}.owner_user_id"), F.col(f"{x}.owner_user_id")).alias("assigned_user"),
        F.col(f"{a}.allocator_user").alias("allocator_user"),
        madrid_from_utc(F.col(f"{b}.visit_appointment_date"), rules.zone).alias("dh_visit_appointment"),
        F.col(f"{b}.end_construction_date").alias("dh_end_construction"),
        F.col(f"{i}.installation_code").alias("installation_code"),
        F.col(f"{i}.installation_date").alias("dh_installation"),
        F.upper(F.col(f"{c}.campaign_standard")).alias("ds_origin"),
        ds_acd.alias("ds_acd"),
        F.when(ds_acd.isin(*rules.grupo_ln_acds), 1).otherwise(0).cast("int").alias("grupo_ln"),
        F.coalesce(F.col(f"{i}.status_name"), F.col(f"{o}.status_name"), F.col(f"{x}.status_name"),
                   F.col(f"{a}.status_name"), F.col(f"{b}.status_name")).alias("status_name"),
        F.coalesce(F.col(f"{i}.installation_date"), F.col(f"{x}._ts"), F.col(f"{a}._ts"),
                   F.col(f"{b}._ts")).alias("dh_status"),
        F.col(f"{x}.change_reason").alias("closing_reason"),
        F.col(f"{x}._ts").alias("dh_closing"),
        *([v.alias(k) for k, v in cost_cols.items()] if inline else []),
    )
    extra = COST_COLUMNS if with_costs else []
    cols = [c for c in df.columns if c not in ("cost_center", *COST_COLUMNS)]
    cols.insert(cols.index("dh_visit_appointment"), "cost_center")
    if inline:
        return df.select(*cols, *extra)
    return df.drop("cost_center", *COST_COLUMNS).join(costs.select(P, "cost_center", *extra), P, "left") \
             .select(*cols, *extra)


# ------------------------------------------------------------------ jobs


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "crm_events")


def parse_prospect_ids(spark: SparkSession, root: str) -> DataFrame:
    """How each raw prospect-id text parses, with its message count."""
    ev = _events(spark, root)
    return (ev.groupBy(F.col("number_integration_id").alias("raw_id"))
              .agg(F.count(F.lit(1)).alias("n_events"))
              .select("raw_id", parse_id("raw_id").alias(P), "n_events"))


def ownership_json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Owner, cost centre, easy code and alarm system of each message."""
    ev = with_json_fields(_events(spark, root))
    return (ev.select(ID, "owner_user_id", "cost_center", "easy_code", "current_alarm_system")
              .dropDuplicates([ID]))


def dedup_redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages with the number of copies delivered of each."""
    ev = _events(spark, root)
    return (ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("n_copies"))
              .select(ID, "event_kind", "n_copies"))


def latest_event_per_prospect(spark: SparkSession, root: str) -> DataFrame:
    """Newest message per prospect and kind."""
    return latest_events(_events(spark, root))


def prospect_funnel_status(spark: SparkSession, root: str) -> DataFrame:
    """Funnel stage of every prospect by stage precedence."""
    return funnel_status(_events(spark, root))


def prospect_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Latest activity per prospect in Madrid local time."""
    return last_activity(_events(spark, root))


def closed_prospect_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Latest close time per prospect, missing ids recovered by deal."""
    return closed_backfill(with_prospect(_events(spark, root)))


def telesales_prospects(spark: SparkSession, root: str) -> DataFrame:
    """Prospects handled by the telesales owner on a created or offer message."""
    return telesales_prospects_of(_events(spark, root))


def due_to_opportunity_prospects(spark: SparkSession, root: str) -> DataFrame:
    """Prospects whose deal was closed by a merge into another deal."""
    return merged_opportunity_prospects(_events(spark, root)).select("opportunity_number", P)


def previous_valid_cost_centre(spark: SparkSession, root: str) -> DataFrame:
    """Last real cost centre before each prospect's latest update."""
    return previous_valid_cost_centres(_events(spark, root))


def prospect_cost_centre(spark: SparkSession, root: str) -> DataFrame:
    """Resolved cost centre per prospect."""
    return cost_centres(_events(spark, root)).select(
        P, "opportunity_number", "actual_cost_center", "previous_cost_center",
        "is_tlvanu_flg", "is_due_to_opp_flg", "cost_center")


def persisted_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state written once to the shared folder and read back.

    Attribution, campaign and snapshot jobs all start from it, so it is
    computed once per run; the uniqueness of id_prospect is checked on the
    written table.
    """
    events = _events(spark, root)
    state = materialise(current_state(events), spark, "current_state")
    assert_unique(state, [P], "current state")
    return state


def opportunity_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current-state row per prospect."""
    state = persisted_current_state(spark, root)
    return state.select(P, "opportunity_number", "prospect_status", "dh_prospect_creation",
                        "segment", "zip_code", "status_name", "closing_reason", "dh_closing")


def opportunity_number_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Opportunity numbers held by more than one current-state prospect."""
    ev = with_prospect(_events(spark, root))
    latest = latest_by_kind(ev, {CREATED: ["opportunity_number"]})
    return (latest.select(F.col(f"{CREATED}.opportunity_number").alias("opportunity_number"))
                  .where(F.col("opportunity_number").isNotNull())
                  .groupBy("opportunity_number").agg(F.count(F.lit(1)).alias("n_prospects"))
                  .where(F.col("n_prospects") > 1))
