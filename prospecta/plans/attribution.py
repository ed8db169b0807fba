"""First-touch marketing source per prospect.

Two ranked rules match a prospect to qualified leads: rule 1 by easy code
(the contact-profile id), for leads that entered at most 100 days before
creation or any time after; rule 2 by prospect id at any time. The lower
rule wins, then the earliest lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.functions import add_days_keep_time, not_blank, parse_id
from prospecta.operators.joins import in_force
from prospecta.operators.loading import materialise
from prospecta.plans import leads as leadplans
from prospecta.plans.funnel import creation_expr
from prospecta.plans.lifecycle import P, latest_by_kind, with_json_fields, with_prospect
from prospecta.rules import CREATED, LEADS, LeadRules
from prospecta.sources import SourceTables, read_source

PROSPECT_COLUMNS = ["opportunity_number", P, "id_easy_code", "dh_prospect_creation",
                    "acd_code", "channel_cdm"]


def prospects_from_events(events: DataFrame) -> DataFrame:
    """Newest created message per prospect with creation time, easy code
    and ACD description: the columns attribution needs from current state."""
    ev = with_json_fields(with_prospect(events))
    latest = latest_by_kind(ev, {CREATED: ["opportunity_number", "easy_code", "acd_description",
                                           "lead_generation_datetime", "creation_datetime"]})
    return latest.where(F.col(CREATED).isNotNull()).select(
        P,
        F.col(f"{CREATED}.opportunity_number").alias("opportunity_number"),
        F.col(f"{CREATED}.easy_code").alias("id_easy_code"),
        F.upper(F.col(f"{CREATED}.acd_description")).alias("ds_acd"),
        creation_expr().alias("dh_prospect_creation"))


def attributable(prospects: DataFrame, acds: DataFrame, rules: LeadRules = LEADS) -> DataFrame:
    """Prospects created since the cut-off year whose ACD, found by name and
    in force on the creation day, is not a recall channel. Prospects
    without such an ACD drop out."""
    a = (acds.select(F.upper(F.trim("ds_acd")).alias("_name"), "acd_code",
                                      "channel_cdm", "dt_start", "dt_end"))
    j = prospects.join(a, (F.upper(F.trim("ds_acd")) == F.col("_name"))
                       & in_force(F.col("dh_prospect_creation"), F.col("dt_start"), F.col("dt_end")))
    return (j.where((F.year("dh_prospect_creation") >= rules.min_creation_year)
                    & ~F.col("channel_cdm").like(rules.recall_pattern))
             .select(*PROSPECT_COLUMNS).distinct())


def lookback_pairs(prospects: DataFrame, leads: DataFrame, lead_code: str, entry: str,
                   days: int = LEADS.lookback_days) -> DataFrame:
    """Equi-join on the numeric easy code with ``entry + days >= creation``.

    There is no upper bound: leads entering after creation match. NULL and
    zero codes are removed on both sides before the join, so the missing
    code never becomes one hot join key.
    """
    p = (prospects.withColumn("_code", parse_id(F.col("id_easy_code").cast("string")))
                  .where(F.col("_code").isNotNull() & (F.col("_code") != 0)))
    ld = (leads.withColumn("_lcode", parse_id(F.col(lead_code).cast("string")))
               .where(F.col("_lcode").isNotNull() & (F.col("_lcode") != 0)))
    return (p.join(ld, (F.col("_code") == F.col("_lcode"))
                   & (add_days_keep_time(F.col(entry), days) >= F.col("dh_prospect_creation")))
             .drop("_code", "_lcode"))


def _usable(leads: DataFrame, rules: LeadRules) -> DataFrame:
    return leads.where(F.col("id_easy_code").isNotNull()
                       & (F.col("campaign_name") != rules.scripted_campaign)
                       & not_blank("channel_cdm") & not_blank("source_cdm")
                       & not_blank("source_esp") & not_blank("company_name")
                       & not_blank("ds_campaign_type"))


LEAD_OUT = ["source_table", "campaign_name", "id_easy_code", "dh_campaign_entry", "id_num_acd",
            "ds_origin", "channel_cdm", "source_cdm", "source_esp", "source_subcategory",
            "company_name", "ds_business_model", "ds_campaign_type"]


def _first_lead_from(probes: DataFrame, leads: DataFrame) -> DataFrame:
    """Each row of ``probes`` (``id_prospect``, ``code``, ``at``) with the first
    of the ``leads`` (``code``, ``at``, ``lead``, one row per code and time) of
    its code that entered at ``at`` or later; NULL if there is none.

    No pair of prospect and lead is built, and only times are sorted; the lead
    itself is looked up at the end. Rows are sorted within one code and day, so
    a code that many rows share is spread over its days. If that day has no
    later lead, the next day that has one gives it; those are looked up in a
    table of one row per code and day.
    """
    points = (leads.select(F.lit(None).cast("long").alias(P), "code", "at", F.col("at").alias("entry"))
                   .unionByName(probes.withColumn("entry", F.lit(None).cast(leads.schema["at"].dataType)))
                   .withColumn("day", F.to_date("at")))
    later = Window.partitionBy("code", "day").orderBy(F.desc("at"), F.asc_nulls_first(P))
    same_day = (points.withColumn("own", F.last("entry", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
                      .where(F.col(P).isNotNull()).select(P, "code", "day", "own"))
    following = Window.partitionBy("code").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (points.groupBy("code", "day").agg(F.min("entry").alias("first"))
                  .select("code", "day", F.last("first", ignorenulls=True).over(following).alias("next")))
    found = same_day.join(days, ["code", "day"]).select(P, "code", F.coalesce("own", "next").alias("at"))
    return found.join(leads, ["code", "at"], "left").select(P, "lead")


def source_attribution(prospects: DataFrame, leads: DataFrame, rules: LeadRules = LEADS) -> DataFrame:
    """First-touch source per attributable prospect.

    ``prospects`` is the output of :func:`attributable`, ``leads`` of
    :func:`prospecta.plans.leads.qualify`. Rule 1 looks up the first lead of
    the prospect's easy code inside the look-back, rule 2 the first lead of its
    prospect id. Leads that entered at the same time are told apart by their
    own columns, in the order of ``LEAD_OUT``.
    """
    code = parse_id(F.col("id_easy_code").cast("string"))
    by_code = ~F.coalesce(F.col("acd_code"), F.lit("0")).isin(*rules.rule1_excluded_acd_codes) & code.isNotNull() & (code != 0)
    # A prospect has a row for each ACD in force; one that rule 1 allows is enough.
    people = prospects.groupBy(P).agg(
        F.min(F.struct("opportunity_number", "dh_prospect_creation")).alias("p"), F.max(F.when(by_code, code)).alias("code"))
    people = people.select(P, "p.*", "code")

    usable = _usable(leads, rules).select(
        "id_prospect", parse_id(F.col("id_easy_code").cast("string")).alias("code"), F.col("dh_campaign_entry").alias("at"),
        F.struct(F.col("dh_campaign_entry").isNull().alias("undated"), "dh_campaign_entry",
                 *[c for c in LEAD_OUT if c != "dh_campaign_entry"]).alias("lead"))
    acd = F.coalesce(F.col("lead.id_num_acd"), F.lit(-1))
    origin = F.col("lead.ds_origin")
    blank_origin = origin.isNull() | (origin == "") | (origin == " ")
    coded = usable.where((F.col("code") != 0) & F.col("at").isNotNull() & ~acd.isin(*rules.excluded_acd_ids)
                         & ~F.col("lead.channel_cdm").like(rules.recall_pattern))
    # Written, since both the search and the look-up read it.
    coded = materialise(coded.groupBy("code", "at").agg(F.min("lead").alias("lead")), prospects.sparkSession, "first_leads")
    named = (usable.where(F.col("id_prospect").isNotNull()
                          & ~(acd.isin(*rules.rule2_excluded_blank_origin_acd_ids) & blank_origin))
                   .groupBy(F.col("id_prospect").alias(P)).agg(F.min("lead").alias("lead_2")))
    probes = people.where("code is not null and dh_prospect_creation is not null").select(
        P, "code", add_days_keep_time(F.col("dh_prospect_creation"), -rules.lookback_days).alias("at"))
    found = (people.join(_first_lead_from(probes, coded).withColumnRenamed("lead", "lead_1"), P, "left")
                   .join(named, P, "left").where("lead_1 is not null or lead_2 is not null")
                   .withColumn("lead", F.coalesce("lead_1", "lead_2")))
    return found.select(
        "opportunity_number", P,
        *[F.col(f"lead.{c}").alias(c) for c in ("source_table", "source_cdm", "channel_cdm", "source_esp", "source_subcategory",
                                                "company_name", "ds_campaign_type")],
        "dh_prospect_creation",
        *[F.col(f"lead.{c}").alias(c) for c in ("ds_origin", "campaign_name", "ds_business_model", "dh_campaign_entry")],
        F.when(F.col("lead_1").isNotNull(), "CRITERIA 1").otherwise("CRITERIA 2").alias("criteria"))


def gap_reasons(prospects: DataFrame, eligible: DataFrame, leads: DataFrame, attributed: DataFrame) -> DataFrame:
    """Why each of ``prospects`` that ``attributed`` lacks has no source.

    The first step at which it was lost: NO_ACD, not among the ``eligible``;
    NO_LEAD, no lead has its id or easy code; UNQUALIFIED, none of its leads
    is usable; else NO_RULE. ``leads`` are the conformed feeds before they
    are qualified. They are reduced to how far any lead of an id or code
    came, so no pair of prospect and lead is built.
    """
    number = lambda c: parse_id(F.col(c).cast("string"))
    came = leads.select("id_prospect", number("id_easy_code").alias("code"),
                        F.when(leadplans.is_qualified(), 2).otherwise(1).alias("step"))
    by_code = came.where("code is not null and code != 0").groupBy("code").agg(F.max("step").alias("code_step"))
    by_id = came.where("id_prospect is not null").groupBy(P).agg(F.max("step").alias("id_step"))
    lost = (prospects.join(attributed.select(P), P, "left_anti").withColumn("code", number("id_easy_code"))
                     .join(eligible.select(P, F.lit(True).alias("eligible")).distinct(), P, "left")
                     .join(by_code, "code", "left").join(by_id, P, "left"))
    step = F.coalesce(F.greatest("code_step", "id_step"), F.lit(0))
    return lost.select(P, "dh_prospect_creation", F.when(F.col("eligible").isNull(), "NO_ACD").when(step == 0, "NO_LEAD")
                                                   .when(step == 1, "UNQUALIFIED").otherwise("NO_RULE").alias("reason"))


# ------------------------------------------------------------------ jobs


def attributable_prospects(spark: SparkSession, root: str) -> DataFrame:
    """Prospects eligible for source attribution."""
    acds = leadplans.clean_acds(read_source(spark, root, "acd_master"))
    return attributable(prospects_from_events(read_source(spark, root, "crm_events")), acds)


def easy_code_lookback_matches(spark: SparkSession, root: str) -> DataFrame:
    """Prospect and inbound-lead pairs sharing the easy code within the look-back."""
    prospects = prospects_from_events(read_source(spark, root, "crm_events"))
    calls = read_source(spark, root, "inbound_calls").select("call_id", "id_easycode",
                                                             "fentradacampana")
    pairs = lookback_pairs(prospects, calls, "id_easycode", "fentradacampana")
    return (pairs.select(P, "call_id", "dh_prospect_creation",
                         F.col("fentradacampana").alias("dh_campaign_entry"))
                 .dropDuplicates([P, "call_id"]))


def lead_source_attribution(spark: SparkSession, root: str) -> DataFrame:
    """First-touch marketing source per prospect."""
    acds = leadplans.clean_acds(read_source(spark, root, "acd_master"))
    prospects = attributable(prospects_from_events(read_source(spark, root, "crm_events")), acds)
    return source_attribution(prospects, leadplans.qualified(SourceTables(spark, root)))


def attribution_gap_reasons(spark: SparkSession, root: str) -> DataFrame:
    """At which step of the attribution each prospect without a source was lost."""
    tables = SourceTables(spark, root)
    prospects = materialise(prospects_from_events(tables["crm_events"]), spark, "created_prospects")
    eligible = attributable(prospects, leadplans.clean_acds(tables["acd_master"]))
    leads = materialise(leadplans.all_feeds(tables), spark, "conformed_leads")
    return gap_reasons(prospects, eligible, leads, source_attribution(eligible, leadplans.qualify(leads)))
