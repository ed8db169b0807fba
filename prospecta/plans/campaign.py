"""Creating campaign of each prospect by a seven-step waterfall.

Steps, first non-NULL wins: (1) the earliest profile naming the prospect
as its related prospect, (2) the prospect's own earliest creation campaign,
replaced by the referring campaign for referrals, (3) the earliest
non-referral original campaign, (4) the manual override, (5) the latest
current campaign on its profiles, (6) the booking agent's campaign, (7) a
constant for "not identified". Each step is a one-row-per-prospect table
built by aggregation, so the waterfall itself is a chain of key joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.functions import like_any, parse_id, parse_iso_timestamp
from prospecta.operators.ranking import asc, desc, top_per_key
from prospecta.plans.lifecycle import P, latest_by_kind, with_prospect
from prospecta.rules import BOOKED, CAMPAIGN, CREATED, CampaignRules
from prospecta.sources import read_source

STEP_NAMES = ["related_profile", "own_creation", "original", "override", "current",
              "booking_agent", "not_identified"]


def profiles_of(raw: DataFrame) -> DataFrame:
    """Profiles with parsed prospect ids and visit creation time."""
    return raw.select("id_easycode",
                      parse_id("sidprospecto").alias(P),
                      parse_id("srelacionadaprospectid").alias("id_prospect_related"),
                      parse_iso_timestamp("dfechacreavisita").alias("dh_visit_crea"),
                      F.trim("scampanacreacionprospecto").alias("c"),
                      F.trim("srscampanaoriginal").alias("o"),
                      F.col("srefercampanaorigen").alias("refer"),
                      F.trim("campania").alias("k"))


def usable(c: Column, rules: CampaignRules = CAMPAIGN) -> Column:
    """A campaign name that can count as creating campaign."""
    return (c.isNotNull() & ~c.isin(*rules.excluded_names)
            & ~like_any(c, rules.excluded_patterns))


def related_campaigns(profiles: DataFrame, rules: CampaignRules = CAMPAIGN) -> DataFrame:
    """Step 1: earliest usable creation campaign per related prospect."""
    p = profiles.where(usable(F.col("c"), rules) & F.col("id_prospect_related").isNotNull())
    top = top_per_key(p, ["id_prospect_related"], [asc("dh_visit_crea"), asc("c")],
                      ["dh_visit_crea", "c"])
    return top.select(F.col("id_prospect_related").alias(P), F.col("c").alias("campaign_crea"),
                      "dh_visit_crea")


def own_creation_campaigns(profiles: DataFrame, rules: CampaignRules = CAMPAIGN) -> DataFrame:
    """Step 2: earliest usable own creation campaign; referrals take the
    referring campaign as stored (possibly NULL) but keep their time."""
    p = profiles.where(usable(F.col("c"), rules) & F.col(P).isNotNull())
    top = top_per_key(p, [P], [asc("dh_visit_crea"), asc("c")], ["dh_visit_crea", "c", "refer"])
    return top.select(P, F.when(F.upper("c").like(rules.referral_marker), F.col("refer"))
                         .otherwise(F.col("c")).alias("campaign_crea"), "dh_visit_crea")


def original_campaigns(profiles: DataFrame, rules: CampaignRules = CAMPAIGN) -> DataFrame:
    """Step 3: earliest usable non-referral original campaign."""
    p = profiles.where(usable(F.col("o"), rules) & ~F.upper("o").like(rules.referral_marker)
                       & F.col(P).isNotNull())
    top = top_per_key(p, [P], [asc("dh_visit_crea"), asc("o")], ["dh_visit_crea", "o"])
    return top.select(P, F.col("o").alias("campaign_crea"), "dh_visit_crea")


def current_campaigns(profiles: DataFrame, rules: CampaignRules = CAMPAIGN) -> DataFrame:
    """Step 5: latest usable current campaign (NULL time counts latest),
    ties to the smallest name."""
    p = profiles.where(usable(F.col("k"), rules) & F.col(P).isNotNull())
    top = top_per_key(p, [P], [desc("dh_visit_crea", nulls_first=True), asc("k")],
                      ["dh_visit_crea", "k"])
    return top.select(P, F.col("k").alias("campaign_crea"), "dh_visit_crea")


def override_pairs(overrides: DataFrame) -> DataFrame:
    """Distinct (prospect, override) pairs with row counts and how many
    distinct non-NULL overrides the prospect has."""
    pairs = overrides.groupBy("id_prospecto", "campana_crea_real").agg(F.count(F.lit(1)).alias("n_rows"))
    values = pairs.groupBy("id_prospecto").agg(F.count("campana_crea_real").alias("n_values"))
    return pairs.join(values, "id_prospecto").select("id_prospecto", "campana_crea_real",
                                                     "n_rows", "n_values")


def override_per_prospect(overrides: DataFrame) -> DataFrame:
    """Step 4: one manual override per prospect (the smallest non-NULL one
    when several conflict, so the waterfall keeps one row per prospect)."""
    return (overrides.where(F.col("campana_crea_real").isNotNull())
                     .groupBy(F.col("id_prospecto").alias(P))
                     .agg(F.min("campana_crea_real").alias("campaign_crea")))


def agent_campaigns(agents: DataFrame, campaign_map: DataFrame,
                    rules: CampaignRules = CAMPAIGN) -> DataFrame:
    """One current campaign per agent code, mapped to its dialler name."""
    cmap = (campaign_map.select(F.col("campana_contactcenter").alias("_cc"),
                                                 F.col("campana_altitude").alias("campaign_altitude")))
    a = (agents.where(F.col("campania_actual").isNotNull() & (F.col("ln") != rules.excluded_agent_line))
               .withColumn("id_user", F.upper("matricula"))
               .join(cmap, F.col("campania_actual") == F.col("_cc"), "left"))
    return top_per_key(a, ["id_user"], [asc("campania_actual"), asc("campaign_altitude")],
                       ["campania_actual", "campaign_altitude"])


def campaign_waterfall(state: DataFrame, profiles: DataFrame, overrides: DataFrame,
                       agents: DataFrame, rules: CampaignRules = CAMPAIGN) -> DataFrame:
    """Creating campaign, its step and visit time per prospect of ``state``
    (which needs opportunity_number, id_prospect and booker_user)."""
    steps = [related_campaigns(profiles, rules), own_creation_campaigns(profiles, rules),
             original_campaigns(profiles, rules), override_per_prospect(overrides),
             current_campaigns(profiles, rules)]
    df = state.select("opportunity_number", P, 
                      # Prospects without a booker match no agent; their own id keeps them apart.
                      F.coalesce(F.upper("booker_user"), F.concat(F.lit("\n"), F.col(P).cast("string"))).alias("_booker"))
    for i, s in enumerate(steps):
        cols = [F.col("campaign_crea").alias(f"_c{i}")]
        if "dh_visit_crea" in s.columns:
            cols.append(F.col("dh_visit_crea").alias(f"_t{i}"))
        df = df.join(s.select(P, *cols), P, "left")
    ag = agents.select(F.col("id_user").alias("_booker"), F.col("campaign_altitude").alias("_c5"))
    df = df.join(ag, "_booker", "left")
    names = [F.col(f"_c{i}") for i in range(6)]
    step = F.lit(STEP_NAMES[-1])
    for i in reversed(range(6)):
        step = F.when(names[i].isNotNull(), F.lit(STEP_NAMES[i])).otherwise(step)
    return df.select("opportunity_number", P,
                     F.coalesce(*names, F.lit(rules.unidentified)).alias("campaign_creation"),
                     F.coalesce(F.col("_t0"), F.col("_t1"), F.col("_t2"), F.col("_t4")).alias("dh_visit_crea"),
                     step.alias("campaign_step"))


def state_for_campaign(events: DataFrame) -> DataFrame:
    """Prospects with their deal and booking agent, from the lifecycle log."""
    ev = with_prospect(events)
    st = latest_by_kind(ev, {CREATED: ["opportunity_number"], BOOKED: ["booker_user"]})
    return st.where(F.col(CREATED).isNotNull()).select(
        P, F.col(f"{CREATED}.opportunity_number").alias("opportunity_number"),
        F.col(f"{BOOKED}.booker_user").alias("booker_user"))


# ------------------------------------------------------------------ jobs


def _profiles(spark, root):
    return profiles_of(read_source(spark, root, "contact_profiles"))


def profile_visit_time(spark: SparkSession, root: str) -> DataFrame:
    """Parsed prospect ids and visit creation time of each profile row."""
    return _profiles(spark, root).select("id_easycode", P, "id_prospect_related", "dh_visit_crea")


def related_profile_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Creating campaign inherited from the earliest profile naming the prospect as related."""
    return related_campaigns(_profiles(spark, root))


def own_creation_campaign(spark: SparkSession, root: str) -> DataFrame:
    """The prospect's own earliest creation campaign, referrals resolved."""
    return own_creation_campaigns(_profiles(spark, root))


def original_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Earliest non-referral original campaign per prospect."""
    return original_campaigns(_profiles(spark, root))


def latest_current_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Most recent current campaign per prospect."""
    return current_campaigns(_profiles(spark, root))


def campaign_override_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Manual overrides per prospect with conflict counts."""
    return override_pairs(read_source(spark, root, "campaign_overrides"))


def agent_campaign(spark: SparkSession, root: str) -> DataFrame:
    """One current campaign per agent, mapped to its dialler name."""
    return agent_campaigns(read_source(spark, root, "agents"), read_source(spark, root, "campaign_map")) \
        .select("id_user", "campania_actual", "campaign_altitude")


def _waterfall(spark, root):
    return campaign_waterfall(
        state_for_campaign(read_source(spark, root, "crm_events")), _profiles(spark, root),
        read_source(spark, root, "campaign_overrides"),
        agent_campaigns(read_source(spark, root, "agents"), read_source(spark, root, "campaign_map")))


def creating_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Creating campaign and visit time per prospect."""
    return _waterfall(spark, root).select("opportunity_number", P, "campaign_creation", "dh_visit_crea")


def creating_campaign_waterfall_counts(spark: SparkSession, root: str) -> DataFrame:
    """Prospects per waterfall step that supplied their creating campaign.

    Every step appears, with zero when no prospect takes it; ``share`` is
    the step's fraction of all prospects.
    """
    counts = _waterfall(spark, root).groupBy("campaign_step").agg(F.count(F.lit(1)).alias("n_prospects"))
    spark_steps = spark.createDataFrame([(i + 1, s) for i, s in enumerate(STEP_NAMES)],
                                        "step_order int, campaign_step string")
    out = spark_steps.join(counts, "campaign_step", "left").withColumn(
        "n_prospects", F.coalesce("n_prospects", F.lit(0)).cast("bigint"))
    # Seven rows: an unpartitioned window over them is a single tiny task.
    total = F.sum("n_prospects").over(Window.partitionBy())
    return out.select("step_order", "campaign_step", "n_prospects",
                      (F.col("n_prospects") / total).cast("double").alias("share"))
