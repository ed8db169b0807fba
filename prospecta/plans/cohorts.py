"""Sales stages reached by the prospects of each marketing source and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions import first_of_month
from prospecta.functions.time import micros_between
from prospecta.operators.loading import materialise
from prospecta.operators.ranking import exact_medians
from prospecta.plans import attribution, leads
from prospecta.plans.funnel import creation_expr
from prospecta.plans.lifecycle import P, TS, newest_message, with_json_fields, with_prospect
from prospecta.rules import ASSIGNED, BOOKED, CREATED, INSTALLED, OFFER_SENT
from prospecta.sources import SourceTables, read_source

STAGES = [BOOKED, ASSIGNED, OFFER_SENT, INSTALLED]
HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def prospect_journeys(events: DataFrame) -> DataFrame:
    """One row per prospect with a created message, from one grouped pass: what
    attribution needs, the time of the first created message (``started``), and
    for each stage whether it was reached and when first."""
    ev = with_json_fields(with_prospect(events)).where(F.col(P).isNotNull())
    of = lambda kind, value: F.when(F.col("event_kind") == kind, value)
    payload = ["opportunity_number", "easy_code", "acd_description", "lead_generation_datetime", "creation_datetime"]
    rows = ev.groupBy(P).agg(
        F.max(of(CREATED, newest_message(payload))).alias(CREATED), F.min(of(CREATED, F.col(TS))).alias("started"),
        *[F.max(of(k, F.lit(True))).alias(f"{k}_reached") for k in STAGES], *[F.min(of(k, F.col(TS))).alias(k) for k in STAGES])
    stages = F.array(*[F.struct(F.lit(k).alias("event_kind"), F.coalesce(f"{k}_reached", F.lit(False)).alias("reached"), F.col(k).alias("at"))
                       for k in STAGES])
    return rows.where(F.col(CREATED).isNotNull()).select(
        P, f"{CREATED}.opportunity_number", F.col(f"{CREATED}.easy_code").alias("id_easy_code"),
        F.upper(f"{CREATED}.acd_description").alias("ds_acd"), creation_expr().alias("dh_prospect_creation"), "started", stages.alias("stages"))


def conversion(journeys: DataFrame, sources: DataFrame) -> DataFrame:
    """Prospects, those who reached each stage, and the median days until then, by
    creation month and first-touch source (``sources``: ``id_prospect``, ``source_cdm``).

    Prospects without a source or a month are groups of their own, and one
    group may hold most of them: medians sort a group in parts.
    """
    keys = ["creation_month", "source_cdm", "event_kind"]
    rows = (journeys.join(sources, P, "left")
                    .select(first_of_month("dh_prospect_creation").alias("creation_month"), "source_cdm", "started", F.explode("stages").alias("s"))
                    .select("creation_month", "source_cdm", "s.event_kind", "s.reached", micros_between("started", "s.at").alias("span")))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_prospects"), F.count_if("reached").alias("n_reached"))
    medians = exact_medians(rows, keys, "span", HOUR).select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("median") / DAY).alias("median_days"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return counts.join(medians, same[0] & same[1] & same[2], "left").select(
        *keys, "n_prospects", "n_reached", (F.col("n_reached") / F.col("n_prospects")).alias("reach_rate"), "median_days")


# ------------------------------------------------------------------ jobs


def source_conversion_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many prospects of each source and month reach each stage, and how fast."""
    journeys = materialise(prospect_journeys(read_source(spark, root, "crm_events")), spark, "journeys")
    acds = leads.clean_acds(read_source(spark, root, "acd_master"))
    found = attribution.source_attribution(attribution.attributable(journeys, acds), leads.qualified(SourceTables(spark, root)))
    return conversion(journeys, found.select(P, "source_cdm"))
