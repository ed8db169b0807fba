"""Effective-dated masters and the four lead feeds.

Each feed gets its marketing attributes (source, CDM source, subcategory,
CDM channel, company, campaign type) from the ACD master unless the ACD
says "by origin" or is missing, in which case the origin master supplies
them. Masters are small and of fixed size, so Spark sends them to every
executor and the feeds, which grow with the data, stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from prospecta.functions import clean_upper, not_blank, parse_id, parse_whole_number
from prospecta.operators.joins import effective_join, in_force
from prospecta.rules import LEADS, LeadRules
from prospecta.sources import SourceTables, read_source

ATTRIBUTES = ["source_esp", "source_cdm", "source_subcategory", "channel_cdm",
              "company_name", "ds_business_model", "ds_campaign_type"]

# One schema for the leads of all four feeds.
LEAD_COLUMNS = [
    ("id_prospect", LongType()), ("id_num_acd", LongType()), ("id_easy_code", DecimalType(38, 6)),
    ("source_table", StringType()), ("campaign_name", StringType()),
    ("dh_campaign_entry", TimestampNTZType()), ("ds_origin", StringType()),
    ("source_esp", StringType()), ("source_cdm", StringType()),
    ("source_subcategory", StringType()), ("channel_cdm", StringType()),
    ("company_name", StringType()), ("ds_business_model", StringType()),
    ("ds_campaign_type", StringType()),
]

FEED_COLUMNS = ["call_id", "id_prospect", "id_num_acd", "id_easy_code", "campaign_name",
                "dh_campaign_entry", "ds_origin", "source_esp", "source_cdm",
                "source_subcategory", "channel_cdm", "company_name", "ds_campaign_type"]

# ------------------------------------------------------------- masters


def clean_acds(acd_master: DataFrame) -> DataFrame:
    """Typed ACD lookup rows: whole-number ids only, codes normalised."""
    return (acd_master
            .withColumn("id_acd", parse_whole_number("idacd"))
            .where(F.col("id_acd").isNotNull())
            .select("id_acd",
                    clean_upper("desacd").alias("acd_code"),
                    F.col("nombre").alias("ds_acd"),
                    F.col("medio").alias("source"),
                    F.col("medio").alias("source_esp"),
                    F.col("medio_cdm").alias("source_cdm"),
                    F.col("clasificacion_submedio").alias("source_subcategory"),
                    F.col("canal").alias("channel"),
                    F.trim("canal_cdm").alias("channel_cdm"),
                    F.upper("tlf").alias("phone_number"),
                    F.col("empresa").alias("company_name"),
                    F.lit(None).cast("string").alias("ds_business_model"),
                    F.col("ds_tipologia_campana").alias("ds_campaign_type"),
                    F.col("fecha_inicio").alias("dt_start"),
                    F.col("fecha_fin").alias("dt_end")))


def clean_origins(origin_master: DataFrame) -> DataFrame:
    """Typed origin lookup rows, normalised and de-duplicated."""
    return (origin_master
            .where(F.col("origen").isNotNull() & F.col("canal").isNotNull())
            .select(clean_upper("origen").alias("ds_origin"),
                    F.col("medio").alias("source"),
                    F.col("medio_cdm").alias("source_cdm"),
                    F.col("clasificacion_submedio").alias("source_subcategory"),
                    F.col("canal").alias("channel"),
                    F.trim("canal_cdm").alias("channel_cdm"),
                    F.col("compania").alias("company_name"),
                    F.lit(None).cast("string").alias("ds_business_model"),
                    F.col("ds_tipologia_campana").alias("ds_campaign_type"),
                    F.col("fecha_inicio").alias("dt_start"),
                    F.col("fecha_fin").alias("dt_end"))
            .distinct())


def marketing_campaigns(campaign_master: DataFrame) -> DataFrame:
    """Distinct allow-listed campaign names (marketing flag 1)."""
    return (campaign_master.where(F.col("marketing_flag") == 1)
                           .select(F.col("altitude").alias("_campaign")).distinct())


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def attribute_columns(acd_id: Column, rules: LeadRules = LEADS, override: str | None = None) -> list[Column]:
    """The seven marketing attributes from the ``a_`` (ACD) and ``o_``
    (origin) columns. ``acd_id`` is the id tested for the fallback; an
    ``override`` prefix names a second ACD match whose non-NULL values win
    (business model excepted)."""
    missing = acd_id.isNull() | (acd_id == 0)
    by_source = (F.col("a_source") == rules.by_origin) | missing
    by_source_esp = (F.col("a_source_esp") == rules.by_origin) | missing
    by_channel = (F.col("a_channel") == rules.by_origin) | missing
    tests = {"source_esp": by_source_esp, "source_cdm": by_source,
             "source_subcategory": by_source, "channel_cdm": by_channel,
             "company_name": by_source, "ds_business_model": by_source,
             "ds_campaign_type": by_source}
    origin_names = {"source_esp": "o_source"}
    cols = []
    for name in ATTRIBUTES:
        chosen = F.when(tests[name], F.col(origin_names.get(name, f"o_{name}"))) \
                  .otherwise(F.col(f"a_{name}"))
        if override and name != "ds_business_model":
            chosen = F.coalesce(F.col(f"{override}{name}"), chosen)
        cols.append(F.upper(chosen).alias(name))
    return cols


# --------------------------------------------------------------- feeds


def _calls(df: DataFrame, key: str) -> DataFrame:
    # Rows equal in the record id are copies: keep one.
    return df.dropDuplicates([key])


def allow_listed(calls: DataFrame, campaigns: DataFrame, column: str = "bi_campana") -> DataFrame:
    """Calls whose campaign equals an allow-listed name exactly."""
    allow = marketing_campaigns(campaigns)
    return calls.join(allow, F.col(column) == F.col("_campaign"), "left_semi")


def inbound_leads_of(calls: DataFrame, acds: DataFrame, origins: DataFrame,
                     campaigns: DataFrame, rules: LeadRules = LEADS, distinct: bool = True) -> DataFrame:
    """Allow-listed inbound calls with their marketing attributes.

    With ``distinct`` the rows come out de-duplicated (redelivered calls
    collapse); a caller that de-duplicates later passes False and saves a
    shuffle.
    """
    a = _prefixed(acds, "a_")
    o = _prefixed(origins, "o_")
    c = allow_listed(calls, campaigns)
    c = c.withColumn("ds_origin", F.when(F.col("origeninternet") == "", F.col("desorigen"))
                                   .otherwise(F.col("origeninternet")))
    at = F.col("fentradacampana")
    j = effective_join(c, a, F.col("idnumacd") == F.col("a_id_acd"), at,
                       F.col("a_dt_start"), F.col("a_dt_end"))
    j = effective_join(j, o, F.col("ds_origin") == F.col("o_ds_origin"), at,
                       F.col("o_dt_start"), F.col("o_dt_end"))
    out = j.select(F.lit("I").alias("source_table"), "call_id",
                    F.col("idprospecto").alias("id_prospect"),
                    F.col("idnumacd").alias("id_num_acd"),
                    F.col("id_easycode").cast("long").alias("id_easy_code"),
                    F.col("bi_campana").alias("campaign_name"),
                    at.alias("dh_campaign_entry"), "ds_origin",
                    *attribute_columns(F.col("idnumacd"), rules))
    return out.distinct() if distinct else out


def outbound_leads_of(calls: DataFrame, acds: DataFrame, origins: DataFrame,
                      campaigns: DataFrame, rules: LeadRules = LEADS, distinct: bool = True) -> DataFrame:
    """Allow-listed outbound calls, matched to the ACD master by group name."""
    a = _prefixed(acds, "a_")
    o = _prefixed(origins, "o_")
    c = allow_listed(calls, campaigns)
    at = F.col("ct_visita")
    j = effective_join(c, a, clean_upper("ct_grupoacd") == F.col("a_ds_acd"), at,
                       F.col("a_dt_start"), F.col("a_dt_end"))
    j = effective_join(j, o, F.col("ct_origen") == F.col("o_ds_origin"), at,
                       F.col("o_dt_start"), F.col("o_dt_end"))
    out = j.select(F.lit("O").alias("source_table"), "call_id",
                    F.lit(None).cast("bigint").alias("id_prospect"),
                    F.col("a_id_acd").alias("id_num_acd"),
                    F.col("id_easycode").cast("long").alias("id_easy_code"),
                    F.col("bi_campana").alias("campaign_name"),
                    at.alias("dh_campaign_entry"),
                    F.col("ct_origen").alias("ds_origin"),
                    *attribute_columns(F.col("a_id_acd"), rules))
    return out.distinct() if distinct else out


def abandoned_matches(calls: DataFrame, acds: DataFrame, rules: LeadRules = LEADS) -> DataFrame:
    """Contact-centre calls left-joined to the ACD rows found by dialled
    number, only for abandoned calls; the guard sits inside the join
    condition so every call survives."""
    b = _prefixed(acds, "b_")
    cond = (F.col("b_phone_number").isNotNull() & (F.col("b_phone_number") != "X")
            & (F.substring("b_acd_code", 1, 1) != "6")
            & (F.col("tr_num_900") == F.col("b_phone_number"))
            & (F.col("campania") == rules.abandoned_campaign)
            & in_force(F.col("fentradacampana"), F.col("b_dt_start"), F.col("b_dt_end")))
    return calls.join(b, cond, "left")


def contact_centre_leads_of(calls: DataFrame, acds: DataFrame, origins: DataFrame,
                            campaigns: DataFrame, rules: LeadRules = LEADS,
                            distinct: bool = True) -> DataFrame:
    """Contact-centre calls of Contact Center campaigns in force, with the
    abandoned-call ACD overriding each non-NULL attribute.

    Joins: ACD by id, the abandoned-call ACD by dialled number, origin by
    the normalised described origin, and the campaign master as a filter.
    """
    a = _prefixed(acds, "a_")
    o = _prefixed(origins, "o_")
    at = F.col("fentradacampana")
    gate = (campaigns.where((F.col("linea_de_negocio") == rules.contact_centre_line)
                        & ~F.col("altitude").isin(*rules.barred_contact_centre_campaigns))
                 .select(F.col("altitude").alias("_campaign"), F.col("fecha_inicio").alias("_s"),
                         F.col("fecha_fin").alias("_e")))
    c = calls.join(gate, (F.col("campania") == F.col("_campaign"))
               & in_force(at, F.col("_s"), F.col("_e")), "left_semi")
    j = effective_join(c, a, F.col("idnumacd") == F.col("a_id_acd"), at,
                       F.col("a_dt_start"), F.col("a_dt_end"))
    j = abandoned_matches(j, acds, rules)
    j = effective_join(j, o, clean_upper("desorigen") == F.col("o_ds_origin"), at,
                       F.col("o_dt_start"), F.col("o_dt_end"))
    attrs = attribute_columns(F.col("a_id_acd"), rules, override="b_")
    # The business model falls back on the call's own ACD id.
    attrs[ATTRIBUTES.index("ds_business_model")] = attribute_columns(
        F.col("idnumacd"), rules)[ATTRIBUTES.index("ds_business_model")]
    out = j.select(F.lit("8").alias("source_table"), "call_id",
                    F.col("idprospecto").alias("id_prospect"),
                    F.col("idnumacd").alias("id_num_acd"),
                    F.col("perfildirectorio").cast("decimal(38,6)").alias("id_easy_code"),
                    F.col("scampanacreacionprospecto").alias("campaign_name"),
                    at.alias("dh_campaign_entry"),
                    F.when(F.col("origeninternet") == "", F.col("desorigen"))
                     .otherwise(F.col("origeninternet")).alias("ds_origin"),
                    *attrs)
    return out.distinct() if distinct else out


def web_form_leads_of(forms: DataFrame, origins: DataFrame, rules: LeadRules = LEADS,
                      distinct: bool = True) -> DataFrame:
    """Web-form leads with origin attributes and the profile id scaled back
    to an easy code (exact decimal division)."""
    o = _prefixed(origins, "o_")
    # Redelivered forms go before the join: two origins in force are two leads.
    f = forms.dropDuplicates(["form_id"]) if distinct else forms
    at = F.col("fentradacampana")
    j = effective_join(f, o, clean_upper("origeninternet") == F.col("o_ds_origin"), at,
                       F.col("o_dt_start"), F.col("o_dt_end"))
    scale = F.lit(rules.web_form_scale).cast("decimal(38,0)")
    out = j.select(F.lit("J").alias("source_table"),
                    F.col("form_id").alias("call_id"),
                    F.lit(None).cast("bigint").alias("id_prospect"),
                    F.lit(None).cast("bigint").alias("id_num_acd"),
                    (F.col("perfildirectorio") / scale).cast("decimal(38,6)").alias("id_easy_code"),
                    F.col("descrct").alias("campaign_name"),
                    at.alias("dh_campaign_entry"),
                    clean_upper("origeninternet").alias("ds_origin"),
                    F.upper("o_source").alias("source_esp"),
                    F.upper("o_source_cdm").alias("source_cdm"),
                    F.upper("o_source_subcategory").alias("source_subcategory"),
                    F.upper("o_channel_cdm").alias("channel_cdm"),
                    F.upper("o_company_name").alias("company_name"),
                    F.lit(None).cast("string").alias("ds_business_model"),
                    F.upper("o_ds_campaign_type").alias("ds_campaign_type"))
    return out


def conform(leads: DataFrame) -> DataFrame:
    """Cast a feed to the shared lead schema (extra columns dropped)."""
    return leads.select(*[F.col(n).cast(t).alias(n) if n in leads.columns
                          else F.lit(None).cast(t).alias(n) for n, t in LEAD_COLUMNS])


def is_qualified(rules: LeadRules = LEADS) -> Column:
    """Whether a conformed lead is usable for attribution.

    It needs an ACD id or a non-blank origin, a CDM channel without the recall
    marker, an ACD outside the excluded ids, a non-zero numeric easy code and
    non-blank CDM source and channel.
    """
    origin = F.col("ds_origin")
    has_origin = origin.isNotNull() & (origin != "") & (origin != " ")
    return ((F.col("id_num_acd").isNotNull() | has_origin)
            & ~F.col("channel_cdm").like(rules.recall_pattern)
            & ~F.coalesce(F.col("id_num_acd"), F.lit(0)).isin(*rules.excluded_acd_ids)
            & (F.coalesce(parse_id(F.col("id_easy_code").cast("string")), F.lit(0)) != 0)
            & not_blank("source_cdm") & not_blank("channel_cdm"))


def qualify(leads: DataFrame, rules: LeadRules = LEADS) -> DataFrame:
    """Usable leads (see :func:`is_qualified`); leads equal in every column appear once."""
    return leads.where(is_qualified(rules)).distinct()


def contact_centre_feed(tables: SourceTables) -> DataFrame:
    """Contact-centre calls of both deliveries; abandoned calls come in one of their own."""
    return tables["contact_centre_calls"].unionByName(tables["abandoned_calls"])


def all_feeds(tables: SourceTables, rules: LeadRules = LEADS) -> DataFrame:
    """The four feeds with attributes, in the shared lead schema, before
    qualification."""
    acds, origins, campaigns = clean_acds(tables["acd_master"]), clean_origins(tables["origin_master"]), tables["campaign_master"]
    # Feeds are not de-duplicated one by one: qualify() applies one
    # distinct to the union, after the record ids are dropped.
    feeds = [inbound_leads_of(tables["inbound_calls"], acds, origins, campaigns, rules, distinct=False),
             outbound_leads_of(tables["outbound_calls"], acds, origins, campaigns, rules, distinct=False),
             contact_centre_leads_of(contact_centre_feed(tables), acds, origins, campaigns, rules, distinct=False),
             web_form_leads_of(tables["web_forms"], origins, rules, distinct=False)]
    out = conform(feeds[0])
    for f in feeds[1:]:
        out = out.unionByName(conform(f))
    return out


def qualified(tables: SourceTables, rules: LeadRules = LEADS) -> DataFrame:
    return qualify(all_feeds(tables, rules), rules)


def feed_keys(tables: SourceTables, rules: LeadRules = LEADS) -> dict[str, dict[str, Column]]:
    """For each feed, the expressions by which its rows meet prospects: the easy
    code as a whole number and, where the feed has one, the prospect id."""
    scaled = (F.col("perfildirectorio") / F.lit(rules.web_form_scale).cast("decimal(38,0)")).cast("decimal(38,6)")
    centre = {"code": F.col("perfildirectorio").cast("long"), "id_prospect": F.col("idprospecto")}
    return {"inbound_calls": {"code": F.col("id_easycode").cast("long"), "id_prospect": F.col("idprospecto")},
            "outbound_calls": {"code": F.col("id_easycode").cast("long")},
            "contact_centre_calls": centre, "abandoned_calls": centre, "web_forms": {"code": parse_id(scaled.cast("string"))}}


# ------------------------------------------------------------------ jobs


def _masters(spark, root):
    return (clean_acds(read_source(spark, root, "acd_master")),
            clean_origins(read_source(spark, root, "origin_master")),
            read_source(spark, root, "campaign_master"))


def clean_acd_master(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised ACD master rows."""
    return clean_acds(read_source(spark, root, "acd_master"))


def clean_origin_master(spark: SparkSession, root: str) -> DataFrame:
    """Normalised, de-duplicated origin master rows."""
    return clean_origins(read_source(spark, root, "origin_master"))


def acd_in_force_for_calls(spark: SparkSession, root: str) -> DataFrame:
    """Inbound calls with the ACD rows in force on their campaign-entry day."""
    acds = clean_acds(read_source(spark, root, "acd_master"))
    calls = _calls(read_source(spark, root, "inbound_calls"), "call_id")
    j = effective_join(calls, acds, F.col("idnumacd") == F.col("id_acd"),
                       F.col("fentradacampana"), F.col("dt_start"), F.col("dt_end"))
    return j.select("call_id", "idnumacd", "fentradacampana", "acd_code", "ds_acd",
                    "dt_start", "dt_end")


def abandoned_call_acd_match(spark: SparkSession, root: str) -> DataFrame:
    """Contact-centre calls with the ACD found by dialled number when abandoned."""
    acds = clean_acds(read_source(spark, root, "acd_master"))
    calls = _calls(read_source(spark, root, "contact_centre_calls"), "call_id")
    j = abandoned_matches(calls, acds)
    return j.select("call_id", "campania", "tr_num_900",
                    F.col("b_id_acd").alias("id_acd"), F.col("b_acd_code").alias("acd_code"),
                    F.col("b_source_cdm").alias("source_cdm"),
                    F.col("b_channel_cdm").alias("channel_cdm"))


def allow_listed_inbound_calls(spark: SparkSession, root: str) -> DataFrame:
    """Inbound and outbound calls whose campaign is allow-listed."""
    campaigns = read_source(spark, root, "campaign_master")
    parts = []
    for tag, table in (("I", "inbound_calls"), ("O", "outbound_calls")):
        calls = allow_listed(read_source(spark, root, table).select("call_id", "bi_campana"), campaigns)
        parts.append(calls.select(F.lit(tag).alias("source_table"), "call_id", "bi_campana"))
    return parts[0].unionByName(parts[1]).dropDuplicates(["source_table", "call_id"])


def inbound_leads(spark: SparkSession, root: str) -> DataFrame:
    """Marketing attributes of allow-listed inbound calls."""
    acds, origins, campaigns = _masters(spark, root)
    df = inbound_leads_of(read_source(spark, root, "inbound_calls"), acds, origins, campaigns)
    return df.select(*FEED_COLUMNS)


def outbound_leads(spark: SparkSession, root: str) -> DataFrame:
    """Marketing attributes of allow-listed outbound calls."""
    acds, origins, campaigns = _masters(spark, root)
    df = outbound_leads_of(read_source(spark, root, "outbound_calls"), acds, origins, campaigns)
    return df.select(*FEED_COLUMNS)


def contact_centre_leads(spark: SparkSession, root: str) -> DataFrame:
    """Marketing attributes of contact-centre calls, abandoned-call override applied."""
    acds, origins, campaigns = _masters(spark, root)
    df = contact_centre_leads_of(contact_centre_feed(SourceTables(spark, root)), acds, origins,
                                 campaigns)
    return df.select("source_table", *FEED_COLUMNS, "ds_business_model")


def web_form_leads(spark: SparkSession, root: str) -> DataFrame:
    """Marketing attributes of web-form leads from the origin master."""
    origins = clean_origins(read_source(spark, root, "origin_master"))
    df = web_form_leads_of(read_source(spark, root, "web_forms"), origins)
    return df.select(F.col("call_id").alias("form_id"), "source_table", "id_easy_code",
                     "campaign_name", "dh_campaign_entry", "ds_origin", "source_esp",
                     "source_cdm", "source_subcategory", "channel_cdm", "company_name",
                     "ds_campaign_type")


def qualified_leads(spark: SparkSession, root: str) -> DataFrame:
    """The four feeds in one schema, unusable leads dropped."""
    return qualified(SourceTables(spark, root))
