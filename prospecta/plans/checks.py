"""Declared data-quality tests and source freshness as report frames."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions import load_stamp
from prospecta.operators.quality import column_tests, duplicate_keys, freshness, null_violations
from prospecta.rules import ASSIGNED, BOOKED, CREATED, INSTALLED, KINDS, OFFER_SENT
from prospecta.sources import LOAD_STAMPED, read_source

# Declared not-null tests on the lifecycle log: (event kind, column).
NOT_NULL_TESTS = ([(k, "opportunity_number") for k in KINDS]
                  + [(k, "number_integration_id") for k in (BOOKED, ASSIGNED, OFFER_SENT)]
                  + [(INSTALLED, "installation_code")])


def source_null_checks(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every declared not-null test, one scan of the log."""
    return null_violations(read_source(spark, root, "crm_events"), NOT_NULL_TESTS, "event_kind")


def source_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values repeated where the declarations expect uniqueness."""
    created = read_source(spark, root, "crm_events").where(F.col("event_kind") == CREATED)
    return (duplicate_keys(created, "opportunity_number", "created_opportunity_number")
            .unionByName(duplicate_keys(read_source(spark, root, "agents"), "matricula",
                                        "agents_matricula")))


def loaded_at(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """(table_name, loaded_at): newest parsable load stamp of each table."""
    parts = []
    for name in tables or LOAD_STAMPED:
        df = read_source(spark, root, name)
        parts.append(df.agg(F.max(load_stamp("proctime")).alias("loaded_at"))
                       .select(F.lit(name).alias("table_name"), "loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(spark: SparkSession, root: str, now: _dt.datetime | None = None,
                     warn_after_hours: float = 24.0) -> DataFrame:
    """``warn`` for tables whose newest load is older than the limit at
    ``now`` (zone-less; the current UTC time when omitted)."""
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return freshness(loaded_at(spark, root), now, warn_after_hours)


def model_tests(state: DataFrame, costs: DataFrame, facts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Declared tests on the derived models: id_prospect not NULL and unique
    on the cost centre and the current state, opportunity_number not NULL
    and unique on the current state, and opportunity_number and id_prospect
    not NULL on every fact."""
    out = (column_tests(costs, "prospect_cost_centre", ["id_prospect"], ["id_prospect"])
           .unionByName(column_tests(state, "opportunity_current_state",
                                     ["opportunity_number", "id_prospect"],
                                     ["opportunity_number", "id_prospect"])))
    for name, fact in (facts or {}).items():
        out = out.unionByName(column_tests(fact, name, ["opportunity_number", "id_prospect"], []))
    return out
