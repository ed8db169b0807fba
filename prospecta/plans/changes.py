"""Fact loads that follow changes instead of a high-water mark.

A mark on the last activity misses late messages, and leads, profiles or
overrides that arrive after a prospect's last message. Here each new row is
carried to the prospects whose record it can change. Only those are rebuilt,
from the rows that concern them, and merged into the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions import parse_id
from prospecta.operators.buckets import BucketedTable
from prospecta.operators.ledger import Ledger
from prospecta.operators.loading import materialise, with_audit_columns
from prospecta.plans.leads import feed_keys
from prospecta.plans.lifecycle import P, created_bridge, with_prospect
from prospecta.plans.loads import VISIT_FACT, RunContext, utc_now
from prospecta.plans.reporting import VISIT_FACT_COLUMNS, consolidated
from prospecta.rules import CLOSED
from prospecta.sources import SourceTables

DEAL = "opportunity_number"


def _easy_codes(prospects: DataFrame) -> DataFrame:
    """Usable easy codes of prospects, as whole numbers."""
    code = parse_id(F.col("id_easy_code").cast("string"))
    return prospects.select(P, code.alias("code")).where("code is not null and code != 0")


def touched_prospects(new: SourceTables, tables: SourceTables, fact: DataFrame) -> DataFrame:
    """Ids of the prospects whose record the rows of ``new`` can change.

    ``tables`` hold all rows, the new ones included, and ``fact`` the prospects
    loaded so far. A close counts for every prospect of its deal, a lead for
    its prospect id and its easy code. A prospect whose own code or deal is
    new has a new message and is touched by that.
    """
    events = with_prospect(new["crm_events"])
    closed = events.where(F.col("event_kind") == CLOSED).select(DEAL).distinct()
    found = [events.select(P), created_bridge(with_prospect(tables["crm_events"])).join(closed, DEAL, "left_semi").select(P),
             new["contact_profiles"].select(parse_id("sidprospecto").alias(P)),
             new["contact_profiles"].select(parse_id("srelacionadaprospectid").alias(P)),
             new["campaign_overrides"].select(F.col("id_prospecto").alias(P))]
    codes = []
    for feed, keys in feed_keys(new).items():
        codes.append(new[feed].select(keys["code"].alias("code")))
        if P in keys:
            found.append(new[feed].select(keys[P].alias(P)))
    known = _easy_codes(fact).join(reduce(DataFrame.unionByName, codes).distinct(), "code", "left_semi")
    return reduce(DataFrame.unionByName, [*found, known.select(P)]).where(F.col(P).isNotNull()).distinct()


def _matching(rows: DataFrame, *keys: tuple[Column, DataFrame]) -> DataFrame:
    """Rows of which one of the key expressions is among its values (one column).
    A row that matches twice comes twice, which no job here minds."""
    parts = []
    for expression, values in keys:
        name = values.columns[0]
        parts.append(rows.withColumn("_key", expression).join(values.select(F.col(name).alias("_key")).distinct(), "_key", "left_semi").select(rows.columns))
    return reduce(DataFrame.unionByName, parts)


def tables_of(prospects: DataFrame, tables: SourceTables) -> SourceTables:
    """The rows that the records of ``prospects`` (``id_prospect``) depend on: their
    messages and profiles, their overrides, and every close of their deals."""
    events = with_prospect(tables["crm_events"])
    own = _matching(events, (F.col(P), prospects))
    closes = _matching(events.where(F.col("event_kind") == CLOSED), (F.col(DEAL), created_bridge(own).select(DEAL)))
    return tables.replaced(
        crm_events=own.unionByName(closes),
        contact_profiles=_matching(tables["contact_profiles"], (parse_id("sidprospecto"), prospects), (parse_id("srelacionadaprospectid"), prospects)),
        campaign_overrides=_matching(tables["campaign_overrides"], (F.col("id_prospecto"), prospects)))


def leads_of(tables: SourceTables, state: DataFrame) -> SourceTables:
    """``tables`` with the lead feeds narrowed to the prospects of ``state``."""
    values = {"code": _easy_codes(state).select("code"), P: state.select(P)}
    return tables.replaced(**{feed: _matching(tables[feed], *[(keys[k], values[k]) for k in keys]) for feed, keys in feed_keys(tables).items()})


def load_changes(tables: SourceTables, new: SourceTables, fact: BucketedTable, ledger: Ledger, run: RunContext | None = None) -> DataFrame:
    """Bring ``fact`` up to date after the rows of ``new`` arrived; returns it.

    ``tables`` hold all rows, the new ones included. Afterwards the fact equals a full
    rebuild, and rows that came out as they were keep their audit values. The
    first load builds every prospect. Repeating a load changes nothing.
    """
    run = run or RunContext()
    spark = tables.spark
    ledger.start(VISIT_FACT, run.run_date, utc_now(), run.target_name, run.invocation_id)
    try:
        if fact.exists():
            touched = materialise(touched_prospects(new, tables, fact.read()), spark, "touched_prospects")
            record = consolidated(tables_of(touched, tables), leads_of).join(touched, P, "left_semi")
        else:
            record = consolidated(tables)
        rows = materialise(with_audit_columns(record.select(*VISIT_FACT_COLUMNS), run.started_at, run.user), spark, "changed_record")
        fact.merge(rows, VISIT_FACT_COLUMNS)
        ledger.succeed(VISIT_FACT, fact.read(), utc_now())
        return fact.read()
    except Exception as error:
        ledger.fail(VISIT_FACT, f"{type(error).__name__}: {error}", utc_now())
        raise
