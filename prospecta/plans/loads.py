"""Incremental loads of the two visit facts, with ledger and audit columns.

A run builds the consolidated prospect record once, for the prospects that
any fact still has to load, then for each fact:
opens its ledger row, selects prospects whose last activity is strictly
newer than the fact's high-water mark, appends audit columns, aligns the
stored fact to the new column list, merges by id_prospect and writes the
result as a new version; the ledger row is then closed as OK with the
fact's row count, or KO with the error. The run ends by sweeping any row
left PENDING.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions import load_stamp
from prospecta.operators.ledger import Ledger
from prospecta.operators.loading import (
    VersionedTable, assert_key, current_user, describe, digest_of, high_water_mark, materialise, merge_upsert, newer_than_mark,
    sync_schema, with_audit_columns, written_with_counts,
)
from prospecta.plans.lifecycle import P
from prospecta.plans.reporting import (
    VISIT_CRITERIA_FACT_COLUMNS, VISIT_FACT_COLUMNS, consolidated_from_sources,
)
from prospecta.session import run_dir
from prospecta.sources import read_source

VISIT_FACT = "visit_fact"
VISIT_CRITERIA_FACT = "visit_criteria_fact"
# Table and column descriptions stored with both facts.
FACT_DESCRIPTION = "Latest known state of each prospect, one row per visit"
FACT_COLUMN_DOCS = {"opportunity_number": "Deal that the visit belongs to",
                    "id_prospect": "Key of the prospect"}
FACTS = {VISIT_FACT: VISIT_FACT_COLUMNS, VISIT_CRITERIA_FACT: VISIT_CRITERIA_FACT_COLUMNS}
MARK_COLUMN = "dh_last_modification"
# Columns that must not be NULL in either fact.
TESTED_COLUMNS = [P, "opportunity_number", "prospect_status", MARK_COLUMN]
DEFAULT_CUT = _dt.datetime(2024, 7, 1)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


@dataclass
class RunContext:
    """Identity and clock of one load run."""

    target_name: str = "dev"
    invocation_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: _dt.datetime = field(default_factory=utc_now)
    user: str = field(default_factory=current_user)

    @property
    def run_date(self) -> _dt.date:
        return self.started_at.date()


def load_fact(consolidated: DataFrame, columns: list[str], target: VersionedTable,
              ledger: Ledger, table_name: str, run: RunContext,
              full_rebuild: bool = False, look_back: _dt.timedelta | None = None) -> DataFrame:
    """One incremental load of one fact; returns the fact as written. With
    ``look_back``, rows up to that much older than the newest one loaded are
    merged again. The declared not-null tests are counted during the write and
    stored next to the fact."""
    ledger.start(table_name, run.run_date, utc_now(), run.target_name, run.invocation_id)
    try:
        rows = consolidated.select(*columns)
        if target.exists() and not full_rebuild:
            existing = target.read()
            delta = with_audit_columns(newer_than_mark(rows, existing, MARK_COLUMN, look_back=look_back),
                                       run.started_at, run.user)
            # run_loads has checked the record's keys once for all facts.
            state = merge_upsert(sync_schema(existing, delta.schema), delta, [P], check_delta=False)
        else:
            state = with_audit_columns(rows, run.started_at, run.user)
            target.set_description(FACT_DESCRIPTION)
        written, counts = written_with_counts(describe(state, FACT_COLUMN_DOCS), target.write, TESTED_COLUMNS)
        VersionedTable(target.spark, f"{target.path}_checks").write(fact_checks(target.spark, table_name, counts))
        ledger.succeed(table_name, counts["n_rows"], utc_now())
        return written
    except Exception as exc:
        ledger.fail(table_name, f"{type(exc).__name__}: {exc}", utc_now())
        raise


def fact_checks(spark: SparkSession, table_name: str, counts: dict[str, int]) -> DataFrame:
    """Result of the not-null tests on one fact, a row per tested column."""
    rows = [(table_name, c, counts["n_rows"], counts[c], counts[c] == 0) for c in TESTED_COLUMNS]
    return spark.createDataFrame(rows, "table_name string, column_name string, n_rows long, n_null long, passed boolean").coalesce(1)


def run_loads(spark: SparkSession, consolidated: DataFrame, target_root: str,
              run: RunContext | None = None, facts: dict[str, list[str]] | None = None,
              sweep_first: bool = False, look_back: _dt.timedelta | None = None) -> dict[str, DataFrame]:
    """Load every fact from one consolidated record; always sweeps at the end.

    ``sweep_first`` marks rows left PENDING by an earlier, stopped run as KO
    before starting, which is how a restart begins.
    """
    run = run or RunContext()
    assert_key(consolidated, P, "consolidated record")
    ledger = Ledger(spark, f"{target_root}/load_ledger")
    if sweep_first:
        ledger.sweep(utc_now())
    out = {}
    try:
        for name, columns in (facts or FACTS).items():
            out[name] = load_fact(consolidated, columns, VersionedTable(spark, f"{target_root}/{name}"),
                                  ledger, name, run, look_back=look_back)
    finally:
        ledger.sweep(utc_now())
    return out


def delivered_by(df: DataFrame, cut: _dt.datetime = DEFAULT_CUT) -> tuple[DataFrame, DataFrame]:
    """Rows loaded by ``cut`` (stamp at most the cut) and the rest (later,
    NULL or unparsable stamps), redeliveries included. The consolidated record
    doesn't mind those, and without a shuffle each of its steps still reads
    only the columns that it needs."""
    done = F.coalesce(load_stamp("proctime") <= F.lit(cut).cast("timestamp_ntz"), F.lit(False))
    return df.where(done), df.where(~done)


def split_by_load_stamp(df: DataFrame, cut: _dt.datetime = DEFAULT_CUT) -> tuple[DataFrame, DataFrame]:
    """The two parts of :func:`delivered_by`, each de-duplicated."""
    done, rest = delivered_by(df, cut)
    return done.distinct(), rest.distinct()


# ------------------------------------------------------------------ jobs


def incremental_event_batch(spark: SparkSession, root: str, cut: _dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Lifecycle messages strictly newer than the mark of those loaded by ``cut``.

    Rows equal in event_id are copies, so only the columns the batch and the
    mark need are read and de-duplicated.
    """
    ev = read_source(spark, root, "crm_events").select("event_id", "event_kind", "event_datetime",
                                                        "proctime")
    loaded, rest = split_by_load_stamp(ev, cut)
    batch = newer_than_mark(rest, loaded, "event_datetime")
    return batch.select("event_id", "event_kind", "event_datetime").dropDuplicates(["event_id"])


def merge_upsert_by_key(spark: SparkSession, root: str, cut: _dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Upsert the messages arriving after ``cut`` into those loaded by it.

    The merged state is written to a new version of the table and read
    back; the version being read is never overwritten.
    """
    target, delta = split_by_load_stamp(read_source(spark, root, "crm_events"), cut)
    table = VersionedTable(spark, f"{run_dir(spark, 'merge_upsert')}/crm_events")
    table.write(target)
    merged = table.write(merge_upsert(table.read(), delta, ["event_id"]))
    return merged.select("event_id", "event_kind", "proctime")


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle messages with load-audit columns appended."""
    df = with_audit_columns(read_source(spark, root, "crm_events"))
    return df.select("event_id", "int_cre_ts", "int_tec_chg_from_ts", "int_cre_usr")


def not_yet_loaded(spark: SparkSession, target_root: str, names: Iterable[str],
                   look_back: _dt.timedelta | None = None) -> Callable[[DataFrame], DataFrame] | None:
    """Filter for the rows that a load would merge into any of the facts
    ``names``: those newer than the oldest of their marks. None if a fact has
    no version yet, since its first load takes every row."""
    tables = [VersionedTable(spark, f"{target_root}/{name}") for name in names]
    if not all(table.exists() for table in tables):
        return None
    marks = reduce(DataFrame.unionByName, [table.read().agg(high_water_mark(MARK_COLUMN).alias(MARK_COLUMN)) for table in tables])
    oldest = marks.agg(F.min(MARK_COLUMN).alias(MARK_COLUMN))
    return lambda rows: newer_than_mark(rows, oldest, MARK_COLUMN, look_back=look_back)


def load_facts(spark: SparkSession, root: str, target_root: str | None = None,
               run: RunContext | None = None, events: DataFrame | None = None,
               facts: dict[str, list[str]] | None = None, look_back: _dt.timedelta | None = None) -> dict[str, DataFrame]:
    """Build the consolidated record from ``root`` and load ``facts`` (both when
    omitted) into ``target_root`` (by default a fresh folder under the shared folder)."""
    target_root = target_root or run_dir(spark, "facts")
    wanted = not_yet_loaded(spark, target_root, facts or FACTS, look_back)
    consolidated = materialise(consolidated_from_sources(spark, root, events, wanted), spark, "consolidated")
    return run_loads(spark, consolidated, target_root, run, facts, look_back=look_back)


def stored_checks(spark: SparkSession, target_root: str) -> DataFrame:
    """The not-null tests that the last load of every fact has stored."""
    return reduce(DataFrame.unionByName, [VersionedTable(spark, f"{target_root}/{name}_checks").read() for name in FACTS])


def fact_drift(fact: DataFrame, record: DataFrame, columns: list[str] = VISIT_FACT_COLUMNS) -> DataFrame:
    """Prospects whose row in ``fact`` differs from that in ``record``, a full rebuild.

    ``drift`` is MISSING if the fact lacks the prospect, EXTRA if only the fact
    has it, else STALE with the number of differing columns. Both sides are
    compared by a hash of the row first, so wide rows only meet where
    hashes differ. NULL equals NULL.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(P, F.struct(digest_of(columns).alias("digest"), MARK_COLUMN).alias(name))

    differing = (side(fact, "fact").join(side(record, "rebuilt"), P, "full")
                                   .where(~F.col("fact.digest").eqNullSafe(F.col("rebuilt.digest"))))
    stale = differing.where("fact is not null and rebuilt is not null").select(P)
    wide = lambda df, name: df.join(stale, P, "left_semi").select(P, F.struct(*columns).alias(name))
    changed = sum((~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).cast("int") for c in columns)
    counted = wide(fact, "a").join(wide(record, "b"), P).select(P, changed.alias("n_columns"))
    return differing.join(counted, P, "left").select(
        P, F.when(F.col("fact").isNull(), "MISSING").when(F.col("rebuilt").isNull(), "EXTRA").otherwise("STALE").alias("drift"),
        "n_columns", F.col(f"fact.{MARK_COLUMN}").alias("dh_fact"), F.col(f"rebuilt.{MARK_COLUMN}").alias("dh_rebuilt"))


def load_visit_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 47-column visit fact after a load into a fresh target."""
    return load_facts(spark, root, facts={VISIT_FACT: VISIT_FACT_COLUMNS})[VISIT_FACT]


def load_visit_criteria_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 28-column visit criteria fact after a load into a fresh target."""
    return load_facts(spark, root, facts={VISIT_CRITERIA_FACT: VISIT_CRITERIA_FACT_COLUMNS})[VISIT_CRITERIA_FACT]
