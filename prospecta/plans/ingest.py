"""Ingest of the raw lifecycle log: schema-checked read, redelivery removal,
typing, validation and quarantine."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.operators.loading import VersionedTable
from prospecta.plans.lifecycle import typed_events
from prospecta.session import run_dir
from prospecta.sources import read_source

log = logging.getLogger(__name__)

TYPED_COLUMNS = ["event_id", "event_kind", "opportunity_number", "id_prospect", "event_datetime",
                 "owner_user_id", "cost_center", "easy_code", "load_ts", "is_valid"]


@dataclass
class IngestResult:
    typed: DataFrame          # every distinct message, typed, with is_valid
    quarantine: DataFrame     # messages failing the required checks
    delivered_rows: int
    distinct_rows: int

    @property
    def redelivered_rows(self) -> int:
        return self.delivered_rows - self.distinct_rows


def ingest_events(spark: SparkSession, root: str, out_root: str | None = None) -> IngestResult:
    """Read crm_events with its declared schema (a drifted source fails
    here), drop whole-row redeliveries, add typed fields and the validity
    flag, and write the typed table and its quarantine as new versions
    under ``out_root`` (a fresh folder under the shared folder by default).
    """
    out_root = out_root or run_dir(spark, "ingest")
    raw = read_source(spark, root, "crm_events", check=True)
    typed = typed_events(raw.distinct())
    typed_table = VersionedTable(spark, f"{out_root}/crm_events_typed").write(typed)
    quarantine = VersionedTable(spark, f"{out_root}/crm_events_quarantine").write(
        typed_table.where(~F.col("is_valid")))
    counts = raw.agg(F.count(F.lit(1)).alias("n")).first()["n"], typed_table.count()
    result = IngestResult(typed_table, quarantine, counts[0], counts[1])
    log.info("crm_events: %d rows delivered, %d distinct, %d redelivered, %d quarantined",
             result.delivered_rows, result.distinct_rows, result.redelivered_rows, quarantine.count())
    return result


def ingest_crm_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated lifecycle messages, one row per message id."""
    return ingest_events(spark, root).typed.select(*TYPED_COLUMNS)
