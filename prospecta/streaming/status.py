"""Funnel stage per prospect kept current over the lifecycle stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.plans.funnel import status_expr
from prospecta.plans.lifecycle import P
from prospecta.rules import CLOSED, CREATED, KINDS
from prospecta.session import run_dir
from prospecta.streaming.state import BATCH_BYTES, DEAL, keep_current


def status_of(own: DataFrame, messages: DataFrame) -> DataFrame:
    """Funnel stage of the prospects in ``own`` with a created message; a close
    counts if it is in ``messages`` and names the deal of the newest of these."""
    kind = F.col("event_kind")
    prospects = own.where(F.col(P).isNotNull()).groupBy(P).agg(
        F.max(F.when(kind == CREATED, F.struct("newest", DEAL))).alias("created"),
        *[F.max(kind == k).alias(k) for k in KINDS if k != CLOSED])
    closed = messages.where(kind == CLOSED).select(DEAL).distinct().withColumn(CLOSED, F.lit(True))
    known = prospects.where(F.col("created").isNotNull()).withColumn(DEAL, F.col(f"created.{DEAL}")).join(closed, DEAL, "left")
    return known.select(P, status_expr({k: F.col(k) for k in KINDS}).alias("prospect_status"))


def run_status_stream(spark: SparkSession, root: str, folder: str,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Consume the lifecycle stream available now into the state under
    ``folder`` (checkpoint, messages and result live there; rerunning resumes)
    and return the result table."""
    return keep_current(spark, root, folder, status_of, max_bytes_per_trigger)


def streaming_prospect_status(spark: SparkSession, root: str) -> DataFrame:
    """Funnel stage per prospect after consuming the whole lifecycle stream."""
    return run_status_stream(spark, root, run_dir(spark, "stream_status")).select(P, "prospect_status")
