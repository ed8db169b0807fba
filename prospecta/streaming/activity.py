"""Last activity per prospect kept current over the lifecycle stream.

No message is dropped for lateness: the newest message per prospect, deal and
kind is kept, so an old message arriving late can only lose to a newer one,
exactly as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions import madrid_from_utc
from prospecta.plans.lifecycle import P
from prospecta.rules import CLOSED, CREATED, KINDS
from prospecta.session import run_dir
from prospecta.streaming.state import BATCH_BYTES, DEAL, keep_current


def _own_time(newest: str) -> Column:
    """Time of a newest message. A missing one hides the older times of its kind."""
    return F.when(~F.col(f"{newest}.undated"), F.col(f"{newest}.at"))


def activity_of(own: DataFrame, messages: DataFrame) -> DataFrame:
    """Last activity in local time of the prospects in ``own`` with a created
    message; ``messages`` hold the closes of their deals."""
    kind = F.col("event_kind")
    own = own.where(F.col(P).isNotNull())
    kinds = [k for k in KINDS if k != CLOSED]
    prospects = own.groupBy(P).agg(
        F.max(F.when(kind == CREATED, F.struct("newest", DEAL))).alias("created"),
        *[F.max(F.when(kind == k, F.col("newest"))).alias(k) for k in kinds],
        F.max(F.when(kind == CLOSED, F.col("latest"))).alias("own_close"))
    closes = messages.where(kind == CLOSED).groupBy(DEAL).agg(
        F.max("newest").alias("close"), F.max(F.when(F.col(P).isNull(), F.col("latest"))).alias("orphan_close"))
    # A close without a prospect id counts for every prospect of its deal.
    orphans = (own.where(kind == CREATED).select(P, DEAL).distinct().join(closes.where("orphan_close is not null"), DEAL)
                  .groupBy(P).agg(F.max("orphan_close").alias("orphan_close")))
    out = (prospects.where(F.col("created").isNotNull()).withColumn(DEAL, F.col(f"created.{DEAL}"))
                    .join(closes.select(DEAL, "close"), DEAL, "left").join(orphans, P, "left"))
    times = [_own_time(k) for k in [*kinds, "close"]]
    return out.select(P, madrid_from_utc(F.greatest(*times, "own_close", "orphan_close")).alias("dh_last_modification"))


def run_activity_stream(spark: SparkSession, root: str, folder: str,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return keep_current(spark, root, folder, activity_of, max_bytes_per_trigger)


def streaming_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Last activity per prospect after consuming the whole lifecycle stream."""
    return run_activity_stream(spark, root, run_dir(spark, "stream_activity")).select(
        P, "dh_last_modification")
