"""Streaming sources, and results kept current over the lifecycle stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.operators.loading import VersionedTable, materialise, merge_upsert
from prospecta.plans.lifecycle import ID, P, TS, with_prospect
from prospecta.rules import CLOSED, CREATED
from prospecta.sources import SCHEMAS

DEAL = "opportunity_number"
# A micro-batch takes files up to this size, so the number of batches follows
# the bytes that arrived, not how many files they came in.
BATCH_BYTES = 1 << 30
MESSAGES = (f"{P} long, {DEAL} string, event_kind string, newest struct<undated boolean, at timestamp_ntz, id long>, "
            "latest timestamp_ntz, after string")


def stream_path(root: str, name: str) -> str:
    """Path pattern matching table ``name`` under ``root``, whether it is a
    single Parquet file or a folder of files (the file stream source needs
    a pattern whose parent is a folder)."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Table ``name`` as a stream with its declared schema, in file order."""
    return (spark.readStream.schema(SCHEMAS[name])
                 .option("maxBytesPerTrigger", max_bytes_per_trigger)
                 .parquet(stream_path(root, name)))


def newest_messages(events: DataFrame) -> DataFrame:
    """Per prospect, deal and kind the newest message (one without a time counts
    as newest) and the latest time. Seeing a message again changes neither."""
    newest = F.struct(F.col(TS).isNull().alias("undated"), F.col(TS).alias("at"), F.col(ID).alias("id"))
    return with_prospect(events).groupBy(P, DEAL, "event_kind").agg(F.max(newest).alias("newest"), F.max(TS).alias("latest"))


def touched_prospects(arrived: DataFrame, messages: DataFrame) -> DataFrame:
    """Prospects with a message in ``arrived``, or with a deal closed in it."""
    closed = arrived.where(F.col("event_kind") == CLOSED).select(DEAL).distinct()
    of_deal = messages.where(F.col("event_kind") == CREATED).join(closed, DEAL, "left_semi")
    return arrived.select(P).unionByName(of_deal.select(P)).where(F.col(P).isNotNull()).distinct()


def keep_current(spark: SparkSession, root: str, folder: str, result_of: Callable[[DataFrame, DataFrame], DataFrame],
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Consume the lifecycle stream available now, then bring the result under
    ``folder`` up to date and return it.

    A micro-batch only appends what :func:`newest_messages` leaves of it, so it
    costs as much as its own rows, however much came before. The result is
    upserted once all of them are in. Messages are stored by the version of
    the result that they came after: those of a run that stopped before its
    upsert are taken up by the next. ``result_of`` gets the messages of the
    prospects to build, and all messages, for the closes of their deals.
    """
    result = VersionedTable(spark, f"{folder}/result")
    after = result.versions()[-1].removeprefix("v=") if result.exists() else "start"
    columns = [ID, "event_kind", DEAL, "number_integration_id", TS]
    query = (read_stream(spark, root, "crm_events", max_bytes_per_trigger).select(*columns)
             .writeStream.option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True)
             .foreachBatch(lambda batch, _: newest_messages(batch).write.mode("append").parquet(f"{folder}/messages/after={after}"))
             .start())
    query.awaitTermination()
    messages = spark.read.schema(MESSAGES).parquet(f"{folder}/messages")
    if after == "start":
        return result.write(result_of(messages, messages))
    arrived = messages.where(F.col("after") == after)
    if arrived.isEmpty():
        return result.read()
    touched = touched_prospects(arrived, messages)
    fresh = materialise(result_of(messages.join(touched, P, "left_semi"), messages), spark, "stream_changes")
    return result.write(merge_upsert(result.read(), fresh, [P]))
