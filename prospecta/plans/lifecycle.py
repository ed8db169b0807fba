"""Lifecycle messages: typing, prospect ids and per-kind survivorship.

All seven lifecycle kinds share one log. The jobs here reduce it per
prospect with aggregations rather than windows: a conditional
``max(struct(...))`` per kind picks the newest message of every kind in a
single grouped pass, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions import json_text, load_stamp, parse_id
from prospecta.functions.json import json_variant
from prospecta.rules import CLOSED, CREATED

P = "id_prospect"
TS = "event_datetime"
ID = "event_id"


JSON_FIELDS = ["owner_user_id", "cost_center", "easy_code", "current_alarm_system"]


def with_prospect(events: DataFrame) -> DataFrame:
    """Adds ``id_prospect``: the prospect id text parsed to a long.

    Frames that already carry it (typed events) pass through unchanged.
    """
    if P in events.columns:
        return events
    return events.withColumn(P, parse_id("number_integration_id"))


def with_json_fields(events: DataFrame) -> DataFrame:
    """Adds owner, cost centre, easy code and alarm system from the JSON columns.

    Each JSON column is parsed once; its paths read the parsed value.
    Frames that already carry the fields (typed events) pass through.
    """
    if all(c in events.columns for c in JSON_FIELDS):
        return events
    own = json_variant("ownership")
    return (events
            .withColumn("_own", own)
            .withColumn("owner_user_id", json_text("_own", "$.ownerUserId", parsed=True))
            .withColumn("cost_center", json_text("_own", "$.costCenter", parsed=True))
            .withColumn("easy_code", json_text("integrations", "$.altitudeContactProfile.id"))
            .withColumn("current_alarm_system",
                        json_text("property_data", "$.existingAlarm.currentAlarmSystem"))
            .drop("_own"))


def typed_events(events: DataFrame) -> DataFrame:
    """Prospect id, JSON fields, load timestamp and validity of each message.

    A message is invalid when its event time is NULL or, for any kind other
    than a close (which often lacks it), its prospect id is NULL.
    """
    typed = with_json_fields(with_prospect(events)).withColumn("load_ts", load_stamp("proctime"))
    return typed.withColumn(
        "is_valid",
        F.col(TS).isNotNull() & (F.col(P).isNotNull() | (F.col("event_kind") == CLOSED)))


def newest_message(cols: list[str]) -> Column:
    """Struct whose maximum is the newest message: a NULL time counts as newest,
    then the greater time wins, then the greater id. ``cols`` come along."""
    return F.struct(F.col(TS).isNull().alias("_null_ts"), F.col(TS).alias("_ts"),
                    F.col(ID).alias("_id"), *[F.col(c) for c in cols])


def latest_by_kind(events: DataFrame, payload: dict[str, list[str]]) -> DataFrame:
    """Newest message of each kind per prospect, one row per prospect.

    ``payload`` maps a kind to the columns kept from its newest message.
    The result has ``id_prospect`` and one struct column per kind (named
    after the kind, NULL when the prospect has no such message) holding
    ``_ts``, ``_id`` and the payload. Messages without a prospect id are
    ignored. Whole-row redeliveries do not change the result.
    """
    ev = events.where(F.col(P).isNotNull() & F.col("event_kind").isin(list(payload)))
    aggs = [F.max(F.when(F.col("event_kind") == kind, newest_message(cols))).alias(kind)
            for kind, cols in payload.items()]
    return ev.groupBy(P).agg(*aggs)


def created_bridge(events: DataFrame) -> DataFrame:
    """Distinct (opportunity_number, id_prospect) of created messages with a
    prospect id: the bridge from deals to their prospects."""
    return (events.where((F.col("event_kind") == CREATED) & F.col(P).isNotNull())
                  .select("opportunity_number", P).distinct())


def closed_backfill(events: DataFrame) -> DataFrame:
    """Latest close time per prospect, recovering missing prospect ids.

    A close belongs to its own prospect id, or, when that is missing, to
    every prospect the created messages give for its opportunity number.
    Closes without a prospect id are reduced per opportunity first, so a
    deal with many closes joins the bridge once.
    """
    closes = events.where(F.col("event_kind") == CLOSED)
    own = closes.where(F.col(P).isNotNull()).groupBy(P).agg(F.max(TS).alias("dh_closed_event"))
    orphan = (closes.where(F.col(P).isNull())
                    .groupBy("opportunity_number").agg(F.max(TS).alias("dh_closed_event"))
                    .join(created_bridge(events), "opportunity_number")
                    .select(P, "dh_closed_event"))
    return (own.unionByName(orphan)
               .groupBy(P).agg(F.max("dh_closed_event").alias("dh_closed_event")))
