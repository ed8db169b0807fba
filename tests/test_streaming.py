"""Streams resume from their checkpoint without loss or double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same
from prospecta.plans import reference_sql
from prospecta.sources import read_source
from prospecta.streaming.activity import run_activity_stream
from prospecta.streaming.lead_ingest import run_lead_ingest
from prospecta.streaming.status import run_status_stream


def test_status_stream_restart_adds_new_files_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="prospecta-src-")
    events = read_source(spark, sf001, "crm_events").withColumn("_half", F.col("event_id") % 2)
    table = f"{root}/crm_events.parquet"
    events.where("_half = 0").drop("_half").coalesce(1).write.mode("append").parquet(table)
    state = tempfile.mkdtemp(prefix="prospecta-state-")
    run_status_stream(spark, root, state)
    # Second delivery: the other half arrives, plus a whole redelivery of the first.
    events.where("_half = 1").drop("_half").coalesce(1).write.mode("append").parquet(table)
    events.where("_half = 0").drop("_half").coalesce(1).write.mode("append").parquet(table)
    run_status_stream(spark, root, state)
    result = run_status_stream(spark, root, state)      # nothing new: unchanged
    assert_same(result.select("id_prospect", "prospect_status"), sf001,
                reference_sql("prospect_funnel_status"))


def test_lead_ingest_is_exactly_once_across_restarts(spark, sf001):
    folder = tempfile.mkdtemp(prefix="prospecta-leads-")
    first = run_lead_ingest(spark, sf001, folder).count()
    second = run_lead_ingest(spark, sf001, folder).count()
    assert first == second
    assert_same(run_lead_ingest(spark, sf001, folder), sf001, reference_sql("streaming_lead_ingest"))


def batches(folder: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{folder}/checkpoint/commits"))


def test_many_small_files_are_few_batches(spark, sf001):
    root, state = (tempfile.mkdtemp(prefix=f"prospecta-{n}-") for n in ("src", "state"))
    read_source(spark, sf001, "crm_events").repartition(6).write.parquet(f"{root}/crm_events.parquet")
    assert_same(run_activity_stream(spark, root, state), sf001, reference_sql("prospect_last_activity"))
    assert batches(state) == 1


def test_activity_stream_upserts_late_messages_over_several_batches(spark, sf001):
    root, state = (tempfile.mkdtemp(prefix=f"prospecta-{n}-") for n in ("src", "state"))
    events = read_source(spark, sf001, "crm_events")
    newest_first = events.where("event_kind = 'opportunity_closed' or event_id % 3 = 0")
    newest_first.repartition(3).write.parquet(f"{root}/crm_events.parquet")
    run_activity_stream(spark, root, state, 1000)
    assert batches(state) == 3
    events.repartition(2).write.mode("append").parquet(f"{root}/crm_events.parquet")
    assert_same(run_activity_stream(spark, root, state), sf001, reference_sql("prospect_last_activity"))


def test_status_stream_takes_many_small_files_in_one_batch(spark, sf001):
    root, state = (tempfile.mkdtemp(prefix=f"prospecta-{n}-") for n in ("src", "state"))
    read_source(spark, sf001, "crm_events").repartition(6).write.parquet(f"{root}/crm_events.parquet")
    assert_same(run_status_stream(spark, root, state), sf001, reference_sql("prospect_funnel_status"))
    assert batches(state) == 1


def test_lead_ingest_takes_many_small_files_in_few_batches(spark, sf001):
    root, leads = (tempfile.mkdtemp(prefix=f"prospecta-{n}-") for n in ("src", "leads"))
    for name in ("inbound_calls", "outbound_calls", "contact_centre_calls", "web_forms"):
        read_source(spark, sf001, name).repartition(6).write.parquet(f"{root}/{name}.parquet")
    assert_same(run_lead_ingest(spark, root, leads), sf001, reference_sql("streaming_lead_ingest"))
    # De-duplication may add a batch without rows.
    assert batches(leads) <= 2
