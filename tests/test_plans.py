"""Physical plans: built-in expressions only, no Cartesian products,
masters broadcast, filters pushed into the scans."""

from __future__ import annotations

import pytest

from jobs import job
from prospecta.plans import funnel
from prospecta.rules import BOOKED, CREATED
from rows import frame

JOBS = ["opportunity_current_state", "prospect_cost_centre", "inbound_leads", "contact_centre_leads",
        "lead_source_attribution", "creating_campaign", "snapshot_criteria", "incremental_event_batch"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(job(name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_masters_are_broadcast(spark, sf001):
    plan = _plan(job("inbound_leads")(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_filter_and_columns_reach_the_scan(spark, sf001):
    df = job("telesales_prospects")(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [In(event_kind" in plan or "PushedFilters: [IsNotNull" in plan
    assert "ReadSchema: struct<event_kind:string,number_integration_id:string,ownership:string>" in plan


def _nodes(plan):
    """All nodes of a physical plan as first made, before any stage has run."""
    yield plan
    inner = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else None
    children = plan.children()
    for child in [inner] if inner else [children.apply(i) for i in range(children.size())]:
        yield from _nodes(child)


def test_messages_are_not_sent_by_deal(spark):
    """Only the prospect's key travels to the closes of its deal, not its newest messages."""
    events = frame(spark, "crm_events", [{"event_id": 1, "event_kind": CREATED, "number_integration_id": "7", "opportunity_number": "D"}])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = funnel.current_state(events)._jdf.queryExecution().executedPlan()
        sent = [n.output().toString() for n in _nodes(plan) if n.nodeName() == "Exchange" and "opportunity_number" in n.outputPartitioning().toString()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sent and not any(BOOKED in columns for columns in sent)
