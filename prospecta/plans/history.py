"""Funnel stages over time: when each prospect entered a stage, and the funnel
as it stood at the end of every month.

A stage holds from one message to the next, so it is enough to look at the
times at which it can change: the first message of each kind, a created message
that names another deal, and the first close of the deal then in force. The log
is read once and reduced to those; the rest works on a few rows a prospect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.functions import first_of_month
from prospecta.operators.loading import materialise
from prospecta.plans.funnel import status_expr
from prospecta.plans.lifecycle import ID, P, TS, with_prospect
from prospecta.rules import CLOSED, CREATED, FUNNEL, KINDS, FunnelRules
from prospecta.sources import read_source


def stage_times(events: DataFrame) -> DataFrame:
    """The dated messages of the log, reduced in one grouped pass.

    One row per prospect and kind, per deal for closes, and per prospect and
    time for created messages, with the times of the first and last message
    (``first``, ``last``). Created messages keep the ``deal`` that is in force
    from then on: of several at one time, that of the greatest event id.
    """
    kind, owned = F.col("event_kind"), F.col(P).isNotNull()
    newest = F.max(F.when(kind == CREATED, F.struct(ID, "opportunity_number")))
    return (with_prospect(events).where(F.col(TS).isNotNull())
            .groupBy("event_kind", F.when(kind != CLOSED, F.col(P)).alias(P),
                     F.when(kind == CLOSED, F.col("opportunity_number")).alias("closed_deal"),
                     F.when((kind == CREATED) & owned, F.col(TS)).alias("at"))
            .agg(F.min(TS).alias("first"), F.max(TS).alias("last"), newest["opportunity_number"].alias("deal")))


def deals_in_force(times: DataFrame) -> DataFrame:
    """``deal`` of each prospect with the time ``at`` from which it is that of the
    newest created message, and ``until``, when another deal follows.

    Repeats of a deal are dropped within each month first. So a prospect with
    very many created messages is spread over its months, and few rows are left
    for the comparison across them.
    """
    def changes(rows: DataFrame, *keys) -> DataFrame:
        before = F.lag(F.struct("deal")).over(Window.partitionBy(*keys).orderBy("at"))
        return rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.deal").eqNullSafe(F.col("deal")))

    created = times.where(F.col("at").isNotNull()).select(P, "at", "deal")
    left = changes(changes(created, P, F.trunc("at", "month")).drop("_before"), P)
    return left.select(P, "deal", "at", F.lead("at").over(Window.partitionBy(P).orderBy("at")).alias("until"))


def stage_spans(times: DataFrame, rules: FunnelRules = FUNNEL) -> DataFrame:
    """One row per prospect and unbroken span of one funnel stage.

    ``times`` comes from :func:`stage_times`. The first span begins with the
    prospect's first created message; messages of other kinds before it count
    from then on. The last span has no ``valid_to``.
    """
    kinds = [k for k in KINDS if k != CLOSED]
    firsts = (times.where(F.col(P).isNotNull()).groupBy(P)
                   .agg(*[F.min(F.when(F.col("event_kind") == k, F.col("first"))).alias(k) for k in kinds])
                   .where(F.col(CREATED).isNotNull()))
    closes = times.where(F.col("event_kind") == CLOSED).select(F.col("closed_deal").alias("deal"), F.col("first").alias("closed_at"))
    point = lambda at, closed: F.struct(at.alias("at"), closed.alias("closed"))
    at, until, closed_at = F.col("at"), F.col("until"), F.col("closed_at")
    closed_later = (closed_at > at) & F.coalesce(closed_at < until, F.lit(True))
    of_deals = deals_in_force(times).join(closes, "deal", "left").select(P, F.explode(F.array_compact(F.array(
        point(at, F.coalesce(closed_at <= at, F.lit(False))), F.when(closed_later, point(closed_at, F.lit(True)))))).alias("point"))
    of_kinds = firsts.select(P, F.explode(F.array(*[F.greatest(k, CREATED) for k in kinds])).alias("at"))
    points = (of_deals.select(P, "point.*").unionByName(of_kinds.withColumn("closed", F.lit(None).cast("boolean")))
                      .groupBy(P, "at").agg(F.max("closed").alias("closed")).join(firsts, P))
    in_order = Window.partitionBy(P).orderBy("at")
    present = {k: F.col(k) <= F.col("at") for k in kinds} | {CLOSED: F.last("closed", ignorenulls=True).over(in_order)}
    stages = points.select(P, "at", status_expr(present, rules).alias("prospect_status"))
    changed = (stages.withColumn("_before", F.lag("prospect_status").over(in_order))
                     .where(F.col("_before").isNull() | (F.col("_before") != F.col("prospect_status"))))
    return changed.select(P, "prospect_status", F.col("at").alias("valid_from"), F.lead("at").over(in_order).alias("valid_to"))


def month_ends(spans: DataFrame, times: DataFrame, rules: FunnelRules = FUNNEL) -> DataFrame:
    """Prospects per stage at the end of every month from that of the first
    dated message to that of the last.

    A span adds one in the month in which it begins and takes one away in the
    month in which it ends; the running sum over the calendar is what stood at
    each month's end. Only counts per month and stage reach the calendar.
    """
    step = lambda at, change: F.struct(first_of_month(at).alias("month"), F.lit(change).alias("change"))
    changes = (spans.select("prospect_status", F.explode(F.array(step("valid_from", 1), step("valid_to", -1))).alias("step"))
                    .groupBy(F.col("step.month").alias("month"), "prospect_status").agg(F.sum("step.change").alias("change")))
    stages = [label for _, label in rules.status_precedence] + [rules.default_status]
    calendar = (times.agg(first_of_month(F.min("first")).alias("start"), first_of_month(F.max("last")).alias("end"))
                     .where(F.col("start").isNotNull())
                     .select(F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"))
                     .select("month", F.explode(F.lit(stages)).alias("prospect_status")))
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("prospect_status").orderBy("month"))
    return (calendar.join(changes, ["month", "prospect_status"], "left")
                    .select("month", "prospect_status", so_far.cast("long").alias("n_prospects")).where("n_prospects > 0"))


# ------------------------------------------------------------------ jobs


def _times(spark: SparkSession, root: str) -> DataFrame:
    return materialise(stage_times(read_source(spark, root, "crm_events")), spark, "stage_times")


def prospect_stage_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated history of every prospect's funnel stage."""
    return stage_spans(_times(spark, root))


def funnel_month_end_history(spark: SparkSession, root: str) -> DataFrame:
    """Prospects per funnel stage as they stood at the end of every month."""
    times = _times(spark, root)
    return month_ends(stage_spans(times), times)
