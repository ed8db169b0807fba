"""First rows, places and medians per key without whole groups in one task.

A ``row_number() over (partition by key ...) = 1`` sends every row of a key
to one task; when one key holds a third of the data that task holds a third
of the data. Here the top row is chosen by ``max``/``min`` of a struct of the
sort keys and the payload. Spark aggregates that partially on the map side,
so each task ships at most one row per key per partition to the shuffle,
whatever the skew.

Sort order is given as ``Order`` items. NULL placement is explicit because
SQL dialects disagree on it. Ties on every sort key are broken by comparing
the payload, which makes the choice deterministic across runs and
partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key: ``expr`` (name or Column), direction and NULL placement."""

    expr: object
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def desc(expr, nulls_first: bool = False) -> Order:
    return Order(expr, True, nulls_first)


def asc(expr, nulls_first: bool = False) -> Order:
    return Order(expr, False, nulls_first)


def _sort_fields(order: Order, i: int, maximise: bool) -> list[Column]:
    """Struct fields that make min/max respect the NULL placement.

    A boolean flag precedes the value. Under max the larger flag wins, under
    min the smaller one, so the flag is chosen to send NULLs to the wanted end.
    """
    c = order.column()
    null_wins = order.nulls_first  # NULL comes first in the requested order
    flag = c.isNull() if null_wins == maximise else c.isNotNull()
    return [flag.alias(f"_n{i}"), c.alias(f"_o{i}")]


def top_per_key(df: DataFrame, keys: list[str], order: list[Order],
                payload: list[str] | None = None) -> DataFrame:
    """The first row per ``keys`` under ``order``; returns keys and payload.

    Runs of sort keys with one direction are resolved in a single
    aggregation; a change of direction adds one more aggregation grouped by
    the earlier sort keys, still with map-side partial aggregation.
    """
    payload = [c for c in (payload or [c for c in df.columns if c not in keys])
               if c not in keys]
    # Split the order into runs of equal direction.
    runs: list[list[tuple[int, Order]]] = []
    for i, o in enumerate(order):
        if runs and runs[-1][-1][1].descending == o.descending:
            runs[-1].append((i, o))
        else:
            runs.append([(i, o)])

    # Materialise sort keys as columns so later runs can group by them.
    base = df.select(*[F.col(k) for k in keys],
                     *[o.column().alias(f"_k{i}") for i, o in enumerate(order)],
                     *[F.col(p) for p in payload])
    carried = list(payload)
    for r in reversed(range(len(runs))):
        run = runs[r]
        maximise = run[0][1].descending
        earlier = [f"_k{i}" for rr in runs[:r] for i, _ in rr]
        fields = []
        for i, o in run:
            fields += _sort_fields(Order(F.col(f"_k{i}"), o.descending, o.nulls_first), i, maximise)
        packed = F.struct(*fields, *[F.col(c) for c in carried])
        agg = F.max(packed) if maximise else F.min(packed)
        grouped = base.groupBy(*keys, *earlier).agg(agg.alias("_top"))
        if r == 0:
            return grouped.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in carried])
        # The next run orders by the earlier sort keys, which are grouping
        # columns here; this run's own keys are no longer needed.
        base = grouped.select(*keys, *earlier, *[F.col(f"_top.{c}").alias(c) for c in carried])
    raise AssertionError("order must not be empty")


# ------------------------------------------- ranks within large groups

# ``row_number() over (partition by key order by value)`` sorts a whole group in
# one task. The functions below cut a group into ranges of its sort key, count
# the rows of each range, and sort only within a range. A row's place is then
# the rows of earlier ranges plus its place in its own.


def _same(a: str, b: str, columns: list[str]) -> Column:
    return reduce(and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def number_rows(df: DataFrame, keys: list[str], order: list[Column], span: Column, name: str) -> DataFrame:
    """``df`` with the place of each row in its group, from 1, as ``name``.

    ``span`` is a coarse form of the first sort key, such as the day of a time: it
    must rise with that key, NULL last. Rows of one group and span are sorted
    in one task, so choose spans that stay small in the largest group. Rows
    that tie on all of ``order`` are numbered in any order.
    """
    rows = df.withColumn("_span", span)
    by_span = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_span")).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_span").agg(F.count(F.lit(1)).alias("_n"))
                  .select(*keys, "_span", F.coalesce(F.sum("_n").over(by_span), F.lit(0)).alias("_before")))
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys, "_span").orderBy(*order)))
    joined = placed.alias("r").join(before.alias("b"), _same("r", "b", [*keys, "_span"]))
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], (F.col("b._before") + F.col("r._place")).alias(name))


def exact_medians(df: DataFrame, keys: list[str], value: str, width: int, name: str = "median") -> DataFrame:
    """Exact median of the whole numbers ``value`` in each group, the mean of the
    middle two in groups of even size; NULL is ignored, and groups without
    a value are left out.

    Equal values are counted together first. Then only the ranges of
    ``width`` that hold a middle value are sorted.
    """
    values = (df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_span", F.floor(F.col(value) / width)))
    group = Window.partitionBy(*keys)
    spans = (values.groupBy(*keys, "_span").agg(F.sum("_n").alias("_n"))
                   .withColumns({"_upto": F.sum("_n").over(group.orderBy("_span")), "_all": F.sum("_n").over(group)})
                   .select(*keys, "_span", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto",
                           F.floor((F.col("_all") + 1) / 2).alias("_low"), (F.floor(F.col("_all") / 2) + 1).alias("_high"))
                   .where("_before < _high and _upto >= _low"))
    found = (values.alias("v").join(spans.alias("s"), _same("v", "s", [*keys, "_span"]))
                   .select("v.*", "s._before", "s._low", "s._high")
                   .withColumn("_upto", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_span").orderBy(value))))
    holds = lambda place: (F.col("_upto") >= F.col(place)) & (F.col("_upto") - F.col("_n") < F.col(place))
    middle = [F.max(F.when(holds(place), F.col(value))) for place in ("_low", "_high")]
    return found.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).cast("double").alias(name))
