"""First rows, places and medians per key equal a plain sort of each group."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from prospecta.operators.ranking import asc, desc, exact_medians, number_rows, top_per_key


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        k = rnd.choice([1, 1, 1, 1, 2, 3, 4, None])  # key 1 is hot
        t = None if rnd.random() < 0.15 else base + dt.timedelta(hours=rnd.randint(0, 30))
        s = rnd.choice(["a", "b", "c", None])
        rows.append((k, t, s, i))
    return rows


def _brute(rows, key_fn):
    best = {}
    for r in rows:
        best.setdefault(r[0], []).append(r)
    return {k: min(v, key=key_fn) for k, v in best.items()}


def test_latest_null_first_then_id(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, s string, i int")
    got = {r.k: r.i for r in top_per_key(df, ["k"], [desc("t", nulls_first=True), desc("i")], ["i"]).collect()}
    # NULL time first, then greatest time, then greatest id.
    exp = _brute(rows, lambda r: (r[1] is not None, -(r[1].timestamp() if r[1] else 0), -r[3]))
    assert got == {k: v[3] for k, v in exp.items()}


def test_mixed_directions(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, s string, i int")
    out = top_per_key(df, ["k"], [desc("t", nulls_first=True), asc("s"), asc("i")], ["t", "s", "i"])
    got = {r.k: r.i for r in out.collect()}
    exp = _brute(rows, lambda r: (r[1] is not None, -(r[1].timestamp() if r[1] else 0),
                                  r[2] is None, r[2] or "", r[3]))
    assert got == {k: v[3] for k, v in exp.items()}


def test_earliest_nulls_last(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, s string, i int")
    got = {r.k: r.i for r in top_per_key(df, ["k"], [asc("t"), asc("i")], ["i"]).collect()}
    exp = _brute(rows, lambda r: (r[1] is None, r[1].timestamp() if r[1] else 0, r[3]))
    assert got == {k: v[3] for k, v in exp.items()}


def test_result_does_not_depend_on_partitioning(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, s string, i int")
    order = [desc("t", nulls_first=True), asc("s")]
    a = sorted(map(tuple, top_per_key(df.repartition(1), ["k"], order, ["t", "s", "i"]).collect()), key=str)
    b = sorted(map(tuple, top_per_key(df.repartition(7), ["k"], order, ["t", "s", "i"]).collect()), key=str)
    assert a == b


def test_places_equal_a_plain_sort(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, s string, i long").repartition(5)
    got = number_rows(df, ["k"], [F.asc_nulls_last("t"), F.asc("i")], F.to_date("t"), "place").collect()
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[3])):
        groups.setdefault(r[0], []).append(r[3])
    assert {r.i: r.place for r in got} == {i: place for ids in groups.values() for place, i in enumerate(ids, 1)}
    assert len(got) == len(rows)


def test_medians_equal_plain_medians(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice(["hot", "hot", "hot", "b", None]), rnd.choice([None, rnd.randint(-50, 50), rnd.randint(0, 10 ** 9)])) for _ in range(801)]
    rows += [("one", 7), ("two", 1), ("two", 4), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(4)
    for width in (1, 10, 10 ** 10):
        got = {r.k: r.m for r in exact_medians(df, ["k"], "v", width, "m").collect()}
        assert got == {k: statistics.median([v for g, v in rows if g == k and v is not None]) for k in ("hot", "b", None, "one", "two")}
