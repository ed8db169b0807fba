"""Connected components, sketches and freshness against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from prospecta.operators.graph import connected_components
from prospecta.operators.quality import freshness


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find_with_a_long_chain(spark):
    rnd = random.Random(7)
    edges = [(i, i + 1) for i in range(100, 160)]          # a chain
    edges += [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)]
    edges += [(500, 500)]                                   # a self-link
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    exp = _union_find(edges)
    assert got == exp


@pytest.mark.parametrize("order", ["shuffled", "lowest at both ends"])
def test_components_match_union_find_whatever_the_order_of_ids(spark, order):
    ids = list(range(1000))
    if order == "shuffled":
        random.Random(11).shuffle(ids)
    else:
        ids = ids[0::2] + ids[1::2][::-1]
    edges = list(zip(ids, ids[1:]))
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == dict.fromkeys(range(1000), 0)


def test_freshness_warns_after_24_hours(spark):
    now = dt.datetime(2025, 1, 2, 12, 0)
    loaded = spark.createDataFrame([("a", now - dt.timedelta(hours=23)), ("b", now - dt.timedelta(hours=25)),
                                    ("c", None)], "table_name string, loaded_at timestamp_ntz")
    got = {r.table_name: (r.status, r.age_hours) for r in freshness(loaded, now).collect()}
    assert got["a"] == ("pass", 23.0) and got["b"] == ("warn", 25.0) and got["c"] == ("warn", None)
