"""Source freshness at a fixed check time against DuckDB."""

from __future__ import annotations

import datetime as dt

from oracle import assert_same
from prospecta.plans.checks import source_freshness
from prospecta.sources import LOAD_STAMPED

NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def _sql() -> str:
    parts = [f"""select '{t}' as table_name,
       max(case when regexp_full_match(left(proctime, 14), '[0-9]{{14}}')
                then try_strptime(left(proctime, 14), '%Y%m%d%H%M%S') end) as loaded_at
from {t}""" for t in LOAD_STAMPED]
    return ("with l as (" + " union all ".join(parts) + ")\n"
            "select table_name, loaded_at,\n"
            "       epoch_us(timestamp '2025-01-01 00:00:00' - loaded_at) / 3600000000.0 as age_hours,\n"
            "       case when loaded_at is null or epoch_us(timestamp '2025-01-01 00:00:00' - loaded_at) / 3600000000.0 > 24\n"
            "            then 'warn' else 'pass' end as status\n"
            "from l")


def test_freshness_matches_duckdb(spark, sf001):
    assert_same(source_freshness(spark, sf001, NOW), sf001, _sql())


def test_freshness_on_odd_tables(spark, odd):
    assert_same(source_freshness(spark, odd, NOW), odd, _sql())
