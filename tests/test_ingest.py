"""Ingest writes the typed log and its quarantine and reports redeliveries."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from prospecta.plans.ingest import ingest_events


def test_quarantine_and_redelivery_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="prospecta-ingest-")
    result = ingest_events(spark, odd, out)
    path = os.path.join(odd, "crm_events.parquet")
    total, distinct = duckdb.sql(
        f"select count(*), (select count(*) from (select distinct * from '{path}')) from '{path}'").fetchall()[0]
    assert (result.delivered_rows, result.distinct_rows) == (total, distinct)
    assert result.redelivered_rows == total - distinct > 0
    assert result.quarantine.count() == result.typed.where(~F.col("is_valid")).count() > 0
    assert result.quarantine.where(F.col("is_valid")).count() == 0
    # Both tables are stored under the output folder and read back from there.
    assert sorted(os.listdir(out)) == ["crm_events_quarantine", "crm_events_typed"]
