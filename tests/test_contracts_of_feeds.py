"""Column types, row counts and schema checks of the lead feeds and loads, on
small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from prospecta.operators.loading import merge_upsert, newer_than_mark
from prospecta.plans import leads
from prospecta.sources import SCHEMAS, SchemaMismatch, read_source


def _rows(spark, table, *rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_call_feeds_keep_easy_codes_whole(spark, sf001):
    for job in (leads.inbound_leads, leads.outbound_leads):
        assert dict(job(spark, sf001).dtypes)["id_easy_code"] == "bigint"


def test_a_form_with_two_origins_in_force_is_two_leads(spark):
    at = dt.datetime(2024, 5, 1, 10)
    form = dict(form_id=1, origeninternet="Web", fentradacampana=at, perfildirectorio=Decimal(70000000000000))
    origin = dict(origen="WEB", canal="online", canal_cdm="Online", fecha_fin=dt.date(2024, 12, 31))
    origins = leads.clean_origins(_rows(spark, "origin_master", origin | dict(fecha_inicio=dt.date(2024, 1, 1)),
                                        origin | dict(fecha_inicio=dt.date(2024, 2, 1))))
    assert leads.web_form_leads_of(_rows(spark, "web_forms", form, form), origins).count() == 2


def test_a_column_dropped_between_two_reads_is_noticed(spark, sf001, tmp_path):
    agents = read_source(spark, sf001, "agents").limit(5).toPandas()
    path = tmp_path / "agents.parquet"
    spark.createDataFrame(agents, SCHEMAS["agents"]).coalesce(1).write.parquet(str(path))
    read_source(spark, str(tmp_path), "agents").count()
    spark.createDataFrame(agents, SCHEMAS["agents"]).drop("ln").write.mode("overwrite").parquet(str(path))
    with pytest.raises(SchemaMismatch, match="ln"):
        read_source(spark, str(tmp_path), "agents")


def test_merging_a_null_key_twice_adds_it_once(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    delta = spark.createDataFrame([(None, "b"), (1, "c")], "k int, v string")
    once = merge_upsert(target, delta, ["k"])
    assert sorted(merge_upsert(once, delta, ["k"]).collect(), key=str) == sorted(once.collect(), key=str)
    assert once.count() == 2


def test_look_back_reads_late_rows_again(spark):
    target = spark.sql("select timestamp_ntz'2024-01-02 00:00:00' as t")
    late = spark.sql("select timestamp_ntz'2024-01-01 12:00:00' as t union all select timestamp_ntz'2023-12-01 00:00:00'")
    assert newer_than_mark(late, target, "t").count() == 0
    assert newer_than_mark(late, target, "t", look_back=dt.timedelta(days=1)).count() == 1


@pytest.mark.parametrize("change, stays", [
    ({}, True), ({"id_num_acd": None}, True), ({"id_num_acd": None, "ds_origin": " "}, False),
    ({"channel_cdm": None}, False), ({"source_cdm": " "}, False), ({"id_easy_code": 0}, False), ({"id_easy_code": None}, False),
    ({"id_num_acd": leads.LEADS.excluded_acd_ids[0]}, False),
    ({"channel_cdm": leads.LEADS.recall_pattern.replace("%", "")}, False),
])
def test_each_condition_of_a_qualified_lead(spark, change, stays):
    lead = dict(id_num_acd=7, ds_origin="WEB", channel_cdm="Online", source_cdm="Search", id_easy_code=5) | change
    frame = spark.createDataFrame([tuple(lead.values())], "id_num_acd long, ds_origin string, channel_cdm string, "
                                                          "source_cdm string, id_easy_code long")
    assert leads.qualify(frame).count() == int(stays)
