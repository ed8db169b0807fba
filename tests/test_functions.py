"""Column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt


from prospecta.functions import (
    json_text, load_stamp, madrid_from_utc, parse_id, parse_iso_timestamp, parse_whole_number,
    seconds_crossed,
)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_id_rounds_half_away_and_rejects_junk(spark):
    # Made-up ids, including deliberately malformed ones.
    got = _one(spark, ["7", " 7 ", "12.5", "-12.5", "x", "", None, "PRS-1", "99999999999999999999999"],
               "v string", parse_id("v"))
    assert got == [7, 7, 13, -13, None, None, None, None, None]


def test_whole_number_only(spark):
    got = _one(spark, [" 12 ", "A12", "1.5", "", None, "007"], "v string", parse_whole_number("v"))
    assert got == [12, None, None, None, None, 7]


def test_json_text_paths(spark):
    # Made-up documents for the test, some deliberately broken or truncated.
    docs = ['{"ownerUserId":"X","costCenter":89}', '{"ownerUserId":null}', "", "{bad",
            '{"ownerUserId":"X","costCen', None, '{"OwnerUserId":"Y"}', '{"a":{"id":123}}']
    owners = _one(spark, docs, "v string", json_text("v", "$.ownerUserId"))
    assert owners == ["X", None, None, None, None, None, None, None]
    assert _one(spark, docs, "v string", json_text("v", "$.costCenter"))[0] == "89"
    assert _one(spark, docs, "v string", json_text("v", "$.a.id"))[-1] == "123"


def test_load_stamp(spark):
    got = _one(spark, ["20240101123045999", "2024010112", None, "NaN", "20241301000000"], "v string",
               load_stamp("v"))
    assert got == [dt.datetime(2024, 1, 1, 12, 30, 45), None, None, None, None]


def test_iso_visit_time(spark):
    got = _one(spark, ["2023-04-17 10:14:50", "2023-04-17T10:14:50.123", "2023-04-17",
                       "17/04/2023", "1681726490", "", None], "v string", parse_iso_timestamp("v"))
    assert got[:3] == [dt.datetime(2023, 4, 17, 10, 14, 50), dt.datetime(2023, 4, 17, 10, 14, 50, 123000),
                       dt.datetime(2023, 4, 17)]
    assert got[3:] == [None] * 4


def test_madrid_conversion_runs_backwards_in_autumn(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 27, 0, 45),), (dt.datetime(2024, 10, 27, 1, 15),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(madrid_from_utc("t")).collect()]
    assert got == [dt.datetime(2024, 10, 27, 2, 45), dt.datetime(2024, 10, 27, 2, 15)]


def test_seconds_crossed_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
                                (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 0, 999999))],
                               "a timestamp, b timestamp")
    assert [r[0] for r in df.select(seconds_crossed("a", "b")).collect()] == [1, 0]


def test_zone_less_values_ignore_the_session_zone(spark):
    from prospecta.functions.time import micros_between
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        # 02:30 on 2024-03-31 does not exist in Madrid; zone-less values keep it.
        got = _one(spark, ["20240331023000"], "v string", load_stamp("v"))
        assert got == [dt.datetime(2024, 3, 31, 2, 30)]
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 3, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(micros_between("a", "b")).first()[0] == 7_200_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
