"""Build small frames in the declared source schemas from partial rows."""

from __future__ import annotations

import datetime as dt
import itertools

from prospecta.sources import SCHEMAS

_ids = itertools.count(1)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    full = []
    for r in rows:
        r = dict(r)
        if table == "crm_events":
            r.setdefault("event_id", next(_ids))
            r.setdefault("opportunity_id", "OPP")
            r.setdefault("unique_intender_id", "UI")
            r.setdefault("status_name", r.get("event_kind"))
            r.setdefault("creation_datetime", dt.datetime(2023, 1, 1))
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def t(day: int, hour: int = 12, minute: int = 0, second: int = 0, month: int = 3, year: int = 2023):
    return dt.datetime(year, month, day, hour, minute, second)
