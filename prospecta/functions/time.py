"""Time expressions: zone conversion, compact load stamps, text timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "Europe/Madrid"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def madrid_from_utc(c, zone: str = BUSINESS_ZONE) -> Column:
    """Zone-less UTC wall time converted to zone-less local wall time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def load_stamp(c) -> Column:
    """First 14 characters of a load stamp read as ``yyyyMMddHHmmss``.

    NULL, short or unparsable stamps give NULL.
    """
    head = F.left(_col(c), F.lit(14))

    def part(start: int, n: int) -> Column:
        return F.substring(head, start, n).cast("int")

    # Built field by field as a zone-less value, so the session time zone
    # (and its daylight-saving gaps) never shifts the stamp.
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                     part(11, 2), part(13, 2))
    return F.when(head.rlike(r"^[0-9]{14}$"), stamp)


def parse_iso_timestamp(c) -> Column:
    """``yyyy-MM-dd`` optionally followed by space or T and ``HH:mm:ss[.f]``.

    Anything else (epoch digits, ``dd/mm/yyyy``, ``''``) gives NULL.
    """
    s = _col(c)
    return F.when(s.rlike(ISO_TIMESTAMP), s.try_cast("timestamp_ntz"))


def seconds_crossed(start, end) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    0.9 s to 1.1 s counts 1, unlike ``timestampdiff`` which counts elapsed
    whole seconds.
    """
    return (F.floor(F.unix_micros(_col(end)) / 1_000_000)
            - F.floor(F.unix_micros(_col(start)) / 1_000_000)).cast("bigint")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` for zone-less timestamps,
    independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def first_of_month(c) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def add_days_keep_time(c, days: int) -> Column:
    """Adds whole days and keeps the time of day."""
    return F.timestamp_add("DAY", F.lit(days), _col(c))
