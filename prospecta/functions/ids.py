"""Identifier parsing: text ids that may be padded, fractional or junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c) -> Column:
    """Text read as a number rounded half away from zero, as a long.

    Outer spaces are removed first. Empty, non-numeric or out-of-range text
    gives NULL: ``'7'`` and ``' 7 '`` give 7, ``'12.5'`` gives 13.
    Decimal(38,0) rounds half up (away from zero) on the way in; a direct
    cast to bigint would reject the fraction instead.
    """
    as_decimal = F.trim(_col(c).cast("string")).try_cast("decimal(38,0)")
    return as_decimal.try_cast("bigint")


def parse_whole_number(c) -> Column:
    """Text that, with outer spaces removed, is a whole number; else NULL.

    ``' 12 '`` gives 12; ``'A12'``, ``'1.5'`` and ``''`` give NULL.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def numeric_text(c) -> Column:
    """Numeric reading of any value through its text form (see parse_id)."""
    return parse_id(_col(c).cast("string"))
