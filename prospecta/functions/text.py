"""Text normalisation and pattern tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Outer spaces removed (tabs and inner spaces kept)."""
    return F.trim(_col(c))


def clean_upper(c) -> Column:
    """Upper-cased with outer spaces removed."""
    return F.trim(F.upper(_col(c)))


def is_blank(c) -> Column:
    """NULL, empty or only spaces."""
    return F.trim(F.coalesce(_col(c), F.lit(""))) == ""


def not_blank(c) -> Column:
    """Neither NULL, empty nor only spaces."""
    return ~is_blank(c)


def like_any(c, patterns: Iterable[str]) -> Column:
    """SQL LIKE against any of the patterns (``_`` one char, ``%`` a run).

    NULL input gives NULL, so a bare negation keeps three-valued logic.
    """
    col = _col(c)
    result = None
    for p in patterns:
        test = col.like(p)
        result = test if result is None else (result | test)
    return result if result is not None else F.lit(False)
