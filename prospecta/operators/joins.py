"""Join operators: effective-dated lookups, allow-lists, look-back matches.

Which side of a join is broadcast is left to Spark: adaptive execution knows
each side's size in bytes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_force(at: Column, start: Column, end: Column) -> Column:
    """``start <= date(at) <= end``, both inclusive. A NULL bound or NULL
    time never matches."""
    day = F.to_date(at)
    return (start <= day) & (day <= end)


def effective_join(fact: DataFrame, dim: DataFrame, on: Column, at: Column,
                   start: Column, end: Column, how: str = "left") -> DataFrame:
    """Key match plus validity period. Overlapping periods multiply rows.

    ``on`` is the equality part, so Spark plans a hash join with the date
    range as a residual filter instead of a nested loop.
    """
    return fact.join(dim, on & in_force(at, start, end), how)
