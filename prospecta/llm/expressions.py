"""Column helpers shared by the operators that use Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A side of a join up to this size is sent to every executor; a larger one is shuffled.
BROADCAST_BYTES = 32 << 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row.

    Spark copies an expression to each place that names it, also into the
    lambda of ``transform``, where it would be computed for every element.
    """
    return F.transform(F.array(value), use)[0]


def positions(count: Column) -> Column:
    """0, 1, ... ``count - 1``; empty if ``count`` is 0 or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and every other letter as it is."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` consecutive entries of an array variable."""
    return F.transform(positions(F.size(words) - (size - 1)),
                       lambda i: F.xxhash64(F.lit(size), *[F.get(words, i + j) for j in range(size)]))


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark ``df``, a written table, for broadcast if its rows of about
    ``row_bytes`` fit ``BROADCAST_BYTES``; else leave the join to Spark."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
