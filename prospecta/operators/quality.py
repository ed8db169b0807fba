"""Data-quality checks as report DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.functions.time import micros_between


def null_violations(df: DataFrame, tests: list[tuple[str, str]], kind_col: str) -> DataFrame:
    """NULL counts for (kind, column) tests over a multi-kind table, one pass.

    Each test counts rows of ``kind`` whose column is NULL. All counts come
    from a single aggregation, so the table is scanned once however many
    tests there are; every test gives a row even when nothing fails.
    """
    aggs = [F.count_if((F.col(kind_col) == kind) & F.col(column).isNull()).alias(f"t{i}")
            for i, (kind, column) in enumerate(tests)]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(kind).alias("event_kind"), F.lit(column).alias("column_name"),
                              F.col(f"t{i}").cast("bigint").alias("n_null"))
                     for i, (kind, column) in enumerate(tests)])
    return (counts.select(F.inline(rows))
                  .withColumn("passed", F.col("n_null") == 0))


def duplicate_keys(df: DataFrame, column: str, test_name: str) -> DataFrame:
    """Non-NULL values of ``column`` seen in more than one row."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("key_value"))
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .where(F.col("n_rows") > 1)
              .select(F.lit(test_name).alias("test_name"), "key_value", "n_rows"))


def freshness(loaded: DataFrame, now, warn_after_hours: float = 24.0) -> DataFrame:
    """Status per table from a (table_name, loaded_at) frame.

    ``warn`` when loaded_at is NULL or older than the limit; there is no
    error level.
    """
    age = micros_between(F.col("loaded_at"), F.lit(now).cast("timestamp_ntz")) / 3_600_000_000.0
    return (loaded.withColumn("age_hours", age.cast("double"))
                  .withColumn("status", F.when(F.col("loaded_at").isNull()
                                               | (F.col("age_hours") > warn_after_hours), "warn")
                                         .otherwise("pass"))
                  .select("table_name", "loaded_at", "age_hours", "status"))


def column_tests(df: DataFrame, model: str, not_null: list[str], unique: list[str]) -> DataFrame:
    """Declared column tests on one model, in one aggregation pass per
    unique column plus one for all not-null columns.

    ``n_failing`` counts NULL rows for not_null and repeated non-NULL values
    for unique; ``passed`` is n_failing = 0.
    """
    parts = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_failing"))
                         for c in not_null])
        parts.append(counts.select(F.inline(rows)).withColumn("test", F.lit("not_null")))
    for c in unique:
        dup = (df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_failing"))
                 .select(F.lit(c).alias("column_name"), "n_failing", F.lit("unique").alias("test")))
        parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(model).alias("model"), "column_name", "test", "n_failing",
                      (F.col("n_failing") == 0).alias("passed"))
