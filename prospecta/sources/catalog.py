"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prospecta.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source's stored schema differs from the declared one."""


def source_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _check(name: str, stored: StructType, declared: StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored_types:
            problems.append(f"missing column {f.name}")
        elif stored_types[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored_types[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Scan one declared table from ``root`` with its declared schema.

    With ``check`` the stored footer schema is compared with the
    declaration first (a metadata read, no data scan), so a drifted source
    fails fast instead of yielding silently wrong columns. Columns outside
    the declaration are ignored. The scan itself is lazy: Catalyst prunes
    columns and pushes filters into it.
    """
    declared = SCHEMAS[name]
    path = source_path(root, name)
    if check:
        _check(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class SourceTables(dict):
    """The declared tables of a folder by name, each read when it is first asked
    for. Tables given by name take the place of stored ones."""

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        super().__init__(given)
        self.spark, self.root = spark, root

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_source(self.spark, self.root, name)
        return self[name]

    def replaced(self, **given: DataFrame) -> "SourceTables":
        """The same tables, but for those given."""
        return SourceTables(self.spark, self.root, **{**self, **given})
