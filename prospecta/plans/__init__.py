"""Business jobs composed from the general operators.

Each public job takes a ``SparkSession`` and the folder holding the source
tables and returns a lazy DataFrame; the building blocks below the jobs
take and return DataFrames only.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like
    the source tables; used to test the Spark job against an independent
    formulation."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
