"""Declared source schemas and schema-checked readers."""

from prospecta.sources.schemas import SCHEMAS, LOAD_STAMPED, KEYS
from prospecta.sources.catalog import SchemaMismatch, SourceTables, read_source, source_path

__all__ = ["SCHEMAS", "LOAD_STAMPED", "KEYS", "SourceTables", "read_source",
           "source_path", "SchemaMismatch"]
