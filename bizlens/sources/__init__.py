"""Table sources and result sinks."""

from bizlens.sources.tables import SCHEMAS, SchemaError, Tables, read_table, require_columns

__all__ = ["SCHEMAS", "SchemaError", "Tables", "read_table", "require_columns"]
