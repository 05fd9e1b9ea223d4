"""Sources (schema-checked reads), sinks (partition writes) and incremental rules."""

from .schemas import ROW_IDS, SCHEMAS
from .tables import ErpTables, SchemaMismatch, check_schema, distinct_rows, read_table

__all__ = ["ROW_IDS", "SCHEMAS", "ErpTables", "SchemaMismatch", "check_schema",
           "distinct_rows", "read_table"]
