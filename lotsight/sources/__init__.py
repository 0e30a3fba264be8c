"""Table sources and sinks: schema-checked readers, ingest jobs and a versioned store."""

from lotsight.sources.store import TableStore, update_only, upsert
from lotsight.sources.tables import SCHEMA_DDL, read_table, schema_of

__all__ = ["SCHEMA_DDL", "TableStore", "read_table", "schema_of", "update_only", "upsert"]
