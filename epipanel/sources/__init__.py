"""Input tables: declared schemas and readers."""

from epipanel.sources.schemas import SCHEMAS
from epipanel.sources.tables import Tables, read_table, table_path, tables

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path", "tables"]
