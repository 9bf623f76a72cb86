"""Table schemas, loading, ingestion and writers."""

from tablero.sources.schemas import KEYS, MONEY, REFERENCES, SCHEMAS
from tablero.sources.tables import Tables, read_table

__all__ = ["KEYS", "MONEY", "REFERENCES", "SCHEMAS", "Tables", "read_table"]
