"""Readers and writers for the farm tables."""

from paddock.sources.tables import TABLE_SCHEMAS, Tables, read_table

__all__ = ["TABLE_SCHEMAS", "Tables", "read_table"]
