"""Readers for the operational tables: Parquet folders and a JDBC database."""

from oddsmith.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
