"""Typed readers of the operational extracts and writers of warehouse tables."""

from gridvault.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from gridvault.sources.tables import GridSources, read_sources, read_table, write_table

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "GridSources", "read_sources", "read_table", "write_table"]
