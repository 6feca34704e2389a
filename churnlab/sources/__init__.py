"""Typed readers and writers for the job's tables, landing folders and text logs."""

from churnlab.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
