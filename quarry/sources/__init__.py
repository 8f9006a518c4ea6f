"""Readers and writers: parquet tables by name, CSV with declared schemas, file listings, web pages."""

from quarry.sources.tables import MissingSourceError, read_table, require_paths

__all__ = ["MissingSourceError", "read_table", "require_paths"]
