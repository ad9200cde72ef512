"""Readers and writers: Parquet tables, the schema registry, envelope streams."""

from eventlake.sources.tables import read_table, stream_table, table_path
from eventlake.sources.registry import Registry, read_registry

__all__ = ["read_table", "stream_table", "table_path", "Registry", "read_registry"]
