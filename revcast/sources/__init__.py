"""Typed reads of the raw tables and atomic writes of derived tables."""

from revcast.sources.readers import (
    has_source,
    read_source,
    read_sources,
    scan_table,
    source_path,
)
from revcast.sources.schemas import SOURCE_SCHEMAS
from revcast.sources.tables import claim_version, register_external_table, write_partitions, write_table

__all__ = [
    "SOURCE_SCHEMAS",
    "claim_version",
    "has_source",
    "read_source",
    "read_sources",
    "register_external_table",
    "source_path",
    "write_partitions",
    "write_table",
]
