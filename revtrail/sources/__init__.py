"""Declared schemas, table readers, export ingestion and the versioned sink."""

from revtrail.sources.schemas import EXPORT_RENAMES, SOURCES, export_schema
from revtrail.sources.sinks import (
    current_version,
    publish_table,
    read_published,
    run_folder,
    workspace,
)
from revtrail.sources.tables import conform, read_source, read_sources, source_path

__all__ = [
    "EXPORT_RENAMES",
    "SOURCES",
    "conform",
    "current_version",
    "export_schema",
    "publish_table",
    "read_published",
    "read_source",
    "read_sources",
    "run_folder",
    "source_path",
    "workspace",
]
