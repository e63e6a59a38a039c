"""Scans of the raw tables and lookups, and the sinks that publish results."""

from commerce_marts.sources.raw import RAW_SCHEMAS, SOURCE_NAMES, RawTables, read_source, table_path

__all__ = ["RAW_SCHEMAS", "SOURCE_NAMES", "RawTables", "read_source", "table_path"]
