"""Readers and writers: raw tables, CSV folders and saved catalog pages."""

from reelmetrics.sources.raw import RAW_TABLES, read_raw, read_raw_tables
from reelmetrics.sources.specs import SPECS, TableSpec

__all__ = ["RAW_TABLES", "SPECS", "TableSpec", "read_raw", "read_raw_tables"]
