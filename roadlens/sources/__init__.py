"""Readers and writers: declared-schema input tables, text exports, workbooks,
saved API responses, CSV exports and versioned tables with merge and atomic
switch."""

from roadlens.sources.sinks import VersionedTable, write_csv
from roadlens.sources.tables import input_path, read_input, validate_input

__all__ = ["VersionedTable", "input_path", "read_input", "validate_input", "write_csv"]
