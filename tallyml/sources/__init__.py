"""Readers and writers: parquet tables, text lines, raw record files."""

from tallyml.sources.tables import read_table, write_table
from tallyml.sources.lines import read_lines, text_lines

__all__ = ["read_table", "write_table", "read_lines", "text_lines"]
