"""Readers: files, text lines, catalog tables and literal rows."""

from quarry.sources.files import (from_rows, load_table, read_csv, read_json,
                                  read_lines, read_table)

__all__ = ["from_rows", "load_table", "read_csv", "read_json", "read_lines",
           "read_table"]
