"""Readers and writers: declared-schema table scans, text folders and JSON reports."""

from loadcast.sources.tables import read_table, table_path, stream_table, scratch_path
from loadcast.sources.text import (
    write_text_table,
    read_text_table,
    read_load_csv,
    find_target_column,
    write_json_report,
)

__all__ = [
    "read_table", "table_path", "stream_table", "scratch_path", "write_text_table",
    "read_text_table", "read_load_csv", "find_target_column", "write_json_report",
]
