"""Readers for the stored tables and spreadsheet exports; writers for outputs."""

from seatplan.sources.grid import grid_scan
from seatplan.sources.sinks import overwrite_table, restore_table, staged_replace, write_csv_snapshot
from seatplan.sources.tables import read_table, read_tables, table_path

__all__ = [
    "grid_scan",
    "overwrite_table",
    "read_table",
    "read_tables",
    "restore_table",
    "staged_replace",
    "table_path",
    "write_csv_snapshot",
]
