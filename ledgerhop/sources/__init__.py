"""Reading table sets (Parquet folders or JDBC) and slicing large tables."""

from ledgerhop.sources.tables import (
    ERP_TABLES,
    list_table_names,
    load_table_set,
    read_table,
    scan_tables,
    table_path,
)
from ledgerhop.sources.ranges import extract_ranges, key_slices, write_key_slices

__all__ = [
    "ERP_TABLES",
    "extract_ranges",
    "key_slices",
    "list_table_names",
    "load_table_set",
    "read_table",
    "scan_tables",
    "table_path",
    "write_key_slices",
]
