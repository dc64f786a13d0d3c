"""Readers for the delivered tables and for delimited text."""
from vitalis.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
]
