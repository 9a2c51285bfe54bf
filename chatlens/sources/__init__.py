"""Typed sources and sinks for the chat tables and logs."""

from chatlens.sources.schemas import TABLES
from chatlens.sources.tables import distinct_log, read_table, read_tables, write_table, written

__all__ = ["TABLES", "distinct_log", "read_table", "read_tables", "write_table", "written"]
