"""Table sources and sinks."""

from ledgerline.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
