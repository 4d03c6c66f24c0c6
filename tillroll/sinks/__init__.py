"""The generic table writer."""

from tillroll.sinks.writers import CSV_WRITE_OPTIONS, write_table

__all__ = ["CSV_WRITE_OPTIONS", "write_table"]
