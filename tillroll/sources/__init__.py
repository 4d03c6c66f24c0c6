"""Readers, typed schemas and the sales-table loader."""

from tillroll.sources.readers import FORMATS, FormatUnavailableError, read_table, read_csv_text
from tillroll.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    REQUIRED_COLUMNS,
    TRANSACTIONS,
    MissingColumnsError,
    column_presence,
    conform,
    require_columns,
)
from tillroll.sources.sales import SalesTables, load_sales_tables, read_stored_tables

__all__ = [
    "FORMATS",
    "FormatUnavailableError",
    "read_table",
    "read_csv_text",
    "CUSTOMERS",
    "PRODUCTS",
    "TRANSACTIONS",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "column_presence",
    "conform",
    "require_columns",
    "SalesTables",
    "load_sales_tables",
    "read_stored_tables",
]
