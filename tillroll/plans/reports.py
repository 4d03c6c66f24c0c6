"""Purchase reports for readers: each is worked out once, stored, shown and handed on from where it is stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import preview
from tillroll.plans.purchases import (
    BOUGHT_ALL_SQL,
    BOUGHT_NEXT_SQL,
    TOP_PRODUCTS_BY_LOCATION_SQL,
    bought_all,
    bought_next,
    top_products_by_location,
)
from tillroll.plans.storage import EXPORT_HIGH_VALUE_SQL, export_high_value
from tillroll.sinks.writers import write_table
from tillroll.sources.sales import SalesTables


def deliver(result: DataFrame, path: str, order: list[str], show_rows: int = 20) -> DataFrame:
    """Write a report's rows to the new folder ``path``, print the first ones by ``order`` and return the stored rows.

    Printing and all later uses read the stored rows, so the report's plan runs once.
    """
    write_table(result, path, format="parquet", mode="errorifexists")
    stored = result.sparkSession.read.schema(result.schema).parquet(path)
    if show_rows:
        preview(stored, [F.col(name).asc_nulls_first() for name in order], show_rows).show(show_rows, truncate=False)
    return stored


def bought_next_report(tables: SalesTables, path: str, show_rows: int = 20) -> DataFrame:
    """Purchases that the same customer's next purchase follows as wanted, by transaction."""
    return deliver(bought_next(tables.transactions, tables.customers), path, ["transaction_id", "customer_name"], show_rows)


def bought_all_report(tables: SalesTables, path: str, show_rows: int = 20) -> DataFrame:
    """Customers who bought all required products, by customer."""
    return deliver(bought_all(tables.transactions, tables.customers), path, ["customer_id", "customer_name"], show_rows)


def top_products_report(tables: SalesTables, path: str, show_rows: int = 20) -> DataFrame:
    """The best-selling products of each location, by location."""
    found = top_products_by_location(tables.transactions, tables.customers)
    return deliver(found, path, ["location", "product_name"], show_rows)


def report_suite(tables: SalesTables, path: str, export_path: str, show_rows: int = 20) -> DataFrame:
    """Run the purchase reports in order over one load and return ``(report, row_count)``.

    The reports are bought_next, bought_all, export_high_value (which replaces
    the folder ``export_path``) and top_products_by_location, each with default
    parameters.  The others are stored in new folders under ``path``, and their
    first rows are printed.  The first failing report stops the suite by raising.
    """
    runs: list[tuple[str, Callable[[], DataFrame]]] = [
        ("bought_next", lambda: bought_next_report(tables, f"{path}/bought_next", show_rows)),
        ("bought_all", lambda: bought_all_report(tables, f"{path}/bought_all", show_rows)),
        ("export_high_value", lambda: export_high_value(tables, export_path)),
        ("top_products_by_location", lambda: top_products_report(tables, f"{path}/top_products_by_location", show_rows)),
    ]
    counts = [(name, run().count()) for name, run in runs]
    return tables.transactions.sparkSession.createDataFrame(counts, "report string, row_count bigint")


REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("bought_next", BOUGHT_NEXT_SQL),
        ("bought_all", BOUGHT_ALL_SQL),
        ("export_high_value", EXPORT_HIGH_VALUE_SQL),
        ("top_products_by_location", TOP_PRODUCTS_BY_LOCATION_SQL),
    )
)
