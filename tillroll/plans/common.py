"""Pieces shared by the analyses: catalogue prices and purchase counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.prices import as_price

# The catalogue price rule in DuckDB SQL, for the statements of what each analysis returns.
PRICE_SQL = r"TRY_CAST(NULLIF(regexp_extract(price, '^\s*([0-9]+(?:\.[0-9]{1,2})?)\s*$', 1), '') AS DECIMAL(18,2))"

# Catalogue rows with parsed prices, as a DuckDB common table expression.
CATALOG_CTE = f"catalog AS (SELECT product_id, product_name, category, {PRICE_SQL} AS price FROM products)"

# Default products of the purchase questions.
PHONE = "Orbit Phone 7"
BUDS = "Orbit Buds 2"
BOOK = "Orbit Book 14"
WATCH = "Orbit Watch S"
CHARGER = "Orbit Charger 30W"


def catalog_prices(products: DataFrame) -> DataFrame:
    """``(product_name, price)`` per catalogue row, price as DECIMAL(18,2) under the price rule."""
    dtype = dict(products.dtypes)["price"]
    return products.select("product_name", as_price("price", dtype).alias("price"))


def known_buyers(transactions: DataFrame) -> DataFrame:
    """Transactions with a customer id (null ids never match a customer)."""
    return transactions.where(F.col("customer_id").isNotNull())


def priced_purchases(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions joined to the catalogue on exact product name, one row per match, with ``price``.

    The catalogue is a fixed-size dimension, so Spark broadcasts it by its
    size estimate; uncatalogued names drop out and a name listed twice
    matches twice.
    """
    return transactions.join(catalog_prices(products), "product_name")


def spend_per_customer(transactions: DataFrame, products: DataFrame, *, include_null_customer: bool = False) -> DataFrame:
    """``(customer_id, total, n_lines)`` over priced purchases.

    ``total`` is DECIMAL(28,2), null when every matched price is null.  The
    sum is combined map-side, so a customer with many purchases costs one
    partial row per task.
    """
    tx = transactions if include_null_customer else known_buyers(transactions)
    return (
        priced_purchases(tx.select("customer_id", "product_name"), products)
        .groupBy("customer_id")
        .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_lines"))
    )


def purchase_counts(transactions: DataFrame, customers: DataFrame, by: str = "location") -> DataFrame:
    """``(by, product_name, n)``: joined transaction rows per customer attribute and product.

    Purchases are first counted per (customer, product), which collapses a
    heavy customer to one row per product before the customer join; a
    customer listed twice then adds its counts once per listing.
    """
    per_customer = (
        known_buyers(transactions)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_customer.join(customers.select("customer_id", by), "customer_id")
        .groupBy(by, "product_name")
        .agg(F.sum("n").alias("n"))
    )
