"""Single-step table operations the purchase reports are built from.

Each is a DataFrame call or two, kept as a named, tested function because
users compose them into their own reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.arrays import has_all
from tillroll.functions.prices import parse_price
from tillroll.operators.joins import enrich, join_smaller_broadcast, looked_up
from tillroll.operators.ranking import preview, top_per_group, with_rank
from tillroll.operators.sequences import PURCHASE_ORDER, purchase_chunks, with_next
from tillroll.operators.sets import item_sets
from tillroll.plans.common import BUDS, CATALOG_CTE, PHONE, WATCH, catalog_prices, purchase_counts, spend_per_customer
from tillroll.plans.purchases import high_value_customers, high_value_sql

# --- projections and derived columns ---------------------------------------


def project_columns(df: DataFrame, columns: Sequence[str] = ("transaction_id", "customer_id", "product_name")) -> DataFrame:
    """Keep ``columns`` in the given order; naming a column the table lacks is an error."""
    return df.select(*columns)


PROJECT_COLUMNS_SQL = "SELECT transaction_id, customer_id, product_name FROM transactions"


def derive_and_drop(transactions: DataFrame) -> DataFrame:
    """Add ``purchase_year`` (calendar year of the purchase day) and drop the arrival time."""
    return transactions.withColumn("purchase_year", F.year("transaction_date")).drop("received_at")


DERIVE_AND_DROP_SQL = """
SELECT transaction_id, customer_id, product_name, transaction_date,
       CAST(year(transaction_date) AS INTEGER) AS purchase_year
FROM transactions
"""

# --- filters ---------------------------------------------------------------


def filter_equalities(transactions: DataFrame, product: str = PHONE, customer_id: int = 1000000) -> DataFrame:
    """Rows whose product name and customer id both equal the given values (null never matches)."""
    return transactions.where((F.col("product_name") == F.lit(product)) & (F.col("customer_id") == F.lit(customer_id)))


FILTER_EQUALITIES_SQL = f"SELECT * FROM transactions WHERE product_name = '{PHONE}' AND customer_id = 1000000"


def filter_having(transactions: DataFrame, threshold: int = 100) -> DataFrame:
    """``(customer_id, n)`` for customer ids (null included) with strictly more than ``threshold`` rows."""
    return (
        transactions.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(threshold))
    )


FILTER_HAVING_SQL = "SELECT customer_id, count(*) AS n FROM transactions GROUP BY customer_id HAVING count(*) > 100"

# --- joins -----------------------------------------------------------------


def join_inner(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every transaction of a known customer with the customer's name and location.

    Spark broadcasts a short customer list; a long one is looked up in parts,
    so that the purchases of a customer with many are never sorted.
    """
    return transactions.join(looked_up(customers), "customer_id").select(
        "customer_id", "transaction_id", "product_name", "transaction_date", "customer_name", "location"
    )


JOIN_INNER_SQL = """
SELECT t.customer_id, t.transaction_id, t.product_name, t.transaction_date, c.customer_name, c.location
FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
"""


def join_broadcast(transactions: DataFrame, customers: DataFrame, product: str = BUDS) -> DataFrame:
    """``(transaction_id, customer_name)`` of purchases of ``product``, joined with the smaller side broadcast.

    A smaller side of many rows is broadcast slice by slice.
    """
    purchases = transactions.where(F.col("product_name") == F.lit(product)).select("transaction_id", "customer_id")
    names = customers.select("customer_id", "customer_name")
    return join_smaller_broadcast(purchases, names, "customer_id").select("transaction_id", "customer_name")


JOIN_BROADCAST_SQL = f"""
SELECT t.transaction_id, c.customer_name
FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
WHERE t.product_name = '{BUDS}'
"""


def join_price_lookup(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase with its catalogue entry, matched on exact product name; both name columns kept."""
    t, p = transactions.alias("t"), products.alias("p")
    return t.join(p, F.col("t.product_name") == F.col("p.product_name"), "inner").select(
        F.col("t.transaction_id"),
        F.col("t.customer_id"),
        F.col("t.product_name"),
        F.col("p.product_name").alias("catalog_name"),
        F.col("p.product_id"),
        F.col("p.price").alias("price_text"),
    )


JOIN_PRICE_LOOKUP_SQL = """
SELECT t.transaction_id, t.customer_id, t.product_name, p.product_name AS catalog_name,
       p.product_id, p.price AS price_text
FROM transactions t JOIN products p ON t.product_name = p.product_name
"""


def join_left_enrich(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buying customer ids with name and location added where missing; unknown ids keep nulls."""
    ids = transactions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return enrich(ids, customers, "customer_id", ["customer_name", "location"]).select(
        "customer_id", "customer_name", "location"
    )


JOIN_LEFT_ENRICH_SQL = """
SELECT i.customer_id, c.customer_name, c.location
FROM (SELECT DISTINCT customer_id FROM transactions WHERE customer_id IS NOT NULL) i
LEFT JOIN customers c ON c.customer_id = i.customer_id
"""

# --- aggregates ------------------------------------------------------------


def agg_product_set(transactions: DataFrame) -> DataFrame:
    """``(customer_id, products)``: each customer id's (null included) sorted distinct products."""
    return item_sets(transactions.select("customer_id", "product_name"))


AGG_PRODUCT_SET_SQL = """
SELECT customer_id,
       coalesce(list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)), []::VARCHAR[]) AS products
FROM transactions GROUP BY customer_id
"""


def agg_total_spend(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """``(customer_id, total, n_lines)`` over catalogued purchases, null customer id included."""
    return spend_per_customer(transactions, products, include_null_customer=True)


AGG_TOTAL_SPEND_SQL = f"""
WITH {CATALOG_CTE}
SELECT t.customer_id, CAST(sum(p.price) AS DECIMAL(28,2)) AS total, count(*) AS n_lines
FROM transactions t JOIN catalog p ON t.product_name = p.product_name
GROUP BY t.customer_id
"""


def agg_purchase_count(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """``(location, product_name, n)``: joined purchases per location and product."""
    return purchase_counts(transactions, customers).select("location", "product_name", "n")


AGG_PURCHASE_COUNT_SQL = """
SELECT c.location, t.product_name, count(*) AS n
FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
GROUP BY c.location, t.product_name
"""

# --- windows and top-k -----------------------------------------------------


def window_next_purchase(transactions: DataFrame, *, split_rows: int | None = None) -> DataFrame:
    """Every transaction with ``next_product_name``, the product of the same customer id's next purchase."""
    kwargs = {} if split_rows is None else {"split_rows": split_rows}
    return with_next(transactions, "customer_id", PURCHASE_ORDER, ["product_name"], chunk=purchase_chunks(), **kwargs)


WINDOW_NEXT_PURCHASE_SQL = """
SELECT *, lead(product_name) OVER (PARTITION BY customer_id
           ORDER BY transaction_date ASC NULLS FIRST, transaction_id, received_at, product_name ASC NULLS FIRST) AS next_product_name
FROM transactions
"""


def window_rank(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase counts per location and product with ``rank`` by count within the location."""
    return with_rank(purchase_counts(transactions, customers), "location", F.col("n").desc()).select(
        "location", "product_name", "n", "rank"
    )


WINDOW_RANK_SQL = """
SELECT location, product_name, n, CAST(rank() OVER (PARTITION BY location ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT c.location, t.product_name, count(*) AS n
      FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
      GROUP BY c.location, t.product_name)
"""


def top_products_per_location(transactions: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """``(location, product_name, n)`` ranked at most ``k`` by purchase count, ties at the cut kept."""
    return top_per_group(purchase_counts(transactions, customers), "location", F.col("n").desc(), k).select(
        "location", "product_name", "n"
    )


TOP_PER_GROUP_SQL = """
SELECT location, product_name, n
FROM (SELECT c.location, t.product_name, count(*) AS n,
             rank() OVER (PARTITION BY c.location ORDER BY count(*) DESC) AS r
      FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
      GROUP BY c.location, t.product_name)
WHERE r <= 3
"""


def preview_rows(transactions: DataFrame, customers: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` high-value customers by spend (descending), then id, then name (nulls first)."""
    hv = high_value_customers(transactions, customers, products)
    return preview(
        hv,
        [F.col("total_spent").desc(), F.col("customer_id").asc(), F.col("customer_name").asc_nulls_first()],
        n,
    )


PREVIEW_ROWS_SQL = (
    "SELECT * FROM (" + high_value_sql(1000) + ") h ORDER BY total_spent DESC, customer_id, customer_name NULLS FIRST LIMIT 20"
)


def array_has_all(transactions: DataFrame, required: Sequence[str] = (PHONE, BUDS, WATCH)) -> DataFrame:
    """``(customer_id, has_all)``: whether each customer id's product set holds every required name."""
    sets = agg_product_set(transactions)
    return sets.select("customer_id", has_all("products", [F.lit(r) for r in required]).alias("has_all"))


ARRAY_HAS_ALL_SQL = f"""
SELECT customer_id,
       coalesce(bool_or(product_name = '{PHONE}'), false)
   AND coalesce(bool_or(product_name = '{BUDS}'), false)
   AND coalesce(bool_or(product_name = '{WATCH}'), false) AS has_all
FROM transactions GROUP BY customer_id
"""

# --- typing ----------------------------------------------------------------

REQUIRE_COLUMNS_SQL = """
SELECT r.table_name, r.column_name, c.column_name IS NOT NULL AS present
FROM (VALUES ('transactions', 'transaction_id'), ('transactions', 'customer_id'), ('transactions', 'product_name'),
             ('transactions', 'transaction_date'), ('customers', 'customer_id'), ('customers', 'customer_name'),
             ('customers', 'location'), ('products', 'product_name'), ('products', 'price')) r(table_name, column_name)
LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
"""


def cast_numeric_text(products: DataFrame, *, strict: bool = False) -> DataFrame:
    """``(product_id, price_text, price)``: the catalogue price text and its decimal under the price rule."""
    return products.select(
        "product_id", F.col("price").alias("price_text"), parse_price("price", strict=strict).alias("price")
    )


CAST_NUMERIC_TEXT_SQL = f"""
WITH {CATALOG_CTE}
SELECT p.product_id, p.price AS price_text, c.price
FROM products p JOIN catalog c ON c.product_id = p.product_id
"""
