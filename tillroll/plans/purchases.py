"""The purchase questions: sequences, baskets, spend and local best-sellers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_per_group
from tillroll.operators.sequences import PURCHASE_ORDER, purchase_chunks, with_next
from tillroll.plans.common import BOOK, BUDS, CATALOG_CTE, PHONE, known_buyers, purchase_counts, spend_per_customer


def purchase_sequence(transactions: DataFrame, columns: Sequence[str] = ("product_name",), *, split_rows: int | None = None) -> DataFrame:
    """Transactions of known customers, each with ``next_<c>`` from the customer's next purchase.

    Order: purchase day (unknown days first), transaction id, arrival time
    (where the table has one), product name.
    Heavy customers are processed in parallel chunks (see ``with_next``).
    """
    kwargs = {} if split_rows is None else {"split_rows": split_rows}
    return with_next(
        known_buyers(transactions),
        "customer_id",
        [c for c in PURCHASE_ORDER if c in transactions.columns],
        list(columns),
        chunk=purchase_chunks(),
        **kwargs,
    )


def bought_next(
    transactions: DataFrame,
    customers: DataFrame,
    first: str = PHONE,
    then: str = BUDS,
    *,
    split_rows: int | None = None,
) -> DataFrame:
    """``(transaction_id, customer_name)`` of every purchase of ``first`` whose customer's next purchase is ``then``.

    Names compare as exact text.  There is no time limit between the two
    purchases, a customer can match many times, and a customer listed twice
    gives two rows.  Products are not filtered before the sequence is built,
    since that would change which purchase comes next.
    """
    seq = purchase_sequence(
        transactions.select("customer_id", *[c for c in PURCHASE_ORDER if c in transactions.columns]),
        split_rows=split_rows,
    )
    hits = seq.where((F.col("product_name") == F.lit(first)) & (F.col("next_product_name") == F.lit(then)))
    return hits.select("transaction_id", "customer_id").join(
        customers.select("customer_id", "customer_name"), "customer_id"
    ).select("transaction_id", "customer_name")


BOUGHT_NEXT_SQL = f"""
SELECT t.transaction_id, c.customer_name
FROM (SELECT transaction_id, customer_id, product_name,
             lead(product_name) OVER (PARTITION BY customer_id
                 ORDER BY transaction_date ASC NULLS FIRST, transaction_id, received_at, product_name ASC NULLS FIRST) AS next_product_name
      FROM transactions WHERE customer_id IS NOT NULL) t
JOIN customers c ON c.customer_id = t.customer_id
WHERE t.product_name = '{PHONE}' AND t.next_product_name = '{BUDS}'
"""


def bought_all(transactions: DataFrame, customers: DataFrame, required: Sequence[str] = (PHONE, BOOK)) -> DataFrame:
    """``(customer_id, customer_name, products)`` of customers whose products include every ``required`` name.

    ``products`` is the customer's whole set of distinct products, sorted by
    code point.  Order and counts of purchases do not matter.  Purchases are
    first reduced to distinct (customer, product) pairs, combined map-side
    and shuffled by the pair, so a heavy customer is spread out; the list
    and the required-product tests are then built in one aggregation.
    """
    pairs = (
        known_buyers(transactions)
        .where(F.col("product_name").isNotNull())
        .select("customer_id", "product_name")
        .distinct()
    )
    flags = [F.max((F.col("product_name") == F.lit(r)).cast("int")).alias(f"_has{i}") for i, r in enumerate(required)]
    sets = pairs.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_name")).alias("products"), *flags)
    qualified = sets
    for i in range(len(required)):
        qualified = qualified.where(F.col(f"_has{i}") == 1)
    return qualified.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "products"
    )


BOUGHT_ALL_SQL = f"""
SELECT b.customer_id, c.customer_name, b.products
FROM (SELECT customer_id,
             list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)) AS products
      FROM transactions WHERE customer_id IS NOT NULL
      GROUP BY customer_id
      HAVING bool_or(product_name = '{PHONE}') AND bool_or(product_name = '{BOOK}')) b
JOIN customers c ON c.customer_id = b.customer_id
"""


def high_value_customers(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    threshold: float = 1000,
    *,
    with_location: bool = False,
) -> DataFrame:
    """``(customer_id, customer_name, total_spent)`` of customers whose catalogue spend exceeds ``threshold``.

    Each purchase is one unit at its catalogue price; uncatalogued purchases
    and null prices add nothing, and a customer with no priced purchase has
    no total.  Spend is summed per customer before the customer join, so
    the join sees one row per customer.  ``with_location`` adds the location
    of the same customer row that gives the name.
    """
    spend = spend_per_customer(transactions, products).where(F.col("total") > F.lit(threshold))
    columns = ["customer_id", "customer_name"] + (["location"] if with_location else [])
    out = spend.join(customers.select(*columns), "customer_id")
    return out.select(
        "customer_id", "customer_name", F.col("total").alias("total_spent"), *(["location"] if with_location else [])
    )


def high_value_sql(threshold: float = 1000, with_location: bool = False) -> str:
    location = ", c.location" if with_location else ""
    return f"""
WITH {CATALOG_CTE}
SELECT s.customer_id, c.customer_name, CAST(s.total AS DECIMAL(28,2)) AS total_spent{location}
FROM (SELECT t.customer_id, sum(p.price) AS total
      FROM transactions t JOIN catalog p ON t.product_name = p.product_name
      WHERE t.customer_id IS NOT NULL
      GROUP BY t.customer_id) s
JOIN customers c ON c.customer_id = s.customer_id
WHERE s.total > {threshold}
"""


HIGH_VALUE_CUSTOMERS_SQL = high_value_sql(1000)


def top_products_by_location(transactions: DataFrame, customers: DataFrame, k: int = 1) -> DataFrame:
    """``(location, product_name, count)``: each location's most bought products, all ties kept.

    Counts transactions (not buyers); a null location and a null product
    are groups of their own; locations without purchases are absent.
    """
    counts = purchase_counts(transactions, customers)
    best = top_per_group(counts, "location", F.col("n").desc(), k)
    return best.select("location", "product_name", F.col("n").alias("count"))


TOP_PRODUCTS_BY_LOCATION_SQL = """
SELECT location, product_name, n AS count
FROM (SELECT c.location, t.product_name, count(*) AS n,
             rank() OVER (PARTITION BY c.location ORDER BY count(*) DESC) AS place
      FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
      GROUP BY c.location, t.product_name) r
WHERE place = 1
"""


def bought_later(transactions: DataFrame, customers: DataFrame, first: str = PHONE, then: str = BOOK) -> DataFrame:
    """``(customer_id, customer_name)`` of customers whose earliest ``first`` purchase is on an earlier day than their latest ``then`` purchase.

    Only rows of the two products with known days are read (the filter
    reaches the Parquet scan); same-day pairs do not count.
    """
    rows = known_buyers(transactions).where(
        F.col("product_name").isin(first, then) & F.col("transaction_date").isNotNull()
    )
    per_customer = rows.groupBy("customer_id").agg(
        F.min(F.when(F.col("product_name") == first, F.col("transaction_date"))).alias("_first"),
        F.max(F.when(F.col("product_name") == then, F.col("transaction_date"))).alias("_then"),
    )
    qualified = per_customer.where(F.col("_first") < F.col("_then")).select("customer_id")
    return qualified.join(customers.select("customer_id", "customer_name"), "customer_id")


BOUGHT_LATER_SQL = f"""
SELECT b.customer_id, c.customer_name
FROM (SELECT customer_id FROM transactions
      WHERE customer_id IS NOT NULL
      GROUP BY customer_id
      HAVING min(transaction_date) FILTER (WHERE product_name = '{PHONE}')
           < max(transaction_date) FILTER (WHERE product_name = '{BOOK}')) b
JOIN customers c ON c.customer_id = b.customer_id
"""
