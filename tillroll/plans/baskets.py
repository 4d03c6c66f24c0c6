"""Purchase sequences and baskets: transitions, funnels, list completion and product pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.common import BUDS, CHARGER, PHONE, WATCH, known_buyers
from tillroll.plans.purchases import purchase_sequence

_LEAD = """lead({col}) OVER (PARTITION BY customer_id
             ORDER BY transaction_date ASC NULLS FIRST, transaction_id, received_at, product_name ASC NULLS FIRST)"""

# --- transitions -------------------------------------------------------------


def next_product_transitions(transactions: DataFrame, *, split_rows: int | None = None) -> DataFrame:
    """``(product_name, next_product_name, n)``: how often each product is directly followed by each product.

    Transitions with a null name on either side are skipped; a product
    followed by itself counts.
    """
    seq = purchase_sequence(
        transactions.select("transaction_id", "customer_id", "product_name", "transaction_date", "received_at"),
        split_rows=split_rows,
    )
    return (
        seq.where(F.col("product_name").isNotNull() & F.col("next_product_name").isNotNull())
        .groupBy("product_name", "next_product_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


NEXT_PRODUCT_TRANSITIONS_SQL = f"""
SELECT product_name, next_product_name, count(*) AS n
FROM (SELECT product_name, {_LEAD.format(col="product_name")} AS next_product_name
      FROM transactions WHERE customer_id IS NOT NULL)
WHERE product_name IS NOT NULL AND next_product_name IS NOT NULL
GROUP BY 1, 2
"""


def next_product_probabilities(
    transactions: DataFrame, min_probability: float = 0.05, min_count: int = 10
) -> DataFrame:
    """``(product_name, next_product_name, n, probability)``: share of a product's transitions going to each product.

    Pairs below ``min_probability`` or ``min_count`` are dropped.  The share
    is taken over the transition counts, one row per distinct pair.
    """
    transitions = next_product_transitions(transactions)
    total = F.sum("n").over(Window.partitionBy("product_name"))
    return (
        transitions.withColumn("probability", (F.col("n") / total).cast("double"))
        .where((F.col("probability") >= F.lit(min_probability)) & (F.col("n") >= F.lit(min_count)))
        .select("product_name", "next_product_name", "n", "probability")
    )


NEXT_PRODUCT_PROBABILITIES_SQL = f"""
SELECT product_name, next_product_name, n, probability FROM (
  SELECT *, n / sum(n) OVER (PARTITION BY product_name) AS probability
  FROM ({NEXT_PRODUCT_TRANSITIONS_SQL}))
WHERE probability >= 0.05 AND n >= 10
"""


def bought_next_within_days(
    transactions: DataFrame, first: str = PHONE, then: str = BUDS, days: int = 7, *, split_rows: int | None = None
) -> DataFrame:
    """Purchases of ``first`` whose customer's next purchase is ``then`` within ``days`` days.

    Returns ``(transaction_id, next_transaction_id, customer_id,
    days_between)``; both purchase days must be known.
    """
    seq = purchase_sequence(
        transactions.select("transaction_id", "customer_id", "product_name", "transaction_date", "received_at"),
        ["product_name", "transaction_id", "transaction_date"],
        split_rows=split_rows,
    )
    gap = F.datediff("next_transaction_date", "transaction_date")
    return (
        seq.where(
            (F.col("product_name") == F.lit(first))
            & (F.col("next_product_name") == F.lit(then))
            & F.col("transaction_date").isNotNull()
            & F.col("next_transaction_date").isNotNull()
        )
        .withColumn("days_between", gap)
        .where((F.col("days_between") >= 0) & (F.col("days_between") <= F.lit(days)))
        .select("transaction_id", "next_transaction_id", "customer_id", F.col("days_between").cast("int"))
    )


BOUGHT_NEXT_WITHIN_DAYS_SQL = f"""
SELECT transaction_id, next_transaction_id, customer_id, CAST(next_date - transaction_date AS INTEGER) AS days_between
FROM (SELECT transaction_id, customer_id, product_name, transaction_date,
             {_LEAD.format(col="product_name")} AS next_product_name,
             {_LEAD.format(col="transaction_id")} AS next_transaction_id,
             {_LEAD.format(col="transaction_date")} AS next_date
      FROM transactions WHERE customer_id IS NOT NULL)
WHERE product_name = '{PHONE}' AND next_product_name = '{BUDS}'
  AND transaction_date IS NOT NULL AND next_date IS NOT NULL
  AND next_date - transaction_date BETWEEN 0 AND 7
"""

# --- lists and funnels ---------------------------------------------------------

SHOPPING_LIST = (PHONE, BUDS, WATCH, CHARGER)
FUNNEL = (PHONE, BUDS, WATCH)


def bought_all_of_list(transactions: DataFrame, items: Sequence[str] = SHOPPING_LIST) -> DataFrame:
    """``(customer_id, completed_on)`` of customers who bought every listed product.

    ``completed_on`` is the latest of the customer's first known purchase day
    of each listed product; null if some listed product has only unknown
    days.  Only rows of listed products are read.
    """
    items = list(items)
    firsts = (
        known_buyers(transactions)
        .where(F.col("product_name").isin(items))
        .groupBy("customer_id", "product_name")
        .agg(F.min("transaction_date").alias("_first"))
    )
    return (
        firsts.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.count("_first").alias("_dated"), F.max("_first").alias("_last"))
        .where(F.col("_items") == F.lit(len(items)))
        .select("customer_id", F.when(F.col("_dated") == F.col("_items"), F.col("_last")).alias("completed_on"))
    )


BOUGHT_ALL_OF_LIST_SQL = f"""
SELECT customer_id, CASE WHEN count(first) = count(*) THEN max(first) END AS completed_on
FROM (SELECT customer_id, product_name, min(transaction_date) AS first FROM transactions
      WHERE customer_id IS NOT NULL AND product_name IN ({", ".join(f"'{i}'" for i in SHOPPING_LIST)})
      GROUP BY 1, 2)
GROUP BY customer_id HAVING count(*) = {len(SHOPPING_LIST)}
"""


def product_funnel(transactions: DataFrame, stages: Sequence[str] = FUNNEL) -> DataFrame:
    """``(stage, customers)``: customers reaching each stage of a product sequence.

    Stage 1 is any purchase of the first product (earliest day d1); stage
    ``i`` needs a purchase of product ``i`` dated strictly after the day at
    which stage ``i-1`` was reached, and is reached at its earliest such day.
    Purchases are first reduced to distinct (customer, product, day) rows of
    the funnel's products.
    """
    stages = list(stages)
    days = (
        known_buyers(transactions)
        .where(F.col("transaction_date").isNotNull() & F.col("product_name").isin(stages))
        .select("customer_id", "product_name", "transaction_date")
        .distinct()
    )
    reached = (
        days.where(F.col("product_name") == F.lit(stages[0]))
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("_reached"))
    )
    counts = [reached.select(F.lit(1).alias("stage"), F.count(F.lit(1)).alias("customers"))]
    for i, product in enumerate(stages[1:], start=2):
        reached = (
            days.where(F.col("product_name") == F.lit(product))
            .join(reached, "customer_id")
            .where(F.col("transaction_date") > F.col("_reached"))
            .groupBy("customer_id")
            .agg(F.min("transaction_date").alias("_reached"))
        )
        counts.append(reached.select(F.lit(i).alias("stage"), F.count(F.lit(1)).alias("customers")))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out.select(F.col("stage").cast("int"), "customers")


PRODUCT_FUNNEL_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, product_name, transaction_date FROM transactions
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
s1 AS (SELECT customer_id, min(transaction_date) AS r FROM d WHERE product_name = '{FUNNEL[0]}' GROUP BY 1),
s2 AS (SELECT d.customer_id, min(d.transaction_date) AS r FROM d JOIN s1 USING (customer_id)
       WHERE d.product_name = '{FUNNEL[1]}' AND d.transaction_date > s1.r GROUP BY 1),
s3 AS (SELECT d.customer_id, min(d.transaction_date) AS r FROM d JOIN s2 USING (customer_id)
       WHERE d.product_name = '{FUNNEL[2]}' AND d.transaction_date > s2.r GROUP BY 1)
SELECT 1 AS stage, count(*) AS customers FROM s1
UNION ALL SELECT 2, count(*) FROM s2
UNION ALL SELECT 3, count(*) FROM s3
"""

# --- product pairs -------------------------------------------------------------


def frequent_product_pairs(transactions: DataFrame, min_support: float = 0.01) -> DataFrame:
    """``(product_a, product_b, buyers, support)`` for product pairs bought by enough of the same customers.

    ``support`` is the share of buying customers whose product set holds
    both names (``product_a`` sorts before ``product_b``).  A pair's buyers
    never exceed either product's own buyers, so only products that are
    frequent on their own are paired (a-priori pruning), and pairs are formed
    from distinct (customer, product) rows, so a customer contributes at most
    one row per pair however often it bought.
    """
    named = transactions.where(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull())
    baskets = named.select("customer_id", "product_name").distinct()
    customers = named.agg(F.countDistinct("customer_id")).first()[0]
    if not customers:
        return baskets.sparkSession.createDataFrame(
            [], "product_a string, product_b string, buyers bigint, support double"
        )
    min_buyers = min_support * customers
    frequent = (
        baskets.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("_buyers"))
        .where(F.col("_buyers") >= F.lit(min_buyers))
        .select("product_name")
    )
    kept = baskets.join(frequent, "product_name", "left_semi")
    a = kept.select("customer_id", F.col("product_name").alias("product_a"))
    b = kept.select("customer_id", F.col("product_name").alias("product_b"))
    return (
        a.join(b, "customer_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .withColumn("support", (F.col("buyers") / F.lit(float(customers))).cast("double"))
        .where(F.col("support") >= F.lit(min_support))
    )


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_name FROM transactions
           WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b)
SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS buyers,
       count(*) / any_value(n.n) AS support
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name < y.product_name CROSS JOIN n
GROUP BY 1, 2 HAVING count(*) / any_value(n.n) >= 0.01
"""
