"""Spend, buyer counts, cohorts and repeat behaviour per customer, location and category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, months_between_months, utc_date
from tillroll.operators.dedupe import first_delivery
from tillroll.operators.ranking import top_per_group
from tillroll.plans.common import CATALOG_CTE, catalog_prices, known_buyers, priced_purchases, spend_per_customer
from tillroll.plans.purchases import high_value_customers, high_value_sql

# --- best sellers ------------------------------------------------------------


def top_products_by_buyers(transactions: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """``(location, product_name, buyers, rank)``: products with the most distinct buyers per location, top ``k`` with ties.

    Purchases are reduced to distinct (customer, product) pairs and the
    customer list to distinct (customer, location) pairs before the join, so
    repeat purchases and a heavy customer cost one row and a plain count of
    the joined rows is the number of distinct buyers.
    """
    pairs = known_buyers(transactions).select("customer_id", "product_name").distinct()
    places = customers.select("customer_id", "location").distinct()
    buyers = (
        pairs.join(places, "customer_id")
        .groupBy("location", "product_name")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    return top_per_group(buyers, "location", F.col("buyers").desc(), k, keep_rank=True).select(
        "location", "product_name", "buyers", "rank"
    )


TOP_PRODUCTS_BY_BUYERS_SQL = """
SELECT location, product_name, buyers, rank FROM (
  SELECT location, product_name, buyers,
         CAST(rank() OVER (PARTITION BY location ORDER BY buyers DESC) AS INTEGER) AS rank
  FROM (SELECT c.location, t.product_name, count(DISTINCT t.customer_id) AS buyers
        FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
        GROUP BY c.location, t.product_name))
WHERE rank <= 3
"""


def top_products_by_category(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """``(category, product_name, n)``: each category's best-selling catalogue products, ties kept.

    Purchases are counted per product name first; the count then meets the
    catalogue, where a name listed twice counts once per category row.
    """
    per_name = transactions.groupBy("product_name").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        per_name.join(products.select("product_name", "category"), "product_name")
        .groupBy("category", "product_name")
        .agg(F.sum("_n").alias("n"))
    )
    return top_per_group(counts, "category", F.col("n").desc(), 1).select("category", "product_name", "n")


TOP_PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, product_name, n FROM (
  SELECT p.category, t.product_name, count(*) AS n,
         rank() OVER (PARTITION BY p.category ORDER BY count(*) DESC) AS r
  FROM transactions t JOIN products p ON p.product_name = t.product_name
  GROUP BY p.category, t.product_name)
WHERE r = 1
"""

# --- spend per location ------------------------------------------------------


def spend_by_location(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``(location, total, buyers)``: catalogue spend and distinct buying customers per location.

    Spend is summed per customer first; each customer row then adds its
    customer's total to its location.
    """
    spend = spend_per_customer(transactions, products)
    return (
        spend.join(customers.select("customer_id", "location"), "customer_id")
        .groupBy("location")
        .agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.countDistinct("customer_id").alias("buyers"))
    )


SPEND_BY_LOCATION_SQL = f"""
WITH {CATALOG_CTE}
SELECT c.location, CAST(sum(p.price) AS DECIMAL(28,2)) AS total, count(DISTINCT t.customer_id) AS buyers
FROM transactions t JOIN catalog p ON p.product_name = t.product_name
JOIN customers c ON c.customer_id = t.customer_id
GROUP BY c.location
"""


def monthly_spend_by_location(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``(month, location, total, n)``: catalogue spend and joined purchases per calendar month and location."""
    per_customer_month = (
        priced_purchases(known_buyers(transactions).select("customer_id", "product_name", "transaction_date"), products)
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("price").alias("_total"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_customer_month.join(customers.select("customer_id", "location"), "customer_id")
        .groupBy("month", "location")
        .agg(F.sum("_total").cast("decimal(28,2)").alias("total"), F.sum("_n").alias("n"))
    )


MONTHLY_SPEND_BY_LOCATION_SQL = f"""
WITH {CATALOG_CTE}
SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, c.location,
       CAST(sum(p.price) AS DECIMAL(28,2)) AS total, count(*) AS n
FROM transactions t JOIN catalog p ON p.product_name = t.product_name
JOIN customers c ON c.customer_id = t.customer_id
GROUP BY 1, 2
"""


def customer_purchase_summary(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """One profile row per buying customer over first deliveries only.

    ``n_purchases``, ``n_products`` (distinct names), ``first_date``,
    ``last_date`` and ``total_spent``: the catalogue prices of the customer's
    catalogued purchases, a name listed twice counting both entries, null
    when no price applies.  The catalogue is first reduced to one summed
    price per name, so the join keeps one row per purchase.
    """
    price_per_name = catalog_prices(products).groupBy("product_name").agg(F.sum("price").alias("_price"))
    purchases = known_buyers(first_delivery(transactions))
    return (
        purchases.join(price_per_name, "product_name", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.countDistinct("product_name").alias("n_products"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.sum("_price").cast("decimal(28,2)").alias("total_spent"),
        )
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH {CATALOG_CTE},
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                             ORDER BY received_at, customer_id NULLS FIRST, product_name NULLS FIRST,
                                      transaction_date NULLS FIRST) AS n
                         FROM transactions) WHERE n = 1),
name_price AS (SELECT product_name, sum(price) AS price FROM catalog GROUP BY product_name)
SELECT f.customer_id, count(*) AS n_purchases, count(DISTINCT f.product_name) AS n_products,
       min(f.transaction_date) AS first_date, max(f.transaction_date) AS last_date,
       CAST(sum(np.price) AS DECIMAL(28,2)) AS total_spent
FROM first f LEFT JOIN name_price np ON np.product_name = f.product_name
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id
"""

THRESHOLDS = (1000, 5000, 10000, 50000, 100000)


def spend_threshold_sweep(
    transactions: DataFrame, customers: DataFrame, products: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """``(threshold, customers)``: distinct high-value customers at each threshold, in one aggregation."""
    spend = spend_per_customer(transactions, products).join(customers.select("customer_id"), "customer_id")
    counts = spend.agg(
        *[F.countDistinct(F.when(F.col("total") > F.lit(t), F.col("customer_id"))).alias(f"_t{i}") for i, t in enumerate(thresholds)]
    )
    pairs = ", ".join(f"{int(t)}L, _t{i}" for i, t in enumerate(thresholds))
    return counts.selectExpr(f"stack({len(thresholds)}, {pairs}) AS (threshold, customers)")


SPEND_THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({t} AS BIGINT) AS threshold, count(DISTINCT customer_id) AS customers FROM ({high_value_sql(t)})"
    for t in THRESHOLDS
)


def top_spenders_by_location(transactions: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """``(location, customer_id, customer_name, total_spent, rank)``: each location's ``k`` biggest spenders, ties kept."""
    spenders = high_value_customers(transactions, customers, products, threshold=0, with_location=True)
    return top_per_group(spenders, "location", F.col("total_spent").desc(), k, keep_rank=True).select(
        "location", "customer_id", "customer_name", "total_spent", "rank"
    )


TOP_SPENDERS_BY_LOCATION_SQL = f"""
SELECT location, customer_id, customer_name, total_spent, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY location ORDER BY total_spent DESC) AS INTEGER) AS rank
  FROM ({high_value_sql(0, with_location=True)}))
WHERE rank <= 10
"""

# --- behaviour over time -----------------------------------------------------


def first_purchase_cohorts(transactions: DataFrame) -> DataFrame:
    """``(cohort, months_since, customers)``: of customers first buying in a month, how many buy each later month.

    Work is on distinct (customer, purchase month) pairs, so a customer's
    rows collapse map-side to at most one per month.
    """
    months = (
        known_buyers(transactions)
        .where(F.col("transaction_date").isNotNull())
        .select("customer_id", month_start("transaction_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        months.withColumn("cohort", cohort)
        .groupBy("cohort", months_between_months("cohort", "month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


FIRST_PURCHASE_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
           FROM transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id)
SELECT c.cohort,
       CAST((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort) AS INTEGER) AS months_since,
       count(*) AS customers
FROM m JOIN c USING (customer_id)
GROUP BY 1, 2
"""


def purchase_gaps(transactions: DataFrame) -> DataFrame:
    """``(customer_id, purchase_days, mean_gap_days, max_gap_days)`` over each customer's distinct purchase days.

    Customers with fewer than two purchase days are absent.  The window runs
    over distinct days, so a customer's group is bounded by the calendar.
    """
    days = (
        known_buyers(transactions)
        .where(F.col("transaction_date").isNotNull())
        .select("customer_id", "transaction_date")
        .distinct()
    )
    gap = F.datediff(F.col("transaction_date"), F.lag("transaction_date").over(Window.partitionBy("customer_id").orderBy("transaction_date")))
    return (
        days.withColumn("_gap", gap)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.datediff(F.max("transaction_date"), F.min("transaction_date")).alias("_span"),
            F.max("_gap").alias("max_gap_days"),
        )
        .where(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            "purchase_days",
            (F.col("_span") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
            F.col("max_gap_days").cast("int"),
        )
    )


PURCHASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, transaction_date FROM transactions
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days,
       CAST(max(transaction_date) - min(transaction_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


def repeat_purchases(transactions: DataFrame, min_purchases: int = 2) -> DataFrame:
    """``(customer_id, product_name, n_purchases, first_date, last_date)`` for products a customer bought at least twice.

    Purchases are counted as distinct transaction ids, so re-delivered
    records count once.
    """
    return (
        transactions.where(F.col("customer_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("customer_id", "product_name")
        .agg(
            F.countDistinct("transaction_id").alias("n_purchases"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .where(F.col("n_purchases") >= F.lit(min_purchases))
    )


REPEAT_PURCHASES_SQL = """
SELECT customer_id, product_name, count(DISTINCT transaction_id) AS n_purchases,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM transactions WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY customer_id, product_name HAVING count(DISTINCT transaction_id) >= 2
"""


# --- recency, frequency, monetary ----------------------------------------------

RFM_BANDS = 5


def _band(value, cuts, *, reverse: bool = False):
    """1..len(cuts)+1 by how many cut points ``value`` exceeds; reversed when smaller is better."""
    above = sum(((value > F.lit(c)).cast("int") for c in cuts), F.lit(0))
    score = F.lit(len(cuts) + 1) - above if reverse else above + F.lit(1)
    return score.cast("int")


def customer_rfm(transactions: DataFrame, products: DataFrame, *, bands: int = RFM_BANDS, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored 1 (worst) to ``bands`` (best).

    Over first deliveries of known customers: ``recency_days`` is the gap
    from the customer's last purchase day to the latest purchase day in the
    data that is not after the latest arrival day (future placeholder dates
    are ignored); ``frequency`` the number of distinct transactions;
    ``monetary`` the catalogue spend (0 when nothing is priced).  The as-of
    day and the band cut points are small results of two aggregations: the
    cut points are approximate quantiles over all customers (a mergeable
    sketch, rank error 1/``accuracy``), so scoring needs no global sort.
    ``segment`` names the usual groups from the recency and frequency scores.
    """
    price_per_name = catalog_prices(products).groupBy("product_name").agg(F.sum("price").alias("_price"))
    purchases = known_buyers(first_delivery(transactions))
    arrived = purchases.agg(utc_date(F.max("received_at"))).first()[0]
    if arrived is None:
        return purchases.sparkSession.createDataFrame([], RFM_SCHEMA)
    as_of = purchases.where(F.col("transaction_date") <= F.lit(arrived)).agg(F.max("transaction_date")).first()[0] or arrived
    profile = (
        purchases.join(price_per_name, "product_name", "left")
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("transaction_date") <= F.lit(as_of), F.col("transaction_date"))).alias("_last"),
            F.countDistinct("transaction_id").alias("frequency"),
            F.coalesce(F.sum("_price"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
        )
        .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last")))
    )
    probs = [i / bands for i in range(1, bands)]
    r_cuts, f_cuts, m_cuts = profile.agg(
        F.percentile_approx("recency_days", probs, accuracy),
        F.percentile_approx("frequency", probs, accuracy),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy),
    ).first()
    top = bands - 1
    scored = profile.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.coalesce(_band(F.col("recency_days"), r_cuts or [], reverse=True), F.lit(1)).alias("r_score"),
        _band(F.col("frequency"), f_cuts or []).alias("f_score"),
        _band(F.col("monetary").cast("double"), m_cuts or []).alias("m_score"),
    )
    segment = (
        F.when((F.col("r_score") >= top) & (F.col("f_score") >= top), F.lit("champions"))
        .when((F.col("r_score") >= top) & (F.col("f_score") <= 2), F.lit("new"))
        .when((F.col("r_score") <= 2) & (F.col("f_score") >= top), F.lit("at_risk"))
        .when(F.col("r_score") <= 2, F.lit("lapsing"))
        .otherwise(F.lit("regular"))
    )
    return scored.withColumn("segment", segment)


RFM_SCHEMA = (
    "customer_id bigint, recency_days int, frequency bigint, monetary decimal(28,2), "
    "r_score int, f_score int, m_score int, segment string"
)
