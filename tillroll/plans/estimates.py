"""One-pass estimates with stated error, and random samples.

These use Spark's sketch aggregates, which merge map-side and keep a fixed
amount of state per group, so their cost does not depend on group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.common import spend_per_customer

# HyperLogLog++ relative standard error for buyer counts.  0.01 keeps every
# estimate well inside 15% of the exact count and, through the sketch's
# linear-counting range, within about one of counts up to a few hundred.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000

# Frequent-items sketch size; the count error is at most about 3.5/size of all rows.
TOP_K_TRACKED = 10_000


def approx_distinct_buyers(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(product_name, buyers)``: estimated distinct customers per product text (HyperLogLog++)."""
    return (
        transactions.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    )


APPROX_DISTINCT_BUYERS_EXACT_SQL = """
SELECT product_name, count(DISTINCT customer_id) AS buyers
FROM transactions WHERE product_name IS NOT NULL GROUP BY product_name
"""

QUANTILES = (0.5, 0.9, 0.99)


def approx_spend_quantiles(
    transactions: DataFrame, products: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``(q, total)``: estimated quantiles of total catalogue spend per customer.

    Each ``total`` is a value of the population (customers with a non-null
    total) whose rank lies within ``N / accuracy`` of ``q * N``.
    """
    totals = spend_per_customer(transactions, products).where(F.col("total").isNotNull())
    qs = [float(q) for q in quantiles]
    estimates = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_totals"))
    return estimates.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_totals").alias("total"))).alias("_e")
    ).select(F.col("_e.q").cast("double").alias("q"), F.col("_e.total").cast("decimal(28,2)").alias("total"))


def sample_transactions(transactions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each record kept independently with probability ``fraction`` (Bernoulli sampling).

    The same seed over the same stored input (same files, same splits) gives
    the same rows.
    """
    return transactions.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_top_products(transactions: DataFrame, max_rows: int = 50, min_share: float = 0.015, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """``(product_name, n_estimate)``: the most bought product texts from one frequent-items sketch.

    With ``N`` rows of non-null product text, every text above 2% of ``N``
    is reported, none below 1%, and each estimate is within about
    ``3.5 * N / tracked`` of the exact count.  Texts whose estimate is below
    ``min_share`` of ``N`` are left out; at most ``max_rows`` rows.
    """
    named = transactions.where(F.col("product_name").isNotNull())
    sketch = named.agg(
        F.expr(f"approx_top_k(product_name, {int(max_rows)}, {int(tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        sketch.select(F.explode("_top").alias("_item"), "_rows")
        .where(F.col("_item.count") >= F.col("_rows") * F.lit(min_share))
        .select(F.col("_item.item").alias("product_name"), F.col("_item.count").cast("long").alias("n_estimate"))
    )
