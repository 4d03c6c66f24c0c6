"""How likely each customer is to buy again in the coming quarter.

Time before the cutoff is cut into quarters counted backwards from it.  Each of
the last year's quarters is a lesson: what was known of a customer when it
began, and whether they then bought.  A logistic regression learns from all
lessons and is applied to what is known at the cutoff.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedupe import first_delivery
from tillroll.plans.common import known_buyers
from tillroll.sinks.writers import write_table

#: Quarters to learn from: one year, so that every season is seen.  Older ones
#: rank customers no better and tell more of how often people bought then.
LESSONS = 4

#: Quarters whose purchases are looked at one by one; older ones only count as a whole.
RECENT = 6


def _quarters_before(cutoff: str, day: str) -> F.Column:
    """0 for the three months before the cutoff, 1 for the three before those, and so on."""
    end = F.lit(cutoff).cast("date")
    months = (F.year(end) - F.year(day)) * 12 + F.month(end) - F.month(day)
    return F.floor((months - 1) / 3).cast("int")


def quarter_lessons(transactions: DataFrame, cutoff: str, lessons: int = LESSONS) -> DataFrame:
    """What was known of each customer when each of the last quarters began, and whether they then bought.

    ``quarter`` counts back from the cutoff; in quarter 0, the coming one, ``bought`` is unknown and false.
    Customers appear from the quarter after their first purchase on.
    """
    known = first_delivery(known_buyers(transactions).where(F.col("transaction_date") < F.lit(cutoff).cast("date")))
    # One row per customer and quarter, so a customer with very many purchases weighs no more than others.
    active = known.groupBy("customer_id", _quarters_before(cutoff, "transaction_date").alias("past")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("transaction_date").alias("days"),
        F.max("transaction_date").alias("last_day"),
    )
    # A quarter's purchases are history to all quarters after it and the answer to its own.
    seen = active.withColumn("quarter", F.explode(F.sequence(F.lit(0), F.least(F.col("past") + 1, F.lit(lessons)))))
    age = F.col("past") - F.col("quarter")
    begin = F.add_months(F.lit(cutoff).cast("date"), F.col("quarter") * -3)

    def total(of, when):
        return F.coalesce(F.sum(F.when(when, F.col(of))), F.lit(0))

    return (
        seen.groupBy("customer_id", "quarter")
        .agg(
            F.max(age == -1).alias("bought"),
            *(F.log1p(total("days", age == back)).alias(f"days_{back}") for back in range(RECENT)),
            F.log1p(total("days", age >= RECENT)).alias("days_older"),
            F.log1p(total("n", age >= 0)).alias("purchases"),
            F.log1p(total("days", age >= 0) / (F.least(F.max(age), F.lit(40)) + 1)).alias("pace"),
            F.count(F.when(age.between(0, RECENT - 1), 1)).cast("double").alias("active_quarters"),
            F.log1p(F.min(F.when(age >= 0, F.datediff(begin, "last_day")))).alias("silence"),
        )
        .where("silence IS NOT NULL")
    )


def buying_again(transactions: DataFrame, path: str, *, cutoff: str = "2025-10-01", lessons: int = LESSONS) -> DataFrame:
    """``(customer_id, probability)`` of a purchase in the quarter from ``cutoff``, the first day of a month, on.

    Every customer with a purchase before the cutoff gets a row; later records
    play no part.  The lessons are written under ``path``, a new folder.  With
    no earlier quarter to learn from, every probability is one half.
    """
    write_table(quarter_lessons(transactions, cutoff, lessons), path, format="parquet", mode="errorifexists")
    stored = transactions.sparkSession.read.parquet(path)
    now, past = stored.where("quarter = 0"), stored.where("quarter > 0")
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"))
    features = [name for name in stored.columns if name not in ("customer_id", "quarter", "bought")]
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50)
    model = learner.fit(assemble.transform(past.withColumn("label", F.col("bought").cast("double"))).select("features", "label"))
    return model.transform(assemble.transform(now)).select(
        "customer_id", vector_to_array("probability")[1].alias("probability")
    )
