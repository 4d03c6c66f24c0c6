"""Who buys again: ranking and level on a quarter that was held back, and what the model may know."""

from datetime import date

from pyspark.sql import functions as F

from tillroll.plans.returning import buying_again, quarter_lessons
from tillroll.sources.sales import read_stored_tables
from tillroll.workspace import fresh_path

SCHEMA = "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"


def _purchases(spark, days):
    """One purchase for every pair of customer and day."""
    rows = [(n, customer, "x", day, None) for n, (customer, day) in enumerate(days)]
    return spark.createDataFrame(rows, SCHEMA)


def _probabilities(transactions, **options):
    path = fresh_path(transactions.sparkSession, "test_returning")
    return {row.customer_id: row.probability for row in buying_again(transactions, path, **options).collect()}


def test_held_back_quarter_is_foretold_and_plays_no_part(spark, sf_mid):
    transactions = read_stored_tables(spark, sf_mid).transactions
    earlier = transactions.where("transaction_date < '2025-10-01'")
    found = _probabilities(transactions)
    assert found.keys() == {row[0] for row in earlier.where("customer_id IS NOT NULL").select("customer_id").distinct().collect()}

    # An id delivered again with a later day is a change on or after the cutoff, too.
    again = earlier.limit(500).withColumn("transaction_date", F.lit("2025-11-11").cast("date"))
    changed = _probabilities(earlier.union(again.withColumn("received_at", F.lit("2000-01-01").cast("timestamp"))))
    assert changed.keys() == found.keys()
    assert all(abs(changed[customer] - found[customer]) < 1e-6 for customer in found)

    bought = {
        row[0]
        for row in transactions.where("transaction_date BETWEEN '2025-10-01' AND '2025-12-31'").select("customer_id").collect()
    }
    ordered = sorted(found, key=found.get)
    losses = wins = 0
    for customer in ordered:
        if customer in bought:
            wins += losses
        else:
            losses += 1
    buyers = len(found) - losses
    assert wins / (buyers * losses) > 0.82
    assert abs(sum(found.values()) / len(found) - buyers / len(found)) < 0.1


def test_lessons_know_only_what_came_before_their_quarter(spark):
    days = [(1, date(2025, 9, 30)), (1, date(2025, 7, 1)), (1, date(2025, 6, 30)), (2, date(2024, 1, 5)), (3, date(2025, 10, 1)), (None, date(2025, 1, 1)), (4, None)]
    found = {(r.customer_id, r.quarter): r for r in quarter_lessons(_purchases(spark, days), "2025-10-01", 2).collect()}
    assert {key: row.bought for key, row in found.items()} == {
        (1, 0): False, (1, 1): True, (2, 0): False, (2, 1): False, (2, 2): False,
    }
    assert round(found[1, 0].silence, 6) == round(found[1, 1].silence, 6) == 0.693147  # one day, log1p


def test_without_earlier_quarters_or_rows(spark):
    new = _purchases(spark, [(1, date(2025, 9, 1)), (2, date(2025, 9, 2))])
    assert _probabilities(new) == {1: 0.5, 2: 0.5}
    assert _probabilities(new.limit(0)) == {}
