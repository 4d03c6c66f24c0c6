"""Exact rows for ties, nulls, orphans and the threshold boundary, on tables built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from tests.helpers import bag
from tillroll.plans import baskets, purchases, table_ops
from tillroll.plans.common import spend_per_customer

D = dt.date

CUSTOMERS = [
    (1, "Ada", "north"), (2, "Bo", "north"), (3, "Cy", "south"), (4, "Di", "south"),
    (5, "Ed", None), (6, "Flo", "west"), (7, "Gus", "east"), (8, "Hal", "east"),
]
PRODUCTS = [("phone", "700.00"), ("buds", " 300 "), ("laptop", "1200"), ("cable", "0.01"), ("promo", None)]
TRANSACTIONS = [
    # adjacent pair; spend equals the threshold
    (1, 1, "phone", D(2024, 1, 1)), (2, 1, "buds", D(2024, 1, 2)),
    # interrupted pair; spend is one cent over
    (3, 2, "phone", D(2024, 1, 1)), (4, 2, "cable", D(2024, 1, 2)), (5, 2, "buds", D(2024, 1, 3)),
    # laptop before phone; two adjacent pairs, one with a long gap
    (6, 3, "laptop", D(2024, 1, 1)), (7, 3, "phone", D(2024, 1, 2)), (8, 3, "buds", D(2024, 1, 3)),
    (9, 3, "phone", D(2024, 1, 4)), (10, 3, "buds", D(2025, 6, 1)),
    # same-day tie listed against id order; wrong-case name missing from the catalogue
    (12, 4, "phone", D(2024, 1, 5)), (11, 4, "buds", D(2024, 1, 5)), (13, 4, "Phone", D(2024, 1, 6)),
    (14, 4, "buds", D(2024, 1, 7)),
    # null day, null products, null location
    (15, 5, "phone", None), (16, 5, "buds", D(2024, 1, 1)), (17, 5, "laptop", D(2024, 1, 2)),
    (18, 5, None, D(2024, 1, 3)), (19, 5, None, D(2024, 1, 4)),
    # only a null price
    (20, 7, "promo", D(2024, 1, 1)),
    # unknown and null customers that would otherwise match
    (21, 99, "phone", D(2024, 1, 1)), (22, 99, "buds", D(2024, 1, 2)), (23, 99, "laptop", D(2024, 1, 3)),
    (24, None, "phone", D(2024, 1, 1)), (25, None, "buds", D(2024, 1, 2)),
    # laptop after phone, not adjacent
    (26, 8, "phone", D(2024, 1, 1)), (27, 8, "cable", D(2024, 1, 2)), (28, 8, "laptop", D(2024, 1, 3)),
    (29, 8, "cable", D(2024, 1, 4)),
]


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame(CUSTOMERS, "customer_id long, customer_name string, location string")
    products = spark.createDataFrame(PRODUCTS, "product_name string, price string")
    tx = spark.createDataFrame(
        [(*r, dt.datetime(2024, 1, 1, 12, 0)) for r in TRANSACTIONS],
        "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp",
    )
    return tx, customers, products


@pytest.mark.parametrize("split_rows", [None, 1])
def test_bought_next(tables, split_rows):
    tx, customers, _ = tables
    got = purchases.bought_next(tx, customers, "phone", "buds", split_rows=split_rows)
    assert bag(got.collect()) == bag([(1, "Ada"), (7, "Cy"), (9, "Cy"), (15, "Ed")])


def test_bought_next_ignores_input_order(tables, spark):
    tx, customers, _ = tables
    shuffled = tx.orderBy((tx.transaction_id * 7919) % 31).repartition(5)
    got = purchases.bought_next(shuffled, customers, "phone", "buds", split_rows=2)
    assert bag(got.collect()) == bag([(1, "Ada"), (7, "Cy"), (9, "Cy"), (15, "Ed")])


def test_bought_next_without_arrival_times(tables):
    tx, customers, _ = tables
    got = purchases.bought_next(tx.drop("received_at"), customers, "phone", "buds")
    assert bag(got.collect()) == bag([(1, "Ada"), (7, "Cy"), (9, "Cy"), (15, "Ed")])


def test_bought_all(tables):
    tx, customers, _ = tables
    got = purchases.bought_all(tx, customers, ["phone", "laptop"])
    assert bag(got.collect()) == bag(
        [(3, "Cy", ["buds", "laptop", "phone"]), (5, "Ed", ["buds", "laptop", "phone"]), (8, "Hal", ["cable", "laptop", "phone"])]
    )


def test_high_value_threshold_is_strict(tables):
    tx, customers, products = tables
    got = purchases.high_value_customers(tx, customers, products, 1000)
    assert bag(got.collect()) == bag(
        [(2, "Bo", 1000.01), (3, "Cy", 3200.0), (4, "Di", 1300.0), (5, "Ed", 2200.0), (8, "Hal", 1900.02)]
    )
    assert dict(got.dtypes)["total_spent"] == "decimal(28,2)"


def test_raising_threshold_only_removes_rows(tables):
    tx, customers, products = tables
    low = {r.customer_id for r in purchases.high_value_customers(tx, customers, products, 1000).collect()}
    high = {r.customer_id for r in purchases.high_value_customers(tx, customers, products, 2000).collect()}
    assert high <= low and high == {3, 5}


def test_top_products_by_location(tables):
    tx, customers, _ = tables
    got = purchases.top_products_by_location(tx, customers)
    assert bag(got.collect()) == bag(
        [("north", "buds", 2), ("north", "phone", 2), ("south", "buds", 4), ("east", "cable", 2), (None, None, 2)]
    )


def test_bought_later_is_within_bought_all(tables):
    tx, customers, _ = tables
    later = purchases.bought_later(tx, customers, "phone", "laptop")
    assert bag(later.collect()) == bag([(8, "Hal")])
    everything = {r.customer_id for r in purchases.bought_all(tx, customers, ["phone", "laptop"]).collect()}
    assert {r.customer_id for r in later.collect()} <= everything


def test_only_null_prices_give_no_total(tables):
    tx, _, products = tables
    totals = {r.customer_id: r.total for r in spend_per_customer(tx, products).collect()}
    assert 7 in totals and totals[7] is None
    assert totals[1] == Decimal("1000.00")


def test_empty_transactions(tables, spark):
    _, customers, products = tables
    empty = spark.createDataFrame(
        [], "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"
    )
    assert purchases.bought_next(empty, customers).count() == 0
    assert purchases.high_value_customers(empty, customers, products).count() == 0
    assert purchases.top_products_by_location(empty, customers).count() == 0
    assert baskets.frequent_product_pairs(empty).count() == 0


def test_duplicate_customer_rows_multiply(tables, spark):
    tx, customers, products = tables
    doubled = customers.unionByName(spark.createDataFrame([(3, "CY", "south")], customers.schema))
    got = purchases.high_value_customers(tx, doubled, products, 1000)
    assert sorted(r.customer_name for r in got.where("customer_id = 3").collect()) == ["CY", "Cy"]


def test_price_rule(spark):
    # made-up price texts covering every form of the export
    texts = ["0", " 249.00 ", "88", "899.5", "1,299.00", "$89.99", "N/A", "n/a", "TBD", "1e3", "12.5.0", "", "  ", None, "7.123"]
    products = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "product_id long, price string")
    got = {r.product_id: r.price for r in table_ops.cast_numeric_text(products).collect()}
    assert got[0] == Decimal("0.00") and got[1] == Decimal("249.00") and got[2] == Decimal("88.00")
    assert got[3] == Decimal("899.50")
    assert all(got[i] is None for i in range(4, len(texts)))


def test_strict_price_rule_fails_on_bad_text(spark):
    products = spark.createDataFrame([(1, "10.00"), (2, "N/A")], "product_id long, price string")
    with pytest.raises((SparkRuntimeException, PythonException, Exception), match="N/A"):
        table_ops.cast_numeric_text(products, strict=True).collect()


def test_next_product_transitions_sum_to_adjacent_pairs(tables):
    tx, _, _ = tables
    transitions = baskets.next_product_transitions(tx, split_rows=2)
    total = sum(r.n for r in transitions.collect())
    # adjacent pairs with both names known, over known customers
    assert total == 1 + 2 + 4 + 3 + 2 + 2 + 3
