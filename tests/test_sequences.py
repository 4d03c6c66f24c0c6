"""Next-in-sequence with a customer holding a third of all rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import bag
from tillroll.operators.sequences import PURCHASE_ORDER, heavy_keys, purchase_chunks, with_next

SCHEMA = "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"


def skewed_rows():
    # made-up purchases: customer 7 holds a third of the rows, with repeated days, ids and a null day
    rows = []
    products = ["a", "b", "c", None]
    for i in range(900):
        customer = 7 if i % 3 == 0 else (None if i % 97 == 0 else 100 + i % 40)
        day = None if i % 151 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=(i * 7) % 60)
        rows.append((i // 2, customer, products[i % 4], day, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i)))
    rows.append(rows[3])
    return rows


def test_a_third_of_the_rows_is_heavy(spark):
    df = spark.createDataFrame(skewed_rows(), SCHEMA)
    assert [r.heavy_key for r in heavy_keys(df, "customer_id", split_rows=50).collect()] == [7]


def test_every_heavy_key_is_split(spark):
    df = spark.createDataFrame(skewed_rows(), SCHEMA).repartition(6)
    plain = with_next(df, "customer_id", PURCHASE_ORDER, ["transaction_id"])
    split = with_next(df, "customer_id", PURCHASE_ORDER, ["transaction_id"], chunk=purchase_chunks(id_block=16), split_rows=2)
    assert heavy_keys(df, "customer_id", 2).count() == df.select("customer_id").distinct().count()
    assert bag(split.collect()) == bag(plain.collect())


def test_split_sequence_equals_plain_window(spark):
    df = spark.createDataFrame(skewed_rows(), SCHEMA).repartition(6)
    plain = with_next(df, "customer_id", PURCHASE_ORDER, ["product_name", "transaction_id"])
    split = with_next(
        df,
        "customer_id",
        PURCHASE_ORDER,
        ["product_name", "transaction_id"],
        chunk=purchase_chunks(id_block=16),
        split_rows=50,
    )
    assert bag(split.collect()) == bag(plain.collect())
    assert split.where(F.col("customer_id") == 7).where(F.col("next_transaction_id").isNull()).count() == 1
