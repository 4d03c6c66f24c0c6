"""Streaming jobs: exact final results, and no loss or repetition across a stop and restart."""

import datetime as dt
import uuid

import pytest

from tests.helpers import bag
from tillroll.plans.common import spend_per_customer
from tillroll.plans.purchases import top_products_by_location
from tillroll.sinks.writers import write_table
from tillroll.streaming import jobs as streams
from tillroll.workspace import fresh_path

SCHEMA = "transaction_id long, customer_id long, product_name string, transaction_date date, received_at timestamp"
T0 = dt.datetime(2024, 1, 1, 9, 0)


def feed_rows():
    rows = []
    for i in range(60):
        at = T0 + dt.timedelta(hours=7 * i)
        customer = None if i % 17 == 0 else (1 if i % 3 == 0 else 2 + i % 4)
        product = ["phone", "buds", "laptop", "cable", None][i % 5]
        rows.append((i, customer, product, at.date(), at))
    # re-deliveries, some in a later file, one exact copy
    rows.append((5, rows[5][1], rows[5][2], rows[5][3], rows[5][4] + dt.timedelta(days=3)))
    rows.append((40, rows[40][1], rows[40][2], rows[40][3], rows[40][4] + dt.timedelta(hours=2)))
    rows.append(rows[12])
    return sorted(rows, key=lambda r: r[4])


@pytest.fixture
def base(spark):
    return fresh_path(spark, "tests", "stream", uuid.uuid4().hex[:6])


def drop_files(spark, rows, folder, parts):
    """Write ``rows`` into ``folder`` as ``parts`` successive files, oldest arrivals first."""
    size = -(-len(rows) // parts)
    for k in range(parts):
        chunk = rows[k * size : (k + 1) * size]
        if chunk:
            write_table(spark.createDataFrame(chunk, SCHEMA).coalesce(1), folder, format="parquet", mode="append")


@pytest.fixture
def tables(spark):
    products = spark.createDataFrame(
        [("phone", "700"), ("buds", "300"), ("laptop", "1200.50"), ("laptop", "1"), ("cable", "N/A")],
        "product_name string, price string",
    )
    customers = spark.createDataFrame(
        [(1, "Ada", "north"), (2, "Bo", "north"), (3, "Cy", None), (4, "Di", "south"), (4, "Di", "south"), (5, "Ed", "east")],
        "customer_id long, customer_name string, location string",
    )
    return products, customers


def test_ingest_survives_restart(spark, base):
    rows = feed_rows()
    half = len(rows) // 2
    drop_files(spark, rows[:half], base + "/feed", 3)
    streams.ingest_feed(spark, base + "/feed", base + "/sink", base + "/cp", max_files_per_trigger=1)
    drop_files(spark, rows[half:], base + "/feed", 3)
    streams.ingest_feed(spark, base + "/feed", base + "/sink", base + "/cp", max_files_per_trigger=1)
    streams.ingest_feed(spark, base + "/feed", base + "/sink", base + "/cp", max_files_per_trigger=1)
    assert bag(streams.read_sink(spark, base + "/sink").collect()) == bag(rows)


def test_running_spend_equals_batch_totals(spark, base, tables):
    products, _ = tables
    rows = feed_rows()
    drop_files(spark, rows, base + "/feed", 4)
    streams.keep_spend_per_customer(spark, base + "/feed", products, base + "/snap", base + "/cp", max_files_per_trigger=1)
    expected = spend_per_customer(spark.createDataFrame(rows, SCHEMA), products, include_null_customer=True)
    got = spark.read.parquet(base + "/snap").select("customer_id", "total", "n_lines")
    assert bag(got.collect()) == bag(expected.collect())


def test_running_leaders_equal_batch_leaders(spark, base, tables):
    _, customers = tables
    rows = feed_rows()
    drop_files(spark, rows, base + "/feed", 4)
    streams.keep_top_products_by_location(spark, base + "/feed", customers, base + "/snap", base + "/cp", max_files_per_trigger=1)
    expected = top_products_by_location(spark.createDataFrame(rows, SCHEMA), customers)
    assert bag(spark.read.parquet(base + "/snap").collect()) == bag(expected.collect())


def brute_force_alerts(rows, prices, threshold):
    value = {}
    for name, price in prices:
        value[name] = value.get(name, 0) + price
    running, alerts = {}, {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        customer = r[1]
        if customer is None or customer in alerts:
            continue
        running[customer] = running.get(customer, 0) + value.get(r[2], 0)
        if running[customer] > threshold:
            alerts[customer] = (customer, r[0], r[4])
    return list(alerts.values())


def test_alerts_fire_once_across_restart(spark, base, tables):
    products, _ = tables
    rows = feed_rows()
    drop_files(spark, rows[:25], base + "/feed", 2)
    streams.alert_high_spenders(spark, base + "/feed", products, base + "/alerts", base + "/cp", threshold=2000, max_files_per_trigger=1)
    drop_files(spark, rows[25:], base + "/feed", 3)
    streams.alert_high_spenders(spark, base + "/feed", products, base + "/alerts", base + "/cp", threshold=2000, max_files_per_trigger=1)
    got = streams.read_alerts(spark, base + "/alerts").collect()
    prices = [("phone", 700), ("buds", 300), ("laptop", 1200.5), ("laptop", 1)]
    assert bag(got) == bag(brute_force_alerts(rows, prices, 2000))


def test_a_batch_stopped_halfway_runs_again_from_the_same_totals(spark, base, tables, monkeypatch):
    products, _ = tables
    rows = feed_rows()
    drop_files(spark, rows, base + "/feed", 4)
    job = [spark, base + "/feed", products, base + "/alerts", base + "/cp"]
    write = streams.write_table

    def stop_in_third_batch(df, path, **options):
        write(df, path, **options)
        kept_before.extend([path] if path.endswith("/kept/0") else [])
        if len(kept_before) == 2:
            raise RuntimeError("stopped for the test")

    kept_before = []
    monkeypatch.setattr(streams, "write_table", stop_in_third_batch)
    with pytest.raises(Exception, match="stopped for the test"):
        streams.alert_high_spenders(*job, threshold=2000, max_files_per_trigger=1)
    monkeypatch.setattr(streams, "write_table", write)
    streams.alert_high_spenders(*job, threshold=2000, max_files_per_trigger=1)
    prices = [("phone", 700), ("buds", 300), ("laptop", 1200.5), ("laptop", 1)]
    assert bag(streams.read_alerts(spark, base + "/alerts").collect()) == bag(brute_force_alerts(rows, prices, 2000))


def test_flags_follow_arrival_order(spark, base):
    rows = feed_rows()
    drop_files(spark, rows, base + "/feed", 3)
    streams.flag_bought_next(spark, base + "/feed", base + "/flags", base + "/cp", first="phone", then="buds", max_files_per_trigger=1)
    got = {(r.transaction_id, r.next_transaction_id) for r in streams.read_flags(spark, base + "/flags").collect()}
    last, expected = {}, set()
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        if r[1] is None:
            continue
        prev = last.get(r[1])
        if prev is not None and prev[2] == "phone" and r[2] == "buds":
            expected.add((prev[0], r[0]))
        last[r[1]] = r
    assert got == expected


def test_daily_counts_close_days_after_the_allowance(spark, base, tables):
    _, customers = tables
    rows = feed_rows()
    drop_files(spark, rows, base + "/feed", 4)
    streams.count_daily_sales(spark, base + "/feed", customers, base + "/daily", base + "/cp", lateness="2 days", max_files_per_trigger=1)
    got = spark.read.schema(streams.DAILY_SALES_SCHEMA).parquet(base + "/daily").collect()
    assert got, "closed days are written"
    last_day = max(r[3] for r in rows)
    assert all(r.purchase_day < last_day - dt.timedelta(days=1) for r in got)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_records_for_closed_days_are_dropped(spark, base, tables, zone):
    _, customers = tables
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_closed_days(spark, base, customers)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def check_closed_days(spark, base, customers):
    day = dt.date(2024, 5, 1)
    first = [
        (1, 1, "phone", day, dt.datetime(2024, 5, 1, 10)),
        (2, 2, "buds", day, dt.datetime(2024, 5, 1, 11)),
        (3, 1, "phone", day + dt.timedelta(days=5), dt.datetime(2024, 5, 6, 9)),
        # a placeholder for an unknown day, as exports write it
        (7, 1, "phone", dt.date(2099, 12, 31), dt.datetime(2024, 5, 6, 10)),
    ]
    # a late record for the closed day, and one for a day still inside the allowance
    second = [
        (4, 2, "phone", day, dt.datetime(2024, 5, 7, 9)),
        (5, 1, "cable", day + dt.timedelta(days=4), dt.datetime(2024, 5, 7, 10)),
        (6, 1, "cable", day + dt.timedelta(days=12), dt.datetime(2024, 5, 13, 10)),
    ]
    drop_files(spark, first, base + "/feed", 1)
    streams.count_daily_sales(spark, base + "/feed", customers, base + "/daily", base + "/cp", lateness="2 days")
    drop_files(spark, second, base + "/feed", 1)
    streams.count_daily_sales(spark, base + "/feed", customers, base + "/daily", base + "/cp", lateness="2 days")
    got = {(r.purchase_day, r.location): r.purchases for r in spark.read.schema(streams.DAILY_SALES_SCHEMA).parquet(base + "/daily").collect()}
    assert got[(day, "north")] == 2
    assert got[(day + dt.timedelta(days=4), "north")] == 1
