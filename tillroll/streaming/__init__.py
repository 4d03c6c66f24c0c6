"""Structured Streaming jobs over an arriving transaction feed.

The feed is a folder that receives Parquet files of transaction records in
arrival order.  Every job keeps its progress in a checkpoint folder, so it
can be stopped at any point and started again where it left off; run with
``available_now=True`` a job processes what has arrived and stops.
"""

from tillroll.streaming.feed import read_feed, run_query
from tillroll.streaming.jobs import (
    alert_high_spenders,
    count_daily_sales,
    dedupe_feed,
    flag_bought_next,
    ingest_feed,
    keep_spend_per_customer,
    keep_top_products_by_location,
)

__all__ = [
    "read_feed",
    "run_query",
    "alert_high_spenders",
    "count_daily_sales",
    "dedupe_feed",
    "flag_bought_next",
    "ingest_feed",
    "keep_spend_per_customer",
    "keep_top_products_by_location",
]
