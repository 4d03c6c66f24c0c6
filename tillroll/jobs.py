"""Runnable jobs: each reads the stored sales tables under ``tables_dir`` and runs one analysis.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
tables are ``transactions``, ``customers`` and ``products`` stored as
``<name>.parquet`` (or ``<name>.csv`` folders with ``fmt="csv"``).  Jobs that
write folders put them under the session's shared checkpoint folder (see
``tillroll.workspace``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import (
    baskets,
    estimates,
    history,
    profiles,
    purchases,
    quality,
    reports,
    returning,
    storage,
    table_ops,
)
from tillroll.plans.recommend import recommend_products as _recommend
from tillroll.sinks.writers import write_table
from tillroll.sources.readers import read_table
from tillroll.sources.sales import SalesTables, read_stored_tables, table_path
from tillroll.sources.schemas import REQUIRED_COLUMNS, column_presence, require_columns
from tillroll.workspace import fresh_name, fresh_path, job_path


def _tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> SalesTables:
    return read_stored_tables(spark, tables_dir, fmt)


# --- the purchase questions ----------------------------------------------------


def bought_next(spark: SparkSession, tables_dir: str, fmt: str = "parquet", show_rows: int = 20) -> DataFrame:
    return reports.bought_next_report(_tables(spark, tables_dir, fmt), fresh_path(spark, "bought_next"), show_rows)


def bought_all(spark: SparkSession, tables_dir: str, fmt: str = "parquet", show_rows: int = 20) -> DataFrame:
    return reports.bought_all_report(_tables(spark, tables_dir, fmt), fresh_path(spark, "bought_all"), show_rows)


def high_value_customers(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return purchases.high_value_customers(*_tables(spark, tables_dir, fmt))


def top_products_by_location(spark: SparkSession, tables_dir: str, fmt: str = "parquet", show_rows: int = 20) -> DataFrame:
    path = fresh_path(spark, "top_products_by_location")
    return reports.top_products_report(_tables(spark, tables_dir, fmt), path, show_rows)


def bought_later(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, tables_dir, fmt)
    return purchases.bought_later(t.transactions, t.customers)


def export_high_value(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return storage.export_high_value(_tables(spark, tables_dir, fmt), job_path(spark, "export_high_value"))


def report_suite(spark: SparkSession, tables_dir: str, fmt: str = "parquet", show_rows: int = 20) -> DataFrame:
    export = job_path(spark, "report_suite", "export_high_value")
    return reports.report_suite(_tables(spark, tables_dir, fmt), fresh_path(spark, "report_suite"), export, show_rows)


# --- typing and quality --------------------------------------------------------


def conform_products(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    catalog, quarantine = quality.split_products(_tables(spark, tables_dir, fmt).products)
    base = fresh_path(spark, "conform_products")
    write_table(catalog, f"{base}/catalog", format="parquet")
    write_table(quarantine, f"{base}/quarantine", format="parquet")
    return spark.read.parquet(f"{base}/catalog")


def validate_transactions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    _, quarantine = quality.write_validated(*_tables(spark, tables_dir, fmt), fresh_path(spark, "validate_transactions"))
    return spark.read.parquet(quarantine).select("transaction_id", "received_at", "reason")


def require_columns_check(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, tables_dir, fmt)
    frames = t._asdict()
    rows = column_presence(frames, REQUIRED_COLUMNS)
    for name, df in frames.items():
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def cast_numeric_text(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return table_ops.cast_numeric_text(_tables(spark, tables_dir, fmt).products)


def dedupe_transactions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.dedupe_transactions(_tables(spark, tables_dir, fmt).transactions)


def orphan_transactions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, tables_dir, fmt)
    return quality.orphan_transactions(t.transactions, t.customers)


def customers_without_purchases(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, tables_dir, fmt)
    return quality.customers_without_purchases(t.customers, t.transactions)


def uncatalogued_products(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, tables_dir, fmt)
    return quality.uncatalogued_products(t.transactions, t.products)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, tables_dir, fmt)
    return quality.duplicate_dimension_keys(t.customers, t.products)


def latest_customer_record(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.latest_customer_record(_tables(spark, tables_dir, fmt).customers)


def late_arrivals(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return quality.late_arrivals(_tables(spark, tables_dir, fmt).transactions)


# --- reading and writing -------------------------------------------------------


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "transactions"), "parquet")


def scan_any_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.any_format(spark, table_path(tables_dir, "products"), "PARQUET", small=True)


def sink_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tables(spark, tables_dir).transactions
    return storage.csv_round_trip(tx, fresh_path(spark, "sink_files"))


def sink_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.save_modes(_tables(spark, tables_dir).products, fresh_path(spark, "sink_save_modes"))


def sink_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.partition_round_trip(_tables(spark, tables_dir).customers, fresh_path(spark, "sink_partitioned"))


def sink_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tables(spark, tables_dir).transactions
    return storage.store_bucketed(tx, fresh_name("transactions_by_customer"), fresh_path(spark, "sink_bucketed"))


def partitioned_transactions_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tables(spark, tables_dir).transactions
    return storage.partitioned_transactions_export(tx, job_path(spark, "partitioned_transactions_export"))


# --- single-step operations ----------------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.project_columns(_tables(spark, tables_dir).transactions)


def derive_and_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.derive_and_drop(_tables(spark, tables_dir).transactions)


def filter_equalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.filter_equalities(_tables(spark, tables_dir).transactions)


def filter_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.filter_having(_tables(spark, tables_dir).transactions)


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.join_inner(t.transactions, t.customers)


def join_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.join_broadcast(t.transactions, t.customers)


def join_price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.join_price_lookup(t.transactions, t.products)


def join_left_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.join_left_enrich(t.transactions, t.customers)


def agg_product_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.agg_product_set(_tables(spark, tables_dir).transactions)


def agg_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.agg_total_spend(t.transactions, t.products)


def agg_purchase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.agg_purchase_count(t.transactions, t.customers)


def window_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.window_next_purchase(_tables(spark, tables_dir).transactions)


def window_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.window_rank(t.transactions, t.customers)


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return table_ops.top_products_per_location(t.transactions, t.customers, k=3)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.preview_rows(*_tables(spark, tables_dir))


def array_has_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_ops.array_has_all(_tables(spark, tables_dir).transactions)


# --- profiles ------------------------------------------------------------------


def top_products_by_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.top_products_by_buyers(t.transactions, t.customers)


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.top_products_by_category(t.transactions, t.products)


def spend_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.spend_by_location(*_tables(spark, tables_dir))


def monthly_spend_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.monthly_spend_by_location(*_tables(spark, tables_dir))


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.customer_purchase_summary(t.transactions, t.products)


def spend_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.spend_threshold_sweep(*_tables(spark, tables_dir))


def top_spenders_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_spenders_by_location(*_tables(spark, tables_dir))


def first_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.first_purchase_cohorts(_tables(spark, tables_dir).transactions)


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.purchase_gaps(_tables(spark, tables_dir).transactions)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.customer_rfm(t.transactions, t.products)


def repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeat_purchases(_tables(spark, tables_dir).transactions)


# --- sequences and baskets -----------------------------------------------------


def next_product_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.next_product_transitions(_tables(spark, tables_dir).transactions)


def next_product_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.next_product_probabilities(_tables(spark, tables_dir).transactions)


def bought_next_within_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_next_within_days(_tables(spark, tables_dir).transactions)


def bought_all_of_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_all_of_list(_tables(spark, tables_dir).transactions)


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_funnel(_tables(spark, tables_dir).transactions)


def frequent_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_product_pairs(_tables(spark, tables_dir).transactions)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _recommend(t.transactions, t.products)


def next_quarter_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returning.buying_again(_tables(spark, tables_dir).transactions, fresh_path(spark, "next_quarter_buyers"))


# --- estimates -----------------------------------------------------------------


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers(_tables(spark, tables_dir).transactions)


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return estimates.approx_spend_quantiles(t.transactions, t.products)


def sample_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.sample_transactions(_tables(spark, tables_dir).transactions)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_products(_tables(spark, tables_dir).transactions)


# --- as of the purchase day ------------------------------------------------------


def _extra(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name, "parquet"), "parquet")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(_extra(spark, tables_dir, "customer_versions"))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_purchases(
        _tables(spark, tables_dir).transactions,
        _extra(spark, tables_dir, "product_prices"),
        _extra(spark, tables_dir, "customer_versions"),
    )


def build_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the priced purchases and, in a folder of their own, those without a price; return the priced ones."""
    sales = _sales(spark, tables_dir)
    path = fresh_path(spark, "sales_fact")
    marked = sales.withColumn("priced", F.col("price").isNotNull())
    # Each task sorts its rows by folder, so they are evened out first: some customers have very many purchases.
    write_table(marked, path, format="parquet", mode="errorifexists", partition_by=["priced"], balance_by=["priced"])
    return spark.read.schema(marked.schema).parquet(path).where("priced").drop("priced")


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_change_effect(
        _tables(spark, tables_dir).transactions, _extra(spark, tables_dir, "product_prices")
    )


def explain_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.revenue_change(_sales(spark, tables_dir))
