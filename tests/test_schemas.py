"""Output columns and types of every job, as users of the results rely on them."""

import pytest

from tillroll import jobs

SCHEMAS = {
    "agg_product_set": "customer_id bigint, products array<string>",
    "agg_purchase_count": "location string, product_name string, n bigint",
    "agg_total_spend": "customer_id bigint, total decimal(28,2), n_lines bigint",
    "approx_distinct_buyers": "product_name string, buyers bigint",
    "approx_spend_quantiles": "q double, total decimal(28,2)",
    "approx_top_products": "product_name string, n_estimate bigint",
    "array_has_all": "customer_id bigint, has_all boolean",
    "bought_all": "customer_id bigint, customer_name string, products array<string>",
    "bought_all_of_list": "customer_id bigint, completed_on date",
    "bought_later": "customer_id bigint, customer_name string",
    "bought_next": "transaction_id bigint, customer_name string",
    "bought_next_within_days": "transaction_id bigint, next_transaction_id bigint, customer_id bigint, days_between int",
    "cast_numeric_text": "product_id bigint, price_text string, price decimal(18,2)",
    "conform_products": "product_id bigint, product_name string, category string, price decimal(18,2)",
    "customer_purchase_summary": "customer_id bigint, n_purchases bigint, n_products bigint, first_date date, last_date date, total_spent decimal(28,2)",
    "customer_rfm": "customer_id bigint, recency_days int, frequency bigint, monetary decimal(28,2), r_score int, f_score int, m_score int, segment string",
    "customers_without_purchases": "customer_id bigint, customer_name string, join_date date, location string",
    "dedupe_transactions": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp",
    "derive_and_drop": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, purchase_year int",
    "duplicate_dimension_keys": "table_name string, key_value string, copies bigint, versions bigint",
    "export_high_value": "customer_id bigint, customer_name string, total_spent decimal(28,2), location string",
    "filter_equalities": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp",
    "filter_having": "customer_id bigint, n bigint",
    "first_purchase_cohorts": "cohort date, months_since int, customers bigint",
    "frequent_product_pairs": "product_a string, product_b string, buyers bigint, support double",
    "high_value_customers": "customer_id bigint, customer_name string, total_spent decimal(28,2)",
    "join_broadcast": "transaction_id bigint, customer_name string",
    "join_inner": "customer_id bigint, transaction_id bigint, product_name string, transaction_date date, customer_name string, location string",
    "join_left_enrich": "customer_id bigint, customer_name string, location string",
    "join_price_lookup": "transaction_id bigint, customer_id bigint, product_name string, catalog_name string, product_id bigint, price_text string",
    "late_arrivals": "transaction_id bigint, customer_id bigint, transaction_date date, received_at timestamp, days_late int",
    "customer_history": "customer_id bigint, customer_name string, join_date date, location string, valid_from timestamp, valid_to timestamp",
    "build_sales_fact": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, location string, price decimal(18,2)",
    "explain_revenue_change": "product_name string, units_before bigint, units_after bigint, revenue_before decimal(28,2), revenue_after decimal(28,2), price_effect decimal(28,2), volume_effect decimal(28,2)",
    "next_quarter_buyers": "customer_id bigint, probability double",
    "price_change_effect": "product_name string, changed_on date, old_price decimal(18,2), new_price decimal(18,2), units_before bigint, units_after bigint",
    "latest_customer_record": "customer_id bigint, customer_name string, join_date date, location string",
    "monthly_spend_by_location": "month date, location string, total decimal(28,2), n bigint",
    "next_product_probabilities": "product_name string, next_product_name string, n bigint, probability double",
    "next_product_transitions": "product_name string, next_product_name string, n bigint",
    "orphan_transactions": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp",
    "partitioned_transactions_export": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp, year int, month int",
    "preview_rows": "customer_id bigint, customer_name string, total_spent decimal(28,2)",
    "product_funnel": "stage int, customers bigint",
    "project_columns": "transaction_id bigint, customer_id bigint, product_name string",
    "purchase_gaps": "customer_id bigint, purchase_days bigint, mean_gap_days double, max_gap_days int",
    "repeat_purchases": "customer_id bigint, product_name string, n_purchases bigint, first_date date, last_date date",
    "report_suite": "report string, row_count bigint",
    "require_columns_check": "table_name string, column_name string, present boolean",
    "sample_transactions": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp",
    "scan_any_format": "product_id bigint, product_name string, category string, price string",
    "scan_parquet": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp",
    "sink_bucketed": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp",
    "sink_files": "transaction_id string, customer_id string, product_name string, transaction_date string, received_at string",
    "sink_partitioned": "location string, n bigint",
    "sink_save_modes": "mode string, rows_after bigint, failed boolean",
    "spend_by_location": "location string, total decimal(28,2), buyers bigint",
    "spend_threshold_sweep": "threshold bigint, customers bigint",
    "top_per_group": "location string, product_name string, n bigint",
    "top_products_by_buyers": "location string, product_name string, buyers bigint, rank int",
    "top_products_by_category": "category string, product_name string, n bigint",
    "top_products_by_location": "location string, product_name string, count bigint",
    "top_spenders_by_location": "location string, customer_id bigint, customer_name string, total_spent decimal(28,2), rank int",
    "uncatalogued_products": "product_name string, n bigint, buyers bigint, catalog_match string",
    "validate_transactions": "transaction_id bigint, received_at timestamp, reason string",
    "window_next_purchase": "transaction_id bigint, customer_id bigint, product_name string, transaction_date date, received_at timestamp, next_product_name string",
    "window_rank": "location string, product_name string, n bigint, rank int",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, sf_small, name):
    got = ", ".join(f"{c} {t}" for c, t in getattr(jobs, name)(spark, sf_small).dtypes)
    assert got == SCHEMAS[name]
