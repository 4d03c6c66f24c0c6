"""Physical plans: pruning and pushdown reach the scan, no Python in the hot path, no cross products."""

import contextlib
import io

import pytest

from tillroll import jobs
from tillroll.plans import purchases
from tillroll.sources.sales import read_stored_tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _plan_of_report(report):
    """A job that returns a report's own plan instead of its stored rows."""

    def job(spark, tables_dir):
        tables = read_stored_tables(spark, tables_dir)
        return report(tables.transactions, tables.customers)

    return job


@pytest.mark.parametrize(
    "job",
    [
        _plan_of_report(purchases.bought_next),
        _plan_of_report(purchases.bought_all),
        jobs.high_value_customers,
        _plan_of_report(purchases.top_products_by_location),
        jobs.bought_later,
        jobs.window_next_purchase,
        jobs.next_product_transitions,
        jobs.spend_by_location,
        jobs.customer_purchase_summary,
        jobs.frequent_product_pairs,
        jobs.validate_transactions,
    ],
)
def test_no_python_and_no_cross_product(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.filter_equalities(spark, sf_small))
    assert "PushedFilters: [IsNotNull(product_name), IsNotNull(customer_id), EqualTo(product_name,Orbit Phone 7), EqualTo(customer_id,1000000)]" in plan, plan


def test_only_needed_columns_are_read(spark, sf_small):
    plan = plan_of(jobs.bought_later(spark, sf_small))
    assert "ReadSchema: struct<customer_id:bigint,product_name:string,transaction_date:date>" in plan
    assert "In(product_name" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf_small):
    plan = plan_of(jobs.top_per_group(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_heavy_customers_are_split(spark, sf_small):
    t = read_stored_tables(spark, sf_small)
    plain = {tuple(r) for r in purchases.bought_next(t.transactions, t.customers).collect()}
    split = {tuple(r) for r in purchases.bought_next(t.transactions, t.customers, split_rows=10).collect()}
    assert plain == split
