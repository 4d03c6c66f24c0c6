"""Estimates against exact answers, and sampling properties."""

import math

from pyspark.sql import functions as F

from tillroll.plans import estimates
from tillroll.plans.common import spend_per_customer
from tillroll.sources.sales import read_stored_tables


def test_distinct_buyers_within_error(spark, sf_mid):
    tx = read_stored_tables(spark, sf_mid).transactions
    got = {r.product_name: r.buyers for r in estimates.approx_distinct_buyers(tx).collect()}
    exact = {
        r.product_name: r.n
        for r in tx.where("product_name IS NOT NULL").groupBy("product_name").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= (2 if n <= 100 else 0.15 * n), name


def test_spend_quantiles_within_rank_error(spark, sf_mid):
    t = read_stored_tables(spark, sf_mid)
    totals = sorted(
        r.total for r in spend_per_customer(t.transactions, t.products).where("total IS NOT NULL").collect()
    )
    n = len(totals)
    for row in estimates.approx_spend_quantiles(t.transactions, t.products).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == row.total]
        assert ranks, row
        assert min(abs(r - row.q * n) for r in ranks) <= 0.01 * n, row


def test_top_products_bounds(spark, sf_mid):
    tx = read_stored_tables(spark, sf_mid).transactions
    named = tx.where("product_name IS NOT NULL")
    n = named.count()
    exact = {r.product_name: r["count"] for r in named.groupBy("product_name").count().collect()}
    got = {r.product_name: r.n_estimate for r in estimates.approx_top_products(tx).collect()}
    assert len(got) <= 50
    assert {p for p, c in exact.items() if c > 0.02 * n} <= set(got)
    assert all(exact[p] >= 0.01 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_sample_size_share_and_repeatability(spark, sf_mid):
    tx = read_stored_tables(spark, sf_mid).transactions
    n = tx.count()
    sample = estimates.sample_transactions(tx, 0.01, seed=7)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    again = estimates.sample_transactions(tx, 0.01, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    assert sample.exceptAll(tx).count() == 0
    hot_share = tx.where("customer_id = 1000000").count() / n
    hot = sample.where("customer_id = 1000000").count()
    assert abs(hot - hot_share * k) <= 5 * math.sqrt(k * hot_share * (1 - hot_share)) + 1


def test_rfm_scores_follow_the_values(spark, sf_mid):
    from tillroll.plans.profiles import customer_rfm

    t = read_stored_tables(spark, sf_mid)
    rows = customer_rfm(t.transactions, t.products).collect()
    assert rows
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in rows)
    assert all(r.recency_days is None or r.recency_days >= 0 for r in rows)
    by_m = sorted(rows, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(by_m, by_m[1:]))
    by_f = sorted(rows, key=lambda r: r.frequency)
    assert all(a.f_score <= b.f_score for a, b in zip(by_f, by_f[1:]))
    top_share = sum(r.m_score == 5 for r in rows) / len(rows)
    assert 0.15 <= top_share <= 0.25
