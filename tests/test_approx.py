"""Approximate jobs against exact answers, within their stated error."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from support import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def clean_rows(spark):
    return {s: jobs.clean_orders(spark, data_dir(s)).collect() for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distinct_customers_within_5_percent(spark, clean_rows, scale):
    exact = defaultdict(set)
    for r in clean_rows[scale]:
        if r.order_date is not None:
            exact[r.order_date]
            if r.customer_id is not None:
                exact[r.order_date].add(r.customer_id)
    got = {r.order_date: r.approx_customers for r in jobs.approx_daily_distinct_customers(spark, data_dir(scale)).collect()}
    assert got.keys() == exact.keys()
    for day, customers in exact.items():
        if not customers:
            assert got[day] == 0
        else:
            assert abs(got[day] - len(customers)) <= 0.05 * len(customers)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_are_values_near_the_exact_rank(spark, clean_rows, scale):
    values = defaultdict(list)
    for r in clean_rows[scale]:
        if r.order_total is not None:
            values[r.category].append(float(r.order_total))
    got = {r.category: r for r in jobs.approx_line_total_quantiles(spark, data_dir(scale)).collect()}
    assert got.keys() == values.keys()
    for category, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[category].lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[category], name)
            positions = [i + 1 for i, v in enumerate(vals) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, clean_rows, scale):
    counts = Counter(r.product_id for r in clean_rows[scale] if r.product_id is not None)
    n = sum(counts.values())
    got = {r.product_id: r.approx_lines for r in jobs.approx_heavy_hitter_products(spark, data_dir(scale)).collect()}
    for product, c in counts.items():
        if c > 0.01 * n:
            assert product in got and abs(got[product] - c) <= 0.001 * n
        if c <= 0.009 * n:
            assert product not in got


@pytest.mark.parametrize("scale", SCALES)
def test_approx_cohort_retention_within_2_percent(spark, scale):
    exact = {(r.cohort_month, r.month_number): r for r in jobs.cohort_retention(spark, data_dir(scale)).collect()}
    got = {(r.cohort_month, r.month_number): r for r in jobs.approx_cohort_retention(spark, data_dir(scale)).collect()}
    assert got.keys() == exact.keys()
    for key, e in exact.items():
        g = got[key]
        assert abs(g.retained_in_month - e.retained_in_month) <= 0.02 * e.retained_in_month
        assert abs(g.initial_cohort_size - e.initial_cohort_size) <= 0.02 * e.initial_cohort_size
        if key[1] == 0:
            assert str(g.retention_rate_percent) == "100.00"


@pytest.mark.parametrize("scale", SCALES)
def test_sampled_revenue_estimates(spark, scale):
    source = data_dir(scale)
    exact = {r.category: float(r.net) for r in jobs.clean_orders(spark, source).groupBy("category").agg(
        F.sum(F.when(~F.col("is_returned"), F.col("order_total")).otherwise(0)).alias("net")).collect()}
    got = {r.category: r for r in jobs.sampled_category_revenue(spark, source).collect()}
    assert got.keys() == exact.keys()
    total = sum(exact.values())
    assert abs(sum(r.estimated_net_revenue for r in got.values()) - total) <= 0.1 * total
    covered = sum(1 for c, truth in exact.items() if got[c].ci_low <= truth <= got[c].ci_high)
    # Nominal 95% intervals on heavy-tailed revenue: most strata must be covered.
    assert covered >= 0.75 * len(exact)
    for row in got.values():
        assert 0 < row.sampling_fraction <= 1 and row.sampled_lines <= row.population_lines
        if row.sampling_fraction == 1.0:
            assert row.estimated_net_revenue == pytest.approx(exact[row.category], rel=1e-9, abs=1e-6)
