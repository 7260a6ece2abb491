"""The sample day files and their hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fixtures import write_source
from orderlake import jobs


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("sample")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_orders(spark, source):
    got = sorted(rows(jobs.clean_orders(spark, source)))
    assert got == [
        (50001, 9001, 1001, "Classic Tee", "Apparel", 2, D("39.98"), dt.date(2025, 10, 25), False, "completed"),
        (50002, 9002, 1003, "Coffee Mug", "Home", 1, D("9.50"), dt.date(2025, 10, 25), False, "completed"),
        (50003, 9003, 1004, "Noise-Cancelling Headphones", "Electronics", 1, D("199.00"), dt.date(2025, 10, 25),
         True, "returned"),
        (50004, 9004, 1002, "Running Shoes", "Footwear", 1, D("79.99"), dt.date(2025, 10, 26), False, "completed"),
    ]


def test_clean_raw_orders(spark, source):
    got = sorted(rows(jobs.clean_raw_orders(spark, source)))
    day = dt.date(2025, 11, 4)
    assert got == [
        (1, day, "Electronics", 2, D("200.00"), "completed", False, D("400.00")),
        (2, day, "Clothing", 1, D("150.00"), "completed", False, D("150.00")),
        (3, day, "Books", 3, D("100.00"), "returned", True, D("300.00")),
        (4, day, "Groceries", 5, D("50.00"), "completed", False, D("250.00")),
    ]


def test_daily_revenue(spark, source):
    assert sorted(rows(jobs.daily_revenue(spark, source))) == [
        (dt.date(2025, 10, 25), D("49.48"), "Apparel"),
        (dt.date(2025, 10, 26), D("79.99"), "Footwear"),
    ]
    assert rows(jobs.raw_daily_revenue(spark, source)) == [(dt.date(2025, 11, 4), D("800.00"), "Electronics")]


def test_product_performance_order(spark, source):
    assert rows(jobs.product_performance(spark, source)) == [
        (1002, "Running Shoes", "Footwear", 1, D("79.99"), 1, D("0.00")),
        (1001, "Classic Tee", "Apparel", 2, D("39.98"), 1, D("0.00")),
        (1003, "Coffee Mug", "Home", 1, D("9.50"), 1, D("0.00")),
        (1004, "Noise-Cancelling Headphones", "Electronics", 1, D("0.00"), 1, D("100.00")),
    ]


def test_inventory_alerts_order(spark, source):
    assert rows(jobs.inventory_alerts(spark, source)) == [
        (1004, "Noise-Cancelling Headphones", 10, "W3", dt.date(2025, 10, 1)),
        (1002, "Running Shoes", 40, "W2", dt.date(2025, 10, 20)),
    ]


def test_returns_analysis_order(spark, source):
    assert rows(jobs.returns_analysis(spark, source)) == [
        (1004, "Noise-Cancelling Headphones", 1, 1, D("100.00")),
        (1001, "Classic Tee", 1, 0, D("0.00")),
        (1002, "Running Shoes", 1, 0, D("0.00")),
        (1003, "Coffee Mug", 1, 0, D("0.00")),
    ]


def test_cohort_retention(spark, source):
    assert rows(jobs.cohort_retention(spark, source)) == [(dt.date(2025, 10, 1), 4, 0, 4, D("100.00"))]


def test_daily_summary(spark, source):
    assert sorted(rows(jobs.daily_summary(spark, source))) == [
        ("2025-10-25", 49.48, "Apparel", "Success"),
        ("2025-10-26", 79.99, "Footwear", "Success"),
        ("2025-10-27", 0.0, "N/A", "No data processed"),
    ]


def test_completed_orders_wide_and_category_revenue(spark, source):
    wide = rows(jobs.completed_orders_wide(spark, source))
    assert sorted((r[0], r[-1]) for r in wide) == [(50001, D("39.98")), (50002, D("9.50")), (50004, D("79.99"))]
    assert rows(jobs.category_revenue(spark, source)) == [
        ("Apparel", D("39.98")), ("Footwear", D("79.99")), ("Home", D("9.50"))]
