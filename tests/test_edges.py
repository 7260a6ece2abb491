"""Edge cases of the cleaning rules and the reports, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixtures import order, write_source
from orderlake import jobs
from orderlake.functions import names_file_day, percent, try_parse_order_date
from orderlake.operators import customers
from orderlake.schemas import CLEAN_ORDERS


def rows(df):
    return [tuple(r) for r in df.collect()]


def build(spark, tmp_path, name, **tables):
    return write_source(spark, str(tmp_path / name), **tables)


def test_date_text_forms(spark):
    df = spark.createDataFrame([("20240309",), ("2024-03-09",), ("2024-03-09 10:00:00",), (None,), ("x",),
                                ("2024-02-30",), ("20241341",), (" 20240309",), ("2024-03-09T10:00:00",)], "t string")
    got = [r[0] for r in df.select(try_parse_order_date("t")).collect()]
    day = dt.date(2024, 3, 9)
    assert got == [day, day, day, None, None, None, None, None, None]


def test_date_text_that_names_the_day_of_its_file(spark):
    texts = ["20240309", "2024-03-09", "2024-03-09 10:00:00", None, "x", "20240308", "2024-03-10", "2024-03-10 00:00:00"]
    df = spark.createDataFrame([(text, "20240309") for text in texts], "order_date string, file_date string")
    got = [r[0] for r in df.select(names_file_day("order_date", "file_date")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_customer_summary_shuffles_lines_once(spark):
    day = dt.date(2024, 3, 31)
    lines = [(1, 7, 1, "Tee", "Apparel", 2, D("10.00"), day, False, "completed"),
             (1, 7, 2, "Mug", "Home", 1, D("3.00"), dt.date(2024, 4, 1), True, "returned"),
             (None, 7, 2, "Mug", "Home", None, None, None, False, None),
             (2, 8, 1, "Tee", "Apparel", None, None, None, False, None)]
    summary = customers.customer_lifetime_summary(spark.createDataFrame(lines, CLEAN_ORDERS))
    plan = summary._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(rows(summary)) == [(7, day, dt.date(2024, 4, 1), 1, 3, 3, D("10.00"), 1, 2), (8, None, None, 1, 1, 0, D("0.00"), 0, 0)]


def test_percent_rounds_half_away_from_zero(spark):
    got = spark.range(1).select(percent(F.lit(23), F.lit(160)), percent(F.lit(1), F.lit(8)),
                                percent(F.lit(-1), F.lit(8)), percent(F.lit(5), F.lit(0))).first()
    assert tuple(got) == (D("14.38"), D("12.50"), D("-12.50"), None)


def test_status_rules_and_prices(spark, tmp_path):
    products = [(1, "Tee", "Apparel", D("8.00")), (2, "Mug", "Home", D("3.00")), (2, "Mug v2", "Home", D("3.50"))]
    lines = [order(1, "20250101", 1, 2, "5.00", 1, None, "20250101"),
             order(2, "20250101", 1, 1, "5.00", 1, "Cancelled", "20250101"),
             order(3, "20250101", 1, 1, "5.00", 1, "Returned", "20250101"),
             order(4, "20250101", 1, 1, "5.00", 1, " returned", "20250101"),
             order(5, "20250101", 1, 1, "5.00", 1, "cancelled", "20250101"),
             order(6, "20250101", 2, 1, "1.00", 1, "completed", "20250101"),
             order(7, "20250101", 99, 1, "1.00", 1, "completed", "20250101"),
             order(8, "20250101", None, 1, "1.00", 1, "completed", "20250101")]
    source = build(spark, tmp_path, "status", products=products, orders=lines)
    got = {r.order_id: r for r in jobs.clean_orders(spark, source).collect()}
    assert sorted(got) == [1, 2, 3, 4, 6, 7, 8]
    assert not any(got[i].is_returned for i in (1, 2, 3, 4))
    assert got[1].order_total == D("10.00")
    assert len([r for r in jobs.clean_orders(spark, source).collect() if r.order_id == 6]) == 2
    assert got[7].name is None and got[7].category is None and got[8].name is None


def test_daily_revenue_ties_and_null_leaders(spark, tmp_path):
    products = [(1, "a", "A", D("1")), (2, "b", "B", D("1")), (3, "n", None, D("1"))]
    lines = [order(1, "20250101", 1, 1, "10.00", 1, "completed", "20250101"),
             order(2, "20250101", 2, 1, "10.00", 1, "completed", "20250101"),
             order(3, "20250102", 3, 1, "50.00", 1, "completed", "20250102"),
             order(4, "20250102", 1, 1, "10.00", 1, "completed", "20250102"),
             order(5, "20250103", 1, 1, "10.00", 1, "returned", "20250103"),
             order(6, "20250104", 3, 1, "10.00", 1, "completed", "20250104"),
             order(7, "20250104", 1, 1, "10.00", 1, "completed", "20250104"),
             order(8, "20250105", 1, None, "10.00", 1, "completed", "20250105"),
             order(9, "20250105", 2, 1, "10.00", 1, "completed", "20250105")]
    source = build(spark, tmp_path, "ties", products=products, orders=lines)
    got = {r.order_date.day: (r.total_daily_revenue, r.top_category) for r in jobs.daily_revenue(spark, source).collect()}
    assert got[1] == (D("20.00"), "A")
    assert got[2] == (D("60.00"), None)
    assert got[3] == (D("0.00"), "A")
    assert got[4] == (D("20.00"), "A")
    # Category A has no non-null term that day, so its null revenue leads.
    assert got[5] == (D("10.00"), "A")
    summary = {r.date: r for r in jobs.daily_summary(spark, build(
        spark, tmp_path, "ties_runs", products=products, orders=lines,
        runs=[(1, "20250102", None, dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)),
              (2, "20250103", None, dt.datetime(2025, 1, 4, tzinfo=dt.timezone.utc))])).collect()}
    assert tuple(summary["2025-01-02"]) == ("2025-01-02", 60.0, None, "Success")
    assert tuple(summary["2025-01-03"]) == ("2025-01-03", 0.0, "A", "Success")


def test_product_performance_edges(spark, tmp_path):
    products = [(p, f"p{p}", "C", D("1")) for p in range(1, 13)] + [(50, "x", "C", D("1"))]
    lines = [order(p, "20250101", p, 1, "10.00", 1, "completed", "20250101") for p in range(1, 13)]
    lines += [order(100, "20250101", 50, 3, "25.00", 1, "completed", "20250101"),
              order(100, "20250101", 50, 1, "25.00", 1, "returned", "20250101"),
              order(101, "20250101", 13, 1, None, 1, "completed", "20250101")]
    products.append((13, "nullprice", "C", D("1")))
    source = build(spark, tmp_path, "perf", products=products, orders=lines)
    got = rows(jobs.product_performance(spark, source))
    assert got[0][0] == 13 and got[0][4] is None
    assert got[1] == (50, "x", "C", 4, D("75.00"), 1, D("25.00"))
    assert [r[0] for r in got[2:]] == list(range(1, 9))
    returns = {r.product_id: r for r in jobs.returns_analysis(spark, source).collect()}
    assert (returns[50].total_orders, returns[50].total_returns, returns[50].return_rate_percent) == (2, 1, D("50.00"))


def test_zero_units_give_null_rate(spark, tmp_path):
    source = build(spark, tmp_path, "zero", products=[(1, "a", "A", D("1"))],
                   orders=[order(1, "20250101", 1, 0, "1.00", 1, "completed", "20250101")])
    assert rows(jobs.product_performance(spark, source))[0][-1] is None


def test_inventory_alert_threshold(spark, tmp_path):
    inventory = [(1, "W1", 49, None), (1, "W2", 50, None), (1, "W3", None, None), (2, "W1", 30, None),
                 (2, "W2", 30, None), (3, "W1", -5, None), (99, "W1", 1, None)]
    products = [(1, "a", "A", D("1")), (2, "b", "A", D("1")), (3, "c", "A", D("1"))]
    source = build(spark, tmp_path, "stock", products=products, inventory=inventory)
    got = [(r.product_id, r.warehouse_id, r.stock_on_hand) for r in jobs.inventory_alerts(spark, source).collect()]
    assert got == [(3, "W1", -5), (2, "W1", 30), (2, "W2", 30), (1, "W1", 49)]


def test_cohort_year_boundary_gap_and_null_customer(spark, tmp_path):
    lines = [order(1, "20241105", 1001, 1, "1.00", 1, "completed", "20241105"),
             order(2, "20250110", 1001, 1, "1.00", 1, "returned", "20250110"),
             order(3, "20241120", 1001, 1, "1.00", 2, "completed", "20241120"),
             order(4, "20241120", 1001, 1, "1.00", None, "completed", "20241120")]
    source = build(spark, tmp_path, "cohort", orders=lines)
    assert rows(jobs.cohort_retention(spark, source)) == [
        (dt.date(2024, 11, 1), 2, 0, 2, D("100.00")), (dt.date(2024, 11, 1), 2, 2, 1, D("50.00"))]


def test_rejected_file_is_dropped_whole(spark, tmp_path):
    lines = [order(1, "20250101", 1001, 1, "1.00", 1, "completed", "20250101"),
             order(2, "2025-02-30", 1001, 1, "1.00", 1, "completed", "20250102"),
             order(3, "20250102", 1001, 1, "1.00", 1, "completed", "20250102")]
    source = build(spark, tmp_path, "reject", orders=lines)
    assert [r.order_id for r in jobs.clean_orders(spark, source).collect()] == [1]
    files = {r.file_date: r.accepted for r in jobs.validate_order_files(
        spark, source, quarantine=str(tmp_path / "quarantine")).collect()}
    assert files == {"20250101": True, "20250102": False}
    assert [r.order_id for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [2]
