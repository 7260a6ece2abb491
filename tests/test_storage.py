"""Stored tables on a shared file system, late merges, CSV round trips and size checks."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from fixtures import order, write_source
from orderlake import jobs, session
from orderlake.operators import cleaning, joins, quality
from orderlake.sources import stored, tables

ORDERS = [
    order(1, "20250301", 1001, 1, "10.00", 7, "completed", "20250301"),
    order(2, "20250302", 1002, 2, "5.00", 8, "returned", "20250302"),
    order(3, "20250302", 1003, 1, "2.50", None, "completed", "20250302"),
    order(4, "20250301", 1001, 3, "10.00", 9, "completed", "20250302"),
]


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def source(spark, tmp_path):
    return write_source(spark, str(tmp_path / "source"), orders=ORDERS)


def test_merge_keeps_stored_rows_on_a_cluster_file_system(spark, source, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    os.makedirs(tmp_path / "shared")
    conf.set("fs.viewfs.mounttable.orders.link./data", f"file://{tmp_path}/shared")
    try:
        conf.set("fs.defaultFS", "viewfs://orders/")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        jobs.load_days(spark, f"file://{source}", warehouse="/data/warehouse")
        merged = jobs.merge_late_lines(spark, f"file://{source}", warehouse="/data/warehouse")
        assert sorted(r.order_id for r in merged.collect()) == [1, 2, 3, 4]
        day = jobs.load_day(spark, f"file://{source}", run_date="20250302", warehouse="/data/warehouse")
        assert sorted(r.order_id for r in day.day_rows.collect()) == [2, 3]
        assert [r.order_id for r in day.off_date_lines.collect()] == [4]
    finally:
        conf.set("fs.defaultFS", before)


def test_a_late_line_leaves_the_rest_of_its_date_alone(spark, source, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    jobs.load_days(spark, source, warehouse=warehouse)
    folder = tmp_path / "warehouse" / "clean_orders" / "order_date=2025-03-01"
    own = {p: p.stat().st_mtime_ns for p in (folder / "file_date=20250301").iterdir()}
    once = as_counter(jobs.merge_late_lines(spark, source, warehouse=warehouse))
    assert once == as_counter(jobs.merge_late_lines(spark, source, warehouse=warehouse)) == as_counter(jobs.clean_orders(spark, source))
    assert own == {p: p.stat().st_mtime_ns for p in (folder / "file_date=20250301").iterdir()}


def test_reports_are_the_same_from_the_stored_table(spark, source, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    jobs.backfill_clean_orders(spark, source, warehouse=warehouse)
    for job in (jobs.daily_revenue, jobs.category_daily_revenue, jobs.product_performance, jobs.returns_analysis, jobs.cohort_retention):
        assert as_counter(job(spark, source, warehouse=warehouse)) == as_counter(job(spark, source))


def test_size_check_sees_a_table_that_grew(spark, tmp_path):
    path = str(tmp_path / "table")
    for rows in (10, 1_000):
        spark.range(rows).write.mode("overwrite").parquet(path)
        assert joins.estimated_size(spark.read.parquet(path))[0] == rows


def test_folders_of_one_clean_table_replace_those_of_another(spark, tmp_path):
    def table(name, *rows):
        made = spark.createDataFrame([(order, None, 1, None, None, 1, None, day, False, "completed", file) for order, day, file in rows], (
            "order_id long, customer_id long, product_id long, name string, category string, quantity long, "
            "order_total decimal(38,2), order_date date, is_returned boolean, order_status string, file_date string"))
        stored.replace_partitioned(made, str(tmp_path / name))
        return str(tmp_path / name)

    day = dt.date(2025, 3, 1)
    target = table("target", (1, day, "20250301"), (2, day, "20250302"), (3, None, "20250301"))
    source = table("source", (4, day, "20250301"), (5, day, "20250301"), (6, None, "20250301"))
    for _ in range(2):
        stored.merge_clean_table(spark, source, target)
        assert sorted(r.order_id for r in stored.read_clean_table(spark, target).collect()) == [2, 4, 5, 6]


@pytest.mark.parametrize("small_catalogue", [True, False])
def test_lines_are_shuffled_to_folders_before_names_are_attached(spark, tmp_path, monkeypatch, small_catalogue):
    monkeypatch.setattr(cleaning, "fits_broadcast", lambda df: small_catalogue)
    source = write_source(spark, str(tmp_path), orders=[
        order(1, "20250301", 1001, 1, "10.00", 7, "completed", "20250301"),
        order(1, "20250301", 1001, 1, "10.00", 7, "completed", "20250301"),
        order(2, "2025-03-01", 9999, 2, "5.00", None, "returned", "20250302"),
        order(3, None, None, 1, "2.50", 8, None, "20250302"),
        order(4, "2025-03-02", 1002, 1, "2.50", 8, "cancelled", "20250302")])
    orders, products = tables.daily_orders(spark, source), tables.products(spark, source)
    grouped = cleaning.clean_orders_by_folder(orders, products)
    expected = cleaning.clean_orders(orders, products, keep=("file_date",))
    assert grouped.columns == expected.columns
    assert sorted(map(str, grouped.collect())) == sorted(map(str, expected.collect()))
    plan = grouped._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.index("Join") < plan.index("RebalancePartitions")) == small_catalogue


def test_file_validation_groups_rows_after_the_shuffle(spark, source, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 0.25)  # 4 lines ask for 16 tasks, the session for 8
    report = quality.validate_order_files(tables.daily_orders(spark, source))
    assert "RepartitionByExpression" in (plan := report._jdf.queryExecution().optimizedPlan().toString()) and ", 16" in plan
    assert {r.file_date: r.line_count for r in report.collect()} == {"20250301": 1, "20250302": 3}
