"""Streaming jobs: files landing in two waves, with a restart in between."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import order, write_source
from orderlake import jobs
from orderlake.sources import tables
from orderlake.streaming import landed_files

# Four daily files; the third lands with a line for the first day (late by more than
# two days) and the fourth holds malformed date text, so it is quarantined.
ORDERS = [
    order(1, "20250301", 1001, 1, "10.00", 7, "completed", "20250301"),
    order(1, "20250301", 1001, 1, "10.00", 7, "completed", "20250301"),
    order(2, "2025-03-02", 1002, 2, "5.00", 8, "returned", "20250302"),
    order(3, "2025-03-02", 1003, 1, "2.50", None, "completed", "20250302"),
    order(4, "2025-03-01", 1001, 3, "10.00", 9, "completed", "20250305"),
    order(1, "20250301", 1001, 1, "10.00", 7, "completed", "20250305"),
    order(5, "2025-03-05", 1004, 1, "1.00", 7, "cancelled", "20250305"),
    order(6, "2025-03-06", 1001, 1, "10.00", 9, "completed", "20250306"),
    order(7, "N/A", 1001, 1, "10.00", 9, "completed", "20250306"),
]


def land(spark, source, landing, file_dates):
    orders = tables.daily_orders(spark, source).filter(F.col("file_date").isin(file_dates))
    for file_date in file_dates:
        # Each line lands in a part file of its own, so malformed text comes in just one of them.
        folder = os.path.join(landing, "lines", f"file_date={file_date}")
        lines = orders.filter(F.col("file_date") == file_date).drop("file_date")
        lines.repartitionByRange(3, "order_id", "product_id").write.parquet(folder)
        landed_files.announce_day(spark, landing, file_date)


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("stream_src")), orders=ORDERS)


@pytest.mark.parametrize("name", ["clean", "revenue", "dedupe", "products", "customers", "alerts"])
def test_stream_resumes_and_matches_batch(spark, source, tmp_path, name):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    products = tables.products(spark, source)
    runs = {
        "clean": lambda: landed_files.stream_clean_orders(spark, landing, products, root),
        "revenue": lambda: landed_files.stream_daily_revenue(spark, landing, products, root),
        "dedupe": lambda: landed_files.stream_dedupe_lines(spark, landing, root),
        "products": lambda: landed_files.stream_product_performance(spark, landing, products, root),
        "customers": lambda: landed_files.stream_new_customers(spark, landing, products, root),
        "alerts": lambda: landed_files.stream_late_line_alerts(spark, landing, root),
    }
    land(spark, source, landing, ["20250301", "20250302"])
    runs[name]()
    land(spark, source, landing, ["20250305", "20250306"])
    result = runs[name]()
    again = runs[name]()
    expected = {
        "clean": lambda: jobs.clean_orders(spark, source),
        "revenue": lambda: jobs.daily_revenue(spark, source),
        "dedupe": lambda: jobs.dedupe_order_lines(spark, source),
        "products": lambda: jobs.product_performance(spark, source, n=1000),
    }
    if name in expected:
        assert as_counter(result) == as_counter(expected[name]())
    elif name == "customers":
        got = {r.customer_id: r.first_order_date.isoformat() for r in result.collect()}
        assert got == {7: "2025-03-01", 8: "2025-03-02", 9: "2025-03-01"}
    else:
        assert sorted((r.order_id, r.days_late) for r in result.collect()) == [(1, 4), (4, 4)]
    assert as_counter(again) == as_counter(result)
    if name == "clean":
        quarantine = spark.read.parquet(os.path.join(root, "quarantine")).collect()
        assert sorted(r.order_id for r in quarantine) == [6, 7]


def test_dedupe_compares_only_repeated_lines_with_the_history(spark, source, tmp_path, monkeypatch):
    compared = []
    monkeypatch.setattr(landed_files, "broadcast_if_small", lambda df: compared.append(df.count()) or df)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    land(spark, source, landing, ["20250301", "20250305"])
    result = landed_files.stream_dedupe_lines(spark, landing, root)
    # The second day repeats one line of the first and brings two new ones.
    assert compared == [1]
    assert sorted(r.order_id for r in result.collect()) == [1, 4, 5]


@pytest.mark.parametrize("name", ["alerts", "products"])
def test_batches_are_read_from_the_landed_files_not_cached(spark, source, tmp_path, monkeypatch, name):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    land(spark, source, landing, ["20250301", "20250305"])
    cached = []
    write = landed_files._write_by_batch

    def record(rows, path, batch_id):
        cached.append("InMemoryRelation" in rows._jdf.queryExecution().withCachedData().toString())
        write(rows, path, batch_id)

    monkeypatch.setattr(landed_files, "_write_by_batch", record)
    if name == "alerts":
        landed_files.stream_late_line_alerts(spark, landing, root)
    else:
        landed_files.stream_product_performance(spark, landing, tables.products(spark, source), root)
    assert cached and not any(cached)
