"""Stored-table jobs: day loads, replays, backfills, merges, flat-feed loads, exports."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from fixtures import UTC, order, write_source
from orderlake import jobs
from orderlake.operators import cleaning
from orderlake.plans import loading
from orderlake.sources import stored, tables
from support import norm_rows

# Three daily files: 20250313 (one line dated the next day), 20250314 (a late line
# for the 12th, a cancelled and a null-date line), 20250316 (only cancelled lines),
# and a rejected file 20250317 holding malformed date text.
ORDERS = [
    order(1, "20250313", 1001, 1, "10.00", 7, "completed", "20250313"),
    order(2, "2025-03-14", 1001, 2, "10.00", 7, "completed", "20250313"),
    order(3, "2025-03-14", 1002, 1, "5.00", 8, "returned", "20250314"),
    order(3, "2025-03-14", 1002, 1, "5.00", 8, "returned", "20250314"),
    order(4, "2025-03-14 09:30:00", 1003, 3, "2.50", None, "completed", "20250314"),
    order(5, "2025-03-12", 1001, 1, "10.00", 9, "completed", "20250314"),
    order(6, None, 1001, 1, "10.00", 9, "completed", "20250314"),
    order(7, "2025-03-14", 1001, 1, "10.00", 9, "cancelled", "20250314"),
    order(8, "2025-03-16", 1001, 1, "10.00", 9, "cancelled", "20250316"),
    order(9, "2025-03-17", 1001, 1, "10.00", 9, "completed", "20250317"),
    order(10, "31/10/2025", 1001, 1, "10.00", 9, "completed", "20250317"),
]
RUNS = [
    (1, "20250314", None, dt.datetime(2025, 3, 15, 6, tzinfo=UTC)),
    (2, "2025-03-13", "skip", dt.datetime(2025, 3, 14, 6, tzinfo=UTC)),
    (3, "20250314", "clear", dt.datetime(2025, 3, 16, 6, tzinfo=UTC)),
    (4, "20250315", "clear", dt.datetime(2025, 3, 16, 7, tzinfo=UTC)),
    (5, " 20250316", "skip", dt.datetime(2025, 3, 17, 6, tzinfo=UTC)),
    (6, "20250317", "skip", dt.datetime(2025, 3, 18, 6, tzinfo=UTC)),
    (7, "yesterday", "skip", dt.datetime(2025, 3, 18, 7, tzinfo=UTC)),
    (8, "20250230", "skip", dt.datetime(2025, 3, 18, 8, tzinfo=UTC)),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("days")), orders=ORDERS, runs=RUNS)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def table_rows(spark, warehouse):
    return Counter(norm_rows([tuple(r) for r in stored.read_clean_table(spark, f"{warehouse}/clean_orders").collect()]))


def clean_rows(spark, source, predicate=None):
    df = jobs.clean_orders(spark, source)
    if predicate is not None:
        df = df.filter(predicate)
    return Counter(norm_rows([tuple(r) for r in df.collect()]))


def test_load_day_stores_on_date_lines_and_returns_the_rest(spark, source, warehouse):
    orders, products, inventory = (tables.daily_orders(spark, source), tables.products(spark, source),
                                   tables.inventory(spark, source))
    result = loading.load_day(spark, orders, products, inventory, loading.Warehouse(warehouse), "20250314")
    assert result.outcome == "loaded"
    assert sorted(r.order_id for r in result.day_rows.collect()) == [3, 3, 4]
    assert sorted((r.order_id, r.order_date) for r in result.off_date_lines.collect()) == [
        (5, dt.date(2025, 3, 12)), (6, None)]
    assert stored.read_table(spark, f"{warehouse}/products").count() == 4
    assert stored.read_table(spark, f"{warehouse}/inventory").count() == 4


def test_load_day_twice_is_idempotent_and_leaves_other_days(spark, source, warehouse):
    jobs.load_day(spark, source, run_date="20250313", warehouse=warehouse)
    jobs.load_day(spark, source, run_date="2025-03-14", warehouse=warehouse)
    first = table_rows(spark, warehouse)
    jobs.load_day(spark, source, run_date=dt.date(2025, 3, 14), warehouse=warehouse)
    assert table_rows(spark, warehouse) == first
    days = Counter(r.order_date for r in stored.read_clean_table(spark, f"{warehouse}/clean_orders").collect())
    assert days == {dt.date(2025, 3, 13): 1, dt.date(2025, 3, 14): 3}


def test_all_cancelled_file_empties_the_day(spark, source, warehouse, tmp_path):
    # A day first loaded with a line, then reloaded from a file of only cancelled lines.
    first = write_source(spark, str(tmp_path / "first"), orders=[
        order(20, "2025-03-16", 1001, 1, "10.00", 9, "completed", "20250316")])
    jobs.load_day(spark, first, run_date="20250316", warehouse=warehouse)
    assert sum(table_rows(spark, warehouse).values()) == 1
    rows = jobs.load_day(spark, source, run_date="20250316", warehouse=warehouse).day_rows.collect()
    assert rows == [] and sum(table_rows(spark, warehouse).values()) == 0


def test_missing_file_skip_keeps_and_clear_empties(spark, source, warehouse, tmp_path):
    other = write_source(spark, str(tmp_path / "other"), orders=[
        order(30, "2025-03-15", 1001, 1, "10.00", 9, "completed", "20250315")])
    jobs.load_day(spark, other, run_date="20250315", warehouse=warehouse)
    assert len(jobs.load_day(spark, source, run_date="20250315", warehouse=warehouse).day_rows.collect()) == 1
    assert jobs.load_day(spark, source, run_date="20250315", warehouse=warehouse, on_missing="clear").day_rows.collect() == []


def test_malformed_file_fails_without_changes(spark, source, warehouse):
    jobs.load_day(spark, source, run_date="20250314", warehouse=warehouse)
    before = table_rows(spark, warehouse)
    with pytest.raises(loading.MalformedFileError):
        jobs.load_day(spark, source, run_date="20250317", warehouse=warehouse)
    assert table_rows(spark, warehouse) == before


def sequential_replay(spark, source, warehouse):
    """Brute force: apply each valid run with load_day, one after another."""
    orders, products, inventory = (tables.daily_orders(spark, source), tables.products(spark, source),
                                   tables.inventory(spark, source))
    for run in sorted(RUNS, key=lambda r: (r[3], r[0])):
        try:
            loading.load_day(spark, orders, products, inventory, loading.Warehouse(warehouse), run[1], run[2])
        except ValueError:
            continue
    return table_rows(spark, warehouse)


def test_replay_matches_sequential_loads(spark, source, tmp_path):
    expected = sequential_replay(spark, source, str(tmp_path / "sequential"))
    jobs.replay_load_runs(spark, source, warehouse=str(tmp_path / "replay"))
    assert table_rows(spark, str(tmp_path / "replay")) == expected
    log = {r.run_id: r.outcome for r in stored.read_table(spark, str(tmp_path / "replay" / "load_log")).collect()}
    assert log == {1: "loaded", 2: "loaded", 3: "loaded", 4: "cleared", 5: "failed", 6: "failed", 7: "failed",
                   8: "failed"}


def test_backfill_resumes_without_losing_or_doubling(spark, source, warehouse):
    orders, products, inventory = (tables.daily_orders(spark, source), tables.products(spark, source),
                                   tables.inventory(spark, source))
    target = loading.Warehouse(warehouse)
    # One file per batch; stop after the first batch, as an interruption would.
    loading.backfill_clean_orders(spark, orders, products, inventory, target, batch_lines=1, stop_after_batches=1)
    assert 0 < sum(table_rows(spark, warehouse).values())
    loading.backfill_clean_orders(spark, orders, products, inventory, target, batch_lines=1)
    expected = clean_rows(spark, source)
    assert table_rows(spark, warehouse) == expected
    loading.backfill_clean_orders(spark, orders, products, inventory, target, batch_lines=1)
    assert table_rows(spark, warehouse) == expected
    recorded = {r.file_date: r.accepted for r in stored.read_table(spark, target.loaded_files).collect()}
    assert recorded == {"20250313": True, "20250314": True, "20250316": True, "20250317": False}


def test_interrupted_batch_written_twice_is_not_doubled(spark, source, warehouse):
    orders, products = tables.daily_orders(spark, source), tables.products(spark, source)
    lines = cleaning.clean_orders(orders, products, keep=("file_date",))
    stored.merge_by_file(lines, f"{warehouse}/clean_orders")
    stored.merge_by_file(lines, f"{warehouse}/clean_orders")
    assert table_rows(spark, warehouse) == clean_rows(spark, source)


def test_merge_late_lines_adds_them_once(spark, source, warehouse):
    jobs.load_days(spark, source, warehouse=warehouse)
    jobs.merge_late_lines(spark, source, warehouse=warehouse)
    from pyspark.sql import functions as F
    expected = clean_rows(spark, source, F.col("order_date").isNotNull())
    assert table_rows(spark, warehouse) == expected
    jobs.merge_late_lines(spark, source, warehouse=warehouse)
    assert table_rows(spark, warehouse) == expected


def test_load_flat_feed_replaces_and_fails_cleanly(spark, source, warehouse, tmp_path):
    first = jobs.load_flat_feed(spark, source, warehouse=warehouse).count()
    assert first == 4 and jobs.load_flat_feed(spark, source, warehouse=warehouse).count() == 4
    bad = write_source(spark, str(tmp_path / "bad"), raw=[(1, "2025-02-30", "Books", 1, D("1.00"), "completed")])
    with pytest.raises(loading.MalformedFileError):
        jobs.load_flat_feed(spark, bad, warehouse=warehouse)
    assert stored.read_table(spark, f"{warehouse}/clean_raw_orders").count() == 4


def test_clean_raw_orders_fails_on_malformed_date(spark, tmp_path):
    bad = write_source(spark, str(tmp_path / "bad"), raw=[(1, "N/A", "Books", 1, D("1.00"), "completed")])
    with pytest.raises(Exception, match="malformed order_date"):
        jobs.clean_raw_orders(spark, bad).collect()


def test_nightly_run_and_rerun(spark, source, warehouse):
    summary = jobs.nightly_report_run(spark, source, run_date="2025-03-14", warehouse=warehouse).collect()
    assert [tuple(r) for r in summary] == [("2025-03-14", 7.5, "Home", "Success")]
    again = jobs.nightly_report_run(spark, source, run_date="2025-03-14", warehouse=warehouse).collect()
    assert [tuple(r) for r in again] == [("2025-03-14", 7.5, "Home", "Success")]
    empty = jobs.nightly_report_run(spark, source, run_date="2025-03-15", warehouse=warehouse).collect()
    assert [tuple(r) for r in empty] == [("2025-03-15", 0.0, "N/A", "No data processed")]
    for name in ("product_performance", "inventory_alerts", "returns_analysis", "cohort_retention"):
        assert stored.path_exists(spark, f"{warehouse}/{name}")
    with pytest.raises(loading.MalformedFileError):
        jobs.nightly_report_run(spark, source, run_date="2025-03-17", warehouse=warehouse)


def test_daily_revenue_for_date_replaces_only_its_row(spark, source, warehouse):
    first = jobs.daily_revenue_for_date(spark, source, run_date="2025-03-14", warehouse=warehouse).collect()
    jobs.daily_revenue_for_date(spark, source, run_date="2025-03-13", warehouse=warehouse)
    again = jobs.daily_revenue_for_date(spark, source, run_date="2025-03-14", warehouse=warehouse).collect()
    assert first == again and len(first) == 1
    stored_rows = spark.read.parquet(f"{warehouse}/daily_revenue_report").collect()
    assert len(stored_rows) == 2


def test_day_load_from_csv_files(spark, tmp_path):
    # The sample catalogue, stock and two day files, as header CSV.
    data = tmp_path / "data"
    data.mkdir()
    (data / "products.csv").write_text(
        "product_id,product_name,category,price\n1001,Classic Tee,Apparel,19.99\n1002,Running Shoes,Footwear,79.99\n"
        "1003,Coffee Mug,Home,9.50\n1004,Noise-Cancelling Headphones,Electronics,199.00\n")
    (data / "inventory.csv").write_text(
        "product_id,warehouse_id,stock_on_hand,last_restock_date\n1001,W1,120,2025-10-18\n1002,W2,40,2025-10-20\n"
        "1003,W1,300,2025-09-30\n1004,W3,10,2025-10-01\n")
    (data / "orders_20251025.csv").write_text(
        "order_id,order_date,product_id,qty,unit_price,user_id,order_status\n"
        "50001,2025-10-25,1001,2,19.99,9001,completed\n50002,2025-10-25,1003,1,9.50,9002,completed\n"
        "50003,2025-10-25,1004,1,199.00,9003,returned\n")
    (data / "orders_20251026.csv").write_text(
        "order_id,order_date,product_id,qty,unit_price,user_id,order_status\n"
        "50004,2025-10-26,1002,1,79.99,9004,completed\n50005,2025-10-26,1001,3,19.99,9005,cancelled\n")
    target = loading.Warehouse(str(tmp_path / "warehouse"))
    first = loading.load_day_from_files(spark, str(data), target, "20251025")
    assert sorted((r.order_id, r.order_total) for r in first.day_rows.collect()) == [
        (50001, D("39.98")), (50002, D("9.50")), (50003, D("199.00"))]
    loading.load_day_from_files(spark, str(data), target, "20251026")
    missing = loading.load_day_from_files(spark, str(data), target, "20251027")
    assert missing.outcome == "skipped" and missing.day_rows.collect() == []
    assert stored.read_clean_table(spark, target.clean_orders).count() == 4


def test_backfill_keeps_null_dates_and_skips_rejected_files_after_restart(spark, source, warehouse):
    orders, products, inventory = (tables.daily_orders(spark, source), tables.products(spark, source),
                                   tables.inventory(spark, source))
    target = loading.Warehouse(warehouse)
    loading.backfill_clean_orders(spark, orders, products, inventory, target, batch_lines=1, stop_after_batches=3)
    loading.backfill_clean_orders(spark, orders, products, inventory, target, batch_lines=1)
    stored_rows = stored.read_clean_table(spark, target.clean_orders).collect()
    assert any(r.order_id == 6 and r.order_date is None for r in stored_rows)
    assert not any(r.order_id in (9, 10) for r in stored_rows)


def test_cleared_day_reads_back_empty_next_to_other_days(spark, source, warehouse, tmp_path):
    other = write_source(spark, str(tmp_path / "other"), orders=[
        order(40, "2025-03-15", 1001, 1, "10.00", 9, "completed", "20250315"),
        order(41, "2025-03-18", 1001, 1, "10.00", 9, "completed", "20250318")])
    jobs.load_day(spark, other, run_date="20250315", warehouse=warehouse)
    jobs.load_day(spark, other, run_date="20250318", warehouse=warehouse)
    jobs.load_day(spark, source, run_date="20250315", warehouse=warehouse, on_missing="clear")
    days = [r.order_date for r in stored.read_clean_table(spark, f"{warehouse}/clean_orders").collect()]
    assert days == [dt.date(2025, 3, 18)]


def test_reconciled_days_show_what_the_requested_loads_left_out(spark, source, warehouse):
    jobs.replay_load_runs(spark, source, warehouse=warehouse)
    found = {r[0].isoformat(): tuple(r)[1:] for r in jobs.reconcile_loaded_days(spark, source, warehouse=warehouse).collect()}
    assert found == {
        "2025-03-12": (1, 0, 1, D("10.00"), False),
        "2025-03-13": (1, 1, 0, D("0.00"), True),
        "2025-03-14": (4, 3, 1, D("20.00"), True),
    }


def test_lapsed_customers_are_forgotten_and_their_sales_kept(spark, tmp_path, warehouse):
    orders = [order(1, "20240101", 1001, 1, "10.00", 7, "completed", "20240101"),
              order(2, None, 1001, 1, "10.00", 7, "completed", "20240101"),
              order(3, "20240101", 1001, 1, "10.00", 8, "completed", "20240101"),
              order(3, "20240101", 1001, 1, "10.00", 8, "completed", "20240101"),
              order(4, None, 1001, 1, "10.00", 9, "completed", "20250101"),
              order(5, "20250101", 1001, 1, "10.00", 8, "completed", "20250101"),
              order(6, "20240102", 1001, 1, "10.00", 6, "completed", "20250101")]
    source = write_source(spark, str(tmp_path / "source"), orders=orders)
    before = jobs.backfill_clean_orders(spark, source, warehouse=warehouse).collect()
    expected = Counter(norm_rows([tuple(r[:1]) + (None if r["customer_id"] == 7 else r["customer_id"],) + tuple(r[2:]) for r in before]))
    for _ in range(2):  # the second run changes nothing
        jobs.anonymize_lapsed_customers(spark, warehouse=warehouse)
        assert table_rows(spark, warehouse) == expected


def test_rebuilt_reports_hold_the_whole_history(spark, source, warehouse):
    jobs.backfill_clean_orders(spark, source, warehouse=warehouse)
    for _ in range(2):
        found = {r["report"]: (r["row_count"], r["control_total"]) for r in jobs.rebuild_reports(spark, warehouse=warehouse).collect()}
        for name, column in (("daily_revenue", "total_daily_revenue"), ("product_performance", "net_revenue"),
                             ("inventory_alerts", "stock_on_hand"), ("returns_analysis", "total_returns"), ("cohort_retention", "retained_in_month")):
            rows = getattr(jobs, name)(spark, source).collect()
            assert found[name] == (len(rows), sum(r[column] or 0 for r in rows))
