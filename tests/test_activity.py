"""Distinct customers over any dates, counted from stored records; the purchases are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from orderlake.plans.activity import active_customers, count_customers, daily_customers, store_daily_customers
from orderlake.plans.loading import Warehouse

ROWS = "customer_id long, order_date date, is_returned boolean"


def expected(rows: list[tuple]) -> set:
    """Every period counted from the purchases themselves."""
    bought = {(who, day) for who, day, _ in rows if who is not None and day is not None}
    periods = set()
    for day in {day for _, day in bought}:
        monday, quarter = day - dt.timedelta(day.weekday()), 3 * ((day.month - 1) // 3) + 1
        after = lambda month: dt.date(day.year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)
        periods |= {("day", day, day), ("week", monday, monday + dt.timedelta(6)), ("month", day.replace(day=1), after(day.month)),
                    ("quarter", dt.date(day.year, quarter, 1), after(quarter + 2)), ("year", dt.date(day.year, 1, 1), dt.date(day.year, 12, 31)),
                    ("last_28_days", day - dt.timedelta(27), day)}
    return {(name, first, last, len({who for who, day in bought if first <= day <= last})) for name, first, last in periods}


def test_periods_match_a_count_of_the_purchases(spark, tmp_path):
    draw, warehouse = random.Random(4), Warehouse(str(tmp_path))
    ids = [1, 2, 32_767, 32_768, 32_769, 10**9 + 3, 2**62, 0, -5, None]
    rows = [(draw.choice(ids), draw.choice([None, *(dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(500)) for _ in range(9))]), draw.random() < 0.2)
            for _ in range(400)]
    store_daily_customers(spark.createDataFrame(rows, ROWS), warehouse)
    assert {tuple(row) for row in active_customers(spark, warehouse).collect()} == expected(rows)
    # Late lines for one date: only its own record is written again.
    day = next(day for _, day, _ in rows if day)
    late = rows + [(424_242, day, False)]
    before = {row["order_date"]: row["customers"] for row in spark.read.parquet(warehouse.report("daily_customers")).filter("bucket = 1").collect()}
    store_daily_customers(spark.createDataFrame([row for row in late if row[1] == day], ROWS), warehouse)
    after = spark.read.parquet(warehouse.report("daily_customers"))
    assert {row["order_date"]: row["customers"] for row in after.filter("bucket = 1").collect()} == before
    assert {tuple(row) for row in active_customers(spark, warehouse).collect()} == expected(late)
    some = [day, *sorted({day for _, day, _ in rows if day})[::7]]
    counted = count_customers(after.filter(after.order_date.isin(some))).first()[0]
    assert counted == len({who for who, day, _ in late if who is not None and day in some})


def test_no_purchases(spark, tmp_path):
    store_daily_customers(spark.createDataFrame([], ROWS), Warehouse(str(tmp_path)))
    assert active_customers(spark, Warehouse(str(tmp_path))).collect() == []


def test_bitmaps_are_neither_begun_in_every_task_nor_copied_for_each_period(spark, tmp_path):
    rows = [(who, dt.date(2024, 1, 1) + dt.timedelta(who % 50), False) for who in range(200)]
    lines = spark.createDataFrame(rows, ROWS)
    plan = daily_customers(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("bitmap_construct_agg") < plan.rindex("bitmap_construct_agg") < plan.index("Exchange"), "bitmaps are shuffled"
    store_daily_customers(lines, Warehouse(str(tmp_path)))
    plan = active_customers(spark, Warehouse(str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
