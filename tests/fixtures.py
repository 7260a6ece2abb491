"""Small input tables built by the tests, written as a Parquet source folder."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from orderlake.schemas import TABLE_SCHEMAS

UTC = dt.timezone.utc

# Catalogue and stock of the sample day files, plus odd rows.
SAMPLE_PRODUCTS = [
    (1001, "Classic Tee", "Apparel", D("19.99")),
    (1002, "Running Shoes", "Footwear", D("79.99")),
    (1003, "Coffee Mug", "Home", D("9.50")),
    (1004, "Noise-Cancelling Headphones", "Electronics", D("199.00")),
]
SAMPLE_INVENTORY = [
    (1001, "W1", 120, dt.date(2025, 10, 18)),
    (1002, "W2", 40, dt.date(2025, 10, 20)),
    (1003, "W1", 300, dt.date(2025, 9, 30)),
    (1004, "W3", 10, dt.date(2025, 10, 1)),
]


def landed(file_date: str, hour: int = 2) -> dt.datetime:
    day = dt.datetime.strptime(file_date, "%Y%m%d").replace(tzinfo=UTC)
    return day + dt.timedelta(days=1, hours=hour)


def order(order_id, order_date, product_id, qty, price, user, status, file_date):
    return (order_id, order_date, product_id, qty, None if price is None else D(price), user, status, file_date,
            landed(file_date))


SAMPLE_ORDERS = [
    order(50001, "2025-10-25", 1001, 2, "19.99", 9001, "completed", "20251025"),
    order(50002, "2025-10-25", 1003, 1, "9.50", 9002, "completed", "20251025"),
    order(50003, "2025-10-25", 1004, 1, "199.00", 9003, "returned", "20251025"),
    order(50004, "2025-10-26", 1002, 1, "79.99", 9004, "completed", "20251026"),
    order(50005, "2025-10-26", 1001, 3, "19.99", 9005, "cancelled", "20251026"),
]

SAMPLE_RAW = [
    (1, "20251104", "Electronics", 2, D("200.00"), "completed"),
    (2, "20251104", "Clothing", 1, D("150.00"), "completed"),
    (3, "20251104", "Books", 3, D("100.00"), "returned"),
    (4, "20251104", "Groceries", 5, D("50.00"), "completed"),
]

SAMPLE_RUNS = [
    (1, "20251025", "skip", dt.datetime(2025, 10, 26, 6, tzinfo=UTC)),
    (2, "20251026", None, dt.datetime(2025, 10, 27, 6, tzinfo=UTC)),
    (3, "20251027", "skip", dt.datetime(2025, 10, 28, 6, tzinfo=UTC)),
]


def write_source(spark, folder: str, products=None, inventory=None, orders=None, raw=None, runs=None) -> str:
    """Write the given rows as a source folder with one Parquet file per table."""
    os.makedirs(folder, exist_ok=True)
    data = {"products": products if products is not None else SAMPLE_PRODUCTS,
            "inventory": inventory if inventory is not None else SAMPLE_INVENTORY,
            "daily_orders": orders if orders is not None else SAMPLE_ORDERS,
            "raw_orders": raw if raw is not None else SAMPLE_RAW,
            "load_runs": runs if runs is not None else SAMPLE_RUNS}
    for name, rows in data.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
