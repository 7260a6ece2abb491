"""Fixed, nullable schemas of the inputs and of the clean order tables.

Fixed schemas avoid an inference scan and keep types from drifting between days.
Money is DECIMAL(12,2) on input and DECIMAL(38,2) once multiplied or summed.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(38, 2)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
])

INVENTORY = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("stock_on_hand", T.LongType()),
    T.StructField("last_restock_date", T.DateType()),
])

# The seven columns of an order line as a daily file holds it.
ORDER_LINE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

# Order lines of all daily files, with the file they came in and its arrival time.
DAILY_ORDERS = T.StructType(list(ORDER_LINE.fields) + [
    T.StructField("file_date", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("status", T.StringType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("on_missing", T.StringType()),
    T.StructField("triggered_at", T.TimestampType()),
])

CLEAN_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_total", TOTAL),
    T.StructField("order_date", T.DateType()),
    T.StructField("is_returned", T.BooleanType()),
    T.StructField("order_status", T.StringType()),
])

CLEAN_RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("is_returned", T.BooleanType()),
    T.StructField("order_total", TOTAL),
])

# The stored clean table keeps the file each line came from, so reloading a file or
# merging its late lines replaces exactly its own rows.
STORED_CLEAN_ORDERS = T.StructType(list(CLEAN_ORDERS.fields) + [
    T.StructField("file_date", T.StringType()),
])

TABLE_SCHEMAS = {
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "daily_orders": DAILY_ORDERS,
    "raw_orders": RAW_ORDERS,
    "load_runs": LOAD_RUNS,
}

CLEAN_COLUMNS = [f.name for f in CLEAN_ORDERS.fields]
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE.fields]
