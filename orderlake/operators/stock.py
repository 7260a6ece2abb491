"""Stock and catalogue reports: warehouse totals, orphans, stale low stock, cover days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import day_diff
from orderlake.operators.joins import join_lookup
from orderlake.operators.reports import LOW_STOCK_THRESHOLD

# Restocks older than this many days (before the as-of date) are stale.
STALE_AFTER_DAYS = 60
# Days of sales that set the recent sales rate for stock cover.
COVER_WINDOW_DAYS = 28


def _catalogue_ids(products: DataFrame) -> DataFrame:
    return products.filter(F.col("product_id").isNotNull()).select("product_id").distinct()


def with_known_product(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows with ``known_product``: true when a catalogue listing has the product id."""
    ids = _catalogue_ids(products).withColumn("known_product", F.lit(True))
    joined = join_lookup(inventory, ids, "product_id", "left")
    return joined.withColumn("known_product", F.coalesce("known_product", F.lit(False)))


def orphan_inventory(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows whose product id is null or missing from the catalogue."""
    return join_lookup(inventory, _catalogue_ids(products), "product_id", "left_anti").select(
        "product_id", "warehouse_id", "stock_on_hand", "last_restock_date")


def warehouse_stock_summary(inventory: DataFrame, products: DataFrame,
                            threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Per warehouse code as written: products, rows, total stock, low stock and data problems."""
    flagged = with_known_product(inventory, products)
    return (flagged.groupBy("warehouse_id")
            .agg(F.count_distinct("product_id").alias("product_count"),
                 F.count(F.lit(1)).alias("stock_rows"),
                 F.sum("stock_on_hand").cast("bigint").alias("total_stock"),
                 F.count_if(F.col("stock_on_hand") < threshold).alias("low_stock_rows"),
                 F.count_if(F.col("stock_on_hand").isNull()).alias("null_stock_rows"),
                 F.count_if(~F.col("known_product")).alias("unknown_product_rows")))


def stale_low_stock(inventory: DataFrame, products: DataFrame, as_of, threshold: int = LOW_STOCK_THRESHOLD,
                    stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Low-stock rows whose last restock is unknown or older than ``stale_after_days``."""
    as_of_day = F.lit(as_of).cast("date")
    age = day_diff(as_of_day, "last_restock_date")
    low = inventory.filter((F.col("stock_on_hand") < threshold)
                           & (F.col("last_restock_date").isNull() | (age > stale_after_days)))
    listings = products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name", "category")
    joined = join_lookup(low, listings, "product_id", "left")
    return joined.select("product_id", "warehouse_id", "stock_on_hand", "last_restock_date",
                         age.alias("days_since_restock"), "product_name", "category")


def duplicate_catalogue_listings(products: DataFrame) -> DataFrame:
    """Catalogue rows whose product id has more than one listing, with the listing count."""
    count = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return (products.filter(F.col("product_id").isNotNull())
            .withColumn("listing_count", count)
            .filter(F.col("listing_count") > 1))


def recent_units(clean: DataFrame, window_end: dt.date | None, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Units sold per product (``units_28d``) in the ``window_days`` that end on ``window_end``."""
    # Without any dated line there is no window, and the comparison with null keeps nothing.
    end = F.lit(window_end).cast("date")
    return (clean.filter(F.col("order_date").between(F.date_sub(end, window_days - 1), end) & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_28d")))


def stock_cover_days(inventory: DataFrame, clean: DataFrame, window_end: dt.date | None,
                     window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days of stock left per stocked product at its sales rate over the last ``window_days``.

    ``window_end`` is the last day of the sales window (the latest order date).
    """
    stock = (inventory.filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("stock_on_hand").cast("bigint").alias("total_stock")))
    joined = stock.join(recent_units(clean, window_end, window_days), "product_id", "left")
    units = F.coalesce(F.col("units_28d"), F.lit(0)).cast("bigint")
    rate = units.cast("double") / F.lit(float(window_days))
    return joined.select(
        "product_id", "total_stock", units.alias("units_28d"), rate.alias("avg_daily_units"),
        F.when((rate != 0) & F.col("total_stock").isNotNull(), F.col("total_stock").cast("double") / rate)
        .alias("cover_days"))


def warehouse_rebalancing(inventory: DataFrame, clean: DataFrame, window_end: dt.date | None,
                          threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock transfers per product, from warehouses that can spare units to those running short.

    A warehouse is short below ``threshold``. It can give what it holds above both the
    threshold and the product's recent sales. Every giving and short warehouse of a product
    are shown together, each pair judged alone. Codes are compared trimmed, in upper case.
    """
    code = F.upper(F.trim("warehouse_id"))
    held = (inventory.filter(F.col("product_id").isNotNull() & F.col("stock_on_hand").isNotNull() & (code != ""))
            .groupBy("product_id", code.alias("warehouse")).agg(F.sum("stock_on_hand").alias("stock")))
    short = (held.filter(F.col("stock") < threshold)
             .select("product_id", F.col("warehouse").alias("to_warehouse"), F.col("stock").alias("to_stock")))
    units = F.coalesce("units_28d", F.lit(0).cast("bigint"))
    reserve = F.greatest(F.lit(threshold).cast("bigint"), "units_28d")
    giving = (held.filter(F.col("stock") > threshold).join(recent_units(clean, window_end), "product_id", "left")
              .withColumn("units_28d", units).filter(F.col("stock") > reserve)
              .select("product_id", F.col("warehouse").alias("from_warehouse"), F.col("stock").alias("from_stock"), "units_28d"))
    return giving.join(short, "product_id").select(
        "product_id", "from_warehouse", "to_warehouse", "from_stock", "to_stock", "units_28d",
        F.least(F.lit(threshold) - F.col("to_stock"), F.col("from_stock") - reserve).alias("transfer_units"))
