"""Sales analytics over clean order lines: products, categories, orders and time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import percent, sum_net_or_zero
from orderlake.operators.joins import join_lookup
from orderlake.schemas import TOTAL

# Products kept per category in the top-products report.
TOP_PER_CATEGORY = 5
# Length of the trailing revenue window, in days (the day itself included).
ROLLING_DAYS = 7
# Least quantities of the bands in which return rates are compared; the last is bulk.
QUANTITY_BANDS = (1, 5, 20)


def _units_or_zero(column: str = "quantity"):
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def top_products_per_category(clean: DataFrame, k: int = TOP_PER_CATEGORY) -> DataFrame:
    """The ``k`` products with the highest net revenue within each line category.

    Ties are broken by product id. The rank filter lets Spark keep only the top rows
    of each category inside every task before the shuffle.
    """
    stats = (clean.filter(F.col("product_id").isNotNull())
             .groupBy("category", "product_id")
             .agg(sum_net_or_zero().alias("net_revenue"), _units_or_zero().alias("units")))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("net_revenue"), "product_id"))
    return (stats.withColumn("rank_in_category", rank.cast("int"))
            .filter(F.col("rank_in_category") <= k))


def product_daily_units(clean: DataFrame) -> DataFrame:
    """Daily units, returned units, net revenue and distinct orders per product."""
    return (clean.filter(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("product_id", "order_date")
            .agg(_units_or_zero().alias("units"),
                 F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("quantity"))), F.lit(0)).cast("bigint")
                 .alias("returned_units"),
                 sum_net_or_zero().alias("net_revenue"),
                 F.count_distinct("order_id").alias("orders")))


def category_return_rates(clean: DataFrame) -> DataFrame:
    """Return rates per line category, by lines and by units."""
    stats = (clean.groupBy("category")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("is_returned")).alias("returned_lines"),
                  F.sum("quantity").cast("bigint").alias("units"),
                  F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("quantity"))), F.lit(0)).cast("bigint")
                  .alias("returned_units")))
    return stats.select("category", "lines", "returned_lines",
                        percent("returned_lines", "lines").alias("line_return_rate_percent"),
                        "units", "returned_units",
                        percent("returned_units", "units").alias("unit_return_rate_percent"))


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """Lines, units, returned lines and net revenue per calendar month and category."""
    return (clean.filter(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_if(F.col("is_returned")).alias("returned_lines"),
                 sum_net_or_zero().alias("net_revenue")))


def weekday_revenue_profile(clean: DataFrame) -> DataFrame:
    """Net revenue per weekday (1 Monday to 7 Sunday) and category, with the mean per trading day."""
    stats = (clean.filter(F.col("order_date").isNotNull())
             .groupBy((F.weekday("order_date") + 1).cast("int").alias("weekday"), "category")
             .agg(F.count(F.lit(1)).alias("lines"),
                  sum_net_or_zero().alias("net_revenue"),
                  F.count_distinct("order_date").alias("days")))
    return stats.withColumn(
        "avg_daily_net_revenue",
        F.round(F.col("net_revenue") / F.col("days").cast("decimal(20,0)"), 2).cast(TOTAL))


def unknown_product_lines(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold in clean lines that no catalogue listing names."""
    known = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    unknown = join_lookup(clean.filter(F.col("product_id").isNotNull()), known, "product_id", "left_anti")
    return (unknown.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def price_deviation(lines: DataFrame, products: DataFrame) -> DataFrame:
    """How far order prices depart from each listing's list price.

    ``lines`` are daily order lines of accepted files. Cancelled lines and lines
    without product or price are left out; each remaining line meets every listing
    of its product that has a price.
    """
    kept = (lines.filter(~F.col("order_status").eqNullSafe("cancelled")
                         & F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
            .select("product_id", "unit_price"))
    listings = (products.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
                .select("product_id", F.col("price").alias("list_price")))
    joined = join_lookup(kept, listings, "product_id", "inner")
    discount = (F.col("list_price") - F.col("unit_price")) * F.lit(100) / F.col("list_price")
    return (joined.groupBy("product_id", "list_price")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("unit_price") < F.col("list_price")).alias("below_list_lines"),
                 F.count_if(F.col("unit_price") > F.col("list_price")).alias("above_list_lines"),
                 F.avg(F.when(F.col("list_price") > 0, discount.cast("double"))).alias("avg_discount_percent")))


def order_totals(clean: DataFrame) -> DataFrame:
    """One row per order: customer, date, lines, units, gross and net totals, returned lines."""
    return (clean.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("order_date").alias("order_date"),
                 F.count(F.lit(1)).alias("lines"),
                 _units_or_zero().alias("units"),
                 F.coalesce(F.sum("order_total"), F.lit(0)).cast(TOTAL).alias("gross_total"),
                 sum_net_or_zero().alias("net_total"),
                 F.count_if(F.col("is_returned")).alias("returned_lines")))


def basket_size_distribution(clean: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more clean lines, with their share."""
    sizes = (clean.filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
             .groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("order_count")))
    # One row per distinct basket size: the total over them is tiny.
    total = F.sum("order_count").over(Window.partitionBy())
    return sizes.select("lines_per_order", "order_count", percent("order_count", total).alias("share_percent"))


def rolling_revenue(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing ``days``-day revenue over a daily revenue report.

    Each date's revenue is sent to the ``days`` dates it counts towards, summed per
    target date and kept where the target date has its own row. This is a range join
    written as an explode and an equi-join, so no task holds the whole series.
    """
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", days - 1))).alias("order_date"),
        F.col("total_daily_revenue").alias("contribution"))
    window = (spread.groupBy("order_date")
              .agg(F.sum("contribution").cast(TOTAL).alias("revenue_7d"),
                   F.count(F.lit(1)).cast("int").alias("days_with_data")))
    return daily.select("order_date", "total_daily_revenue").join(window, "order_date", "inner")


def return_rates_by_quantity(clean: DataFrame, bands: tuple[int, ...] = QUANTITY_BANDS) -> DataFrame:
    """Return rates per product and quantity band, next to the rate of the product's smaller orders."""
    band = F.array_max(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bands]), lambda least: least <= F.col("quantity")))
    counted = (clean.filter(F.col("product_id").isNotNull() & (F.col("quantity") >= min(bands)))
               .groupBy("product_id", band.alias("min_quantity"))
               .agg(F.count("*").alias("lines"), F.count_if("is_returned").alias("returned_lines")))
    smaller = Window.partitionBy("product_id").orderBy("min_quantity").rowsBetween(Window.unboundedPreceding, -1)
    return counted.select("*", percent("returned_lines", "lines").alias("return_rate_percent"),
                          percent(F.sum("returned_lines").over(smaller), F.sum("lines").over(smaller)).alias("smaller_orders_rate_percent"))


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Change of daily revenue against the previous date that has a row.

    The input has one row per calendar date, so the ordered window over it stays
    small (a few hundred rows per year) whatever the volume of order lines.
    """
    ordered = Window.orderBy("order_date")
    with_prev = (daily.select("order_date", "total_daily_revenue")
                 .withColumn("previous_date", F.lag("order_date").over(ordered))
                 .withColumn("previous_revenue", F.lag("total_daily_revenue").over(ordered)))
    change = (F.col("total_daily_revenue") - F.col("previous_revenue")).cast(TOTAL)
    return with_prev.select("order_date", "total_daily_revenue", "previous_date", "previous_revenue",
                            change.alias("change"),
                            percent(change, "previous_revenue").alias("change_percent"))


def latest_order_date(clean: DataFrame) -> dt.date | None:
    """The latest non-null order date (one aggregate pass)."""
    return clean.agg(F.max("order_date")).first()[0]
