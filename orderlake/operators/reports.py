"""The five daily reports and the daily summary record.

All reports read clean order lines (see ``cleaning.clean_orders``). Aggregations use
Spark's partial (map-side) aggregation, so a hot product or date is combined inside
each task before any shuffle; exact distinct counts shuffle on (group, value) pairs,
which spreads a hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import month_offset, month_start, percent, sum_net, try_parse_run_date
from orderlake.operators.joins import join_lookup
from orderlake.schemas import TOTAL

# Stock strictly below this many units raises an alert.
LOW_STOCK_THRESHOLD = 50
# How many products the product performance report keeps.
TOP_PRODUCTS = 10


def category_daily_revenue(clean: DataFrame) -> DataFrame:
    """Net revenue per order date and category, ranked within each date.

    Returned lines add 0 (they are not subtracted); null totals are ignored. Ranks
    share ties and leave gaps; a null revenue ranks first.
    """
    by_category = (clean.filter(F.col("order_date").isNotNull())
                   .groupBy("order_date", "category")
                   .agg(sum_net().alias("daily_revenue")))
    rank = F.rank().over(Window.partitionBy("order_date").orderBy(F.desc_nulls_first("daily_revenue")))
    return by_category.withColumn("category_rank", rank.cast("int"))


def _leader_key(revenue: str, category: str):
    """Sort key whose minimum is the leading category: null revenue first, then the
    highest revenue, then the smallest non-null category name."""
    return F.struct(
        F.when(F.col(revenue).isNull(), 0).otherwise(1).alias("has_revenue"),
        (-F.col(revenue)).alias("neg_revenue"),
        F.when(F.col(category).isNull(), 1).otherwise(0).alias("null_category"),
        F.col(category).alias("category"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Net revenue and best-earning category per order date.

    One row per date with at least one clean line; an all-returned day has 0.00. The
    top category is the highest earner with null revenue ranking first and ties going
    to the smallest non-null name; it is null only when the null category leads alone.
    """
    by_category = (clean.filter(F.col("order_date").isNotNull())
                   .groupBy("order_date", "category")
                   .agg(sum_net().alias("daily_revenue")))
    return (by_category.groupBy("order_date")
            .agg(F.sum("daily_revenue").cast(TOTAL).alias("total_daily_revenue"),
                 F.min(_leader_key("daily_revenue", "category")).alias("leader"))
            .select("order_date", "total_daily_revenue", F.col("leader.category").alias("top_category")))


def daily_revenue_for_date(clean: DataFrame, run_date) -> DataFrame:
    """The daily revenue row of one date, computed from that date's lines only."""
    return daily_revenue(clean.filter(F.col("order_date") == F.lit(run_date).cast("date")))


def catalogue_lines(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines matched to every catalogue listing of their product.

    The line's own name and category are replaced by the listing's; unknown and null
    products drop out.
    """
    listings = (products.filter(F.col("product_id").isNotNull())
                .select("product_id", "product_name", F.col("category").alias("listing_category")))
    return (join_lookup(clean.drop("name", "category"), listings, "product_id", "inner")
            .withColumnRenamed("listing_category", "category"))


def product_statistics(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net revenue, distinct orders and return rate by units per catalogue product."""
    joined = catalogue_lines(clean, products)
    stats = (joined.groupBy("product_id", "product_name", "category")
             .agg(F.sum("quantity").alias("total_units_sold"),
                  sum_net().alias("net_revenue"),
                  F.count_distinct("order_id").alias("total_orders"),
                  F.sum(F.when(F.col("is_returned"), F.col("quantity")).otherwise(F.lit(0))).alias("returned_units")))
    return stats.select("product_id", "product_name", "category",
                        F.col("total_units_sold").cast("bigint"), "net_revenue",
                        F.col("total_orders").cast("bigint"),
                        percent("returned_units", "total_units_sold").alias("return_rate_percent"))


def product_performance(clean: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` best catalogue products by net revenue over all history.

    Null revenue sorts first; ties go to product_id, name and category ascending.
    """
    return (product_statistics(clean, products)
            .orderBy(F.desc_nulls_first("net_revenue"), F.asc_nulls_first("product_id"),
                     F.asc_nulls_first("product_name"), F.asc_nulls_first("category"))
            .limit(n))


def inventory_alerts(products: DataFrame, inventory: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock rows strictly below ``threshold`` with the product's catalogue name.

    Stock is tested per row, never summed over warehouses; null stock never alerts.
    Lowest stock first, then product and warehouse.
    """
    low = inventory.filter(F.col("stock_on_hand") < threshold)
    names = products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name")
    joined = join_lookup(low, names, "product_id", "inner")
    return (joined.select("product_id", "product_name", "stock_on_hand", "warehouse_id", "last_restock_date")
            .orderBy("stock_on_hand", "product_id", F.asc_nulls_first("warehouse_id")))


def returns_analysis(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Returned lines per catalogue product with the return rate by lines.

    ``total_orders`` counts lines with an order id (not distinct); a returned line
    without an order id counts only as a return, so the rate may exceed 100.
    """
    joined = catalogue_lines(clean, products)
    stats = (joined.groupBy("product_id", "product_name")
             .agg(F.count("order_id").alias("total_orders"),
                  F.count_if(F.col("is_returned")).alias("total_returns")))
    return (stats.select("product_id", "product_name", "total_orders", "total_returns",
                         percent("total_returns", "total_orders").alias("return_rate_percent"))
            .orderBy(F.desc_nulls_first("return_rate_percent"), "product_id", F.asc_nulls_first("product_name")))


def customer_months(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, activity_month) with the customer's cohort month.

    Reduced to distinct customer-months before the per-customer window, so a heavy
    buyer contributes at most one row per month.
    """
    active = (clean.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("activity_month"))
              .distinct())
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return active.withColumn("cohort_month", cohort)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first clean line.

    Retained means active in that very month, so customers may lapse and return;
    months without activity have no row and month 0 is always 100.00.
    """
    periods = (customer_months(clean)
               .withColumn("month_number", month_offset("activity_month", "cohort_month"))
               .groupBy("cohort_month", "month_number")
               .agg(F.count(F.lit(1)).alias("retained_in_month")))
    size = F.max(F.when(F.col("month_number") == 0, F.col("retained_in_month"))).over(
        Window.partitionBy("cohort_month"))
    return (periods.withColumn("initial_cohort_size", size)
            .select("cohort_month", F.col("initial_cohort_size").cast("bigint"), "month_number",
                    F.col("retained_in_month").cast("bigint"),
                    percent("retained_in_month", "initial_cohort_size").alias("retention_rate_percent"))
            .orderBy("cohort_month", "month_number"))


def requested_dates(load_runs: DataFrame) -> DataFrame:
    """Distinct valid run dates (YYYYMMDD or YYYY-MM-DD, real dates, no blanks)."""
    return (load_runs.select(try_parse_run_date("run_date").alias("run_day"))
            .filter(F.col("run_day").isNotNull()).distinct())


def daily_summary(dates: DataFrame, revenue: DataFrame) -> DataFrame:
    """One status record per date from the daily revenue report.

    With a report row: its revenue as a double (null stays null), its top category
    (null stays null) and ``Success``, even at zero revenue. Without one: 0.0, ``N/A``
    and ``No data processed``. The defaults depend on whether the row exists, so a
    null category is never replaced.
    """
    found = revenue.select(F.col("order_date").alias("run_day"), "total_daily_revenue", "top_category",
                           F.lit(True).alias("found"))
    joined = dates.join(found, "run_day", "left")
    has_row = F.col("found").isNotNull()
    return joined.select(
        F.date_format("run_day", "yyyy-MM-dd").alias("date"),
        F.when(has_row, F.col("total_daily_revenue").cast("double")).otherwise(F.lit(0.0)).alias("total_revenue"),
        F.when(has_row, F.col("top_category")).otherwise(F.lit("N/A")).alias("top_category"),
        F.when(has_row, F.lit("Success")).otherwise(F.lit("No data processed")).alias("status"),
    )


def summary_json(summary: DataFrame) -> DataFrame:
    """The summary record as one JSON object per date, null fields kept."""
    return summary.select(
        "date",
        F.to_json(F.struct("date", "total_revenue", "top_category", "status"),
                  {"ignoreNullFields": "false"}).alias("json"))
