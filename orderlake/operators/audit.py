"""Audits of revenue: what repeats and misspelt statuses add, and what the stored table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    is_cancelled_exact,
    is_returned_exact,
    line_total,
    month_start,
    normalised,
    sum_net_or_zero,
    try_parse_order_date,
    try_parse_run_date,
)
from orderlake.schemas import ORDER_LINE_COLUMNS, TOTAL


def revenue_audit(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Reported revenue per month, split by where it comes from.

    The parts are the surplus from products listed twice, repeats of a line, lines whose
    status means cancelled or returned but is spelt otherwise, and the rest. Lines are
    first reduced to distinct ones with their number of copies, so all parts take one pass.
    """
    listings = products.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("listings"))
    lines = (accepted.filter(~is_cancelled_exact("order_status"))
             .groupBy(*ORDER_LINE_COLUMNS).agg(F.count("*").alias("copies")))
    # Returned lines add nothing, but a month that has only those still gets its row.
    value = F.when(is_returned_exact("order_status"), 0).otherwise(F.coalesce(line_total("qty", "unit_price"), F.lit(0))).cast(TOTAL)
    valued = (lines.join(listings, "product_id", "left")
              .select(month_start(try_parse_order_date("order_date")).alias("month"), value.alias("value"), "copies",
                      F.coalesce("listings", F.lit(1)).alias("listings"),
                      F.coalesce(normalised("order_status").isin("cancelled", "returned"), F.lit(False)).alias("misread")))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)

    return valued.groupBy("month").agg(
        total(F.col("value") * F.col("copies") * F.col("listings")).alias("reported_revenue"),
        total(F.col("value") * F.col("copies") * (F.col("listings") - 1)).alias("listing_copies_revenue"),
        total(F.col("value") * (F.col("copies") - 1)).alias("repeated_lines_revenue"),
        total(F.when(F.col("misread"), F.col("value"))).alias("misread_status_revenue"),
        total(F.when(~F.col("misread"), F.col("value"))).alias("corrected_revenue"))


def reconcile_loaded_days(arrived: DataFrame, stored: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per order date, the clean lines that arrived but are not in the stored table, and their revenue.

    ``stored`` was loaded from ``arrived``, so what is missing is the difference of the
    two tables' sums. ``requested`` tells whether any run asked for the date.
    """
    def per_day(lines: DataFrame, name: str) -> DataFrame:
        return (lines.filter(F.col("order_date").isNotNull()).groupBy("order_date")
                .agg(F.count("*").alias(f"{name}_lines"), sum_net_or_zero().alias(f"{name}_revenue")))

    requested = (load_runs.select(try_parse_run_date("run_date").alias("order_date")).filter("order_date is not null")
                 .distinct().withColumn("requested", F.lit(True)))
    days = per_day(arrived, "expected").join(per_day(stored, "stored"), "order_date", "left").join(requested, "order_date", "left")
    stored_lines = F.coalesce("stored_lines", F.lit(0))
    return days.select(
        "order_date", "expected_lines", stored_lines.alias("stored_lines"),
        (F.col("expected_lines") - stored_lines).alias("missing_lines"),
        (F.col("expected_revenue") - F.coalesce("stored_revenue", F.lit(0))).cast(TOTAL).alias("missing_revenue"),
        F.coalesce("requested", F.lit(False)).alias("requested"))
