"""Customer analytics over clean order lines: cohorts, lifetime, activity and RFM.

Customer-level work first reduces lines to distinct (customer, day) or
(customer, month) pairs with map-side aggregation, so a heavy buyer contributes a
bounded number of rows to any per-customer window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import day_diff, month_offset, month_start, percent, sum_net_or_zero
from orderlake.operators.ranking import global_positions, tile_of
from orderlake.schemas import TOTAL
from orderlake.session import ensure_checkpoint_dir, shuffle_tasks

# Days without an order line after which a new line counts as a reactivation.
REACTIVATION_GAP_DAYS = 90
# Number of score groups in the RFM segmentation.
RFM_TILES = 5


def _dated_customers(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_days(clean: DataFrame) -> DataFrame:
    """Lines per (customer_id, order_date) with the customer's first order date."""
    per_day = _dated_customers(clean).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("lines"))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    return per_day.withColumn("first_order_date", first)


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Each customer's first order date, cohort month and lines on that first day."""
    days = customer_days(clean)
    return (days.filter(F.col("order_date") == F.col("first_order_date"))
            .select("customer_id", "first_order_date", month_start("first_order_date").alias("cohort_month"),
                    F.col("lines").cast("bigint").alias("first_day_lines")))


def customer_lifetime_summary(clean: DataFrame) -> DataFrame:
    """Per customer: first/last date, orders, lines, units, net revenue, returns, active months.

    Lines are shuffled once, by customer. Two distinct counts would copy every line for each of
    them and shuffle the copies twice, so the months, few per customer, are collected as a set.
    """
    lines = (clean.filter(F.col("customer_id").isNotNull())
             .select("customer_id", "order_id", "order_date", "quantity", "order_total", "is_returned"))
    return (lines.repartition(shuffle_tasks(clean.sparkSession, lines.count()), "customer_id")
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 sum_net_or_zero().alias("net_revenue"),
                 F.count_if(F.col("is_returned")).alias("returned_lines"),
                 F.size(F.collect_set(month_start("order_date"))).cast("bigint").alias("active_months")))


def daily_new_vs_returning_customers(clean: DataFrame) -> DataFrame:
    """Per order date: distinct customers, first-time buyers and returning buyers."""
    days = customer_days(clean)
    return (days.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count_if(F.col("order_date") == F.col("first_order_date")).alias("new_customers"))
            .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers")))


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Distinct active customers per calendar month, split into new and returning."""
    months = (_dated_customers(clean)
              .select("customer_id", month_start("order_date").alias("activity_month")).distinct()
              .withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id"))))
    return (months.groupBy("activity_month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count_if(F.col("activity_month") == F.col("cohort_month")).alias("new_customers"))
            .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers")))


def reactivated_customers(clean: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Customer order dates that follow the previous distinct order date by more than ``gap_days``."""
    days = _dated_customers(clean).select("customer_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    with_prev = days.withColumn("previous_order_date", previous)
    gap = day_diff("order_date", "previous_order_date")
    return (with_prev.filter(gap > gap_days)
            .select("customer_id", F.col("order_date").alias("reactivation_date"), "previous_order_date",
                    gap.alias("gap_days")))


def cohort_revenue_retention(clean: DataFrame) -> DataFrame:
    """Net revenue and active customers per first-purchase cohort and month offset."""
    per_month = (_dated_customers(clean)
                 .groupBy("customer_id", month_start("order_date").alias("activity_month"))
                 .agg(F.sum(F.when(~F.col("is_returned"), F.col("order_total"))).alias("net")))
    per_month = per_month.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id")))
    grouped = (per_month.withColumn("month_number", month_offset("activity_month", "cohort_month"))
               .groupBy("cohort_month", "month_number")
               .agg(F.count(F.lit(1)).alias("active_customers"),
                    F.coalesce(F.sum("net"), F.lit(0)).cast(TOTAL).alias("net_revenue")))
    return grouped.withColumn(
        "revenue_per_customer",
        F.round(F.col("net_revenue") / F.col("active_customers").cast("decimal(20,0)"), 2).cast(TOTAL))


def guest_checkout_share(clean: DataFrame) -> DataFrame:
    """Per order date: lines, lines without a customer, their share and their net revenue."""
    guest = F.col("customer_id").isNull()
    stats = (clean.filter(F.col("order_date").isNotNull())
             .groupBy("order_date")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(guest).alias("guest_lines"),
                  F.coalesce(F.sum(F.when(guest & ~F.col("is_returned"), F.col("order_total"))), F.lit(0))
                  .cast(TOTAL).alias("guest_net_revenue")))
    return stats.select("order_date", "lines", "guest_lines",
                        percent("guest_lines", "lines").alias("guest_share_percent"), "guest_net_revenue")


def first_purchase_products(clean: DataFrame) -> DataFrame:
    """Products on customers' first-day lines: distinct first buyers and first-day rows."""
    per_product = (_dated_customers(clean)
                   .groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("rows")))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    firsts = per_product.withColumn("first_order_date", first).filter(
        (F.col("order_date") == F.col("first_order_date")) & F.col("product_id").isNotNull())
    return (firsts.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("first_buyers"), F.sum("rows").cast("bigint").alias("first_lines")))


def customer_rfm_values(clean: DataFrame) -> DataFrame:
    """Recency (days before the day after the latest order), frequency and monetary per customer.

    The per-customer table is checkpointed: the latest date, the customer count and
    the three rankings all read it instead of re-reading the order lines.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    per_customer = (_dated_customers(clean).groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order_date"),
                         F.count_distinct("order_id").alias("frequency"),
                         sum_net_or_zero().alias("monetary"))
                    .checkpoint(eager=True))
    latest = per_customer.agg(F.max("last_order_date")).first()[0]
    if latest is None:
        return per_customer.select("customer_id", F.lit(None).cast("int").alias("recency_days"),
                                   "frequency", "monetary")
    day_after_last = F.date_add(F.lit(latest), 1)
    return per_customer.select("customer_id", day_diff(day_after_last, "last_order_date").alias("recency_days"),
                               "frequency", "monetary")


def customer_rfm_segments(clean: DataFrame, tiles: int = RFM_TILES) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every customer.

    Each score cuts all customers, ordered with ties broken by customer id, into
    ``tiles`` consecutive groups whose sizes differ by at most one. The ordering is
    computed with a distributed sort (see ``ranking.global_positions``).
    """
    values = customer_rfm_values(clean)
    total = values.count()
    if total == 0:
        return values.select("customer_id", "recency_days", "frequency", "monetary",
                             *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score", "rfm")])
    scored = global_positions(values, [F.desc("recency_days"), F.asc("customer_id")], "r_pos")
    scored = scored.withColumn("r_score", tile_of("r_pos", total, tiles))
    scored = global_positions(scored, [F.asc("frequency"), F.asc("customer_id")], "f_pos")
    scored = scored.withColumn("f_score", tile_of("f_pos", total, tiles))
    scored = global_positions(scored, [F.asc("monetary"), F.asc("customer_id")], "m_pos")
    scored = scored.withColumn("m_score", tile_of("m_pos", total, tiles))
    return scored.select("customer_id", "recency_days", F.col("frequency").cast("bigint"), "monetary",
                         "r_score", "f_score", "m_score",
                         (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"))
