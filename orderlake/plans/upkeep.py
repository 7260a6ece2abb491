"""Upkeep of the stored tables: forgetting lapsed customers, rebuilding all reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import reports
from orderlake.operators.joins import broadcast_if_small
from orderlake.plans.loading import Warehouse
from orderlake.schemas import CLEAN_COLUMNS, TOTAL
from orderlake.session import checkpoint_dir, ensure_checkpoint_dir, fresh_location
from orderlake.sources import stored

# Customers without an order for more days than this are forgotten.
LAPSED_AFTER_DAYS = 365


def anonymize_lapsed_customers(spark: SparkSession, warehouse: Warehouse, after_days: int = LAPSED_AFTER_DAYS) -> DataFrame:
    """Set the customer id of lapsed customers to null in the stored clean table; returns the table.

    A customer has lapsed when their latest order date is more than ``after_days`` before
    the latest one in the table; customers without any dated line have not. Only folders
    that hold lines of lapsed customers are written again, and a rerun finds none.
    """
    ensure_checkpoint_dir(spark)
    table = stored.read_clean_table(spark, warehouse.clean_orders, with_file=True)
    latest = table.agg(F.max("order_date")).first()[0]
    if latest is not None:
        lapsed = (table.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("order_date").alias("last"))
                  .filter(F.col("last") < F.date_sub(F.lit(latest), after_days))
                  .select("customer_id", F.lit(True).alias("lapsed")).checkpoint())
        folders = (table.join(lapsed, "customer_id", "left_semi")
                   .select(F.col("order_date").alias("day"), F.col("file_date").alias("file")).distinct().checkpoint())
        touched = table.join(broadcast_if_small(folders), F.col("order_date").eqNullSafe(F.col("day")) & F.col("file_date").eqNullSafe(F.col("file")), "left_semi")
        rows = (touched.join(lapsed, "customer_id", "left")
                .withColumn("customer_id", F.when(F.col("lapsed").isNull(), F.col("customer_id")))
                .select(*CLEAN_COLUMNS, "file_date"))
        # Stored apart first: the folders that are read here are the ones to replace.
        stage = fresh_location(checkpoint_dir(spark), "anonymized")
        stored.replace_partitioned(rows, stage)
        stored.merge_clean_table(spark, stage, warehouse.clean_orders)
    return stored.read_clean_table(spark, warehouse.clean_orders)


def rebuild_reports(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the five reports from the stored tables, replace the stored ones, and return control totals."""
    clean = stored.read_clean_table(spark, warehouse.clean_orders)
    products, inventory = stored.read_table(spark, warehouse.products), stored.read_table(spark, warehouse.inventory)
    # The daily report keeps a folder for each date, which nightly runs replace singly.
    revenue = warehouse.report("daily_revenue_report")
    daily = reports.daily_revenue(clean)
    (daily.repartition("order_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("order_date").parquet(revenue))
    totals = [("daily_revenue", revenue, daily.schema, "total_daily_revenue")]
    for name, report, column in (
            ("product_performance", reports.product_performance(clean, products), "net_revenue"),
            ("inventory_alerts", reports.inventory_alerts(products, inventory), "stock_on_hand"),
            ("returns_analysis", reports.returns_analysis(clean, products), "total_returns"),
            ("cohort_retention", reports.cohort_retention(clean), "retained_in_month")):
        stored.replace_table(report, warehouse.report(name))
        totals.append((name, warehouse.report(name), report.schema, column))
    return reduce(DataFrame.unionByName, [
        stored.read_table(spark, path, schema).agg(F.count("*").alias("row_count"), F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL).alias("control_total"))
        .select(F.lit(name).alias("report"), "row_count", "control_total") for name, path, schema, column in totals])
