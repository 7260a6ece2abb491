"""The nightly run: load the day, refresh the five reports, emit the day's summary.

The reports are computed from the stored tables, as a scheduler would run them after
the load. The daily revenue report keeps one row per date; a run replaces only its
own date. The summary is written as one JSON object per date, replacing any earlier
one for that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import to_date
from orderlake.operators import reports
from orderlake.plans.loading import Warehouse, load_day
from orderlake.sources import stored

REPORT_TABLES = ("product_performance", "inventory_alerts", "returns_analysis", "cohort_retention")


def replace_report_day(rows: DataFrame, path: str, day: dt.date) -> None:
    """Replace the stored report rows of one order date (an empty frame removes them)."""
    rows.filter(F.col("order_date") == F.lit(day)).drop("order_date").write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/order_date={day.isoformat()}")


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    if not stored.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def store_daily_revenue(spark: SparkSession, clean: DataFrame, warehouse: Warehouse, run_date) -> DataFrame:
    """Compute the daily revenue row of ``run_date`` from that date's lines and store it,
    replacing only that date's row. Returns the stored row (none when the day has no lines)."""
    day = to_date(run_date)
    row = reports.daily_revenue_for_date(clean, day)
    path = warehouse.report("daily_revenue_report")
    replace_report_day(row, path, day)
    stored_rows = read_report(spark, path, row.schema)
    return stored_rows.filter(F.col("order_date") == F.lit(day)).select(*row.columns)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """One JSON object per date (null fields kept), replacing that date's earlier object."""
    (summary.withColumn("run_date", F.col("date"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .partitionBy("run_date")
     .json(path))


def nightly_report_run(spark: SparkSession, orders: DataFrame, products: DataFrame, inventory: DataFrame,
                       warehouse: Warehouse, run_date, on_missing: str | None = "skip") -> DataFrame:
    """Load ``run_date``, refresh the reports, and write and return the day's summary.

    A failed load raises before any report or summary is written.
    """
    day = to_date(run_date)
    load_day(spark, orders, products, inventory, warehouse, day, on_missing)
    clean = stored.read_clean_table(spark, warehouse.clean_orders)
    stored_products = stored.read_table(spark, warehouse.products)
    stored_inventory = stored.read_table(spark, warehouse.inventory)
    revenue = store_daily_revenue(spark, clean, warehouse, day)
    stored.replace_table(reports.product_performance(clean, stored_products), warehouse.report("product_performance"))
    stored.replace_table(reports.inventory_alerts(stored_products, stored_inventory),
                         warehouse.report("inventory_alerts"))
    stored.replace_table(reports.returns_analysis(clean, stored_products), warehouse.report("returns_analysis"))
    stored.replace_table(reports.cohort_retention(clean), warehouse.report("cohort_retention"))
    dates = spark.createDataFrame([(day,)], "run_day date")
    summary = reports.daily_summary(dates, revenue)
    write_summary_json(summary, warehouse.report("daily_summary_json"))
    return (spark.read.schema("date string, total_revenue double, top_category string, status string, run_date string")
            .json(warehouse.report("daily_summary_json"))
            .filter(F.col("run_date") == day.isoformat())
            .select("date", "total_revenue", "top_category", "status"))
