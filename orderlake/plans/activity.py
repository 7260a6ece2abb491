"""Exact distinct customers over any dates, from one small stored record per date.

Distinct customers of several days cannot be added up, since many buy on more than one. A date's
record therefore says who bought: customer ids as set bits, in bitmaps of 32,768 ids each.
Any dates are counted by merging their bitmaps, without reading an order line again. A
record depends on its own date's lines alone, so late lines replace one record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.loading import Warehouse
from orderlake.sources import stored

# Calendar periods and their lengths.
PERIODS = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}
TRAILING_DAYS = 28


def daily_customers(clean: DataFrame) -> DataFrame:
    """(order_date, bucket, customers): one bitmap for each date and range of customer ids."""
    bought = clean.filter("customer_id is not null and order_date is not null").select(
        "order_date", F.bitmap_bucket_number("customer_id").alias("bucket"), F.bitmap_bit_position("customer_id").alias("bit"))
    # Lines are brought together first: a bitmap begun in every task could be thousands of times its lines' size.
    return bought.repartition("order_date", "bucket").groupBy("order_date", "bucket").agg(F.bitmap_construct_agg("bit").alias("customers"))


def store_daily_customers(clean: DataFrame, warehouse: Warehouse) -> None:
    """Replace the records of the dates in ``clean``; it has to hold all lines of those dates."""
    records = daily_customers(clean)
    stored.replace_report_rows(records.repartition("order_date"), warehouse.report("daily_customers"))


def count_customers(records: DataFrame, *by: str) -> DataFrame:
    """Distinct customers for each value of ``by``, whichever dates its records come from."""
    merged = records.groupBy(*by, "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("customers")).alias("active_customers"))


def _count_periods(periods: pa.Table):
    """A function that counts one bucket's customers in each of ``periods``, from its bitmaps of all dates."""
    first, last = (periods[name].cast(pa.int32()).to_numpy() for name in ("first_day", "last_day"))

    def count(records: pa.Table) -> pa.Table:
        records = records.sort_by("day")
        days = records["day"].to_numpy()
        bitmaps = np.frombuffer(b"".join(records["customers"].to_pylist()), np.uint64).reshape(len(days), -1)
        spans = zip(np.searchsorted(days, first), np.searchsorted(days, last, "right"))
        found = [int(np.bitwise_count(np.bitwise_or.reduce(bitmaps[start:end])).sum()) for start, end in spans]
        return periods.append_column("customers", pa.array(found, pa.int64()))

    return count


def active_customers(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Customers per day, week (from Monday), month, quarter and year with an order, and over the ``TRAILING_DAYS`` up to every such day."""
    records = stored.read_table(spark, warehouse.report("daily_customers"), "bucket long, customers binary, order_date date")
    day = F.col("order_date")
    periods = [F.struct(F.lit(f"last_{TRAILING_DAYS}_days").alias("period"), F.date_sub(day, TRAILING_DAYS - 1).alias("first_day"), day.alias("last_day"))]
    for name, length in PERIODS.items():
        first = day if name == "day" else F.trunc(day, name)
        last = F.date_sub((first + F.expr(f"interval {length}")).cast("date"), 1)
        periods.append(F.struct(F.lit(name).alias("period"), first.alias("first_day"), last.alias("last_day")))
    # A few rows for each date, however many customers there are.
    calendar = records.select(day).distinct().select(F.inline(F.array(*periods))).distinct().toArrow()
    # Each record is sent once, to the other dates' records of the same customers, whatever number of periods it counts for.
    counts = records.select("bucket", "customers", F.unix_date(day).alias("day")).groupBy("bucket").applyInArrow(
        _count_periods(calendar), "period string, first_day date, last_day date, customers long")
    return counts.groupBy("period", "first_day", "last_day").agg(F.sum("customers").alias("active_customers"))
