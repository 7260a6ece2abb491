"""Checks on the raw inputs: file validation, feed profiling, repeats and late lines.

A line is identified by its seven line columns, with null equal to null (Spark's
grouping already treats nulls as one key). Grouping on all seven columns spreads
rows evenly, because the columns together are nearly unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    KNOWN_STATUSES,
    day_diff,
    file_day,
    is_cancelled_exact,
    is_malformed_order_date,
    normalised,
    try_parse_order_date,
)
from orderlake.schemas import DAILY_ORDERS, ORDER_LINE_COLUMNS, TOTAL
from orderlake.session import shuffle_tasks

DAILY_COLUMNS = [f.name for f in DAILY_ORDERS.fields]
# Hours after the end of its day by which a daily file is expected.
EXPECTED_ARRIVAL_HOURS = 24


def malformed_rows(orders: DataFrame) -> DataFrame:
    """Rows whose non-null order date text is malformed, with their file, for quarantine."""
    return orders.filter(is_malformed_order_date("order_date")).select(*DAILY_COLUMNS)


def validate_order_files(orders: DataFrame) -> DataFrame:
    """Per daily file: line counts, null and malformed dates, off-date lines, repeats,
    cancellations, and whether the file is accepted (no malformed dates).

    One pass: rows are first grouped into distinct rows with their copy count (all
    nine columns, nulls equal), and every per-file figure is a copy-weighted sum over
    the distinct rows, so the date text of each distinct row is parsed once. Rows are
    shuffled before they are grouped, to as many tasks as their number asks for: hardly
    any repeat, so grouping them in the scan would only fill its tasks' memory.
    """
    tasks = shuffle_tasks(orders.sparkSession, orders.count())
    distinct_rows = orders.repartition(tasks, *DAILY_COLUMNS).groupBy(*DAILY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    parsed = try_parse_order_date("order_date")
    copies = F.col("copies")

    def weighted(condition):
        return F.sum(F.when(condition, copies).otherwise(F.lit(0))).cast("bigint")

    per_file = (distinct_rows.groupBy("file_date")
                .agg(F.max("landed_at").alias("landed_at"),
                     F.sum(copies).cast("bigint").alias("line_count"),
                     weighted(F.col("order_date").isNull()).alias("null_date_count"),
                     weighted(is_malformed_order_date("order_date")).alias("malformed_date_count"),
                     weighted(parsed.isNotNull() & (parsed != file_day("file_date"))).alias("off_date_count"),
                     F.sum(copies - 1).cast("bigint").alias("exact_repeat_count"),
                     weighted(is_cancelled_exact("order_status")).alias("cancelled_count")))
    return per_file.withColumn("accepted", F.col("malformed_date_count") == 0)


def validate_raw_feed(raw: DataFrame) -> DataFrame:
    """One profiling row for the flat feed: nulls, malformed dates, unknown statuses,
    zero quantities and order ids found on more than one row.

    Rows are first grouped per order id (partial counts per id), then summed, so the
    repeated-id count needs no second pass or join.
    """
    unknown = F.col("status").isNotNull() & ~F.lower(F.col("status")).isin(*KNOWN_STATUSES)
    per_id = (raw.groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
                   F.count_if(F.col("category").isNull()).alias("null_category"),
                   F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
                   F.count_if(F.col("unit_price").isNull()).alias("null_unit_price"),
                   F.count_if(F.col("status").isNull()).alias("null_status"),
                   F.count_if(is_malformed_order_date("order_date")).alias("malformed_date"),
                   F.count_if(unknown).alias("unknown_status"),
                   F.count_if(F.col("quantity") == 0).alias("zero_quantity")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
            ("null_order_date", "null_category", "null_quantity", "null_unit_price", "null_status",
             "malformed_date", "unknown_status", "zero_quantity")]
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"), *sums,
        F.count_if(F.col("order_id").isNotNull() & (F.col("rows") > 1)).alias("repeated_order_ids"))


def dedupe_order_lines(orders: DataFrame) -> DataFrame:
    """One row per distinct line, keeping the copy that landed first (ties: earliest file)."""
    first = F.min(F.struct("landed_at", "file_date")).alias("first")
    return (orders.groupBy(*ORDER_LINE_COLUMNS).agg(first)
            .select(*ORDER_LINE_COLUMNS, F.col("first.file_date").alias("file_date"),
                    F.col("first.landed_at").alias("landed_at")))


def resent_lines(orders: DataFrame) -> DataFrame:
    """Lines found in at least two daily files, with first/last file and counts."""
    return (orders.groupBy(*ORDER_LINE_COLUMNS)
            .agg(F.min("file_date").alias("first_file_date"),
                 F.max("file_date").alias("last_file_date"),
                 F.count_distinct("file_date").alias("file_count"),
                 F.count(F.lit(1)).alias("copy_count"))
            .filter(F.col("file_count") >= 2))


def file_arrival_latency(orders: DataFrame, expected_hours: int = EXPECTED_ARRIVAL_HOURS) -> DataFrame:
    """Per daily file: arrival time, hours after the UTC end of its day, lines, lateness."""
    per_file = orders.groupBy("file_date").agg(F.max("landed_at").alias("landed_at"),
                                               F.count(F.lit(1)).alias("lines"))
    day_end_seconds = (F.unix_date(file_day("file_date")) + 1).cast("double") * 86400.0
    hours = (F.unix_micros("landed_at").cast("double") / 1e6 - day_end_seconds) / 3600.0
    return per_file.select("file_date", "landed_at", hours.alias("hours_after_day_end"), "lines",
                           (hours > expected_hours).alias("late_file"))


def dated_lines(accepted: DataFrame) -> DataFrame:
    """Lines of accepted files with their parsed date and file day (all statuses kept)."""
    return (accepted.withColumn("day", try_parse_order_date("order_date"))
            .withColumn("file_day", file_day("file_date"))
            .filter(F.col("day").isNotNull()))


def late_line_report(accepted: DataFrame) -> DataFrame:
    """Per order date: lines in their own day's file, in a later file and in an earlier file."""
    lines = dated_lines(accepted)
    late = F.col("file_day") > F.col("day")
    return (lines.groupBy(F.col("day").alias("order_date"))
            .agg(F.count_if(F.col("file_day") == F.col("day")).alias("on_time_lines"),
                 F.count_if(late).alias("late_lines"),
                 F.count_if(F.col("file_day") < F.col("day")).alias("early_lines"),
                 F.max(F.when(late, day_diff("file_day", "day"))).alias("max_days_late")))


def status_mix_per_day(accepted: DataFrame) -> DataFrame:
    """Per order date: lines per normalised status (trimmed, lower-cased)."""
    status = normalised("order_status")
    return (dated_lines(accepted).groupBy(F.col("day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(status == "completed").alias("completed"),
                 F.count_if(status == "returned").alias("returned"),
                 F.count_if(status == "cancelled").alias("cancelled"),
                 F.count_if(status.isNotNull() & ~status.isin(*KNOWN_STATUSES)).alias("other"),
                 F.count_if(status.isNull()).alias("null_status")))


def off_date_lines(clean_with_file: DataFrame) -> DataFrame:
    """Clean lines whose date is null or differs from the day of the file they came in.

    ``clean_with_file`` holds clean order columns plus ``file_date``.
    """
    fday = file_day("file_date")
    return (clean_with_file.filter(F.col("order_date").isNull() | (F.col("order_date") != fday))
            .withColumn("days_late", day_diff(fday, "order_date")))


def raw_category_summary(clean_raw: DataFrame) -> DataFrame:
    """Per normalised category of the flat feed: lines, units, completed revenue,
    returned and cancelled lines."""
    status = normalised("status")
    return (clean_raw.groupBy(normalised("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.coalesce(F.sum(F.when(status == "completed", F.col("order_total"))), F.lit(0)).cast(TOTAL)
                 .alias("completed_revenue"),
                 F.count_if(status == "returned").alias("returned_lines"),
                 F.count_if(status == "cancelled").alias("cancelled_lines")))


__all__ = [
    "dated_lines", "dedupe_order_lines", "file_arrival_latency", "late_line_report",
    "malformed_rows", "off_date_lines", "raw_category_summary", "resent_lines", "status_mix_per_day",
    "validate_order_files", "validate_raw_feed",
]
