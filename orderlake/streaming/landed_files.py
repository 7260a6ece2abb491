"""Structured Streaming jobs over daily order files as they land.

A day's lines land under ``lines/file_date=...``, in as many part files as their writer
likes. When all of them are there, ``announce_day`` adds a small file under ``days``. The
stream follows those announcements, oldest first by modification time, and its checkpoint
records which ones each micro-batch took, so a restarted job resumes after the last
committed batch. Each day is announced once.

Whole-file rules (a day with malformed order dates is rejected entirely) need all of a
day's rows at once, so every job here reads the announced days in ``foreachBatch``: a day
is never split across micro-batches. Every write is keyed by the micro-batch id (or, in the clean table,
by source file): a batch that is re-run after a failure has the same id and the same
files, so it replaces the rows it wrote before instead of adding copies, which
together with the checkpoint gives exactly-once results.

A batch's lines are read from the landed files each time, not cached: a pass reads only the
columns that it needs, which costs less than storing all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import day_diff, is_malformed_order_date, names_file_day, percent, sum_net
from orderlake.operators import cleaning, quality, reports
from orderlake.operators.joins import broadcast_if_small, join_lookup
from orderlake.schemas import DAILY_ORDERS, ORDER_LINE_COLUMNS, TOTAL
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources import stored

# Days taken per micro-batch: one in steady state, more on catch-up.
DAYS_PER_BATCH = 1
# Lines dated more than this many days before their file's day raise an alert.
LATE_ALERT_DAYS = 2


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its stored tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return stored.table_path(self.root, name)


def announce_day(spark: SparkSession, landing_dir: str, file_date: str) -> None:
    """Tell streams that all lines of a daily file have landed."""
    (spark.createDataFrame([(file_date,)], "file_date string").coalesce(1)
     .write.mode("append").json(f"{landing_dir.rstrip('/')}/days"))


def run(spark: SparkSession, landing_dir: str, days_per_batch: int, process, paths: StreamPaths,
        continuous_seconds: int | None = None):
    """Run ``process(lines, batch_id)`` on the whole days of every micro-batch.

    By default all days that were announced are processed and the call returns; with
    ``continuous_seconds`` the query keeps polling at that interval and is returned.
    """
    base = landing_dir.rstrip("/")
    announced = (spark.readStream.schema("file_date string")
                 .option("maxFilesPerTrigger", days_per_batch).option("latestFirst", "false").json(f"{base}/days"))

    def read_days(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.distinct().collect()]  # at most ``days_per_batch``
        lines = spark.read.schema(DAILY_ORDERS).parquet(f"{base}/lines")
        process(lines.filter(F.col("file_date").isin(days)), batch_id)

    writer = announced.writeStream.foreachBatch(read_days).option("checkpointLocation", paths.checkpoint)
    if continuous_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{continuous_seconds} seconds").start()


def split_by_file(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of accepted files, lines of rejected files) of a micro-batch."""
    rejected = [r[0] for r in batch.filter(is_malformed_order_date("order_date")).select("file_date").distinct().collect()]
    if not rejected:
        return batch, batch.limit(0)
    in_rejected = F.col("file_date").isin(rejected)
    return batch.filter(~in_rejected), batch.filter(in_rejected)


def _write_by_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows under its id, replacing what an earlier attempt wrote."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _null_safe_match(left: DataFrame, right: DataFrame):
    """Equality of the seven line columns, null equal to null."""
    condition = None
    for column in ORDER_LINE_COLUMNS:
        term = left[column].eqNullSafe(right[column])
        condition = term if condition is None else condition & term
    return condition


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if stored.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ clean orders

def clean_batch(spark: SparkSession, batch: DataFrame, products: DataFrame, paths: StreamPaths,
                batch_id: int) -> DataFrame:
    """Quarantine rejected files and merge the clean lines of accepted files.

    Returns the accepted clean lines (with ``file_date``) of the batch.
    """
    accepted, rejected = split_by_file(batch)
    if not rejected.isEmpty():
        _write_by_batch(rejected, paths.table("quarantine"), batch_id)
    stored.merge_by_file(cleaning.clean_orders_by_folder(accepted, products, accepted=True),
                         paths.table("clean_orders"), grouped=True)
    return cleaning.clean_orders(accepted, products, keep=("file_date",), accepted=True)


def stream_clean_orders(spark: SparkSession, landing_dir: str, products: DataFrame, root: str,
                        days_per_batch: int = DAYS_PER_BATCH, continuous_seconds: int | None = None):
    """Clean daily files as they land into the date-partitioned clean table."""
    paths = StreamPaths(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        clean_batch(spark, batch, products, paths, batch_id)

    query = run(spark, landing_dir, days_per_batch, process, paths, continuous_seconds)
    return query if continuous_seconds else stored.read_clean_table(spark, paths.table("clean_orders"))


# ------------------------------------------------------------------ daily revenue

def stream_daily_revenue(spark: SparkSession, landing_dir: str, products: DataFrame, root: str,
                         days_per_batch: int = DAYS_PER_BATCH, continuous_seconds: int | None = None):
    """Keep the daily revenue report current as files land.

    Each batch merges its clean lines into the stored clean table, then recomputes
    the report rows of exactly the dates the batch touched (reading only those date
    partitions) and replaces them, so late lines revise their own dates however late.
    """
    paths = StreamPaths(root)
    report_path = paths.table("daily_revenue_report")

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = clean_batch(spark, batch, products, paths, batch_id)
        touched = clean.filter(F.col("order_date").isNotNull())
        table = stored.read_clean_table(spark, paths.table("clean_orders"))
        lines = table.filter(stored.dates_filter(touched))
        stored.replace_report_rows(reports.daily_revenue(lines), report_path)

    query = run(spark, landing_dir, days_per_batch, process, paths, continuous_seconds)
    if continuous_seconds:
        return query
    return _read_or_empty(spark, report_path, "total_daily_revenue decimal(38,2), top_category string, "
                                              "order_date date").select("order_date", "total_daily_revenue",
                                                                        "top_category")


# ------------------------------------------------------------------ late line alerts

def late_alerts(accepted: DataFrame, days: int = LATE_ALERT_DAYS) -> DataFrame:
    """Lines dated more than ``days`` days before the day of their file (all statuses)."""
    # Nearly all lines name their file's day: they are left out before any date is parsed.
    lines = quality.dated_lines(accepted.filter(~names_file_day("order_date", "file_date")))
    late = day_diff("file_day", "day")
    return (lines.filter(late > days)
            .select("order_id", "product_id", "user_id", "order_status", F.col("day").alias("order_date"),
                    "file_date", "landed_at", late.alias("days_late")))


def stream_late_line_alerts(spark: SparkSession, landing_dir: str, root: str, days_per_batch: int = DAYS_PER_BATCH,
                            continuous_seconds: int | None = None):
    """Alert on order lines that arrive more than two days after their order date."""
    paths = StreamPaths(root)
    alerts_path = paths.table("late_line_alerts")

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = split_by_file(batch)
        _write_by_batch(late_alerts(accepted), alerts_path, batch_id)

    query = run(spark, landing_dir, days_per_batch, process, paths, continuous_seconds)
    if continuous_seconds:
        return query
    schema = ("order_id bigint, product_id bigint, user_id bigint, order_status string, order_date date, "
              "file_date string, landed_at timestamp, days_late int, batch_id bigint")
    return _read_or_empty(spark, alerts_path, schema).select(
        "order_id", "product_id", "user_id", "order_status", "order_date", "file_date", "landed_at", "days_late")


# ------------------------------------------------------------------ new customers

def stream_new_customers(spark: SparkSession, landing_dir: str, products: DataFrame, root: str,
                         days_per_batch: int = DAYS_PER_BATCH, continuous_seconds: int | None = None):
    """Emit customers when first seen, revising the first order date when earlier lines land late.

    Each batch's per-customer earliest order date and arrival are stored under the
    batch. A batch emits (into ``new_customer_events``) every customer of the batch
    that is new or whose first order date moved earlier. The current first order
    date and first arrival of each customer are the minimum over files.
    """
    paths = StreamPaths(root)
    firsts_path = paths.table("customer_firsts")
    events_path = paths.table("new_customer_events")
    firsts_schema = "customer_id bigint, first_order_date date, first_seen_at timestamp, batch_id bigint"

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = split_by_file(batch)
        clean = cleaning.clean_orders(accepted, products, keep=("file_date", "landed_at"), accepted=True)
        firsts = (clean.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.min("order_date").alias("first_order_date"), F.min("landed_at").alias("first_seen_at")))
        firsts = firsts.persist()
        earlier = _read_or_empty(spark, firsts_path, firsts_schema).filter(F.col("batch_id") != batch_id)
        before = (earlier.join(firsts.select("customer_id").distinct(), "customer_id", "left_semi")
                  .groupBy("customer_id").agg(F.min("first_order_date").alias("known_date")))
        now = firsts.select("customer_id", "first_order_date", F.col("first_seen_at").alias("seen_at"))
        events = (now.join(before, "customer_id", "left")
                  .filter(F.col("known_date").isNull() | (F.col("first_order_date") < F.col("known_date")))
                  .select("customer_id", "first_order_date", "seen_at", F.lit(batch_id).alias("batch_id")))
        (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(events_path))
        _write_by_batch(firsts, firsts_path, batch_id)
        firsts.unpersist()

    query = run(spark, landing_dir, days_per_batch, process, paths, continuous_seconds)
    if continuous_seconds:
        return query
    return (_read_or_empty(spark, firsts_path, firsts_schema).groupBy("customer_id")
            .agg(F.min("first_order_date").alias("first_order_date"), F.min("first_seen_at").alias("first_seen_at")))


# ------------------------------------------------------------------ de-duplication

def stream_dedupe_lines(spark: SparkSession, landing_dir: str, root: str, days_per_batch: int = DAYS_PER_BATCH,
                        continuous_seconds: int | None = None):
    """Emit each order line once, at its first arrival; later copies are dropped.

    The first copy within a batch is the earliest landed (ties: earliest file). Hashes
    say which lines an earlier batch may have emitted, so that whole lines of the history
    are compared only where a hash occurs in both. The batch's new lines are stored under
    their batch, so a re-run batch rewrites the same rows.
    """
    paths = StreamPaths(root)
    ensure_checkpoint_dir(spark)
    seen_path = paths.table("first_arrivals")
    line_schema = ("order_id bigint, order_date string, product_id bigint, qty bigint, unit_price decimal(12,2), "
                   "user_id bigint, order_status string, file_date string, landed_at timestamp, batch_id bigint")
    line_hash = F.xxhash64(*ORDER_LINE_COLUMNS).alias("line_hash")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = quality.dedupe_order_lines(batch)
        seen = _read_or_empty(spark, seen_path, line_schema).filter(F.col("batch_id") != batch_id)
        shared = (batch.select(line_hash).join(seen.select(line_hash), "line_hash", "left_semi")
                  .distinct().checkpoint(eager=True))
        if not shared.isEmpty():
            repeats = join_lookup(seen.select(*ORDER_LINE_COLUMNS, line_hash), shared, "line_hash", "left_semi")
            found = broadcast_if_small(repeats.select(*ORDER_LINE_COLUMNS))
            new = new.join(found, _null_safe_match(new, found), "left_anti")
        _write_by_batch(new.select(*ORDER_LINE_COLUMNS, "file_date", "landed_at"), seen_path, batch_id)

    query = run(spark, landing_dir, days_per_batch, process, paths, continuous_seconds)
    if continuous_seconds:
        return query
    return _read_or_empty(spark, seen_path, line_schema).select(*ORDER_LINE_COLUMNS, "file_date", "landed_at")


# ------------------------------------------------------------------ product statistics

def stream_product_performance(spark: SparkSession, landing_dir: str, products: DataFrame, root: str,
                               days_per_batch: int = DAYS_PER_BATCH, continuous_seconds: int | None = None):
    """Keep per-product sales statistics current as files land (every product, no top-N cut).

    Additive parts (units, net revenue, returned units) are stored per batch and
    catalogue group; orders are stored as (group, order id) pairs per batch.
    The statistics are the sums over files and the distinct count over the pairs.
    """
    paths = StreamPaths(root)
    parts_path = paths.table("product_parts")
    orders_path = paths.table("product_orders")
    group = ["product_id", "product_name", "category"]

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = split_by_file(batch)
        clean = cleaning.clean_orders(accepted, products, accepted=True)
        joined = reports.catalogue_lines(clean, products)
        parts = (joined.groupBy(*group)
                 .agg(F.sum("quantity").alias("units"), sum_net().alias("net_revenue"),
                      F.sum(F.when(F.col("is_returned"), F.col("quantity")).otherwise(F.lit(0))).alias("returned_units")))
        _write_by_batch(parts, parts_path, batch_id)
        # An order seldom holds a product twice, so repeated pairs are left to the final count.
        _write_by_batch(joined.filter(F.col("order_id").isNotNull()).select(*group, "order_id"), orders_path, batch_id)

    query = run(spark, landing_dir, days_per_batch, process, paths, continuous_seconds)
    if continuous_seconds:
        return query
    return product_statistics_from_parts(spark, parts_path, orders_path)


def product_statistics_from_parts(spark: SparkSession, parts_path: str, orders_path: str) -> DataFrame:
    """Per-product statistics from the stored per-file parts and order pairs."""
    group = ["product_id", "product_name", "category"]
    parts = _read_or_empty(spark, parts_path, "product_id bigint, product_name string, category string, units bigint, "
                                              "net_revenue decimal(38,2), returned_units bigint, batch_id bigint")
    pairs = _read_or_empty(spark, orders_path, "product_id bigint, product_name string, category string, "
                                               "order_id bigint, batch_id bigint")
    totals = parts.groupBy(*group).agg(F.sum("units").cast("bigint").alias("total_units_sold"),
                                       F.sum("net_revenue").cast(TOTAL).alias("net_revenue"),
                                       F.sum("returned_units").alias("returned_units"))
    orders = pairs.groupBy(*group).agg(F.count_distinct("order_id").alias("total_orders"))
    condition = None
    for column in group:
        term = totals[column].eqNullSafe(orders[column])
        condition = term if condition is None else condition & term
    joined = totals.join(orders, condition, "left")
    return joined.select(*[totals[c] for c in group], "total_units_sold", "net_revenue",
                         F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                         percent("returned_units", "total_units_sold").alias("return_rate_percent"))


__all__ = [
    "StreamPaths", "announce_day", "clean_batch", "late_alerts", "run", "split_by_file",
    "stream_clean_orders", "stream_daily_revenue", "stream_dedupe_lines", "stream_late_line_alerts",
    "stream_new_customers", "stream_product_performance",
]
