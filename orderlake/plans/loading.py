"""Loading daily order files into the stored, date-partitioned clean order table.

- ``load_day`` loads one day's file: it refreshes the catalogue and stock snapshots
  and replaces that order date in the clean table with the file's lines dated that
  day; the file's other lines are returned to the caller.
- ``replay_load_runs`` applies a list of requested loads in trigger order.
- ``backfill_clean_orders`` loads every daily file once, in resumable batches.
- ``merge_late_lines`` adds lines that arrived in another day's file under their own
  order dates, without duplicating them on reruns.
- ``load_flat_feed`` replaces the stored flat clean-order table.

Every load validates its input before it writes anything, so a file with malformed
order dates fails the load and leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import compact, file_day, is_malformed_order_date, to_date, try_parse_run_date
from orderlake.operators import cleaning
from orderlake.sources import csv, stored

log = logging.getLogger(__name__)

ON_MISSING = ("skip", "clear")
# Lines per batch of files in a backfill; a batch is written and recorded at once.
BACKFILL_BATCH_LINES = 50_000_000


class MalformedFileError(ValueError):
    """A daily file holds order-date text that is not a valid date."""


@dataclass(frozen=True)
class Warehouse:
    """Where the stored tables live."""

    root: str

    @property
    def clean_orders(self) -> str:
        return stored.table_path(self.root, "clean_orders")

    @property
    def products(self) -> str:
        return stored.table_path(self.root, "products")

    @property
    def inventory(self) -> str:
        return stored.table_path(self.root, "inventory")

    @property
    def clean_raw_orders(self) -> str:
        return stored.table_path(self.root, "clean_raw_orders")

    @property
    def loaded_files(self) -> str:
        return stored.table_path(self.root, "loaded_files")

    @property
    def load_log(self) -> str:
        return stored.table_path(self.root, "load_log")

    def report(self, name: str) -> str:
        return stored.table_path(self.root, name)


@dataclass
class DayLoad:
    """Outcome of one day load."""

    run_date: dt.date
    outcome: str  # loaded, skipped or cleared
    day_rows: DataFrame
    off_date_lines: DataFrame


def refresh_dimensions(products: DataFrame, inventory: DataFrame, warehouse: Warehouse) -> None:
    """Replace the stored catalogue and stock snapshots."""
    stored.replace_table(products, warehouse.products)
    stored.replace_table(inventory, warehouse.inventory)


def day_file(orders: DataFrame, run_date: dt.date) -> DataFrame:
    """The lines of the daily file named after ``run_date`` (a filter that reaches the scan)."""
    return orders.filter(F.col("file_date") == F.lit(run_date.strftime("%Y%m%d")))


def inspect_file(lines: DataFrame) -> tuple[int, int]:
    """(line count, malformed order-date count) of a file, in one aggregate pass."""
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_malformed_order_date("order_date")).alias("bad")).first()
    return int(row["n"]), int(row["bad"])


def load_day(spark: SparkSession, orders: DataFrame, products: DataFrame, inventory: DataFrame,
             warehouse: Warehouse, run_date, on_missing: str | None = "skip") -> DayLoad:
    """Load one day's order file into the stored clean table.

    The day's file is the lines whose ``file_date`` names ``run_date``. Its clean
    lines dated ``run_date`` replace that date in the table; lines dated another day
    or undated are returned in ``off_date_lines``. Without a file, ``skip`` keeps the
    stored day and ``clear`` empties it. Malformed date text fails before any write.
    """
    day = to_date(run_date)
    mode = on_missing or "skip"
    if mode not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, not {on_missing!r}")
    lines = day_file(orders, day)
    count, malformed = inspect_file(lines)
    if malformed:
        raise MalformedFileError(f"daily file {day:%Y%m%d} holds {malformed} malformed order dates")
    refresh_dimensions(products, inventory, warehouse)
    clean = cleaning.clean_orders(lines, products, keep=("file_date",), accepted=True)
    if count:
        stored.replace_day(clean.filter(F.col("order_date") == F.lit(day)), warehouse.clean_orders, day)
        outcome = "loaded"
    elif mode == "clear":
        stored.replace_day(clean.limit(0), warehouse.clean_orders, day)
        outcome = "cleared"
    else:
        outcome = "skipped"
    off_date = clean.filter(F.col("order_date").isNull() | (F.col("order_date") != F.lit(day))).drop("file_date")
    table = stored.read_clean_table(spark, warehouse.clean_orders)
    log.info("load of %s: %s (%d lines in file)", day, outcome, count)
    return DayLoad(day, outcome, table.filter(F.col("order_date") == F.lit(day)), off_date)


def plan_load_runs(load_runs: DataFrame, orders: DataFrame) -> DataFrame:
    """The outcome of every requested run, decided from the runs and the files.

    One row per run: run_id, run_date as typed, the parsed day (null when invalid),
    on_missing, triggered_at and outcome: ``failed`` for an invalid date or a file
    with malformed dates, ``loaded`` when the file exists, otherwise ``cleared`` or
    ``skipped`` by ``on_missing`` (null means skip).
    """
    files = (orders.groupBy("file_date")
             .agg(F.count_if(is_malformed_order_date("order_date")).alias("malformed"))
             .select(file_day("file_date").alias("day"), (F.col("malformed") == 0).alias("accepted")))
    runs = load_runs.select("run_id", "run_date", try_parse_run_date("run_date").alias("day"),
                            F.coalesce("on_missing", F.lit("skip")).alias("on_missing"), "triggered_at")
    joined = runs.join(files, "day", "left")
    outcome = (F.when(F.col("day").isNull(), "failed")
               .when(F.col("accepted").isNull() & (F.col("on_missing") == "clear"), "cleared")
               .when(F.col("accepted").isNull(), "skipped")
               .when(F.col("accepted"), "loaded")
               .otherwise("failed"))
    return joined.select("run_id", "run_date", "day", "on_missing", "triggered_at", outcome.alias("outcome"))


def replay_load_runs(spark: SparkSession, load_runs: DataFrame, orders: DataFrame, products: DataFrame,
                     inventory: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the requested day loads in trigger order, starting from an empty table.

    Loading a day's file always stores the same lines, and a missing file never had
    lines to store, so the final table is decided per day by whether any run of it
    loaded: it holds, for each validly requested day with an accepted file, that
    file's clean lines dated that day. The runs are therefore applied as one set
    operation instead of one job per run. Each run's outcome is logged in
    ``load_log``; the final table replaces the stored clean table.
    """
    plan = plan_load_runs(load_runs, orders)
    order = Window.orderBy("triggered_at", "run_id")
    stored.replace_table(plan.withColumn("sequence", F.row_number().over(order)), warehouse.load_log)
    loaded_days = (stored.read_table(spark, warehouse.load_log)
                   .filter(F.col("outcome") == "loaded").select(compact("day").alias("file_date")).distinct())
    files = orders.join(loaded_days, "file_date", "left_semi")
    on_date = cleaning.clean_orders_by_folder(files, products, accepted=True, where=F.col("order_date") == file_day("file_date"))
    refresh_dimensions(products, inventory, warehouse)
    stored.replace_partitioned(on_date, warehouse.clean_orders, grouped=True)
    return stored.read_clean_table(spark, warehouse.clean_orders)


def file_ledger(orders: DataFrame) -> DataFrame:
    """One row per daily file: file_date, line count and whether it is accepted."""
    return (orders.groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 (F.count_if(is_malformed_order_date("order_date")) == 0).alias("accepted")))


def backfill_batches(ledger_rows: list, batch_lines: int) -> list[list[str]]:
    """Cut files, in file-date order, into batches of about ``batch_lines`` lines."""
    batches: list[list[str]] = []
    current: list[str] = []
    size = 0
    for row in sorted(ledger_rows, key=lambda r: r["file_date"]):
        if current and size + row["lines"] > batch_lines:
            batches.append(current)
            current, size = [], 0
        current.append(row["file_date"])
        size += row["lines"]
    if current:
        batches.append(current)
    return batches


def backfill_clean_orders(spark: SparkSession, orders: DataFrame, products: DataFrame, inventory: DataFrame,
                          warehouse: Warehouse, batch_lines: int = BACKFILL_BATCH_LINES,
                          stop_after_batches: int | None = None) -> DataFrame:
    """Build the stored clean table from every daily file, resumable after a stop.

    Files are processed in batches. A batch's clean lines are merged under their
    own order dates (rows from the batch's files replace any earlier copies of
    them), and only then are its files recorded in ``loaded_files``. A restart
    skips recorded files; a batch interrupted before it was recorded is simply
    written again into the same folders, so no line is lost or doubled. Rejected
    files (malformed dates) are recorded with ``accepted = false`` and load nothing.
    ``stop_after_batches`` ends the run early (as an interruption would).
    """
    refresh_dimensions(products, inventory, warehouse)
    ledger = file_ledger(orders)
    if stored.path_exists(spark, warehouse.loaded_files):
        done = stored.read_table(spark, warehouse.loaded_files).select("file_date")
        ledger = ledger.join(done, "file_date", "left_anti")
    # One row per daily file: small, bounded by the number of days.
    pending = ledger.collect()
    rejected = [r["file_date"] for r in pending if not r["accepted"]]
    if rejected:
        log.warning("rejected daily files (malformed order dates): %s", ", ".join(sorted(rejected)))
    batches = backfill_batches(pending, batch_lines)
    for number, batch in enumerate(batches):
        if stop_after_batches is not None and number >= stop_after_batches:
            break
        accepted = [r["file_date"] for r in pending if r["file_date"] in set(batch) and r["accepted"]]
        if accepted:
            lines = orders.filter(F.col("file_date").isin(accepted))
            stored.merge_by_file(cleaning.clean_orders_by_folder(lines, products, accepted=True),
                                 warehouse.clean_orders, grouped=True)
        record = spark.createDataFrame([(f, f not in rejected) for f in batch], "file_date string, accepted boolean")
        stored.append_rows(record.withColumn("loaded_at", F.current_timestamp()), warehouse.loaded_files)
    return stored.read_clean_table(spark, warehouse.clean_orders)


def load_days(spark: SparkSession, orders: DataFrame, products: DataFrame, inventory: DataFrame,
              warehouse: Warehouse) -> DataFrame:
    """The table that loading every accepted file as its own day produces: each day D
    holds the clean lines of file D dated D. Written in one pass."""
    on_date = cleaning.clean_orders_by_folder(orders, products, where=F.col("order_date") == file_day("file_date"))
    refresh_dimensions(products, inventory, warehouse)
    stored.replace_partitioned(on_date, warehouse.clean_orders, grouped=True)
    return stored.read_clean_table(spark, warehouse.clean_orders)


def merge_late_lines(spark: SparkSession, orders: DataFrame, products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add clean lines dated another day than their file under their own order dates.

    For each date that receives lines, stored rows from the same files are replaced
    by the incoming ones; running the merge again gives the same table, so nothing
    multiplies. Only dates that receive lines are touched.
    """
    late = cleaning.clean_orders_by_folder(orders, products, where=F.col("order_date") != file_day("file_date"))
    stored.merge_by_file(late, warehouse.clean_orders, grouped=True)
    return stored.read_clean_table(spark, warehouse.clean_orders)


def load_flat_feed(spark: SparkSession, raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean the whole flat feed and replace the stored flat clean-order table.

    Malformed dates are checked before the write, so a failing feed leaves the
    previous table as it was.
    """
    bad = raw.filter(is_malformed_order_date("order_date")).limit(1).count()
    if bad:
        raise MalformedFileError("the flat order feed holds malformed order dates")
    stored.replace_table(cleaning.clean_raw_orders(raw), warehouse.clean_raw_orders)
    return stored.read_table(spark, warehouse.clean_raw_orders)


def load_day_from_files(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_date,
                        on_missing: str | None = "skip") -> DayLoad:
    """Load one day from a folder of header CSV files.

    The folder holds ``products.csv``, ``inventory.csv`` and one ``orders_YYYYMMDD.csv``
    per day; the day's file is chosen by its name. A missing day file is an empty
    batch, handled by ``on_missing`` as in ``load_day``.
    """
    day = to_date(run_date)
    base = data_dir.rstrip("/")
    products = csv.read_products_csv(spark, f"{base}/products.csv")
    inventory = csv.read_inventory_csv(spark, f"{base}/inventory.csv")
    lines, _ = csv.read_daily_orders_or_empty(spark, base, day)
    orders = lines.select("*", F.lit(day.strftime("%Y%m%d")).alias("file_date"),
                          F.lit(None).cast("timestamp").alias("landed_at"))
    return load_day(spark, orders, products, inventory, warehouse, day, on_missing)
