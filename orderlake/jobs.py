"""Named jobs: each reads the input tables from ``source_dir`` and returns a DataFrame.

Every function here takes ``(spark, source_dir)`` plus keyword parameters with
defaults, reads the Parquet input tables found in ``source_dir`` (``products``,
``inventory``, ``daily_orders``, ``raw_orders``, ``load_runs``) and composes the
operators of ``orderlake.operators``. Jobs that store tables take a ``warehouse``
folder and default to the session's warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import names_file_day, to_date
from orderlake.operators import approx, audit, cleaning, customers, graph, models, quality, recommend, reports, sales, stock
from orderlake.operators.joins import join_lookup
from orderlake.plans import activity, delivery, export, loading, nightly, upkeep
from orderlake.session import warehouse_dir
from orderlake.sources import stored, tables


def _clean(spark: SparkSession, source_dir: str, keep=(), warehouse: str | None = None) -> DataFrame:
    """Clean lines: those stored in ``warehouse`` if one is given, else all daily files cleaned now."""
    if warehouse is not None:
        return stored.read_clean_table(spark, loading.Warehouse(warehouse).clean_orders)
    return cleaning.clean_orders(tables.daily_orders(spark, source_dir), tables.products(spark, source_dir), keep=keep)


# ---------------------------------------------------------------- cleaning

def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and enrich every daily order line of accepted files; cancellations dropped."""
    return _clean(spark, source_dir)


def clean_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the flat order feed, keeping every row; malformed dates fail the job."""
    return cleaning.clean_raw_orders(tables.raw_orders(spark, source_dir))


def completed_orders_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed lines with catalogue and stock columns and a line total."""
    return cleaning.completed_orders_wide(tables.daily_orders(spark, source_dir), tables.products(spark, source_dir),
                                          tables.inventory(spark, source_dir))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue per catalogue category over all days."""
    return cleaning.category_revenue(tables.daily_orders(spark, source_dir), tables.products(spark, source_dir))


# ---------------------------------------------------------------- reports
#
# Reports over order history read the stored clean table when ``warehouse`` is given.

def daily_revenue(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Net revenue and best-earning category per order date."""
    return reports.daily_revenue(_clean(spark, source_dir, warehouse=warehouse))


def category_daily_revenue(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Net revenue per order date and category, ranked within each date."""
    return reports.category_daily_revenue(_clean(spark, source_dir, warehouse=warehouse))


def raw_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and best category over the cleaned flat feed (cancellations count)."""
    return reports.daily_revenue(cleaning.clean_raw_orders(tables.raw_orders(spark, source_dir)))


def product_performance(spark: SparkSession, source_dir: str, n: int = reports.TOP_PRODUCTS,
                        warehouse: str | None = None) -> DataFrame:
    """Top products by net revenue, with units, distinct orders and return rate by units."""
    return reports.product_performance(_clean(spark, source_dir, warehouse=warehouse), tables.products(spark, source_dir), n)


def inventory_alerts(spark: SparkSession, source_dir: str, threshold: int = reports.LOW_STOCK_THRESHOLD) -> DataFrame:
    """Low-stock rows per catalogue product and warehouse, lowest stock first."""
    return reports.inventory_alerts(tables.products(spark, source_dir), tables.inventory(spark, source_dir), threshold)


def returns_analysis(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Returned lines per catalogue product with the return rate by lines."""
    return reports.returns_analysis(_clean(spark, source_dir, warehouse=warehouse), tables.products(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return reports.cohort_retention(_clean(spark, source_dir, warehouse=warehouse))


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status record per requested run date, with revenue and top category or defaults.

    Only lines dated on a requested day are aggregated: the day list is small and is
    applied as a semi-join before the revenue aggregation.
    """
    dates = reports.requested_dates(tables.load_runs(spark, source_dir))
    clean = _clean(spark, source_dir)
    wanted = join_lookup(clean, dates.withColumnRenamed("run_day", "order_date"), "order_date", "left_semi")
    return reports.daily_summary(dates, reports.daily_revenue(wanted))


# ---------------------------------------------------------------- customers

def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first clean order date, cohort month and first-day lines."""
    return customers.customer_cohorts(_clean(spark, source_dir))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last date, orders, lines, units, net revenue, returns, active months."""
    return customers.customer_lifetime_summary(_clean(spark, source_dir))


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every customer."""
    return customers.customer_rfm_segments(_clean(spark, source_dir))


def daily_new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date, distinct customers split into first-time and returning buyers."""
    return customers.daily_new_vs_returning_customers(_clean(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active customers per calendar month, split into new and returning."""
    return customers.monthly_active_customers(_clean(spark, source_dir))


def reactivated_customers(spark: SparkSession, source_dir: str,
                          gap_days: int = customers.REACTIVATION_GAP_DAYS) -> DataFrame:
    """Customers who buy again after more than ``gap_days`` without an order line."""
    return customers.reactivated_customers(_clean(spark, source_dir), gap_days)


def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per first-purchase cohort and month offset."""
    return customers.cohort_revenue_retention(_clean(spark, source_dir))


def guest_checkout_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean lines and revenue without a customer id, per order date."""
    return customers.guest_checkout_share(_clean(spark, source_dir))


def first_purchase_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products customers buy on their first day as customers."""
    return customers.first_purchase_products(_clean(spark, source_dir))


# ---------------------------------------------------------------- sales

def top_products_per_category(spark: SparkSession, source_dir: str, k: int = sales.TOP_PER_CATEGORY) -> DataFrame:
    """The ``k`` best-selling products by net revenue within each category."""
    return sales.top_products_per_category(_clean(spark, source_dir), k)


def product_daily_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units, returns, net revenue and orders per product."""
    return sales.product_daily_units(_clean(spark, source_dir))


def category_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rates per category, by lines and by units."""
    return sales.category_return_rates(_clean(spark, source_dir))


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, returns and net revenue per calendar month and category."""
    return sales.monthly_category_revenue(_clean(spark, source_dir))


def weekday_revenue_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per weekday and category, with the average per trading day."""
    return sales.weekday_revenue_profile(_clean(spark, source_dir))


def unknown_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold in clean lines that the catalogue does not list."""
    return sales.unknown_product_lines(_clean(spark, source_dir), tables.products(spark, source_dir))


def price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far order prices depart from the catalogue list price, per listing."""
    accepted = cleaning.accepted_lines(tables.daily_orders(spark, source_dir))
    return sales.price_deviation(accepted, tables.products(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per order."""
    return sales.order_totals(_clean(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have one, two, three or more clean lines."""
    return sales.basket_size_distribution(_clean(spark, source_dir))


def rolling_7_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue with a trailing seven-day total."""
    return sales.rolling_revenue(daily_revenue(spark, source_dir))


def day_over_day_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of daily net revenue against the previous date that had sales."""
    return sales.day_over_day_change(daily_revenue(spark, source_dir))


def product_return_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rates per product and quantity band, to find products whose bulk orders come back."""
    return sales.return_rates_by_quantity(_clean(spark, source_dir))


def revenue_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported revenue per month: how much is real, doubled, repeated or misread."""
    return audit.revenue_audit(cleaning.accepted_lines(tables.daily_orders(spark, source_dir)), tables.products(spark, source_dir))


# ---------------------------------------------------------------- stock and catalogue

def warehouse_stock_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock totals, low-stock rows and data problems per warehouse code."""
    return stock.warehouse_stock_summary(tables.inventory(spark, source_dir), tables.products(spark, source_dir))


def orphan_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows whose product is missing from the catalogue."""
    return stock.orphan_inventory(tables.inventory(spark, source_dir), tables.products(spark, source_dir))


def stale_low_stock(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Low-stock rows whose last restock is old or unknown, with catalogue names.

    ``as_of`` defaults to the day of the latest daily file, the day the stock
    snapshot describes.
    """
    if as_of is None:
        latest = tables.daily_orders(spark, source_dir).agg(F.max("file_date")).first()[0]
        as_of = to_date(latest) if latest else None
    return stock.stale_low_stock(tables.inventory(spark, source_dir), tables.products(spark, source_dir), as_of)


def duplicate_catalogue_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products listed more than once, with every listing shown."""
    return stock.duplicate_catalogue_listings(tables.products(spark, source_dir))


def stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stock left per stocked product at its recent sales rate."""
    clean = _clean(spark, source_dir)
    return stock.stock_cover_days(tables.inventory(spark, source_dir), clean, sales.latest_order_date(clean))


def warehouse_rebalancing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock transfers per product, from warehouses with plenty to those running short."""
    clean = _clean(spark, source_dir)
    return stock.warehouse_rebalancing(tables.inventory(spark, source_dir), clean, sales.latest_order_date(clean))


# ---------------------------------------------------------------- input checks

def validate_order_files(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Check every daily file before loading and accept or reject it.

    Rows with malformed order dates are written, with their file, to ``quarantine``
    (default: ``order_date_quarantine`` in the session's warehouse) for inspection.
    """
    orders = tables.daily_orders(spark, source_dir)
    target = quarantine or f"{warehouse_dir(spark)}/order_date_quarantine"
    quality.malformed_rows(orders).write.mode("overwrite").parquet(target)
    return quality.validate_order_files(orders)


def validate_raw_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the flat order feed before loading."""
    return quality.validate_raw_feed(tables.raw_orders(spark, source_dir))


def dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated order lines, keeping each line's first arrival."""
    return quality.dedupe_order_lines(tables.daily_orders(spark, source_dir))


def resent_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that arrived in more than one daily file."""
    return quality.resent_lines(tables.daily_orders(spark, source_dir))


def file_arrival_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long after its day each daily order file arrived."""
    return quality.file_arrival_latency(tables.daily_orders(spark, source_dir))


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date, lines that came in their own day's file, a later one or an earlier one."""
    return quality.late_line_report(cleaning.accepted_lines(tables.daily_orders(spark, source_dir)))


def status_mix_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of order lines per normalised status for each order date."""
    return quality.status_mix_per_day(cleaning.accepted_lines(tables.daily_orders(spark, source_dir)))


def off_date_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines dated another day than their file, or undated, with days late."""
    # Nearly all lines name their file's day: they are left out before any date is parsed.
    lines = cleaning.accepted_lines(tables.daily_orders(spark, source_dir)).filter(~names_file_day("order_date", "file_date"))
    clean = cleaning.clean_orders(lines, tables.products(spark, source_dir), keep=("file_date",), accepted=True)
    return quality.off_date_lines(clean)


def raw_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised category of the flat feed: lines, units, completed revenue, returns, cancellations."""
    return quality.raw_category_summary(cleaning.clean_raw_orders(tables.raw_orders(spark, source_dir)))


# ---------------------------------------------------------------- stored tables

def _inputs(spark: SparkSession, source_dir: str):
    return (tables.daily_orders(spark, source_dir), tables.products(spark, source_dir),
            tables.inventory(spark, source_dir))


def load_day(spark: SparkSession, source_dir: str, *, run_date, warehouse: str,
             on_missing: str = "skip") -> loading.DayLoad:
    """Load one day's order file; returns the stored rows of ``run_date`` and the file's lines dated otherwise."""
    orders, products, inventory = _inputs(spark, source_dir)
    return loading.load_day(spark, orders, products, inventory, loading.Warehouse(warehouse), run_date,
                            on_missing)


def load_days(spark: SparkSession, source_dir: str, *, warehouse: str) -> DataFrame:
    """Store, for every accepted daily file, its clean lines dated its own day."""
    orders, products, inventory = _inputs(spark, source_dir)
    return loading.load_days(spark, orders, products, inventory, loading.Warehouse(warehouse))


def backfill_clean_orders(spark: SparkSession, source_dir: str, *, warehouse: str,
                          batch_lines: int = loading.BACKFILL_BATCH_LINES) -> DataFrame:
    """Build the stored clean table from every daily file, resumable after a stop."""
    orders, products, inventory = _inputs(spark, source_dir)
    return loading.backfill_clean_orders(spark, orders, products, inventory, loading.Warehouse(warehouse),
                                         batch_lines)


def replay_load_runs(spark: SparkSession, source_dir: str, *, warehouse: str) -> DataFrame:
    """Apply the requested daily loads in trigger order; returns the final stored table."""
    orders, products, inventory = _inputs(spark, source_dir)
    return loading.replay_load_runs(spark, tables.load_runs(spark, source_dir), orders, products, inventory,
                                    loading.Warehouse(warehouse))


def merge_late_lines(spark: SparkSession, source_dir: str, *, warehouse: str) -> DataFrame:
    """Upsert lines that arrived in another day's file into their own order-date partitions."""
    orders, products, _ = _inputs(spark, source_dir)
    return loading.merge_late_lines(spark, orders, products, loading.Warehouse(warehouse))


def load_flat_feed(spark: SparkSession, source_dir: str, *, warehouse: str) -> DataFrame:
    """Clean the flat order feed and replace the stored flat clean-order table."""
    return loading.load_flat_feed(spark, tables.raw_orders(spark, source_dir), loading.Warehouse(warehouse))


def load_csv_folder(spark: SparkSession, folder: str, *, warehouse: str) -> DataFrame:
    """Load a delivery of CSV files into the stored tables; returns a report with one row per file."""
    return delivery.load_csv_folder(spark, folder, loading.Warehouse(warehouse))


def active_customers_any_period(spark: SparkSession, source_dir: str, *, warehouse: str) -> DataFrame:
    """Store who bought on each date, and count distinct customers per calendar period and over trailing weeks from that."""
    activity.store_daily_customers(_clean(spark, source_dir), loading.Warehouse(warehouse))
    return activity.active_customers(spark, loading.Warehouse(warehouse))


def daily_revenue_for_date(spark: SparkSession, source_dir: str, *, run_date, warehouse: str) -> DataFrame:
    """The daily revenue row of ``run_date``, stored so that reruns replace only that date."""
    return nightly.store_daily_revenue(spark, _clean(spark, source_dir), loading.Warehouse(warehouse), run_date)


def nightly_report_run(spark: SparkSession, source_dir: str, *, run_date, warehouse: str,
                       on_missing: str = "skip") -> DataFrame:
    """Load the day, refresh the five reports and return the day's summary record."""
    orders, products, inventory = _inputs(spark, source_dir)
    return nightly.nightly_report_run(spark, orders, products, inventory, loading.Warehouse(warehouse), run_date,
                                      on_missing)


def reconcile_loaded_days(spark: SparkSession, source_dir: str, *, warehouse: str) -> DataFrame:
    """Dates on which the stored clean table lacks lines that have arrived, and the revenue missing there."""
    return audit.reconcile_loaded_days(_clean(spark, source_dir), _clean(spark, source_dir, warehouse=warehouse),
                                       tables.load_runs(spark, source_dir))


def anonymize_lapsed_customers(spark: SparkSession, *, warehouse: str, after_days: int = upkeep.LAPSED_AFTER_DAYS) -> DataFrame:
    """Remove the ids of customers who have not ordered for ``after_days`` from the stored clean table."""
    return upkeep.anonymize_lapsed_customers(spark, loading.Warehouse(warehouse), after_days)


def rebuild_reports(spark: SparkSession, *, warehouse: str) -> DataFrame:
    """Rebuild the five stored reports from the stored tables; returns control totals."""
    return upkeep.rebuild_reports(spark, loading.Warehouse(warehouse))


def export_extracted_stage(spark: SparkSession, source_dir: str, *, out_dir: str) -> DataFrame:
    """Export the catalogue, the stock and all daily order lines as header CSV."""
    orders, products, inventory = _inputs(spark, source_dir)
    return export.export_extracted_stage(spark, products, inventory, orders, out_dir)


# ---------------------------------------------------------------- product graph

def co_purchased_product_pairs(spark: SparkSession, source_dir: str,
                               min_orders: int = graph.MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    return graph.co_purchased_pairs(_clean(spark, source_dir), min_orders)


def product_association_rules(spark: SparkSession, source_dir: str, min_support: float = graph.MIN_SUPPORT,
                              min_confidence: float = graph.MIN_CONFIDENCE) -> DataFrame:
    """Rules 'buyers of A also buy B' with support, confidence and lift."""
    return graph.association_rules(_clean(spark, source_dir), min_support, min_confidence)


def product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the bought-together graph."""
    return graph.copurchase_components(_clean(spark, source_dir))


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank centrality of products in the weighted bought-together graph."""
    return graph.copurchase_rank(_clean(spark, source_dir))


# ---------------------------------------------------------------- approximate aggregates

def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order date."""
    return approx.approx_daily_distinct_customers(_clean(spark, source_dir))


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per category."""
    return approx.approx_line_total_quantiles(_clean(spark, source_dir))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on more than one percent of clean lines, found with bounded memory."""
    return approx.heavy_hitter_products(_clean(spark, source_dir))


def sampled_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per category estimated from a stratified sample, with 95% intervals."""
    return approx.sampled_category_revenue(_clean(spark, source_dir))


def approx_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention with estimated distinct customer counts."""
    return approx.approx_cohort_retention(_clean(spark, source_dir))


# ---------------------------------------------------------------- predictive jobs

def _history_end(clean: DataFrame):
    return clean.agg(F.max("order_date")).first()[0]


def customer_segments(spark: SparkSession, source_dir: str, k: int = models.SEGMENTS) -> DataFrame:
    """Cluster customers into behaviour segments from recency, frequency and spend."""
    clean = _clean(spark, source_dir)
    return models.customer_segments(clean, _history_end(clean), k)


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a return model on earlier lines; returns the later lines with their return probability."""
    return models.return_risk_model(_clean(spark, source_dir), tables.products(spark, source_dir)).scored


def demand_forecast(spark: SparkSession, source_dir: str, days: int = models.FORECAST_DAYS) -> DataFrame:
    """Forecast daily units per product for the ``days`` days after the last order date."""
    clean = _clean(spark, source_dir)
    return models.demand_forecast(sales.product_daily_units(clean), _history_end(clean), days)


def churn_prediction(spark: SparkSession, source_dir: str, horizon: int = models.CHURN_DAYS) -> DataFrame:
    """Churn probability of every customer for the ``horizon`` days after history ends."""
    return models.churn_prediction(_clean(spark, source_dir), horizon).scored


def product_recommendations(spark: SparkSession, source_dir: str, n: int = recommend.RECOMMENDED) -> DataFrame:
    """``n`` products for every customer that they have not bought yet, best first."""
    return recommend.product_recommendations(_clean(spark, source_dir), tables.products(spark, source_dir), n)


def load_run_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each requested daily load would do (loaded, skipped, cleared or failed), without loading."""
    return loading.plan_load_runs(tables.load_runs(spark, source_dir), tables.daily_orders(spark, source_dir))
