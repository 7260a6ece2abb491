"""Cleaning and enrichment of order lines.

``clean_orders`` is the base of every report over the daily files: it keeps the lines
of accepted files, drops exact cancellations, prices each line with the order's own
unit price, flags exact returns and attaches name and category from every catalogue
listing of the product.

A daily file (all lines sharing a ``file_date``) is accepted when every non-null
``order_date`` is well formed; otherwise the whole file is rejected. The set of
rejected files is found with a pre-pass that reads only two columns; when it is small
(it has at most one entry per day) it becomes a literal filter in the main scan,
otherwise an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    is_cancelled_exact,
    is_completed_exact,
    is_malformed_order_date,
    is_returned_any_case,
    is_returned_exact,
    line_total,
    parse_order_date_strict,
    try_parse_order_date,
)
from orderlake.operators.joins import bounded_values, fits_broadcast, join_lookup
from orderlake.schemas import CLEAN_COLUMNS, CLEAN_ORDERS, ORDER_LINE_COLUMNS, TOTAL

# Largest number of rejected files turned into a literal filter; beyond it an anti-join is used.
MAX_LITERAL_FILES = 10_000


def rejected_files(orders: DataFrame) -> DataFrame:
    """``file_date`` of every file holding malformed order-date text (one row each)."""
    return orders.filter(is_malformed_order_date("order_date")).select("file_date").distinct()


def accepted_lines(orders: DataFrame) -> DataFrame:
    """Daily order lines of accepted files only; rejected files drop out whole."""
    bad = rejected_files(orders)
    keys = bounded_values(bad, "file_date", MAX_LITERAL_FILES)
    if keys is None:
        return orders.join(bad, "file_date", "left_anti")
    if not keys:
        return orders
    return orders.filter(~F.col("file_date").isin(keys))


def product_lookup(products: DataFrame) -> DataFrame:
    """Catalogue columns attached to order lines: product_id, name, category."""
    return (products.filter(F.col("product_id").isNotNull())
            .select("product_id", F.col("product_name").alias("name"), "category"))


def enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join lines to every catalogue listing of their product.

    Unknown or null products keep the line with null name and category; a product
    listed twice doubles its lines.
    """
    return join_lookup(lines, product_lookup(products), "product_id", "left")


def to_clean_columns(enriched: DataFrame, keep=(), order_date: Column | None = None) -> DataFrame:
    """Project enriched daily lines to the clean order columns (plus ``keep``).

    ``order_date`` gives the date if it is not to be parsed from the lines' text.
    """
    return enriched.select(
        F.col("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("product_id"),
        F.col("name"),
        F.col("category"),
        F.col("qty").alias("quantity"),
        line_total("qty", "unit_price").alias("order_total"),
        (try_parse_order_date("order_date") if order_date is None else order_date).alias("order_date"),
        is_returned_exact("order_status").alias("is_returned"),
        F.col("order_status"),
        *[F.col(c) for c in keep],
    )


def clean_orders(orders: DataFrame, products: DataFrame, keep=(), accepted: bool = False) -> DataFrame:
    """Clean and enrich every daily order line of accepted files.

    One row per line and matching catalogue listing, except lines whose status is
    exactly ``cancelled``. ``keep`` carries extra input columns (such as ``file_date``)
    through; ``accepted=True`` says the lines are already limited to accepted files.
    """
    lines = orders if accepted else accepted_lines(orders)
    lines = lines.filter(~is_cancelled_exact("order_status"))
    return to_clean_columns(enrich_lines(lines, products), keep)


def clean_orders_by_folder(orders: DataFrame, products: DataFrame, keep=(), accepted: bool = False,
                           where=None) -> DataFrame:
    """``clean_orders`` with ``file_date``, shuffled so that the rows of one stored folder lie together.

    The lines are shuffled before names and categories are attached, because these and the
    line totals make rows much longer. Only a catalogue too large to broadcast is joined first.
    ``where`` is a condition on the parsed ``order_date`` and ``file_date`` of the lines to keep.
    """
    lines = orders if accepted else accepted_lines(orders)
    lines = (lines.filter(~is_cancelled_exact("order_status"))
             .select("order_id", "user_id", "product_id", "qty", "unit_price", "order_status", "file_date", *keep,
                     try_parse_order_date("order_date").alias("order_date")))
    if where is not None:
        lines = lines.filter(where)
    catalogue = product_lookup(products)
    if fits_broadcast(catalogue):
        enriched = lines.hint("rebalance", "order_date", "file_date").join(F.broadcast(catalogue), "product_id", "left")
    else:
        enriched = lines.join(catalogue, "product_id", "left").hint("rebalance", "order_date", "file_date")
    return to_clean_columns(enriched, ("file_date", *keep), F.col("order_date"))


def empty_clean_orders(spark) -> DataFrame:
    return spark.createDataFrame([], CLEAN_ORDERS)


def clean_raw_orders(raw: DataFrame) -> DataFrame:
    """Clean the flat order feed, keeping every row (cancelled lines included).

    The date is parsed (malformed text fails the job), returns are flagged ignoring
    case but not blanks, and ``order_total`` is quantity times unit price.
    """
    return raw.select(
        "order_id",
        parse_order_date_strict("order_date").alias("order_date"),
        "category",
        "quantity",
        "unit_price",
        "status",
        is_returned_any_case("status").alias("is_returned"),
        line_total("quantity", "unit_price").alias("order_total"),
    )


def completed_orders_wide(orders: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Completed lines widened with catalogue and stock columns and a line total.

    Dates stay as text. Each line is repeated per matching catalogue listing and per
    matching stock row; unmatched lines keep nulls.
    """
    lines = orders.select(*ORDER_LINE_COLUMNS).filter(is_completed_exact("order_status"))
    catalogue = products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name", "category", "price")
    stock = inventory.filter(F.col("product_id").isNotNull()).select("product_id", "warehouse_id", "stock_on_hand")
    wide = join_lookup(join_lookup(lines, catalogue, "product_id", "left"), stock, "product_id", "left")
    return wide.select(*ORDER_LINE_COLUMNS, "product_name", "category", "price", "warehouse_id", "stock_on_hand",
                       line_total("qty", "unit_price").alias("total_price"))


def category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per catalogue category over all files, ordered by category.

    Stock is not joined, so a product held in several warehouses counts once.
    """
    lines = orders.select("product_id", "qty", "unit_price", "order_status").filter(is_completed_exact("order_status"))
    catalogue = products.filter(F.col("product_id").isNotNull()).select("product_id", "category")
    joined = join_lookup(lines, catalogue, "product_id", "left")
    return (joined.groupBy("category")
            .agg(F.sum(line_total("qty", "unit_price")).cast(TOTAL).alias("total_price"))
            .orderBy(F.asc_nulls_last("category")))


def stacked_order_lines(orders: DataFrame) -> DataFrame:
    """Every daily order line of every file, the seven line columns as written."""
    return orders.select(*ORDER_LINE_COLUMNS)


__all__ = [
    "CLEAN_COLUMNS", "accepted_lines", "category_revenue", "clean_orders", "clean_orders_by_folder", "clean_raw_orders",
    "completed_orders_wide", "empty_clean_orders", "enrich_lines", "product_lookup", "rejected_files",
    "stacked_order_lines", "to_clean_columns",
]
