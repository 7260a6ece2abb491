"""Exports: the raw stage as header CSV, and stored tables to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.cleaning import stacked_order_lines
from orderlake.schemas import INVENTORY, ORDER_LINE, PRODUCTS
from orderlake.sources import csv, jdbc


def export_extracted_stage(spark: SparkSession, products: DataFrame, inventory: DataFrame, orders: DataFrame,
                           out_dir: str) -> DataFrame:
    """Write the catalogue, the stock and all daily order lines stacked as header CSV.

    Each output replaces an earlier export at the same place. Returns the stacked
    order lines read back from the CSV output.
    """
    base = out_dir.rstrip("/")
    csv.write_csv(products.select(*PRODUCTS.fieldNames()), f"{base}/products")
    csv.write_csv(inventory.select(*INVENTORY.fieldNames()), f"{base}/inventory")
    csv.write_csv(stacked_order_lines(orders), f"{base}/orders")
    return csv.read_csv(spark, f"{base}/orders", ORDER_LINE, line_breaks=True)


def publish_tables(tables: dict[str, DataFrame], url: str, mode: str = "overwrite",
                   properties: dict | None = None) -> None:
    """Copy DataFrames into tables of a relational database over JDBC.

    ``mode`` is ``overwrite`` (replace the table) or ``append``.
    """
    for name, df in tables.items():
        jdbc.write_jdbc(df, url, name, mode, properties)
