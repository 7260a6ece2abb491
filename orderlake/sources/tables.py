"""Read the input tables from a folder of Parquet files (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one input table, with its columns in the declared order and types.

    Only columns a query uses are read: Catalyst prunes the projection into the scan,
    and filters are pushed into it.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "products")


def inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "inventory")


def daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "daily_orders")


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_orders")


def load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_runs")
