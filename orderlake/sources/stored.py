"""Stored tables: Parquet folders that outlive a run.

The clean order table is partitioned by ``order_date`` and, within a date, by the
``file_date`` of the daily file the rows came in. Replacing one order date rewrites its
folder. Merging lines rewrites only the folders of the files that bring them, so late
lines leave the rest of their date alone, and a rerun gives the same table instead of
appending copies.

Writes never delete anything outside the folder being replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import CLEAN_COLUMNS, STORED_CLEAN_ORDERS

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the file system that Spark would use for ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table (schema and rows)."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_clean_table(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """The stored clean order table (empty when it does not exist yet)."""
    columns = CLEAN_COLUMNS + (["file_date"] if with_file else [])
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_CLEAN_ORDERS).select(*columns)
    df = (spark.read.schema(STORED_CLEAN_ORDERS)
          .option("basePath", path)
          .parquet(path))
    return df.select(*columns)


def day_folder(path: str, day: dt.date | None) -> str:
    value = DEFAULT_PARTITION if day is None else day.isoformat()
    return f"{path.rstrip('/')}/order_date={value}"


def _grouped_by_folder(rows: DataFrame, *keys: str) -> DataFrame:
    """Group rows by output folder before a partitioned write.

    The rebalance hint shuffles rows by the partition columns, so each task writes a
    few folders instead of every task writing every folder; adaptive execution
    splits a large folder over several tasks and merges small ones.
    """
    return rows.hint("rebalance", *keys)


def _write_by_date(rows: DataFrame, path: str, overwrite: str, grouped: bool = False) -> None:
    rows = rows.select(*CLEAN_COLUMNS, "file_date")
    ((rows if grouped else _grouped_by_folder(rows, "order_date", "file_date"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", overwrite)
     .partitionBy("order_date", "file_date")
     .parquet(path))


def replace_day(rows: DataFrame, path: str, day: dt.date) -> None:
    """Replace everything stored under one order date with ``rows`` (all dated ``day``).

    An empty ``rows`` empties the day. Other dates are not touched.
    """
    stored = rows.filter(F.col("order_date") == F.lit(day)).select(
        *[c for c in CLEAN_COLUMNS if c != "order_date"], "file_date")
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("file_date").parquet(day_folder(path, day)))


def replace_partitioned(rows: DataFrame, path: str, grouped: bool = False) -> None:
    """Replace a whole clean table with ``rows`` (clean columns plus ``file_date``).

    ``grouped`` says that the rows of each folder lie together already.
    """
    _write_by_date(rows, path, "static", grouped)


def merge_by_file(rows: DataFrame, path: str, grouped: bool = False) -> None:
    """Write clean lines (with ``file_date``) under their own order dates.

    For every order date and file that lines come from, the stored rows are replaced by
    the incoming ones. Writing the same lines again therefore leaves the table
    unchanged, and nothing that is stored is read or moved. ``grouped`` says that the rows
    of each folder lie together already.
    """
    _write_by_date(rows, path, "dynamic", grouped)


def merge_clean_table(spark: SparkSession, source: str, path: str) -> None:
    """Put the folders of the clean table at ``source`` in place of the same ones at ``path``.

    The rows of a folder already lie together in its files, so they are not shuffled again.
    """
    _write_by_date(read_clean_table(spark, source, with_file=True), path, "dynamic", grouped=True)


def dates_filter(rows: DataFrame, column: str = "order_date"):
    """A filter on ``column`` for the distinct dates in ``rows``.

    The dates are at most one per calendar day, so they are collected and written as
    a literal list, which prunes the stored table's date partitions at planning time.
    """
    dates = [r[0] for r in rows.select(column).distinct().collect()]
    known = [d for d in dates if d is not None]
    condition = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        condition = condition | F.col(column).isNull()
    return condition


def replace_report_rows(rows: DataFrame, path: str, key: str = "order_date") -> None:
    """Store report rows partitioned by ``key``, replacing only the keys present."""
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(key)
     .parquet(path))


def append_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)
