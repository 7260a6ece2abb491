"""Relational databases over JDBC (the driver jar must be on the Spark classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows sent per insert batch, and parallel connections used when writing.
WRITE_BATCH_SIZE = 10_000
WRITE_CONNECTIONS = 8


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table; later filters and projections are pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table.

    The write is spread over at most ``WRITE_CONNECTIONS`` connections so a large
    table does not open one connection per Spark partition.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    props = {"batchsize": str(WRITE_BATCH_SIZE), "numPartitions": str(WRITE_CONNECTIONS), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
