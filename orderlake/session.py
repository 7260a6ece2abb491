"""Spark session settings and shared-storage locations."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC keeps date and timestamp arithmetic identical on
# every executor; adaptive execution re-plans joins and shuffles from runtime sizes and
# splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Rows that one task takes in a shuffle whose number of tasks follows the data.
ROWS_PER_TASK = 1_000_000


def build_session(master: str = "local[*]", app_name: str = "orderlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the settings jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shuffle_tasks(spark: SparkSession, rows: int) -> int:
    """Tasks for a shuffle of ``rows`` rows: the session's number, or more when there are many rows.

    With a fixed number of tasks, the memory that each needs for sorting and grouping
    grows with the data.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder: the shared place where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir``. Only when the session has none (as in a
    test session) is a folder under the warehouse used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_dir(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to the shared checkpoint folder."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_location(base: str, name: str) -> str:
    """A new, unused folder name below ``base`` for a table created by this run."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
