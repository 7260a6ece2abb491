"""Exact global ranking without sending every row to one task.

A window with no partition key (``ntile`` or ``row_number`` over the whole table)
sorts all rows in a single task. ``global_positions`` instead range-partitions and
sorts the rows across tasks, checkpoints the sorted table so every later use sees
the same partitions, counts rows per partition and adds each partition's offset to
the row's index inside its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir

# Bits of monotonically_increasing_id that hold the row index within a partition.
_INDEX_BITS = 33


def global_positions(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (break ties with a unique key).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(partitions, *order_by)
               .sortWithinPartitions(*order_by)
               .withColumn("_row_id", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright("_row_id", _INDEX_BITS))
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total over it is tiny.
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    index = F.col("_row_id") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + index)
            .drop("_row_id", "_part", "_offset"))


def tile_of(position, total, tiles: int):
    """1-based tile of a 0-based position when ``total`` rows are cut into ``tiles``
    consecutive groups whose sizes differ by at most one, earlier groups larger."""
    position, total = F.col(position) if isinstance(position, str) else position, F.lit(total)
    small = F.floor(total / tiles)
    extra = total - small * tiles
    big_rows = extra * (small + 1)
    in_big = F.floor(position / (small + 1)) + 1
    in_small = extra + F.floor((position - big_rows) / F.greatest(small, F.lit(1))) + 1
    return F.when(position < big_rows, in_big).otherwise(in_small).cast("int")
