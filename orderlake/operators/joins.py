"""Joins against small lookup tables, broadcast only behind a measured size check.

Order lines are heavily skewed (one product is on a tenth of all lines, and any key
may hold far more), so a shuffle join on the product key would send the hot key to a
single task. Broadcasting the lookup side avoids the shuffle and the skew, but is
only safe when that side is known to be small. ``join_lookup`` measures the lookup
side (row count, string bytes and array lengths, one pass over a small table) and broadcasts it
under a budget. It is meant for stored tables; for derived ones a plain join lets
adaptive execution decide from the sizes it sees. Above the budget it falls back to a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Budget for a broadcast side, in estimated bytes and in rows.
DEFAULT_MAX_BYTES = 256 * 1024 * 1024
DEFAULT_MAX_ROWS = 20_000_000

# Estimated in-memory bytes per value of a fixed-width column, plus per-row overhead.
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 32


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of a DataFrame as it is now, measured in one aggregate pass."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = len(df.schema.fields) - len(string_cols)
    text_bytes = F.lit(0).cast("long")
    for name in string_cols:
        text_bytes = text_bytes + F.coalesce(F.octet_length(F.col(name)), F.lit(0)).cast("long")
    for name in [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]:
        text_bytes = text_bytes + F.coalesce(F.array_size(F.col(name)), F.lit(0)).cast("long") * _FIXED_WIDTH
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(text_bytes).alias("text")).first()
    rows = int(row["rows"] or 0)
    size = int(row["text"] or 0) + rows * (fixed * _FIXED_WIDTH + _ROW_OVERHEAD)
    return rows, size


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """Whether ``df`` is measured to be within the broadcast budget."""
    rows, size = estimated_size(df)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES,
                       max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is measured to fit, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes, max_rows) else df


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_bytes: int = DEFAULT_MAX_BYTES, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Join a large (possibly skewed) side to a lookup side, broadcasting it when small."""
    return big.join(broadcast_if_small(small, max_bytes, max_rows), on, how)


def bounded_values(df: DataFrame, column: str, limit: int) -> list | None:
    """The distinct values of ``column`` when there are at most ``limit``, else None.

    Used to turn a small key set into a literal filter that reaches the file scan.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]
