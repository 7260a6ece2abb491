"""Documents in blocks of increasing id, and keys that several blocks share.

A block holds a few megabytes of text, and all ids of one block are less than those of
the next. So what occurred first in the corpus can be found from (block, key) pairs
alone, and each block needs to send a key only once. Keys travel as packed, sorted
arrays: one row for each block and range of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import text_bytes

BLOCK_BYTES = 4 << 20
# Keys are dealt out by their first byte at least, which then need not travel.
MIN_RANGE_BITS = 8
KEYS = "range int, block int, keys binary"


def document_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(block, doc_id, text) with null ids in the first block, before all others."""
    count = -(-text_bytes(docs) // block_bytes)
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    bounds = []
    if count > 1:
        steps = [i / count for i in range(1, count)]
        bounds = sorted({*docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", steps, 0.25 / count)})
    if not bounds:
        return docs.select(F.lit(0).alias("block"), "doc_id", "text")
    splits = [float("-inf"), *bounds, float("inf")]
    placed = docs.select("doc_id", "text", place.alias("_place"))
    return (Bucketizer(splits=splits, inputCol="_place", outputCol="_block").transform(placed)
            .select(F.col("_block").cast("int").alias("block"), "doc_id", "text"))


def in_order(block: pa.Table) -> tuple[list, list[bytes]]:
    """A block's ids and texts in UTF-8 (null: empty), by id with nulls first, then by text."""
    rows = sorted(((i is not None, i or 0, (t or "").encode()) for i, t in
                   zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), strict=True)))
    return [i if known else None for known, i, _ in rows], [t for *_, t in rows]


def range_bits(total_bytes: int) -> int:
    """Leading bits by which keys are dealt out, so that a range holds a few million keys at most."""
    return max(MIN_RANGE_BITS, (total_bytes >> 24).bit_length())


def pack_keys(block: int, keys: np.ndarray, bits: int) -> pa.Table:
    """Rows of ``KEYS`` for a block's sorted, distinct 64-bit keys."""
    ranges, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    # Little-endian: the last byte is the leading one, which the range implies.
    data = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7])
    ends = np.append(first[1:], len(keys))
    return pa.table({"range": pa.array(ranges.astype(np.int32)), "block": pa.array([block] * len(ranges), pa.int32()),
                     "keys": pa.array([data[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})


def unpack_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(keys without their leading byte, place of each key's row) for rows of one range."""
    packed = rows.column("keys").to_pylist()
    data = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 7)
    keys = np.zeros((len(data), 8), np.uint8)
    keys[:, :7] = data
    return keys.view("<u8").ravel(), np.repeat(np.arange(len(packed)), [len(p) // 7 for p in packed])
