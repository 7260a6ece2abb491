"""Write token sequences in a keyed random order, for training runs that resume anywhere.

Every sequence gets a slot: its number among all N sequences, sent through a Feistel
network keyed by a seed. The network permutes a power of two of at least N; numbers that
land at N or above are sent through it again until they fall below (cycle-walking), which
keeps it a permutation of 0..N-1. No table of the order is needed: ``slots`` gives the
slot of any number, and a run that stopped after slot s reads on at s + 1.

Sequences are stored by slot in shards of equal size, each sequence on a fixed number of
bytes. Slot s is in shard s // SHARD_SEQUENCES, at byte (s % SHARD_SEQUENCES) * stride.
``sequences_from`` reads stored shards on from any slot.

Tokens are ids of a byte-pair vocabulary, the bytes of the text, or ids that a tokenizer has
put in a column. Texts are encoded and cut in one go, so ids never travel as lists. A null
text or a null list of ids counts as empty; each document ends with an end token, so an empty one still
has a sequence. Null and repeated ids are kept; they only label sequences.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.session import checkpoint_dir, fresh_location

SEQUENCE_TOKENS = 2_048
SHARD_SEQUENCES = 1_024
ROUNDS = 6
# Without a column of ids, tokens are the text's UTF-8 bytes, then these two ids.
END, PAD = 256, 257
TOKEN = np.dtype("<u2")
# For vocabularies that pass 65,536.
WIDE_TOKEN = np.dtype("<u4")
# How vocabularies in rank files split text: endings, words, numbers and marks, each with the blank before it, then other blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Rows of sequences that are handled at once.
ROWS = 256


def slots(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The slots of sequence ``numbers`` among ``total``, all in 0..total-1 and all different."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((seed * ROUNDS + turn) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def text_tokens(text: str | None) -> np.ndarray:
    return np.append(np.frombuffer((text or "").encode(), np.uint8).astype(TOKEN), TOKEN.type(END))


def rank_encoder(file: bytes) -> Callable[[str], np.ndarray]:
    """Encodes text by a file of base64 tokens and their ranks; names of special tokens are ordinary text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_to_numpy(text, disallowed_special=())


def _sequences(docs: DataFrame, tokens_column: str | None, end: int, pad: int, width: np.dtype, ranks: str | None) -> DataFrame:
    """Token sequences, numbered within the task that cut them: part, number, doc_id, tokens."""
    out = StructType.fromDDL(f"part int, number long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens binary")
    schema = to_arrow_schema(out)
    if ranks is not None:
        with open(ranks, "rb") as file:  # a few MB, for every task
            ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        encode = rank_encoder(ranks.value) if ranks is not None else None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids, tokens = [], []
                for doc_id, value in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    if encode is not None:
                        own = np.append(encode(value or ""), end).astype(width)
                    else:
                        own = text_tokens(value) if tokens_column is None else np.array([*(value or ()), end], width)
                    own = np.pad(own, (0, -len(own) % SEQUENCE_TOKENS), constant_values=pad)
                    tokens += [own[i:i + SEQUENCE_TOKENS].tobytes() for i in range(0, len(own), SEQUENCE_TOKENS)]
                    ids += [doc_id] * (len(tokens) - len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), pa.array(range(number, number + len(ids)), pa.int64()),
                     pa.array(ids, schema.field("doc_id").type), pa.array(tokens, pa.binary())], schema=schema)
                number += len(ids)

    return docs.select("doc_id", tokens_column or "text").mapInArrow(cut, out)


def training_shards(docs: DataFrame, seed: int, tokens_column: str | None = None, end: int = END, pad: int = PAD,
                    ranks: str | None = None) -> DataFrame:
    """The shards: shard, first_slot, n_sequences, stride, doc_ids (by slot), tokens (n_sequences * stride bytes).

    ``ranks`` is the rank file of a vocabulary that encodes the texts. Otherwise ``tokens_column``
    may hold arrays of token ids, as ``bpe.encode_documents`` returns. In both cases ``end`` and ``pad``
    are ids beyond the vocabulary's text tokens, for the end of a document and for padding. Ids
    of a column take four bytes each, all others two if ``end`` and ``pad`` fit.

    Sequences are first stored with their numbers, in the shared checkpoint folder, so a
    task that has to run again cannot number them differently.
    """
    spark = docs.sparkSession
    stored = fresh_location(checkpoint_dir(spark), "sequences")
    width = WIDE_TOKEN if tokens_column is not None or max(end, pad) >= 1 << 16 else TOKEN
    _sequences(docs, tokens_column, end, pad, width, ranks).write.option("compression", "zstd").parquet(stored)
    sequences = spark.read.parquet(stored)
    # One row for each task that cut sequences.
    sizes = dict(sequences.groupBy("part").count().collect())
    parts = sorted(sizes)
    total = sum(sizes.values())
    before = dict(zip(parts, accumulate((sizes[part] for part in parts), initial=0)))
    stride = SEQUENCE_TOKENS * width.itemsize

    @F.pandas_udf("long")
    def slot(part, number):
        return type(part)(slots(part.map(before).to_numpy(np.int64) + number.to_numpy(np.int64), total, seed))

    placed = sequences.withColumn("slot", slot("part", "number"))
    out = StructType.fromDDL("shard long, first_slot long, n_sequences long, stride long, "
                             f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, tokens binary")
    schema = to_arrow_schema(out)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, ids, tokens = None, 0, [], []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
                (shard, first, len(ids), stride, ids, b"".join(tokens)), schema, strict=True)], schema=schema)

        for part in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            for at, doc_id, data in zip(*(part.column(i).to_pylist() for i in range(3)), strict=True):
                if at // SHARD_SEQUENCES != shard:
                    if ids:
                        yield packed()
                    shard, first, ids, tokens = at // SHARD_SEQUENCES, at, [], []
                ids.append(doc_id)
                tokens.append(data)
        if ids:
            yield packed()

    shards = max(1, -(-total // SHARD_SEQUENCES))
    by_shard = F.floor(F.col("slot") / SHARD_SEQUENCES)
    return (placed.select("slot", "doc_id", "tokens").repartitionByRange(min(shards, 100_000), by_shard)
            .sortWithinPartitions("slot").mapInArrow(pack, out))


def sequences_from(shards: DataFrame, slot: int = 0) -> DataFrame:
    """(slot, doc_id, tokens) of stored shards from ``slot`` on; earlier shards are not read."""
    place = F.posexplode("doc_ids").alias("at", "doc_id")
    return (shards.filter(F.col("shard") >= slot // SHARD_SEQUENCES).select("first_slot", "stride", "tokens", place)
            .select((F.col("first_slot") + F.col("at")).alias("slot"), "doc_id",
                    F.expr("substring(tokens, cast(at * stride + 1 as int), cast(stride as int))").alias("tokens"))
            .filter(F.col("slot") >= slot))
