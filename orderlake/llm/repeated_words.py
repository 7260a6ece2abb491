"""Remove word sequences that occurred earlier in the corpus.

The corpus is seen as a de Bruijn graph of words: each run of ``SPAN`` words is an edge.

1. Each block of documents sends its distinct edges (64-bit hashes), and learns which of
   them occur in an earlier block, and in which one first.
2. Consecutive repeated edges of a document that come from the same block are compacted
   into one path, so a long repeated passage is one row.
3. Paths are joined to the block they come from and compared with its words there. Edges
   that only share a hash are sent back and count as new.
4. The words on the remaining edges are removed, and those on edges that repeat an
   earlier place of their own block.

Edges are judged on the input, so overlapping repeats do not hide each other. Null texts
have no words. Of rows with equal ids, or with null ids, the one with the lesser text
comes first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.blocks import KEYS, document_blocks, in_order, pack_keys, range_bits, unpack_keys
from orderlake.llm.documents import text_bytes

SPAN = 20

# For a block and a range of keys: a bit for each key (1: seen in an earlier block), and
# the first block of each seen key. Rows of range -1 hold keys in ``first`` that proved false.
_SEEN = "block int, range int, n long, seen binary, first binary"
_PATHS = "source int, block int, words string"


class Block:
    """The words of a block's documents, and the edges between them."""

    def __init__(self, texts: list[bytes]):
        split = [text.split() for text in texts]
        self.words = [word for own in split for word in own]
        self.ends = np.cumsum([len(own) for own in split])
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        starts = self.ends - [len(own) for own in split]
        lengths = np.maximum(self.ends - starts - SPAN + 1, 0)
        self.edges = np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        self.keys = edge_keys(hashed)[self.edges]


def edge_keys(hashed: np.ndarray) -> np.ndarray:
    """A hash of the ``SPAN`` words from each place on (places near the end hold less)."""
    out = np.zeros(len(hashed), np.uint64)
    for i in range(min(SPAN, len(hashed))):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out[:len(out) - i] += hashed[i:]
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def same_words(words: list[bytes], edges: np.ndarray, others: list[bytes], places: np.ndarray) -> np.ndarray:
    """For each edge of ``words``, whether ``others`` has the same words at the given place."""
    same = np.zeros(len(edges), bool)
    breaks = np.flatnonzero((np.diff(edges) != 1) | (np.diff(places) != 1)) + 1
    for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(edges)]):
        if a < b:
            start, place, size = int(edges[a]), int(places[a]), b - a + SPAN - 1
            if words[start:start + size] == others[place:place + size]:
                same[a:b] = True
            else:
                same[a:b] = [words[start + i:start + i + SPAN] == others[place + i:place + i + SPAN] for i in range(b - a)]
    return same


def _first_blocks(rows: pa.Table) -> pa.Table:
    """For the keys of one range from all blocks: which ones an earlier block has."""
    keys, row = unpack_keys(rows)
    blocks = rows.column("block").to_numpy()
    owner = blocks[row]
    order = np.lexsort((owner, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    first = np.empty(len(keys), np.int32)
    first[order] = owner[order][np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    seen = first < owner
    ends = np.cumsum(np.bincount(row, minlength=len(blocks)))
    parts = [slice(a, b) for a, b in zip(np.append(0, ends[:-1]), ends)]
    return pa.table({"block": rows.column("block"), "range": rows.column("range"),
                     "n": pa.array([p.stop - p.start for p in parts], pa.int64()),
                     "seen": pa.array([np.packbits(seen[p]).tobytes() for p in parts], pa.binary()),
                     "first": pa.array([first[p][seen[p]].tobytes() for p in parts], pa.binary())})


def _sources(block: Block, seen: pa.Table) -> np.ndarray:
    """For each edge the earlier block that has it first, or -1."""
    distinct, _, inverse = np.unique(block.keys, return_index=True, return_inverse=True)
    source = np.full(len(distinct), -1, np.int32)
    rows = sorted(seen.select(["range", "n", "seen", "first"]).to_pylist(), key=lambda r: r["range"])
    found = [np.unpackbits(np.frombuffer(r["seen"], np.uint8), count=r["n"]).astype(bool) for r in rows if r["range"] >= 0]
    if found:
        source[np.concatenate(found)] = np.frombuffer(b"".join(r["first"] for r in rows if r["range"] >= 0), np.int32)
    for row in rows:
        if row["range"] < 0:
            source[np.isin(distinct, np.frombuffer(row["first"], np.uint64))] = -1
    return source[inverse]


def _paths(own: pa.Table, seen: pa.Table) -> pa.Table:
    """The distinct paths of a block that lead through earlier blocks, with their words."""
    block = Block(in_order(own)[1])
    source = _sources(block, seen)
    same = (np.diff(block.edges) == 1) & (np.diff(source) == 0)
    starts = np.flatnonzero(np.append(True, ~same)[:len(source)])
    ends = np.append(starts[1:], len(source)) - 1
    found = {(int(source[a]), b" ".join(block.words[block.edges[a]:block.edges[b] + SPAN]))
             for a, b in zip(starts, ends) if source[a] >= 0}
    number = own.column("block")[0].as_py() if own.num_rows else 0
    return pa.table({"source": pa.array([s for s, _ in found], pa.int32()), "block": pa.array([number] * len(found), pa.int32()),
                     "words": pa.array([w.decode() for _, w in found], pa.string())})


def _false_edges(own: pa.Table, paths: pa.Table) -> pa.Table:
    """Edges of paths whose words this block, which they are said to come from, does not have."""
    wrong: dict[int, list[np.ndarray]] = {}
    if paths.num_rows:
        block = Block(in_order(own)[1])
        distinct, place = np.unique(block.keys, return_index=True)
        for target, words in zip(paths.column("block").to_pylist(), paths.column("words").to_pylist(), strict=True):
            path = Block([words.encode()])
            at = block.edges[place[np.minimum(np.searchsorted(distinct, path.keys), len(distinct) - 1)]]
            same = same_words(path.words, path.edges, block.words, at)
            if not same.all():
                wrong.setdefault(target, []).append(path.keys[~same])
    return pa.table({"block": pa.array(wrong, pa.int32()), "range": pa.array([-1] * len(wrong), pa.int32()),
                     "n": pa.array([0] * len(wrong), pa.int64()), "seen": pa.array([b""] * len(wrong), pa.binary()),
                     "first": pa.array([np.concatenate(k).tobytes() for k in wrong.values()], pa.binary())})


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by spaces), kept_text."""
    bits = range_bits(text_bytes(docs))
    blocks = document_blocks(docs)
    out = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, "
                             "kept_sha256 string, kept_text string")
    schema = to_arrow_schema(out)

    def edges(own: pa.Table) -> pa.Table:
        return pack_keys(own.column("block")[0].as_py(), np.unique(Block(in_order(own)[1]).keys, return_index=True)[0], bits)

    def remove(own: pa.Table, seen: pa.Table) -> pa.Table:
        ids, texts = in_order(own)
        block = Block(texts)
        _, first, inverse = np.unique(block.keys, return_index=True, return_inverse=True)
        # Within the block, an edge repeats an earlier one if all of its words are the same.
        earlier = first[inverse]
        repeated = earlier < np.arange(len(earlier))
        repeated[repeated] = same_words(block.words, block.edges[repeated], block.words, block.edges[earlier[repeated]])
        repeated |= _sources(block, seen) >= 0
        change = np.zeros(len(block.words) + 1, np.int64)
        change[block.edges[repeated]] += 1
        change[block.edges[repeated] + SPAN] -= 1
        kept = np.cumsum(change)[:-1] == 0
        rows, start = [], 0
        for doc_id, end in zip(ids, block.ends.tolist()):
            left = [block.words[i] for i in (start + np.flatnonzero(kept[start:end])).tolist()]
            text = b" ".join(left)
            rows.append((doc_id, end - start, end - start - len(left), hashlib.sha256(text).hexdigest(), text.decode()))
            start = end
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    by_block = blocks.groupBy("block")
    seen = by_block.applyInArrow(edges, KEYS).groupBy("range").applyInArrow(_first_blocks, _SEEN)
    paths = by_block.cogroup(seen.groupBy("block")).applyInArrow(_paths, _PATHS)
    false = by_block.cogroup(paths.groupBy("source")).applyInArrow(_false_edges, _SEEN)
    return by_block.cogroup(seen.unionByName(false).groupBy("block")).applyInArrow(remove, out)
