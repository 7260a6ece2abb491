"""Remove byte strings that also start in an earlier document.

A string of ``SPAN`` bytes is a suffix of some document, cut to that depth, so equal ones
meet when suffixes are sorted. Sorting every suffix of the corpus would move each text
many times over. Suffixes are therefore chosen and sorted in steps:

1. Each string has an anchor: its run of ``ANCHOR`` bytes with the least hash. Equal
   strings have equal anchors, and neighbouring strings mostly share theirs. Blocks of
   documents send the hashes of their anchors and learn which occur elsewhere.
2. Only around those, the bytes that share an anchor are sent, once for each block, to
   the task that sorts everything with that anchor.
3. There, what is equal as a whole is settled at once. The suffixes of the rest are
   sorted deep-shallow: a multikey sort on words of eight bytes down to ``SHALLOW``
   bytes, then a blind trie for each group that still agrees.

Strings are judged on the input, and never cross documents. Null texts are empty. Ids
that are equal, or null, do not come before each other; null comes before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.blocks import KEYS, document_blocks, in_order, pack_keys, range_bits, unpack_keys
from orderlake.llm.documents import text_bytes

SPAN = 50
ANCHOR = 20
WINDOW = SPAN - ANCHOR + 1
SHALLOW = 24
# Texts are searched for anchors so many bytes at a time, to keep arrays small.
SLICE_BYTES = 1 << 18

_FOUND = "block int, range int, n long, found binary"
_UNITS = "range int, block int, n long, data binary"
_VERDICTS = "block int, starts binary, repeated binary"
_BYTE_HASH = np.random.default_rng(50).integers(0, 2**63, 256, dtype=np.uint64)  # any fixed table will do


def _least(values: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least value in each run of ``width`` values, and its (leftmost) place."""
    def merge(v, p, w, q):
        left = v <= w
        return np.where(left, v, w), np.where(left, p, q)

    size = 1
    while 2 * size <= width:
        values, places = merge(values[:-size], places[:-size], values[size:], places[size:])
        size *= 2
    rest = width - size
    return merge(values[:-rest], places[:-rest], values[rest:], places[rest:]) if rest else (values, places)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    powers, width, base = {1: _BYTE_HASH[data]}, 1, 0x9E3779B97F4A7C15
    while 2 * width <= ANCHOR:
        half = powers[width]
        powers[2 * width] = half[:-width] * np.uint64(pow(base, width, 2**64)) + half[width:]
        width *= 2
    out, done = powers[width], width
    for size in sorted(powers, reverse=True):
        if done + size <= ANCHOR:
            rest = powers[size][done:]
            out = out[:len(rest)] * np.uint64(pow(base, size, 2**64)) + rest
            done += size
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _spread(least: np.ndarray) -> np.ndarray:
    """Other hashes for least ones, which are all low, so that ranges of them get equal shares."""
    mixed = least * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: document, first string's start, number of strings, anchor's hash."""
    found: list[tuple] = []
    for i, text in enumerate(texts):
        for begin in range(0, max(len(text) - SPAN + 1, 0), SLICE_BYTES):
            data = np.frombuffer(text, np.uint8)[begin:begin + SLICE_BYTES + SPAN - 1]
            hashes = _anchor_hashes(data)
            least, place = _least(hashes, np.arange(len(hashes), dtype=np.int32), WINDOW)
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            found.append((np.full(len(first), i), first + begin, np.diff(first, append=len(place)), _spread(least[first])))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _ranks(ids: list) -> np.ndarray:
    """Places of a block's ids in order; equal ids have equal ranks."""
    return np.cumsum([i > 0 and ids[i] != ids[i - 1] for i in range(len(ids))], dtype=np.int64)


def _document_range(anchor: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor the place of its hash among the distinct ones, and by those the first and last document."""
    distinct, _, inverse = np.unique(anchor, return_index=True, return_inverse=True)
    low, high = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), -1)
    np.minimum.at(low, inverse, rank)
    np.maximum.at(high, inverse, rank)
    return inverse, low, high


def _elsewhere(rows: pa.Table) -> pa.Table:
    """For the anchors of one range from all blocks: which ones another block has, too."""
    keys, row = unpack_keys(rows)
    _, _, inverse, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    shared = times[inverse] > 1
    ends = np.cumsum(np.bincount(row, minlength=rows.num_rows))
    parts = [shared[a:b] for a, b in zip(np.append(0, ends[:-1]), ends)]
    return pa.table({"block": rows.column("block"), "range": rows.column("range"),
                     "n": pa.array([len(p) for p in parts], pa.int64()),
                     "found": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def blind_trie(suffixes: list[bytes], depth: int) -> list[list[int]]:
    """Groups of equal strings, in order, among ``suffixes`` that agree up to ``depth``.

    A node holds the first place at which its strings differ and a branch for each byte
    there; the bytes between are not looked at on the way down, but once at the leaf.
    """
    root: list = [suffixes[0], [0]]  # a leaf: its string and who has it
    for i, new in enumerate(suffixes[1:], 1):
        node = root
        while len(node) == 3:  # a branch: place, children by byte, any string below
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        old = node[0]
        if old == new:
            node[1].append(i)
            continue
        place = next(at for at in range(depth, len(new)) if old[at] != new[at])
        node = root
        while len(node) == 3 and node[0] < place:
            node = node[1][new[node[0]]]
        if len(node) == 3 and node[0] == place:
            node[1][new[place]] = [new, [i]]
        else:
            node[:] = [place, {old[place]: list(node), new[place]: [new, [i]]}, None]

    def leaves(node: list) -> Iterator[list[int]]:
        if len(node) == 2:
            yield node[1]
        else:
            for byte in sorted(node[1]):
                yield from leaves(node[1][byte])

    return list(leaves(root))


def deep_shallow(data: bytes, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Sort the strings of ``SPAN`` bytes at ``starts``; yields each group of equal ones with over one member."""
    text = np.frombuffer(data, np.uint8)
    group, members = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        # Only the words looked at are built: one for every byte would take eight times the text.
        at, word = starts[members] + depth, np.zeros(len(members), np.uint64)
        for i in range(8):
            word = word << np.uint64(8) | text[at + i]
        order = np.lexsort((word, group))
        members, group, word = members[order], group[order], word[order]
        new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))[:len(members)]
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1  # single strings are in their place
        members, group = members[several], group[several]
    for own in np.split(members, np.flatnonzero(np.diff(group)) + 1):
        if len(own):
            for equal in blind_trie([data[s:s + SPAN] for s in starts[own].tolist()], SHALLOW):
                if len(equal) > 1:
                    yield own[equal]


def _sort_units(rows: pa.Table) -> pa.Table:
    """For the units of one range of anchors: which of their strings start in an earlier document."""
    owner, starts, order, counts, anchors, strings = [], [], [], [], [], []
    for block, n, data in zip(*(rows.column(c).to_pylist() for c in ("block", "n", "data")), strict=True):
        raw = zstandard.ZstdDecompressor().decompress(data)
        head = np.frombuffer(raw, np.uint64, 3 * n).reshape(3, n)
        ends = np.cumsum(head[2] & np.uint64(0xFF)).astype(np.int64) + 24 * n + (SPAN - 1) * np.arange(1, n + 1)
        strings += [raw[a:b] for a, b in zip(np.append(24 * n, ends[:-1]).tolist(), ends.tolist())]
        starts.append(head[2] >> np.uint64(8))
        counts.append((head[2] & np.uint64(0xFF)).astype(np.int64))
        order.append((np.uint64(block) << np.uint64(32)) | head[1])
        anchors.append(head[0])
        owner += [block] * n
    starts, counts, order, anchors = map(np.concatenate, (starts, counts, order, anchors))
    # Equal as a whole: all but those in the first document are repeated throughout.
    known: dict[bytes, int] = {}
    same = np.array([known.setdefault(s, i) for i, s in enumerate(strings)])
    first = np.full(len(strings), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(first, same, order)
    repeated = np.where(order > first[same], (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1), np.uint64(0))
    # Where different bytes share an anchor, their single strings are sorted.
    distinct = np.flatnonzero(same == np.arange(len(strings)))
    _, _, inverse, times = np.unique(anchors[distinct], return_index=True, return_inverse=True, return_counts=True)
    mixed = distinct[times[inverse] > 1]
    if len(mixed):
        data = b"".join([strings[i] for i in mixed.tolist()])
        offset = np.cumsum(counts[mixed] + SPAN - 1) - counts[mixed] - SPAN + 1
        unit = np.repeat(np.arange(len(mixed)), counts[mixed])
        at = np.arange(len(unit)) - np.repeat(np.cumsum(counts[mixed]) - counts[mixed], counts[mixed])
        later = np.zeros(len(strings), np.uint64)
        for equal in deep_shallow(data, offset[unit] + at):
            own = mixed[unit[equal]]
            late = first[own] > first[own].min()
            np.bitwise_or.at(later, own[late], np.uint64(1) << at[equal][late].astype(np.uint64))
        repeated |= later[same]
    owner, found = np.array(owner), repeated > 0
    blocks = np.unique(owner[found])
    own = [np.flatnonzero(found & (owner == b)) for b in blocks]
    return pa.table({"block": pa.array(blocks, pa.int32()),
                     "starts": pa.array([starts[i].tobytes() for i in own], pa.binary()),
                     "repeated": pa.array([repeated[i].tobytes() for i in own], pa.binary())})


def _shared_units(own: pa.Table, found: pa.Table, bits: int) -> pa.Table:
    """Bytes around anchors that occur in another document, once for each wording, packed by range."""
    ids, texts = in_order(own)
    rank, base = _ranks(ids), np.cumsum([0, *map(len, texts)])
    doc, start, count, anchor = units(texts)
    inverse, low, high = _document_range(anchor, rank[doc])
    rows = sorted(found.to_pylist(), key=lambda r: r["range"])
    shared = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(r["found"], np.uint8), count=r["n"]).astype(bool) for r in rows)])
    # Also anchors of several documents of this block.
    chosen = np.flatnonzero((shared | (low < high))[inverse])
    first: dict[bytes, int] = {}
    for i, d, s, n in zip(chosen.tolist(), doc[chosen].tolist(), start[chosen].tolist(), count[chosen].tolist()):
        first.setdefault(texts[d][s:s + n + SPAN - 1], i)
    strings, chosen = list(first), np.fromiter(first.values(), np.int64, len(first))
    # Ranges of anchors, so that equal anchors meet in one task.
    ranges = (anchor[chosen] >> np.uint64(64 - bits)).astype(np.int64)
    head = np.stack([anchor[chosen], rank[doc[chosen]].astype(np.uint64),
                     (base[doc[chosen]] + start[chosen]).astype(np.uint64) << np.uint64(8) | count[chosen].astype(np.uint64)])
    order = np.argsort(ranges, kind="stable")
    zstd, out = zstandard.ZstdCompressor(level=1), []
    for part in np.split(order, np.flatnonzero(np.diff(ranges[order])) + 1):
        if len(part):
            data = np.ascontiguousarray(head[:, part]).tobytes() + b"".join([strings[i] for i in part.tolist()])
            out.append((int(ranges[part[0]]), len(part), zstd.compress(data)))
    return pa.table({"range": pa.array([r for r, _, _ in out], pa.int32()),
                     "block": pa.array([own.column("block")[0].as_py() if own.num_rows else 0] * len(out), pa.int32()),
                     "n": pa.array([n for _, n, _ in out], pa.int64()), "data": pa.array([d for *_, d in out], pa.binary())})


def _repeated_spans(texts: list[bytes], rank: np.ndarray, verdicts: pa.Table) -> list[np.ndarray]:
    """For each text a mask of the bytes to remove."""
    base = np.cumsum([0, *map(len, texts)])
    doc, start, count, anchor = units(texts)
    starts = np.frombuffer(b"".join(verdicts.column("starts").to_pylist()), np.uint64)
    repeated = dict(zip(starts.tolist(), np.frombuffer(b"".join(verdicts.column("repeated").to_pylist()), np.uint64).tolist()))
    # Only strings whose anchor has a verdict or is in several documents can be repeated.
    inverse, low, high = _document_range(anchor, rank[doc])
    concerned = low < high
    concerned[inverse[np.isin(base[doc] + start, starts.astype(np.int64))]] = True
    doc, start, count = (a[concerned[inverse]] for a in (doc, start, count))
    change = np.zeros(int(base[-1]) + 1, np.int32)
    first: dict[bytes, tuple[int, int]] = {}
    runs = []
    for r, d, s, n, at in zip(rank[doc].tolist(), doc.tolist(), start.tolist(), count.tolist(), (base[doc] + start).tolist()):
        # What was sent is the first copy in the block; later documents repeat it throughout.
        earliest, sent = first.setdefault(texts[d][s:s + n + SPAN - 1], (r, at))
        bits = (1 << n) - 1 if earliest < r else repeated.get(sent, 0)
        while bits:
            skip = (bits & -bits).bit_length() - 1
            length = (~(bits >> skip) & (bits >> skip) + 1).bit_length() - 1
            runs.append((at + skip, at + skip + length + SPAN - 1))
            bits &= ~(((1 << length) - 1) << skip)
    if runs:
        begins, ends = np.array(runs).T
        np.add.at(change, begins, 1)
        np.add.at(change, ends, -1)
    covered = np.cumsum(change)[:-1] > 0
    return [covered[a:b] for a, b in zip(base[:-1], base[1:])]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept (the bytes left)."""
    bits = range_bits(text_bytes(docs))
    blocks = document_blocks(docs)
    out = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                             "n_spans long, kept_sha256 string, kept binary")
    schema = to_arrow_schema(out)

    def anchors(own: pa.Table) -> pa.Table:
        return pack_keys(own.column("block")[0].as_py(), np.unique(units(in_order(own)[1])[3], return_index=True)[0], bits)

    def remove(own: pa.Table, verdicts: pa.Table) -> pa.Table:
        ids, texts = in_order(own)
        rows = []
        for doc_id, text, gone in zip(ids, texts, _repeated_spans(texts, _ranks(ids), verdicts), strict=True):
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    by_block = blocks.groupBy("block")
    found = by_block.applyInArrow(anchors, KEYS).groupBy("range").applyInArrow(_elsewhere, _FOUND)
    shared = by_block.cogroup(found.groupBy("block")).applyInArrow(lambda own, keys: _shared_units(own, keys, bits), _UNITS)
    verdicts = shared.groupBy("range").applyInArrow(_sort_units, _VERDICTS)
    return by_block.cogroup(verdicts.groupBy("block")).applyInArrow(remove, out)
