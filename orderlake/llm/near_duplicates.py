"""Group documents whose sets of word shingles are nearly the same.

1. Each distinct set of shingles gets a similarity sketch. In round i every shingle is
   thrown into one of ``COORDINATES`` bins with a value in i..i+1, and each bin keeps its
   least value; after the random rounds, round by round every shingle is thrown into one
   given bin, so all coordinates fill. Two sketches agree at a coordinate with the
   probability of the sets' similarity, about independently, after a few rounds instead
   of one hash function for each coordinate.
2. Sketches that agree in a band of ``BAND_ROWS`` coordinates are candidates. Candidates
   are joined to clusters through the least id of each band, never as pairs.
3. Within a cluster every link is decided on the full sets of shingles.

With 32 bands of 5 coordinates a pair at a similarity of 0.85 is missed with a
probability of 1e-8, at 0.8 of 3e-6.

Exact copies (of the set) count once in all steps and join their group at the end, so
thousands of copies cost no more than one. Documents without words are linked with
nothing. Rows with equal ids are one document if their texts are equal, too; of rows
with a null id none links to another, and each forms a group of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.documents import map_documents
from orderlake.session import ensure_checkpoint_dir

BANDS = 32
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
# Clusters whose distinct sets hold more shingles are compared in tiles, two tiles to a task.
TILE_SHINGLES = 4_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None, words: int) -> set[bytes]:
    """Distinct runs of ``words`` words, ASCII letters in lower case; of fewer words, the whole sequence."""
    own = (text or "").encode().translate(_LOWER).split()
    if 0 < len(own) < words:
        return {b" ".join(own)}
    return set(map(b" ".join, zip(*(own[i:] for i in range(words)))))


def hashes(found: set[bytes]) -> np.ndarray:
    """A 64-bit hash of each shingle, sorted."""
    import xxhash

    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The similarity sketch of a set of hashes: for each coordinate the least round and value thrown into it."""
    bins = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * COORDINATES):
        mixed = (elements ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        value = np.uint64(turn << 48) | (mixed >> np.uint64(16))
        if turn < COORDINATES:
            own = (mixed & np.uint64(0xFFFF)) * np.uint64(COORDINATES) >> np.uint64(16)
            np.minimum.at(bins, own.astype(np.intp), value)
        else:
            bins[turn - COORDINATES] = min(bins[turn - COORDINATES], value.min())
        if bins.max() != np.iinfo(np.uint64).max:
            break
    return bins


def band_keys(elements: np.ndarray) -> list[int]:
    """One 64-bit key for each band of the sketch; keys of different bands differ."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in sketch(elements).reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64).tolist()


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set it is linked with, directly or through others.

    Two sets are linked when 100 * shared >= percent * united. Each set is held as its
    difference from what most sets contain. Sets that differ little from that are all
    linked with the one that differs least, so the others alone need a closer look, and
    only against sets with a difference in common.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements, element = np.unique(np.concatenate(sets), return_inverse=True)
    usual = np.flatnonzero(np.bincount(element) * 2 > len(sets))
    is_usual = np.zeros(len(elements), bool)
    is_usual[usual] = True
    has = np.zeros((len(sets), len(usual)), bool)
    kept = is_usual[element]
    has[owner[kept], np.searchsorted(usual, element[kept])] = True
    lacks, lacked = np.nonzero(~has)
    # Differences: elements beyond the usual ones, and usual ones that are lacking.
    who = np.concatenate([owner[~kept], lacks])
    what = np.concatenate([element[~kept], usual[lacked]])
    # With s = elements in just one of two sets, they are linked if
    # (100 + percent) * s <= (100 - percent) * (sum of sizes), and s = d1 + d2 - 2 * common.
    excess = (100 + percent) * np.bincount(who, minlength=len(sets)) - (100 - percent) * sizes
    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    def join(i: int, j: int) -> None:
        a, b = sorted((find(i), find(j)))
        root[b] = a

    hub = int(np.argmin(excess))
    near = excess + excess[hub] <= 0
    near[hub] = False
    for i in np.flatnonzero(near):
        join(hub, int(i))
    near[hub] = True
    order = np.argsort(what, kind="stable")
    who_by, first = who[order], np.searchsorted(what[order], np.arange(len(elements) + 1))
    by_set = np.argsort(who, kind="stable")
    what_of, start = what[by_set], np.searchsorted(who[by_set], np.arange(len(sets) + 1))
    for i in np.flatnonzero(~near):
        own = what_of[start[i]:start[i + 1]]
        sharing = [who_by[first[e]:first[e + 1]] for e in own]
        common = np.bincount(np.concatenate(sharing), minlength=len(sets)) if sharing else np.zeros(len(sets), np.int64)
        for j in np.flatnonzero(excess + excess[i] <= 2 * (100 + percent) * common):
            if j != i:
                join(int(i), int(j))
    return np.array([find(i) for i in range(len(sets))])


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when they share at least ``percent`` percent of their united
    shingles of ``words`` words. ``component_id`` is the least id that links lead to, and
    ``kept`` marks the document of that id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketches(texts: Iterable[str | None]) -> Iterator[tuple]:
        for text in texts:
            own = hashes(shingles(text, words))
            yield len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None, band_keys(own) if len(own) else []

    # Few bytes a document: cut the lineage here, so the texts are sketched once.
    sketched = map_documents(docs, sketches, "n_shingles long, same binary, bands array<long>").checkpoint()
    linkable = sketched.filter("doc_id is not null and same is not null")
    distinct = linkable.groupBy("same").agg(F.min("doc_id").alias("first"), F.min("bands").alias("bands"), F.min("n_shingles").alias("size"))
    banded = distinct.select("first", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least < most")
    # In each band all sets meet at the least id.
    meetings = (banded.join(least.select("band", "least"), "band").filter("first > least")
                .select(F.col("least").alias("a"), F.col("first").alias("b")))
    clusters = connected_components(meetings).join(distinct.select(F.col("first").alias("node"), "size"), "node")
    compared = _compare_clusters(docs, clusters, words, percent, kind)
    groups = connected_components(compared)
    first = distinct.select("same", "first").join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
    named = first.select("same", F.coalesce("component", "first").alias("component"))
    return (sketched.drop("bands").join(named, "same", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _compare_clusters(docs: DataFrame, clusters: DataFrame, words: int, percent: int, kind: str) -> DataFrame:
    """Links (a, b) that connect just what is similar within clusters of candidates."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum("size") / TILE_SHINGLES).cast("int").alias("tiles"))
    # A large cluster is cut into tiles; a set goes to each task that compares its tile with another.
    placed = (clusters.join(sizes, "component")
              .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
              .select("node", "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    texts = (docs.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("node"))
             .select("component", "low", "high", "doc_id", "text"))

    def links(group: pa.Table) -> pa.Table:
        ids, texts = group.column("doc_id").to_pylist(), group.column("text").to_pylist()
        root = link_sets([hashes(shingles(text, words)) for text in texts], percent) if len(ids) > 1 else np.zeros(1, int)
        pairs = [(ids[r], ids[i]) for i, r in enumerate(root) if ids[r] != ids[i]]
        field = group.schema.field("doc_id").type
        return pa.table({"a": pa.array([a for a, _ in pairs], field), "b": pa.array([b for _, b in pairs], field)})

    return texts.groupBy("component", "low", "high").applyInArrow(links, f"a {kind}, b {kind}")


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the first of their group."""
    dropped = near_duplicate_groups(docs, words, percent).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
