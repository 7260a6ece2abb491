"""Find benchmark passages in documents, also when a few characters were edited.

By the q-gram lemma, a passage of L characters that occurs with at most k edits shares at
least L - q + 1 - q*k of its q-grams with the document, all on diagonals (place in the
document minus place in the passage) at most k apart. Shared q-grams are counted in
overlapping bands of diagonals; a region that reaches the bound is aligned within its
band, and reported if it needs no more than k edits.

ASCII letters are compared in lower case, and each blank or control character as a space.
Documents without text and passages under ``MIN_CHARS`` match nothing. Passages with a
null id are reported with that null id; equal passages are each reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import keep_documents, map_documents

Q = 10
MAX_EDIT_RATE = 0.06
MIN_CHARS = 40
# The benchmark is the stated query set. It is read in blocks of so many characters, each
# small enough to go to every task, and the documents are searched once for each block.
BLOCK_CHARS = 4_000_000

_BITS = 22  # of the table that rules out most q-grams


def code_points(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = codes + ((codes - np.uint32(65) < 26) * np.uint32(32))
    return np.maximum(codes, np.uint32(32), out=codes)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` characters from each place on."""
    out, width, base = codes * np.uint32(0x9E3779B1), 1, 0x01000193
    parts, start = None, 0
    for bit in range(Q.bit_length()):
        if Q >> bit & 1:  # out covers 2**bit characters: append them to what is gathered
            shifted = out[start:]
            parts = shifted if parts is None else parts[:len(shifted)] * np.uint32(pow(base, width, 2**32)) + shifted
            start += width
        n = len(out) - width
        if n <= 0:
            break
        out = out[:n] * np.uint32(pow(base, width, 2**32)) + out[width:]
        width *= 2
    n = max(0, len(codes) - Q + 1)
    return np.zeros(0, np.uint32) if parts is None or n == 0 else parts[:n]


@dataclass
class Passages:
    """An index of the q-grams of some benchmark passages."""

    ids: list
    codes: list[np.ndarray]
    budget: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Passages:
        rows = [(i, code_points(text)) for i, text in rows if text and len(text) >= MIN_CHARS]
        codes = [c for _, c in rows]
        lengths = np.array([len(c) for c in codes], np.int64)
        budget = (lengths * MAX_EDIT_RATE).astype(np.int64)
        hashes = [gram_hashes(c) for c in codes]
        everything = np.concatenate([np.zeros(0, np.uint32), *hashes])
        order = np.argsort(everything, kind="stable")
        grams, first = np.unique(everything[order], return_index=True)
        item = np.repeat(np.arange(len(codes)), [len(h) for h in hashes])[order]
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        table = np.zeros(1 << _BITS, bool)
        table[grams >> np.uint32(32 - _BITS)] = True
        return cls([i for i, _ in rows], codes, budget, lengths - Q + 1 - Q * budget, grams,
                   np.append(first, len(everything)), item, place, table)

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, lowest and highest diagonal) of regions that share enough q-grams."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.table[hashes >> np.uint32(32 - _BITS)])
        if not len(self.grams) or len(at) < self.needed.min():
            return
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[gram] == hashes[at]
        at, gram = at[same], gram[same]
        times = self.first[gram + 1] - self.first[gram]
        total = int(times.sum())
        if total < self.needed.min():
            return
        # Every occurrence of each shared gram in the passages.
        own = np.arange(total) + np.repeat(self.first[gram] - (np.cumsum(times) - times), times)
        item = self.item[own]
        diagonal = np.repeat(at, times) - self.place[own] + len(self.place)
        width = self.budget[item] + 1
        span = (len(codes) + 2 * len(self.place)) // int(width.min()) + 2
        band, shared = np.unique(item * span + diagonal // width, return_counts=True)
        # A run of diagonals no wider than a band lies in one band or in two neighbours.
        both = shared + np.where(np.append(band[1:] == band[:-1] + 1, False), np.append(shared[1:], 0), 0)
        before = np.append(False, band[1:] == band[:-1] + 1)
        last = 0
        for i in np.flatnonzero(both >= self.needed[band // span]):
            item_, low = int(band[i] // span), int(band[i] % span)
            if before[i] and last == band[i] - 1 and both[i] == shared[i]:
                continue  # all within the region just reported
            last = band[i]
            width_ = int(self.budget[item_]) + 1
            yield item_, low * width_ - len(self.place), (low + 2) * width_ - 1 - len(self.place)

    def find(self, text: str) -> list[dict]:
        if len(text) < MIN_CHARS:
            return []
        codes, found = code_points(text), {}
        for item, low, high in self.regions(codes):
            hit = align(self.codes[item], codes, low, high, int(self.budget[item]))
            if hit and (item, hit[1]) not in found:
                found[item, hit[1]] = {"item_id": self.ids[item], "start": hit[0], "end": hit[1], "edits": hit[2]}
        return list(found.values())


def align(passage: np.ndarray, codes: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the passage's best occurrence between two diagonals, if within ``budget``."""
    low, high = low - budget, high + budget
    diagonals = np.arange(low, high + 1)
    region = np.full(len(passage) + len(diagonals), 0xFFFFFFFF, np.uint32)  # outside the document: equal to nothing
    start, end = max(low, 0), min(low + len(region), len(codes))
    if end > start:
        region[start - low:end - low] = codes[start:end]
        exact = codes[start:end].tobytes().find(passage.tobytes())
        if exact >= 0 and exact % 4 == 0:
            return start + exact // 4, start + exact // 4 + len(passage), 0
    steps = np.arange(len(diagonals))
    # cost holds edits * size + start diagonal, so that the least cost also tells where it began.
    size = len(diagonals)
    cost = steps.astype(np.int64)
    for i, c in enumerate(passage):
        new = cost + np.where(region[i:i + size] == c, 0, size)
        new[:-1] = np.minimum(new[:-1], cost[1:] + size)  # a character of the passage is missing
        cost = np.minimum.accumulate(new - steps * size) + steps * size  # extra characters in the document
    best = int(np.argmin(cost))
    edits, began = divmod(int(cost[best]), size)
    if edits > budget:
        return None
    return max(0, int(diagonals[began])), min(len(codes), int(diagonals[best]) + len(passage)), edits


def passage_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[Passages]:
    """Indexes of the benchmark's passages, each of a bounded number of characters."""
    rows, size = [], 0
    for row in benchmark.select(item_id, text).toLocalIterator():
        if rows and size + len(row[1] or "") > BLOCK_CHARS:
            yield Passages.of(rows)
            rows, size = [], 0
        rows.append((row[0], row[1]))
        size += len(row[1] or "")
    yield Passages.of(rows)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark passage in a document: doc_id, item_id, start, end, edits."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for passages in passage_blocks(benchmark):
        def search(texts: Iterable[str | None], passages: Passages = passages) -> Iterator[tuple]:
            for text in texts:
                yield (passages.find(text or ""),)

        hits = map_documents(docs, search, f"hits array<struct<item_id: {kind}, start: long, end: long, edits: long>>")
        hits = hits.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark passage occurs."""
    for passages in passage_blocks(benchmark):
        docs = keep_documents(docs, lambda text, passages=passages: not passages.find(text or ""))
    return docs
