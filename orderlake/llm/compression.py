"""Quality rules from how well a text compresses.

Repetitive text shrinks to almost nothing, and encoded or random text hardly shrinks.
The zstandard ratio (compressed size over size) of ordinary prose lies between, and
falls slowly with length, so the accepted band depends on the number of bytes. The
whole text is judged, and so is each fixed-size chunk, which finds long documents that
are spoilt only in part.

Every row is judged by its own text alone. A null text counts as empty; an empty or
short text fails the minimum of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame

from orderlake.llm.documents import BLANKS, keep_documents, map_documents

# (up to so many bytes, lowest ratio, highest ratio) accepted. Short texts carry the
# frame's overhead and little to repeat, so their bands are wide.
BANDS = ((128, 0.0, 9.0), (512, 0.28, 1.0), (2_048, 0.20, 0.90), (16_384, 0.15, 0.80), (float("inf"), 0.10, 0.75))
CHUNK_BYTES = 4_096
# A text fails when more than this share of its chunks lies outside the band.
MAX_BAD_CHUNKS = 0.5
LEVEL = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, ratio double, n_chunks long, n_bad_chunks long")


def in_band(size: int, compressed: int) -> bool:
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low * size <= compressed <= high * size


def repeated_words(words: list) -> int:
    """Words inside a window of three words that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(texts: Iterable[str | None]) -> Iterator[tuple]:
    """For each text the values of ``SCHEMA``."""
    zstd = zstandard.ZstdCompressor(level=LEVEL)
    for text in texts:
        text = text or ""
        raw = text.encode()
        words = raw.split()
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
        whole = len(zstd.compress(raw))
        # The rest after the last full chunk is too short to judge against a chunk's band.
        chunks = [raw[i:i + CHUNK_BYTES] for i in range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
        bad = sum(not in_band(CHUNK_BYTES, len(zstd.compress(c))) for c in chunks)
        kept = not failed and in_band(len(raw), whole) and bad <= MAX_BAD_CHUNKS * len(chunks)
        yield (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
               repeats, failed, kept, whole / len(raw) if raw else None, len(chunks), bad)


def compression_quality(docs: DataFrame) -> DataFrame:
    """Per document: counts of words, symbols and repeats, compression figures, and the verdict ``kept``."""
    return map_documents(docs, measure, SCHEMA)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    verdict = SCHEMA.split(", ").index("kept boolean")
    return keep_documents(docs, lambda text: next(measure([text]))[verdict])
