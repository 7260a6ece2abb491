"""Byte-pair encoding and decoding as streams with constant memory.

Encoding. A sequence of tokens is what the merges make of its bytes exactly when every
two neighbours are: no merge across their border would have come before the merges that
built them. So text is covered from left to right by the longest token that fits the one
before, stepping back where nothing fits. Later bytes can change only the last few
tokens. How far back a change can reach is computed from the merge list: it passes from
a rule to one of lower priority that wanted the same token, so it ends after the longest
such chain. Tokens further back than that are emitted and forgotten.

Text is first split into words the way byte-level vocabularies do, and results are kept
for frequent words in caches of bounded size.

Decoding joins token bytes and turns them into text as they arrive, holding back at
most the bytes of one unfinished character; malformed bytes become U+FFFD.

Null texts are encoded as empty ones. Every row is handled by itself.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame

from orderlake.llm.documents import map_documents

# Words kept in each generation of a cache. A full generation replaces the one before, from
# which words still in use are taken over.
CACHED_WORDS = 250_000

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD_GAP = re.compile(f" (?=[^{_SPACE}])")


@cache
def word_pattern() -> re.Pattern:
    """How byte-level vocabularies split text, with letters and numbers by Unicode category."""
    classes: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        ranges = classes.get(unicodedata.category(chr(code))[0])
        if ranges is not None:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges) for ranges in classes.values())
    return re.compile(f" ?[{letters}]+| ?[{numbers}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}{letters}{numbers}]+"
                      f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary (JSON of the ``tokenizers`` library)."""

    def __init__(self, file: bytes):
        data = json.loads(file)
        # Vocabulary files spell each byte as a printable character: itself where it is
        # one in Latin-1, else the next free character from U+0100 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        spelled = {chr(b): b for b in printable}
        spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = {i: bytes(map(spelled.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        # Every beginning of a token: its id, or -1 where it is no token itself.
        self.begins: dict[bytes, int] = {}
        for token, i in self.id_of.items():
            for end in range(1, len(token)):
                self.begins.setdefault(token[:end], -1)
            self.begins[token] = i
        # The longest token that a token begins with, besides itself.
        self.shorter = {i: next((self.id_of[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.id_of), -1)
                        for t, i in self.id_of.items()}
        self.size = {i: len(t) for i, t in self.bytes_of.items()}
        self.longest = max(map(len, self.id_of))
        self.made: dict[int, bool] = {}

    def lookahead(self) -> int:
        """Bytes after a token's end that can still change it, at most.

        A later byte undoes a merge only by taking its right part first, with a rule of
        higher priority. That frees the left part for a rule of lower priority in which
        it is the right part, and so on. Rules are visited from the lowest priority, so
        the longest chain from each is known when it is needed.
        """
        freed: dict[int, int] = {}
        most = 0
        for (left, right), _ in sorted(self.rank.items(), key=lambda x: -x[1]):
            reach = len(self.bytes_of[left]) + freed.get(left, 0)
            freed[right] = max(freed.get(right, 0), reach)
            most = max(most, reach)
        return most + self.longest

    def spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens on one edge of ``token`` while it is built, each with the rank of the merge that takes it."""
        found, taken = [], float("inf")
        while True:
            found.append((token, taken))
            if token not in self.parts:
                return found
            taken, *parts = self.parts[token]
            token = parts[side]

    def together(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay as they are when their bytes are encoded together."""
        rank = self.rank
        rights = self.spine(right, 0)
        for a, a_taken in self.spine(left, 1):
            for b, b_taken in rights:
                merged = rank.get((a, b))
                # Of equal merges the leftmost comes first.
                if merged is not None and merged < a_taken and merged <= b_taken:
                    return False
        return True


class Encoder:
    """Encodes a stream of bytes; each call emits the tokens that no later byte can change."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.wait = vocabulary.lookahead()
        self.pairs: dict[tuple[int, int], bool] = {}
        self._start()

    def _start(self) -> None:
        self.pending = b""
        self.at = 0  # place in pending up to which path covers it
        self.path: list[int] = [-1]  # the last token emitted (-1: none), then those that may still change
        self.dead: set[int] = set()  # places from which no token can go on

    def _advance(self, until: int) -> None:
        """Cover pending up to ``until``: the longest token first, stepping back where none fits."""
        begins, shorter, size, pairs = self.v.begins, self.v.shorter, self.v.size, self.pairs
        pending, path, dead, at = self.pending, self.path, self.dead, self.at
        while at < until:
            token, end = -1, at + 1
            while (found := begins.get(pending[at:end])) is not None:
                if found >= 0:
                    token = found
                if end == len(pending):
                    break
                end += 1
            while True:
                while token >= 0:
                    if at + size[token] not in dead:
                        pair = path[-1], token
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = self._fits(*pair)
                        if fits:
                            break
                    token = shorter[token]
                if token >= 0:
                    break
                if len(path) == 1:
                    raise ValueError("the vocabulary lacks single bytes, or its merges are not in order")
                dead.add(at)
                token = path.pop()
                at -= size[token]
                token = shorter[token]
            path.append(token)
            at += size[token]
        self.at = at

    def _fits(self, left: int, token: int) -> bool:
        made = self.v.made.get(token)
        if made is None:  # some vocabularies list tokens that their own merges never make
            made = self.v.made[token] = merge_all(self.v, self.v.bytes_of[token]) == [token]
        if len(self.pairs) >= 2 * CACHED_WORDS:
            self.pairs.clear()
        fits = self.pairs[left, token] = made and (left < 0 or self.v.together(left, token))
        return fits

    def push(self, data: bytes) -> list[int]:
        out: list[int] = []
        for start in range(0, len(data), self.wait):
            self.pending += data[start:start + self.wait]
            # The last bytes may begin a longer token than what is there now.
            self._advance(len(self.pending) - self.v.longest)
            cut, stable = 0, 1
            while stable < len(self.path) and cut + self.v.size[self.path[stable]] <= self.at - self.wait:
                cut += self.v.size[self.path[stable]]
                stable += 1
            if stable > 1:
                out += self.path[1:stable]
                self.path = self.path[stable - 1:]
                self.pending, self.at = self.pending[cut:], self.at - cut
                self.dead = {place - cut for place in self.dead if place > cut}
        return out

    def finish(self) -> list[int]:
        self._advance(len(self.pending))
        out = self.path[1:]
        self._start()
        return out

    def encode(self, data: bytes) -> list[int]:
        """The tokens of a whole word."""
        if len(data) > self.wait:
            return self.push(data) + self.finish()
        self.pending = data
        return self.finish()


def merge_all(vocabulary: Vocabulary, data: bytes) -> list[int]:
    """Apply the merges to ``data`` in order of priority. Slow; for single tokens."""
    tokens = [vocabulary.id_of[data[i:i + 1]] for i in range(len(data))]
    while len(tokens) > 1:
        rank, at = min((vocabulary.rank.get(pair, float("inf")), i) for i, pair in enumerate(zip(tokens, tokens[1:])))
        if rank == float("inf"):
            break
        joined = vocabulary.id_of[vocabulary.bytes_of[tokens[at]] + vocabulary.bytes_of[tokens[at + 1]]]
        tokens[at:at + 2] = [joined]
    return tokens


class TextEncoder:
    """Encodes texts, keeping the tokens of frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.encoder = Encoder(vocabulary)
        self.words: dict[str, tuple[int, ...]] = {}
        self.words_before: dict[str, tuple[int, ...]] = {}
        # By the text between two spaces: its tokens, the space before it included, and their ids as text.
        self.spaced: dict[str, tuple[tuple[int, ...], str]] = {}
        self.spaced_before: dict[str, tuple[tuple[int, ...], str]] = {}
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")

    def _words(self, text: str) -> tuple[tuple[int, ...], str]:
        ids: list[int] = []
        for word in word_pattern().findall(text):
            known = self.words.get(word)
            if known is None:
                known = self.words_before.get(word)
                if known is None:
                    known = tuple(self.encoder.encode(word.encode()))
                if len(word) <= 64:
                    if len(self.words) >= CACHED_WORDS:
                        self.words, self.words_before = {}, self.words
                    self.words[word] = known
            ids += known
        return tuple(ids), ",".join(map(str, ids))

    def _plain(self, text: str) -> list[tuple[tuple[int, ...], str]]:
        first, *rest = text.split(" ")
        found = list(map(self.spaced.get, rest))
        if None in found:
            missing = [i for i, run in enumerate(found) if run is None]
            # A space belongs to the word after it, unless another blank follows.
            if any(not rest[i] or rest[i][0].isspace() for i in missing):
                first, *rest = _WORD_GAP.split(text)
                found = list(map(self.spaced.get, rest))
                missing = range(len(rest))
            for i in missing:
                word = rest[i]
                if found[i] is None:
                    found[i] = self.spaced_before.get(word) or self._words(" " + word)
                    if len(word) <= 64 and not word[0].isspace():
                        if len(self.spaced) >= CACHED_WORDS:
                            self.spaced, self.spaced_before = {}, self.spaced
                        self.spaced[word] = found[i]
        return [self._words(first), *found] if first else found

    def encode(self, text: str) -> list[tuple[tuple[int, ...], str]]:
        """Runs of token ids, each as a tuple and as text joined by commas; no run is empty."""
        runs, start = [], 0
        for match in self.special.finditer(text):
            if match.start() > start:
                runs += self._plain(text[start:match.start()])
            token = self.v.special[match[0]]
            runs.append(((token,), str(token)))
            start = match.end()
        return runs + self._plain(text[start:]) if start < len(text) else runs


class Decoder:
    """Turns token ids into text as they arrive."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = vocabulary.bytes_of
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: Iterable[int]) -> str:
        return self.utf8.decode(b"".join(map(self.bytes_of.__getitem__, ids)))

    def finish(self) -> str:
        return self.utf8.decode(b"", final=True)


# The encoder last used by this worker process, so that tasks share its caches.
_ENCODER: dict[str, TextEncoder] = {}


def text_encoder(file: bytes) -> TextEncoder:
    key = hashlib.sha256(file).hexdigest()
    if key not in _ENCODER:
        _ENCODER.clear()
        _ENCODER[key] = TextEncoder(Vocabulary(file))
    return _ENCODER[key]


def _vocabulary_file(docs: DataFrame, path: str):
    """The vocabulary file's bytes (a few MB), for every task."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the
    decoded text in UTF-8.
    """
    file = _vocabulary_file(docs, vocabulary)

    def digests(texts: Iterable[str | None]) -> Iterator[tuple]:
        encoder = text_encoder(file.value)
        for text in texts:
            runs = encoder.encode(text or "")
            decoder, decoded = Decoder(encoder.v), hashlib.sha256()
            for start in range(0, len(runs), 4_096):
                decoded.update(decoder.push(chain.from_iterable(ids for ids, _ in runs[start:start + 4_096])).encode())
            decoded.update(decoder.finish().encode())
            yield (sum(len(ids) for ids, _ in runs), hashlib.sha256(",".join([t for _, t in runs]).encode()).hexdigest(),
                   decoded.hexdigest())

    return map_documents(docs, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, tokens (array of int)."""
    file = _vocabulary_file(docs, vocabulary)

    def tokens(texts: Iterable[str | None]) -> Iterator[tuple]:
        encoder = text_encoder(file.value)
        for text in texts:
            ids = list(chain.from_iterable(ids for ids, _ in encoder.encode(text or "")))
            yield len(ids), ids

    return map_documents(docs, tokens, "n_tokens long, tokens array<int>")
