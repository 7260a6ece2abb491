"""Toxicity of documents, from toxic words that a conditional random field tags.

Labels say which documents are toxic, not which words. So words are labelled first: a word
of a toxic document counts as toxic if it, its beginning or its end is far commoner in toxic
documents than in others. A linear-chain conditional random field learns to tag such words
from their spelling and from their neighbours. Forward-backward marginals then give each
word's chance to be toxic, and a document's score follows from their sum, their greatest
and the text's length, weighted by a logistic regression on documents that the field has
not seen.

The model is fitted in one task on at most ``SAMPLE_ROWS`` labelled rows, those
whose ids have the least hashes; all other work streams over whole texts. A null text counts as empty. Texts
without words get a score too, that of a document without any toxic word. Rows without a
label, a toxic value of null included, are never fitted. Without labelled rows of both kinds
every score is the share of toxic rows, or 0 if there are none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import map_documents

SAMPLE_ROWS = 8_000
# Parts of the labelled documents; each is judged by a field fitted on the others, to weight its findings.
FOLDS = 2
# Beginnings and ends of words that are looked at, in characters.
BEGINNINGS, ENDS = (3, 4, 5, 6), (3, 4)
# A sign of toxicity is in so many toxic documents at least, and so many times commoner there.
LEAST_DOCUMENTS, LEAST_LIFT = 3, 4.0
# Log-likelihood ratio beyond which a sign is hardly an accident.
LEAST_EVIDENCE = 16.0
STEPS, RATE, PENALTY = 80, 0.3, 0.02
TOXIC_WORD = 0.5
# The field is fitted on words that bear a sign and on so many words around them; each
# other word is taken to be clean, whatever its neighbours.
NEIGHBOURS = 4
WORD = re.compile(r"\S+")
MARKS = ".,;:!?\"'()[]*#$%&|<>~_-"
CACHED_WORDS = 300_000


def signs(word: str) -> list[str]:
    """What the field sees of a lower-case word."""
    bare = word.strip(MARKS) or word
    return ["=" + bare, *("^" + bare[:n] for n in BEGINNINGS if len(bare) > n), *("$" + bare[-n:] for n in ENDS if len(bare) > n)]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _ratios(odds: np.ndarray, first: np.ndarray, coupling: float) -> np.ndarray:
    """For each word: (weight of all taggings so far that end toxic) / (weight of those that end clean).

    ``odds`` are the words' own, ``first`` marks where texts begin, and two toxic words in a
    row weigh ``coupling``. Each step is a two-by-two matrix. The words are cut into stretches that
    advance side by side: their matrices are multiplied first, which gives every stretch its start.
    """
    size = int(len(odds) ** 0.5) + 1
    extra = -len(odds) % size
    own = np.pad(odds, (0, extra), constant_values=1.0).reshape(-1, size).T
    pair = np.where(np.pad(first, (0, extra), constant_values=True), 1.0, coupling).reshape(-1, size).T
    fresh = np.pad(first, (0, extra), constant_values=True).reshape(-1, size).T
    a, b = np.ones(own.shape[1]), np.zeros(own.shape[1])  # clean = a * clean before + b * toxic before
    c, d = b.copy(), a.copy()                             # toxic = c * clean before + d * toxic before
    for at in range(size):
        a, b, c, d = a + c, b + d, own[at] * (a + pair[at] * c), own[at] * (b + pair[at] * d)
        most = np.maximum(np.maximum(a, b), np.maximum(c, d))
        a, b, c, d = a / most, b / most, c / most, d / most
    starts = np.empty(own.shape[1])
    ratio = 0.0
    for i in range(len(starts)):
        starts[i] = ratio
        ratio = (c[i] + d[i] * ratio) / (a[i] + b[i] * ratio)
    out, ratio = np.empty(own.shape), starts
    for at in range(size):
        ratio = np.where(fresh[at], own[at], own[at] * (1 + pair[at] * ratio) / (1 + ratio))
        out[at] = ratio
    return out.T.ravel()[:len(odds)]


def marginals(scores: np.ndarray, lengths: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word to be toxic, and of it and the word before to be so both (0 at the start of a text)."""
    odds = np.exp(np.clip(scores, -30, 30))
    first = np.zeros(len(odds) + 1, bool)
    first[np.cumsum(lengths) - lengths] = True
    last, first = first[1:].copy(), first[:-1]
    last[-1:] = True
    forward = _ratios(odds, first, np.exp(coupling))
    backward = _ratios(odds[::-1], last[::-1], np.exp(coupling))[::-1]
    single = forward * backward / odds
    before = np.concatenate([[0.0], forward[:-1]])
    both = before * np.exp(coupling) * backward
    return single / (1 + single), np.where(first, 0.0, both / (1 + before + backward + both))


@dataclass
class Tagger:
    """Weights of signs, the weight of any word and of two toxic words in a row, and of a document's findings."""

    weights: dict[str, float] = field(default_factory=dict)
    base: float = -30.0
    coupling: float = 0.0
    findings: tuple[float, ...] = (-30.0, 0.0, 0.0, 0.0)


class WordScores(dict):
    """Each word's own score, computed once."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger
        # Most words begin and end like no word with a sign, which is quickly seen.
        self.whole = {name[1:] for name in tagger.weights if name[0] == "="}
        self.begins = {name[1:1 + BEGINNINGS[0]] for name in tagger.weights if name[0] == "^"}
        self.ends = {name[-ENDS[0]:] for name in tagger.weights if name[0] == "$"}

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        score, bare = self.tagger.base, word.strip(MARKS) or word
        if bare[:BEGINNINGS[0]] in self.begins or bare[-ENDS[0]:] in self.ends or bare in self.whole:
            score += sum(self.tagger.weights.get(sign, 0.0) for sign in signs(word))
        self[word] = score
        return score


def findings(chances: np.ndarray) -> tuple[float, ...]:
    """A document's figures: a constant, its toxic words, the most toxic one, and its length."""
    return 1.0, float(np.log1p(chances.sum())), float(chances.max(initial=0.0)), float(np.log1p(len(chances)))


class Sample:
    """Labelled documents as lists of words, with the numbered signs that occur in toxic ones."""

    def __init__(self, documents: list[list[str]], toxic: np.ndarray):
        self.documents, self.toxic = documents, toxic
        self.names: dict[str, int] = {}
        for word in {word for words, own in zip(documents, toxic, strict=True) if own for word in words}:
            for sign in signs(word):
                self.names.setdefault(sign, len(self.names))
        self.known = {word: [self.names[sign] for sign in signs(word) if sign in self.names] for word in set().union(*documents)}
        self.present = [np.fromiter({sign for word in set(words) for sign in self.known[word]}, np.int32) for words in documents]

    def telling_signs(self, rows: np.ndarray) -> np.ndarray:
        """Signs that are far commoner in the toxic documents among ``rows`` than in the others."""
        found = np.stack([np.bincount(np.concatenate([np.zeros(0, np.int32), *(self.present[row] for row in rows if self.toxic[row] == kind)]),
                                      minlength=len(self.names)) for kind in (True, False)]).astype(float)
        totals = np.array([self.toxic[rows].sum(), (~self.toxic[rows]).sum()], float)
        with np.errstate(divide="ignore", invalid="ignore"):
            evidence = 2 * np.nansum(found * np.log(found / (found.sum(0) * (totals / totals.sum())[:, None])), axis=0)
        lift = (found[0] + 0.5) / (totals[0] + 1) / ((found[1] + 0.5) / (totals[1] + 1))
        return np.flatnonzero((found[0] >= LEAST_DOCUMENTS) & (lift >= LEAST_LIFT) & (evidence >= LEAST_EVIDENCE))


def fit_field(sample: Sample, rows: np.ndarray) -> Tagger:
    """Weights under which the labelled words of ``rows`` are likeliest, less a penalty, by gradient steps."""
    chosen = sample.telling_signs(rows)
    numbers = dict(zip(chosen.tolist(), range(len(chosen))))
    names = {name: numbers[at] for name, at in sample.names.items() if at in numbers}
    documents, toxic = [sample.documents[row] for row in rows], sample.toxic[rows]
    words = [word for own in documents for word in own]
    telling = {word: found for word in set(words) if (found := [numbers[sign] for sign in sample.known[word] if sign in numbers])}
    places = np.array([(at, sign) for at, word in enumerate(words) if word in telling for sign in telling[word]], np.int64).reshape(-1, 2)
    place, sign = places.T
    labels = np.zeros(len(words), bool)
    labels[place] = True
    labels &= np.repeat(toxic, [len(own) for own in documents])
    begins = np.zeros(len(words) + 1, bool)
    begins[np.cumsum([0, *map(len, documents)])] = True
    near = np.zeros(len(words) + 2 * NEIGHBOURS, bool)
    for step in range(2 * NEIGHBOURS + 1):
        near[place + step] = True
    near = near[NEIGHBOURS:len(words) + NEIGHBOURS]
    if not near.any():
        return Tagger()
    others = len(words) - near.sum()
    # Stretches begin with their texts, and after words that are left out.
    begins = (begins[:-1] | np.append(True, ~near[:-1]))[near]
    labels, place = labels[near], (np.cumsum(near) - 1)[place]
    lengths = np.diff(np.append(np.flatnonzero(begins), len(labels)))
    pairs = (labels[1:] & labels[:-1] & ~begins[1:]).sum()
    # Weights of signs, then of any word, then of two toxic words in a row.
    weights, speed = np.zeros(len(names) + 2), np.full(len(names) + 2, 1e-8)
    weights[-2] = np.log((labels.sum() + 0.5) / (len(words) + 1))
    counts = np.concatenate([np.bincount(sign, labels[place], len(names)), [labels.sum(), pairs]])
    for _ in range(STEPS):
        single, both = marginals(weights[-2] + np.bincount(place, weights[sign], len(labels)), lengths, weights[-1])
        alone = others / (1 + np.exp(-weights[-2]))
        slope = counts - np.concatenate([np.bincount(sign, single[place], len(names)), [single.sum() + alone, both.sum()]])
        slope -= PENALTY * np.append(weights[:-2], [0.0, weights[-1]])
        speed += slope * slope
        weights += RATE * slope / np.sqrt(speed)
    return Tagger({name: float(weights[at]) for name, at in names.items()}, float(weights[-2]), float(weights[-1]))


def fit_documents(documents: list[list[str]], toxic: np.ndarray) -> Tagger:
    """The field, and the weights of its findings, from documents as lists of words and their labels."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Tagger(findings=(60 * share - 30, 0.0, 0.0, 0.0))
    # A field judges documents that it has not seen, which shows how far its findings can be trusted.
    sample, figures, rows = Sample(documents, toxic), np.zeros((len(documents), 4)), np.arange(len(documents))
    for part in range(FOLDS):
        unseen = rows[rows % FOLDS == part]
        by_others = fit_field(sample, rows[rows % FOLDS != part])
        figures[unseen] = [findings(chances) for chances in tag([documents[row] for row in unseen], by_others)]
    tagger = fit_field(sample, rows)
    tagger.findings = tuple(logistic_weights(figures, toxic))
    return tagger


def logistic_weights(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on all weights but the constant's."""
    weights = np.zeros(figures.shape[1])
    penalty = np.diag([1e-6, *[0.1] * (figures.shape[1] - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(figures @ weights, -30, 30)))
        slope = figures.T @ (toxic - chance) - penalty @ weights
        curve = (figures * (chance * (1 - chance))[:, None]).T @ figures + penalty
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def tag(documents: list[list[str]], tagger: Tagger, scores: WordScores | None = None) -> list[np.ndarray]:
    """Each word's chance to be toxic, for every document."""
    scores = WordScores(tagger) if scores is None else scores
    lengths = np.array([len(words) for words in documents], np.int64)
    own = np.fromiter((scores[w] for words in documents for w in words), float, int(lengths.sum()))
    if not len(own):
        return [own] * len(documents)
    chances, _ = marginals(own, lengths[lengths > 0], tagger.coupling)
    return np.split(chances, np.cumsum(lengths)[:-1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Tagger:
    """Fit on the documents of at most ``rows`` rows of ``labels`` (doc_id, toxic) whose ``toxic`` is 0 or 1."""
    place = F.xxhash64("doc_id")
    # Chosen by ids alone, so only the sample's texts travel.
    chosen = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(place, "toxic").limit(rows)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
              .sortWithinPartitions(place, "text", "toxic").select("text", "toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, bool] = {}  # copies count once
        for batch in batches:
            found |= zip(batch.column("text").fill_null("").to_pylist(), map(bool, batch.column("toxic").to_pylist()), strict=True)
        tagger = fit_documents([words_of(text) for text in found], np.array([*found.values()], bool))
        values = {**tagger.weights, "base": tagger.base, "coupling": tagger.coupling, **{str(i): v for i, v in enumerate(tagger.findings)}}
        yield pa.RecordBatch.from_arrays([pa.array(list(values)), pa.array(list(values.values()))], names=["name", "weight"])

    weights = dict(sample.mapInArrow(run, "name string, weight double").collect())
    if not weights:
        return Tagger()
    figures = tuple(weights.pop(str(i)) for i in range(4))
    return Tagger(base=weights.pop("base"), coupling=weights.pop("coupling"), findings=figures, weights=weights)


def score(docs: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, spans): the document's chance to be toxic, and [start, end) of its toxic words in code points."""

    def run(texts: Iterable[str | None]) -> Iterator[tuple]:
        scores = WordScores(tagger)

        def judged(group: list[str | None]) -> Iterator[tuple]:
            for value, chances in zip(group, tag([words_of(t) for t in group], tagger, scores), strict=True):
                toxic = np.flatnonzero(chances > TOXIC_WORD)
                places = [m.span() for m in WORD.finditer(value)] if len(toxic) else []
                total = float(np.dot(tagger.findings, findings(chances)))
                yield 1 / (1 + np.exp(-np.clip(total, -30, 30))), [{"start": places[i][0], "end": places[i][1]} for i in toxic]

        group, size = [], 0
        for value in texts:
            group.append(value)
            size += len(value or "")
            if size > 1 << 20 or len(group) >= 128:
                yield from judged(group)
                group, size = [], 0
        if group:
            yield from judged(group)

    return map_documents(docs, run, "score double, spans array<struct<start:int,end:int>>", doc_id, text)
