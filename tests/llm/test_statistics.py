"""Filter audit, whitening and toxicity, on small tables made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np

from orderlake.llm import filter_audit, toxicity, whitening

DOCS = "doc_id long, text string, lang string, failed string, good string"


def audit_by_hand(rows: list[tuple], labels: dict) -> dict:
    """All filters in all orders, one document at a time."""
    texts = [(i, text or "", lang or "") for i, text, lang in rows]
    failing = []
    for i, text, lang in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(set(text) & set("#$%&*|")), "E": i is not None and any(j is not None and j < i and other == text for j, other, _ in texts)}
        failing.append((lang, {name for name, failed in fails.items() if failed}, *labels.get(i, (0, 0))))
    out, total = {}, Counter()
    for lang, order in itertools.product({lang for lang, *_ in failing}, itertools.permutations("ABCDE")):
        left = [row for row in failing if row[0] == lang]
        gone: list = []
        for step, name in enumerate(order, 1):
            here = [row for row in left if name in row[1]]
            redundant = sum(name in row[1] for row in gone)
            alone = sum(row[1] == {name} for row in left + gone)
            left, gone = [row for row in left if name not in row[1]], gone + here
            total[lang, name] += len(here)
            out[lang, "".join(order), step] = [len(left), len(here), redundant, alone, sum(row[2] for row in here), sum(row[3] for row in here)]
    return {key: (*counts, total[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def audited(counters) -> dict:
    return {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.interactions(counters).collect()}


def test_audit_takes_counts_back_when_earlier_copies_arrive(spark, tmp_path):
    draw = random.Random(3)
    texts = [None, "", "MANY CAPITALS", "one # symbol", "word " * 250, *(" ".join(f"w{draw.randrange(400)}" for _ in range(n)) for n in (199, 210, 230))]
    rows = [(i if i % 19 else None, draw.choice(texts), draw.choice(["en", "de", None])) for i in range(160, 0, -1)]
    rows.append(rows[5])  # a repeated row
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 160, 2)}
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    source, store = str(tmp_path / "documents"), str(tmp_path / "store")

    def arrive(part: list[tuple]) -> None:
        spark.createDataFrame([(*row, "own", None) for row in part], DOCS).coalesce(1).write.mode("append").parquet(source)

    for start in range(0, 120, 24):  # greater ids come first
        arrive(rows[start:start + 24])
    assert audited(filter_audit.update_counters(spark, source, store, marks)) == audit_by_hand(rows[:120], labels)
    arrive(rows[120:])
    counters = filter_audit.update_counters(spark, source, store, marks)
    assert audited(counters) == audit_by_hand(rows, labels)
    assert audited(filter_audit.update_counters(spark, source, store, marks)) == audited(counters), "nothing new has come"


def test_audit_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents"))
    assert audited(filter_audit.update_counters(spark, str(tmp_path / "documents"), str(tmp_path / "store"))) == {}


def test_characteristic_polynomial_and_roots_are_exact(spark):
    draw = np.random.default_rng(1)
    basis = draw.integers(-9, 9, (7, 5))
    matrix = (basis @ basis.T).tolist()  # of rank five, so two eigenvalues are zero
    found = whitening.characteristic_polynomial(spark, matrix)
    for x in (0, 1, -4, 1_000):
        shifted = [[x * (i == j) - v for j, v in enumerate(row)] for i, row in enumerate(matrix)]
        value = sum(c * x**k for k, c in enumerate(found))
        signed = sum((-1) ** sum(p[i] > p[j] for i in range(7) for j in range(i + 1, 7)) * int(np.prod([shifted[i][p[i]] for i in range(7)], dtype=object))
                     for p in itertools.permutations(range(7)))
        assert value == signed
    roots = whitening.largest_roots(found, 7)
    assert np.allclose([root / 2**whitening.FRACTION_BITS for root, _ in roots], np.linalg.eigvalsh(np.array(matrix))[:1:-1], rtol=1e-12)
    # (x - 3)^2 (x - 8): a root that occurs twice.
    assert [(round(root / 2**whitening.FRACTION_BITS, 9), times) for root, times in whitening.largest_roots([-72, 57, -14, 1], 3)] == [(8, 1), (3, 2)]


def test_whitened_vectors_match_an_eigendecomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.3, 0])).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = [(i, v, "own") for i, v in enumerate(vectors)] + [(None, vectors[0], "own")] + [(1_000 + i, v, "own") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(3)
    found = whitening.whitened_components(frame).toPandas()
    whole = np.floor(64 * np.array([*vectors, vectors[0]])) + 1_000_000
    centred = whole - whole.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    assert len(found) == 301 * 5 and (found.n == 301).all(), "the last direction has no variance"
    own = found[found.vec_id == 17].sort_values("component")
    assert np.allclose(own.whitened.abs(), np.abs(centred[17] @ axes[:, :0:-1] / np.sqrt(values[:0:-1])), atol=1e-9)
    assert np.allclose(own.explained, values[:0:-1] / values.sum(), rtol=1e-9)
    assert {int(d) for d in own.deviation} == {sum((301 * int(x) - int(s)) ** 2 for x, s in zip(whole[17], whole.sum(0)))}
    assert found.identity_error.max() < 1e-9
    huge = spark.createDataFrame([(i, [i * 1e13, -1e13 * (i % 3)]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whitened_components(huge).count() == 10


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_components(same).collect() == [] == whitening.whitened_components(same.limit(0)).collect()


def test_marginals_match_all_taggings():
    draw = np.random.default_rng(4)
    lengths, coupling = np.array([1, 5, 3, 7]), 1.3
    scores = draw.normal(size=lengths.sum())
    single, both = toxicity.marginals(scores, lengths, coupling)
    for own, first, second in zip(np.split(scores, np.cumsum(lengths)[:-1]), np.split(single, np.cumsum(lengths)[:-1]), np.split(both, np.cumsum(lengths)[:-1])):
        taggings = np.array(list(itertools.product((0, 1), repeat=len(own))))
        pairs = taggings[:, 1:] * taggings[:, :-1]
        weights = np.exp(taggings @ own + coupling * pairs.sum(1))
        assert np.allclose(first, weights @ taggings / weights.sum()) and np.allclose(second[1:], weights @ pairs / weights.sum())


def test_toxic_words_are_learned_from_labelled_documents(spark):
    """Made-up words; an insult is one of two words, or begins with a telling syllable."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abdeinorst") for _ in range(draw.randint(3, 7)))
    rows = []
    for i in range(900):
        words, toxic = [word() for _ in range(draw.randint(5, 120))], i % 8 == 0
        for _ in range(draw.randint(1, 3) if toxic else 0):
            words[draw.randrange(len(words))] = draw.choice(["GRUMPF", "zwick", "quax" + word()])
        rows.append((i, " ".join(words), int(toxic)))
    held_out = rows[600:] + [(None, None, 0), (2_000, "", 0), (2_001, "\n\t", 0), (2_002, "calm words " * 9_000, 0)]
    docs = spark.createDataFrame([(i, text, 0.5) for i, text, _ in rows[:600] + held_out], "doc_id long, text string, score double").repartition(4)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows[:600]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    tagger = toxicity.fit(docs, labels)
    found = {row["doc_id"]: row for row in toxicity.score(docs, tagger).collect()}
    assert len(found) == len(rows) + 4 and all(0 <= row["score"] <= 1 for row in found.values())
    toxic = {i for i, _, kind in held_out if kind}
    caught = {i for i, *_ in held_out if found[i]["score"] >= 0.3}
    assert len(toxic & caught) >= 0.95 * len(toxic) and len(caught - toxic) <= 3
    text = dict((i, text) for i, text, _ in rows)
    tagged = [text[i][span["start"]:span["end"]] for i in toxic for span in found[i]["spans"]]
    assert len(tagged) >= len(toxic) and sum(t in ("GRUMPF", "zwick") or t.startswith("quax") for t in tagged) >= 0.95 * len(tagged)


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for kind, expected in ((0, 0.0), (1, 1.0)):
        tagger = toxicity.fit(docs, spark.createDataFrame([(1, kind)], "doc_id long, toxic int"))
        assert all(abs(row["score"] - expected) < 1e-9 for row in toxicity.score(docs, tagger).collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))).collect() == []
