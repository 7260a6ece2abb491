"""Find credentials in documents, scanning every distinct text once.

Texts are addressed by their SHA-256, like the blobs of a version store: the same text
under many ids, or in a later delivery, is one blob. A ledger holds the findings of each
(blob, version of the rules). A scan reads only the blobs that the ledger lacks for the
current rules, then joins the findings back to every document.

Null texts count as empty, rows with a null or repeated id are kept as they are, and
other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import map_documents

# (kind, pattern, group that must have the least length, least length). The kinds up to
# "hex" are counted; the others only add spans. ASCII rules, so that case folding never
# takes letters of other alphabets for a keyword's.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 0),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    ("url_login", re.compile(r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"), 0, 0),
)
COUNTED = ("assign", "access", "hex")
# Scanning for whole runs of hex digits would stop at every word with an a; runs that
# are too short never match this, and longer ones match at the same place.
_FAST = {"hex": re.compile(r"[0-9a-f]{24,}")}
RULES_VERSION = hashlib.sha256(repr([(k, p.pattern, p.flags, g, n) for k, p, g, n in RULES]).encode()).hexdigest()[:16]

FINDINGS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def find_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, place of the kind in ``RULES``, kind, end) of all secrets, in order."""
    found = []
    for place, (kind, pattern, group, least) in enumerate(RULES):
        for m in _FAST.get(kind, pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), place, kind, m.end()))
    return sorted(found)


def scan(texts: Iterable[str | None]) -> Iterator[tuple]:
    for text in texts:
        found = find_spans(text or "")
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        base = [span for span, f in zip(spans, found) if f[2] in COUNTED]
        counts = [sum(f[2] == kind for f in found) for kind in COUNTED]
        yield *counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(spans)


def _with_blob(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Findings of the texts that ``ledger`` lacks for the current rules, as new ledger rows.

    Only hashes are grouped; each new text is then read from the one document that
    stands for it.
    """
    versions = _with_blob(docs)
    new = versions.groupBy("blob").agg(F.min("doc_id").alias("owner"))
    if ledger is not None:
        new = new.join(ledger.filter(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    owned = versions.withColumnRenamed("blob", "own_blob").join(
        new, F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("own_blob") == F.col("blob")), "left_semi")
    found = map_documents(owned.select("own_blob", "text"), scan, FINDINGS, doc_id="own_blob")
    # Repeated rows with the same id bring the same text twice.
    return found.withColumnRenamed("doc_id", "blob").dropDuplicates(["blob"]).withColumn("rules", F.lit(RULES_VERSION))


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Findings for every document: counts per counted kind, their digest, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by start.
    """
    findings = scan_new_blobs(docs, ledger)
    if ledger is not None:
        findings = findings.unionByName(ledger.filter(F.col("rules") == RULES_VERSION).select(findings.columns))
    return _with_blob(docs).select("doc_id", "blob").join(findings.drop("rules"), "blob").drop("blob")


def update_ledger(docs: DataFrame, ledger: DataFrame | None, path: str) -> None:
    """Append the findings of texts not in ``ledger`` to the ledger stored at ``path``."""
    scan_new_blobs(docs, ledger).write.mode("append").parquet(path)
