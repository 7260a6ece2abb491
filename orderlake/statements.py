"""Independent SQL statements of what the jobs return, for DuckDB.

Next to several operator modules lies a ``<job>.sql`` file that states the job's
result in plain SQL over the input tables (registered as views under their table
names). The test suite runs them in DuckDB and compares the rows with the Spark job.

A statement may build on others: a first line ``-- uses: a, b`` makes the named
statements available as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Names of all jobs that have a statement."""
    return sorted(_files())


def _raw(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    first = text.splitlines()[0] if text else ""
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text.strip().rstrip(";")


def _dependencies(name: str, seen: list[str]) -> None:
    uses, _ = _raw(name)
    for dep in uses:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The self-contained statement for ``name``, with its dependencies inlined."""
    deps: list[str] = []
    _dependencies(name, deps)
    _, body = _raw(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_raw(dep)[1]}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
