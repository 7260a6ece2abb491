"""Helpers shared by the tests: row normalisation and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = ("products", "inventory", "daily_orders", "raw_orders", "load_runs")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return norm_rows(con.execute(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    """Multiset equality of two normalised row lists, with a readable difference."""
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())
    extra = list((a - e).elements())
    if missing or extra:
        missing, extra = _match_with_tolerance(missing, extra)
    if missing or extra:
        missing, extra = missing[:5], extra[:5]
        raise AssertionError(
            f"{context}: {len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")


def _close(x, y, rel: float = 1e-6) -> bool:
    if x == y:
        return True
    if (isinstance(x, tuple) and isinstance(y, tuple) and len(x) == 2 and len(y) == 2
            and x[0] == y[0] == "float"):
        return abs(x[1] - y[1]) <= rel * max(1.0, abs(x[1]), abs(y[1]))
    return False


def _match_with_tolerance(missing: list[tuple], extra: list[tuple]) -> tuple[list, list]:
    """Pair rows that differ only in floats within a relative tolerance."""
    def key(row):
        return tuple(v for v in row if not (isinstance(v, tuple) and v and v[0] == "float"))

    pool: dict = {}
    for row in extra:
        pool.setdefault(key(row), []).append(row)
    still_missing = []
    for row in missing:
        candidates = pool.get(key(row), [])
        hit = next((c for c in candidates if len(c) == len(row) and all(_close(a, b) for a, b in zip(c, row))), None)
        if hit is None:
            still_missing.append(row)
        else:
            candidates.remove(hit)
    still_extra = [r for rows in pool.values() for r in rows]
    return still_missing, still_extra
