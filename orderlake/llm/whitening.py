"""Whitening of embeddings: uncorrelated components of unit variance, from exact integer statistics.

Entries become integers first (``floor(64 * entry)``), so sums and the scatter matrix are
exact, whatever the number of rows and the order in which tasks finish. The eigenvalues are
the roots of the scatter's characteristic polynomial. Tasks compute it modulo many primes
(Hessenberg reduction), the Chinese remainder theorem puts the integer coefficients
together, and the roots are isolated by exact sign counts. Each component is the null
vector of ``scatter - root``, found by inverse iteration in extended precision.

Only the scatter, whose size depends on the dimensions and not on the rows, reaches Spark's
driver. The roots cost about the fourth power of the dimensions there: well under a second
for 64, minutes for several hundred.

Rows without a vector, and rows whose vector is empty or holds null, non-finite or
unusably large entries, are left out. So are vectors of another length
than most. Repeated rows and null ids stay. Directions without variance have no component;
rows that are all equal have none at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCALE = 64
# Scaled entries of this size and above do not fit the integers.
MOST = 2.0**62
COMPONENTS = 32
# Products travel as high * 2**LOW_BITS + low, as decimals of 38 digits.
LOW_BITS = 40
# Roots are found to a multiple of 2**-FRACTION_BITS, and to a relative 2**-PRECISION_BITS.
FRACTION_BITS, PRECISION_BITS = 64, 62
ENTRIES = "dims int, i int, j int, high decimal(38,0), low long"


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted rows, ``sums`` of their integer entries, and a column of ``directions`` for each component.

    ``(n * entries - sums) @ directions`` is the whitened vector; ``explained`` holds each
    component's share of the variance.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]


def integer_vectors(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the places of usable vectors, and their entries as integers, one row each."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = SCALE * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    with np.errstate(invalid="ignore"):
        unusable = np.concatenate([[0], np.cumsum(~(np.abs(values) < MOST))])
    usable = (sizes > 0) & (unusable[ends] == unusable[ends - sizes])
    for size in np.unique(sizes[usable]):
        places = np.flatnonzero(usable & (sizes == size))
        yield places, np.floor(values[(ends - sizes)[places][:, None] + np.arange(size)]).astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size."""
    if len(rows) * int(np.abs(rows).max(initial=0)) ** 2 < 2**53:  # then doubles are exact, and fast
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A leading column of ones makes row 0 of the products the count and the sums.
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 4_096):
            for _, rows in integer_vectors(batch.column(0).slice(start, 4_096)):
                found = exact_products(np.insert(rows, 0, 1, axis=1))
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + found
    for dims, products in totals.items():
        i, j = np.tril_indices(dims + 1)
        entries = products[i, j]
        yield pa.RecordBatch.from_arrays([
            pa.array([dims] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
            pa.array([Decimal(v >> LOW_BITS) for v in entries], pa.decimal128(38, 0)),
            pa.array([v & (1 << LOW_BITS) - 1 for v in entries], pa.int64())], names=["dims", "i", "j", "high", "low"])


def scatter(embeddings: DataFrame, vector: str = "embedding") -> tuple[int, list[int], list[list[int]]]:
    """(n, sums, n * products - sums * sums) over the usable vectors, exact; n squared times their covariance."""
    parts = embeddings.select(vector).mapInArrow(_task_sums, ENTRIES)
    rows = parts.groupBy("dims", "i", "j").agg(F.sum("high").alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low")).collect()
    if not rows:
        return 0, [], []
    found = {(r["dims"], r["i"], r["j"]): (int(r["high"]) << LOW_BITS) + int(r["low"]) for r in rows}
    n, dims = max((count, dims) for (dims, i, j), count in found.items() if i == j == 0)
    sums = [found[dims, i, 0] for i in range(1, dims + 1)]
    return n, sums, [[n * found[dims, max(i, j) + 1, min(i, j) + 1] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]


def is_prime(number: int) -> bool:
    """Miller-Rabin with bases that decide every number below three billion."""
    if number < 11 or number % 2 == 0:
        return number in (2, 3, 5, 7)
    twos = (number - 1 & 1 - number).bit_length() - 1
    for base in (2, 3, 5, 7):
        power = pow(base, number - 1 >> twos, number)
        if power not in (1, number - 1) and all((power := power * power % number) != number - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` (below 2**31), lowest power first."""
    h, dims = matrix % p, len(matrix)
    for k in range(1, dims - 1):  # similar matrix with zeros below the subdiagonal
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap, back = [k, k + below[0]], [k + below[0], k]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(1)) % p
    minors = np.zeros((dims + 1, dims + 1), np.int64)  # polynomials of the leading blocks
    minors[0, 0] = 1
    chain = np.ones(dims, np.int64)  # products of the subdiagonal from each row to the current one
    for k in range(dims):
        if k:
            chain[:k] = chain[:k] * h[k, k - 1] % p
        above = h[:k + 1, k] * chain[:k + 1] % p
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (above[:, None] * minors[:k + 1] % p).sum(0)) % p
    return minors[dims]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), lowest power first, for a symmetric matrix without negative eigenvalues."""
    dims = len(matrix)
    # No coefficient exceeds (1 + mean eigenvalue) ** dims, and each may have either sign.
    bound = 2 * (2 + sum(matrix[i][i] for i in range(dims)) // dims) ** dims
    primes, size, candidate = [], 1, 2**31 - 1
    while size <= bound:
        if is_prime(candidate):
            primes.append(candidate)
            size *= candidate
        candidate -= 2

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column(0).to_pylist():
                p = primes[at]
                found = polynomial_modulo(np.array([[v % p for v in row] for row in matrix], np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([found.tolist()])], names=["p", "found"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    out = [0] * (dims + 1)
    for p, found in spark.range(0, len(primes), 1, tasks).mapInArrow(residues, "p long, found array<long>").collect():
        others = size // p
        unit = others * pow(others, -1, p)
        out = [total + value * unit for total, value in zip(out, found, strict=True)]
    return [value - size if value > size // 2 else value for value in (total % size for total in out)]


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """(root * 2**FRACTION_BITS, times it occurs) of up to ``most`` positive roots, largest first.

    All roots have to be real and none negative: the sign changes of the coefficients,
    after moving the origin, then count exactly the roots beyond it.
    """
    while polynomial[0] == 0:
        polynomial = polynomial[1:]
    dims = len(polynomial) - 1
    scaled = [value << FRACTION_BITS * (dims - power) for power, value in enumerate(polynomial)][::-1]

    def beyond(place: int) -> int:
        moved = scaled[:]
        for end in range(dims, 0, -1):
            for i in range(1, end + 1):
                moved[i] += place * moved[i - 1]
        signs = [value > 0 for value in moved if value]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def sign(place: int) -> int:
        value = 0
        for coefficient in scaled:
            value = value * place + coefficient
        return (value > 0) - (value < 0)

    found: list[tuple[int, int]] = []
    # Intervals (low, high] with the numbers of roots beyond either end; the greatest is on top.
    waiting = [(0, 1 + sum(abs(v) for v in scaled[1:2]), dims, 0)] if dims else []
    while waiting and sum(times for _, times in found) < most:
        low, high, from_low, from_high = waiting.pop()
        if from_low == from_high:
            continue
        if from_low - from_high == 1:  # a single root: the polynomial changes its sign there
            at_high = sign(high)
            while at_high and high - low > max(1, high >> PRECISION_BITS):
                middle = (low + high) // 2
                at_middle = sign(middle)
                if at_middle == -at_high:
                    low = middle
                else:
                    high, at_high = middle, at_middle
            found.append((high, 1))
        elif high - low <= max(1, high >> PRECISION_BITS):
            found.append((high, from_low - from_high))
        else:
            middle = (low + high) // 2
            from_middle = beyond(middle)
            waiting += [(low, middle, from_low, from_middle), (middle, high, from_middle, from_high)]
    return found


def extended(value: int) -> np.longdouble:
    """The nearest extended-precision number."""
    return np.longdouble(float(value)) + np.longdouble(float(value - int(float(value))))


def solve(matrix: np.ndarray, right: np.ndarray, least: np.longdouble) -> np.ndarray:
    """Gaussian elimination with row swaps; pivots below ``least`` count as ``least``."""
    rows = np.column_stack([matrix, right])
    dims = len(right)
    for k in range(dims):
        best = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, best]] = rows[[best, k]]
        if abs(rows[k, k]) < least:
            rows[k, k] = least
        rows[k + 1:, k:] -= rows[k + 1:, k:k + 1] / rows[k, k] * rows[k, k:]
    out = np.zeros(dims, np.longdouble)
    for k in reversed(range(dims)):
        out[k] = (rows[k, -1] - rows[k, k + 1:-1] @ out[k + 1:]) / rows[k, k]
    return out


def null_vectors(matrix: list[list[int]], roots: list[tuple[int, int]], most: int) -> tuple[list[int], np.ndarray]:
    """A unit eigenvector for each root as often as it occurs, at right angles to all before; at most ``most``."""
    wide = np.array([[extended(v) for v in row] for row in matrix], np.longdouble)
    values = [root for root, times in roots for _ in range(times)][:most]
    found = np.zeros((0, len(matrix)), np.longdouble)
    for number, root in enumerate(values):
        shifted = wide - np.eye(len(matrix), dtype=np.longdouble) * extended(root) / np.longdouble(2) ** FRACTION_BITS
        least = np.abs(wide).max() * np.finfo(np.longdouble).eps
        vector = np.random.default_rng(number).normal(size=len(matrix)).astype(np.longdouble)
        for _ in range(4):
            for _ in range(2):
                vector = vector - found.T @ (found @ vector)
            vector = solve(shifted, vector / np.sqrt(vector @ vector), least)
        vector = vector - found.T @ (found @ vector)
        found = np.vstack([found, vector / np.sqrt(vector @ vector)])
    return values, found


def fit(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The ``components`` of greatest variance over all usable vectors; fewer where the vectors span fewer."""
    n, sums, matrix = scatter(embeddings, vector)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return Whitening(n, sums, np.zeros((len(sums), 0)), [])
    roots = largest_roots(characteristic_polynomial(embeddings.sparkSession, matrix), components)
    values, vectors = null_vectors(matrix, roots, components)
    lengths = np.array([np.sqrt(extended(root)) / np.longdouble(2) ** (FRACTION_BITS // 2) for root in values], np.longdouble)
    explained = [root / (trace << FRACTION_BITS) for root in values]
    return Whitening(n, sums, (vectors / lengths[:, None]).T.astype(float), explained)


def transform(embeddings: DataFrame, model: Whitening, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, deviation, whitened) for every usable vector of the model's length.

    ``deviation`` is the squared distance from the mean in units of 1/n, an exact integer
    (null beyond 38 digits); ``whitened`` has one entry for each component.
    """
    out = StructType.fromDDL(f"vec_id {embeddings.schema[vec_id].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    schema = to_arrow_schema(out)
    dims, offset = len(model.sums), max(map(abs, model.sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4_096):
                part = batch.slice(start, 4_096)
                for places, rows in integer_vectors(part.column(1)):
                    if rows.shape[1] != dims:
                        continue
                    small = dims * (model.n * int(np.abs(rows).max()) + offset) ** 2 < 2**63
                    kind = np.int64 if small else object
                    centred = rows.astype(kind) * model.n - np.array(model.sums, kind)
                    deviations = [Decimal(int(v)) if v < 10**38 else None for v in (centred * centred).sum(1)]
                    whitened = centred.astype(float) @ model.directions
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(places)), pa.array(deviations, pa.decimal128(38, 0)),
                                                      pa.array(list(whitened), pa.list_(pa.float64()))], schema=schema)

    return embeddings.select(vec_id, vector).mapInArrow(run, out)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    size = len(model.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["entry", "total"])

    if not size:
        return 0.0
    # Whitened vectors have a mean of zero already.
    entry = F.sum("total") / model.n - F.when(F.col("entry") % (size + 1) == 0, 1.0).otherwise(0.0)
    rows = whitened.select("whitened").mapInArrow(products, "entry long, total double").groupBy("entry").agg(F.abs(entry).alias("error"))
    return rows.agg(F.max("error")).first()[0]


def whitened_components(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1: vec_id, component, n, deviation, whitened, explained, identity_error."""
    model = fit(embeddings, vector, components)
    whitened = transform(embeddings, model, vec_id, vector)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(identity_error(whitened, model)).alias("identity_error")))
