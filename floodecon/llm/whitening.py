"""Principal components and whitening of integer vectors from an exact characteristic polynomial.

The scatter matrix of integer vectors has integer entries, and so has its characteristic
polynomial. Tasks find it modulo many primes, by reduction to Hessenberg form, and Chinese
remaindering gives its exact coefficients. All its roots are real. The number of roots above
a point is then the number of sign changes after moving the polynomial there (Descartes'
rule), which isolates roots to any precision, equal ones included. Inverse iteration with
high-precision numbers finds the null space of the matrix less each root.

Work beside the two passes over the vectors depends on their dimension alone, with its
fourth power: 64 dimensions take seconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import lru_cache
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodecon.config import stored

ROOT_BITS = 96  # of a root's value relative to the sum of all roots
DIGITS = 90  # decimal digits of the inverse iteration
PRIMES_AT_ONCE = 32

_SMALL = 1 << 20


class Scatter(NamedTuple):
    """Number and sums of vectors, and their scatter ``count * sum(x x') - sums sums'``, all exact."""

    count: int
    sums: list[int]
    matrix: np.ndarray


class Components(NamedTuple):
    """Roots of the scatter matrix by falling size, one unit vector a row for each, and the sum of all roots."""

    roots: list[Decimal]
    vectors: np.ndarray
    total: int


def _exact(values: np.ndarray) -> np.ndarray:
    """Numbers as they are if products of two stay exact in sums of floats, else as Python integers."""
    return values if np.abs(values).max(initial=0) < _SMALL else values.astype(object)


def scatter(vectors: DataFrame, size: int) -> Scatter:
    """Scatter of an array<long> column ``x`` with ``size`` entries a row.

    Sums of products are decimals of 38 digits: enough for a trillion rows of entries up to 10^12.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, size)
            for start in range(0, len(x), 4096):
                part = _exact(np.pad(x[start : start + 4096], ((0, 0), (0, 1)), constant_values=1))
                part = part if part.dtype == object else part.astype(float)
                product = part.T @ part
                total += product if part.dtype == object else product.astype(np.int64).astype(object)
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "v"])

    sums = np.zeros((size + 1, size + 1), object)
    for row in vectors.select("x").mapInArrow(run, "i long, j long, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        sums[row.i, row.j] = sums[row.j, row.i] = int(row.v)
    count, first = sums[size, size], sums[size, :size]
    return Scatter(count, list(first), count * sums[:size, :size] - np.outer(first, first))


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo primes, by Fermat's theorem; 0 gives 0."""
    out, power, rest = np.ones_like(values), values, primes - 2
    while rest.any():
        out = np.where(rest & 1, out * power % primes, out)
        power, rest = power * power % primes, rest >> 1
    return out


def modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials of an integer matrix modulo primes below 2^31, a row each, constant first."""
    size, many = len(matrix), np.arange(len(primes))
    p = primes[:, None]
    h = np.stack([(matrix % int(prime)).astype(np.int64) for prime in primes])
    for k in range(size - 2):  # clear column k below the entry under the diagonal
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        rows = h[many, pivot].copy()
        h[many, pivot], h[:, k + 1] = h[:, k + 1].copy(), rows
        columns = h[many, :, pivot].copy()
        h[many, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), columns
        factor = h[:, k + 2 :, k] * _inverse(h[:, k + 1, k], primes)[:, None] % p
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1] % p[:, :, None]) % p[:, :, None]
        added = np.zeros((len(primes), size), np.int64)
        for j in range(size - k - 2):
            added = (added + factor[:, j, None] * h[:, :, k + 2 + j]) % p
        h[:, :, k + 1] = (h[:, :, k + 1] + added) % p

    found = np.zeros((size + 1, len(primes), size + 1), np.int64)  # of the leading blocks, by size
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k]) % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] = (found[k + 1] - (below * h[:, i, k] % primes)[:, None] * found[i]) % p
    return found[size]


def _primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2^31."""
    divisors = np.array([n for n in range(3, 46341, 2) if all(n % d for d in range(3, math.isqrt(n) + 1, 2))])
    odd = range((1 << 31) - 1, 46341, -2)
    return list(islice((n for n in odd if (n % divisors).all()), count))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a positive semidefinite integer matrix's polynomial."""
    size, trace = len(matrix), int(np.trace(matrix))
    bits = 2 + max(size * (trace.bit_length() + 1), 1)  # no coefficient exceeds (1 + trace)^size
    primes = _primes(-(-bits // 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = batch["prime"].to_numpy()
            for start in range(0, len(mine), PRIMES_AT_ONCE):
                some = mine[start : start + PRIMES_AT_ONCE]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(modular_polynomials(matrix, some)))], ["prime", "residues"])

    tasks = -(-len(primes) // PRIMES_AT_ONCE)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(run, "prime long, residues array<long>").collect()
    modulus, values = 1, np.zeros(size + 1, object)
    for row in rows:
        step = (np.array(row.residues, object) - values) * pow(modulus, -1, row.prime) % row.prime
        values, modulus = values + modulus * step, modulus * row.prime
    return [int(v - modulus if 2 * v > modulus else v) for v in values]


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, or as many as there are, of a polynomial with real roots only.

    Roots closer than the stated precision come out equal.
    """
    size = len(polynomial) - 1
    positive = size - next(k for k, c in enumerate(polynomial) if c)
    total = -polynomial[size - 1] if size else 0
    scale = max(ROOT_BITS - total.bit_length(), 0)
    scaled = [c << (scale * (size - k)) for k, c in enumerate(polynomial)]  # its roots are 2^scale times as large

    @lru_cache(maxsize=None)
    def above(point: int) -> int:
        """Roots above ``point``: sign changes of the polynomial in y, where x = point * (y + 1)."""
        moved, power = [], 1
        for c in scaled:
            moved.append(c * power)
            power *= point
        moved.reverse()
        for k in range(size, 0, -1):
            moved[: k + 1] = accumulate(moved[: k + 1])
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in pairwise(signs))

    roots = []
    for k in range(1, min(count, positive) + 1):
        low, high = 0, (total << scale) + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        roots.append((2 * low + 1, scale + 1))
    with localcontext(prec=DIGITS):
        return [Decimal(value) / (1 << bits) for value, bits in roots]


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a square system of decimals, by elimination with row exchange."""
    rows = np.column_stack([matrix, right])
    for k in range(len(rows)):
        pivot = max(range(k, len(rows)), key=lambda i: abs(rows[i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
    out = rows[:, len(rows) :]
    for k in range(len(rows) - 1, -1, -1):
        out[k] = (out[k] - rows[k, k + 1 : len(rows)] @ out[k + 1 :]) / rows[k, k]
    return out


def null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Orthogonal unit vectors, a row each, that ``matrix`` stretches by the given roots."""
    start = np.random.default_rng(7).integers(1, 1 << 30, (len(matrix), len(roots)))
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(matrix.shape)
        for k, root in enumerate(roots):
            vector = np.array([Decimal(int(v)) for v in start[:, k]], object)
            for _ in range(3):
                vector = _solve(exact - root * np.eye(len(matrix), dtype=int), vector[:, None])[:, 0]
                for other in found:  # equal roots share a null space
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(roots), len(matrix))


def components(spark: SparkSession, fit: Scatter, count: int) -> Components:
    """The ``count`` largest components with any variance."""
    roots = largest_roots(characteristic_polynomial(spark, fit.matrix), count)
    return Components(roots, null_vectors(fit.matrix, roots), int(np.trace(fit.matrix)))


def to_integers(vector: Column, scale: int, offset: int) -> Column:
    """Entries times ``scale``, rounded down, plus ``offset``; null for vectors with a null or infinite entry or NaN."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))  # NaN is larger than all
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Coordinates of integer vectors along their main components, scaled to unit variance.

    Takes ``vec_id`` and ``x`` (array<long>). Returns a row for each vector and each of the
    ``count`` largest components with any variance: component (from 1), n (vectors),
    deviation (the exact squared distance of n times the vector from the sum of all),
    whitened, explained (share of all variance) and identity_error (largest departure of the
    whitened vectors' covariance from the identity). Repeated rows each count. Null and empty
    vectors are left out, and so are those whose length is not the most frequent one.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sizes = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size = usual["size"]
    same = vectors.where(F.size("x") == size).select("vec_id", "x")
    fit = scatter(same, size)
    main = components(spark, fit, count)
    if not main.roots:
        return spark.createDataFrame([], schema)
    axes = (main.vectors / np.sqrt(np.array(main.roots, float))[:, None]).T
    sums = np.array(fit.sums, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, size)
            safe = fit.count * int(np.abs(x).max(initial=0)) < 1 << 62
            apart = fit.count * x - sums.astype(np.int64) if safe else fit.count * x.astype(object) - sums
            small = size * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 63
            squares = apart if small else apart.astype(object)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    pa.array([Decimal(int(v)) for v in (squares * squares).sum(axis=1)], pa.decimal128(38, 0)),
                    pa.array(list(apart.astype(float) @ axes), pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "w"],
            )

    whitened = stored(same.mapInArrow(project, "vec_id long, deviation decimal(38,0), w array<double>"), "whitened")
    places = [(i, j) for i in range(len(main.roots)) for j in range(i + 1)]
    spread = whitened.agg(*(F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in places)).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(spread, places, strict=True))
    explained = F.array(*(F.lit(float(root / main.total)) for root in main.roots))
    return whitened.select("vec_id", "deviation", F.posexplode("w").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
