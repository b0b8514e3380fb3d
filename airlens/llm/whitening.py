"""Whitening of embeddings by exact principal components.

Vectors are put on an integer grid, so one pass over the table gives their scatter matrix
without any rounding. Its characteristic polynomial is computed modulo many primes, one task
for some of them, and put together by the Chinese remainder theorem. All its roots are real,
so the signs of its shifted coefficients tell how many lie above any point; halving finds each
root to far more digits than a double has. Inverse iteration, in fixed-point numbers of the
same precision, gives the vector that the matrix less a root sends to zero."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import table
from airlens.session import stored

#: Grid steps in one unit. Where the grid has its zero changes no result.
STEPS = 1024
#: Components that vectors are projected on at most.
COMPONENTS = 8
#: Binary digits after the point, of roots and of what inverse iteration calculates with.
ROOT_BITS, VECTOR_BITS = 96, 192
#: Products of so many rows of 20-bit numbers add up without rounding in a double.
_EXACT_ROWS, _LIMB = 1 << 13, 20
_WHOLE = pa.decimal128(38, 0)


class Components(NamedTuple):
    """What whitening needs to know of the vectors it was fitted on."""

    n: int  #: vectors
    sums: np.ndarray  #: of their grid values
    values: list[float]  #: variance along each component, largest first
    shares: list[float]  #: of all variance
    vectors: np.ndarray  #: a column for each component


def grid_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``(vec_id, grid values)`` of the usable vectors, for each length that occurs."""
    vectors = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(vectors), 0)
    for length in filter(None, lengths.unique().to_pylist()):
        chosen = pc.equal(lengths, length)
        entries = vectors.filter(chosen).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        finite = np.isfinite(entries).all(1)
        steps = np.floor(STEPS * entries[finite])
        if len(steps) and np.abs(steps).max() >= 2.0**62:
            raise ValueError("an embedding has an entry beyond the grid's range")
        yield batch.column("vec_id").filter(chosen).filter(pa.array(finite)), steps.astype(np.int64)


def products(values: np.ndarray) -> np.ndarray:
    """The sums of products of every two columns, exactly, as Python integers."""
    limbs = []
    while np.abs(values).max(initial=0) >= 1 << _LIMB:
        limbs.append(values & (1 << _LIMB) - 1)
        values = values >> _LIMB
    limbs = [x.astype(float) for x in (*limbs, values)]
    total = np.zeros((values.shape[1],) * 2, object)
    for at in range(0, len(values), _EXACT_ROWS):
        rows = slice(at, at + _EXACT_ROWS)
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a[rows].T @ b[rows]).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each length: the number of vectors, their sum and the upper half of their products."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, values in grid_vectors(batch):
            length = values.shape[1]
            sums = [sum(x) for x in values.T.tolist()]
            own = np.array([len(values), *sums, *products(values)[np.triu_indices(length)]], object)
            found[length] = found.get(length, 0) + own
    for length, own in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([length] * len(own), pa.int32()), pa.array(range(len(own)), pa.int32()), pa.array([int(x) for x in own], _WHOLE)],
            names=["length", "at", "value"])


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, sums, n² times the covariance)`` of the vectors of the most frequent length."""
    moments = (vectors.select("vec_id", "embedding").mapInArrow(_moments, "length int, at int, value decimal(38,0)")
               .groupBy("length", "at").agg(F.sum("value").cast("decimal(38,0)").alias("value")))
    moments = stored(moments, "moments")
    top = moments.where("at = 0 and value > 0").orderBy(F.desc("value"), "length").first()
    if top is None:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    n, *own = (int(x.value) for x in moments.where(F.col("length") == top.length).orderBy("at").collect())
    sums, upper = np.array(own[: top.length], object), np.triu_indices(top.length)
    squares = np.zeros((top.length,) * 2, object)
    squares[upper] = own[top.length :]
    squares.T[upper] = squares[upper]
    return n, sums, n * squares - np.outer(sums, sums)


def primes(count: int) -> list[int]:
    """The largest primes below 2^31."""
    below, width = 1 << 31, 64 * count + 1000
    small, segment = np.ones(46342, bool), np.ones(width, bool)
    small[:2] = False
    for p in range(2, 46342):
        if small[p]:
            small[p * p :: p] = False
            segment[-(below - width) % p :: p] = False
    return (below - width + np.flatnonzero(segment)).tolist()[-count:]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The coefficients of the characteristic polynomial modulo a prime, constant first."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, n - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        other = m + pivots[0]
        h[[m, other]] = h[[other, m]]
        h[:, [m, other]] = h[:, [other, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(1)) % p
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    for k in range(n):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(0)) % p
    return found[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients for a matrix whose roots are all real and not negative, constant
    first. Their size is bounded by the trace, and their signs alternate."""
    n, trace = len(matrix), int(np.trace(matrix))
    moduli = primes(1 + int(n * math.log2(2 + trace // n)) // 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column("p").to_pylist():
                yield pa.RecordBatch.from_pydict({"p": [p], "found": [polynomial_modulo(matrix, p).tolist()]})

    tasks = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(min(len(moduli), 64), "p")
    total, product = np.zeros(n + 1, object), 1
    for p, found in tasks.mapInArrow(run, "p long, found array<long>").collect():
        found = np.array([x * (-1) ** (n - k) for k, x in enumerate(found)], object)
        total += product * ((found - total) * pow(product, -1, p) % p)
        product *= p
    return [int(x) * (-1) ** (n - k) for k, x in enumerate(total)]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest roots of a polynomial that has only real ones, none negative: repeated ones
    repeatedly, in units of 2^-ROOT_BITS, each rounded up."""
    degree = len(polynomial) - 1
    scaled = [x << ROOT_BITS * (degree - k) for k, x in enumerate(polynomial)]

    @functools.cache
    def above(point: int) -> int:
        """How many roots lie above: the changes of sign among the coefficients around it."""
        shifted = scaled[::-1]
        for end in range(degree, 0, -1):
            for k in range(1, end + 1):
                shifted[k] += point * shifted[k - 1]
        signs = [x > 0 for x in shifted if x]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    roots = []
    for k in range(1, count + 1):
        (low, over), (high, beyond) = (0, above(0)), (1 - scaled[-2], 0)
        while high - low > 1:
            middle = (low + high) // 2
            if (over, beyond) == (k, k - 1):
                # One root is left between them, so the sign of the value tells its side.
                value = functools.reduce(lambda total, x: total * middle + x, reversed(scaled))
                found = k if value and (value < 0) == (k % 2 == 1) else k - 1
            else:
                found = above(middle)
            if found >= k:
                low, over = middle, found
            else:
                high, beyond = middle, found
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a nearly singular system in fixed-point numbers."""
    rows, n = np.column_stack([matrix, right]), len(matrix)
    for j in range(n):
        pivot = max(range(j, n), key=lambda i: abs(rows[i, j]))
        rows[[j, pivot]] = rows[[pivot, j]]
        rows[j, j] = rows[j, j] or 1
        factors = (rows[j + 1 :, j] << VECTOR_BITS) // rows[j, j]
        rows[j + 1 :, j:] -= factors[:, None] * rows[j, j:] >> VECTOR_BITS
    found = np.zeros(n, object)
    for j in range(n - 1, -1, -1):
        rest = rows[j, n] - (int(rows[j, j + 1 : n] @ found[j + 1 :]) >> VECTOR_BITS if j < n - 1 else 0)
        found[j] = (rest << VECTOR_BITS) // rows[j, j]
    return found


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each root, in columns, at right angles to each other. Each starts from
    another vector, so a repeated root gets as many as it needs."""
    found: list[np.ndarray] = []
    for root in roots:
        shifted = matrix << VECTOR_BITS
        shifted[np.diag_indices(len(matrix))] -= root << VECTOR_BITS - ROOT_BITS
        vector = np.array([(7919 * (i + 1) * (len(found) + 1)) % 1009 + 1 for i in range(len(matrix))], object) << VECTOR_BITS
        for _ in range(2):
            vector = _solve(shifted, vector)
            for _ in range(2):
                vector = (vector << VECTOR_BITS) // math.isqrt(int(vector @ vector))
                for other in found:
                    vector = vector - ((int(vector @ other) >> VECTOR_BITS) * other >> VECTOR_BITS)
        found.append((vector << VECTOR_BITS) // math.isqrt(int(vector @ vector)))
    return np.array([[float(Fraction(int(x), 1 << VECTOR_BITS)) for x in vector] for vector in found]).reshape(len(found), len(matrix)).T


def fit(vectors: DataFrame, most: int = COMPONENTS) -> Components:
    """The principal components of ``vectors (embedding, ...)``, at most ``most``; those without
    variance are left out. What the driver does grows with the vectors' length alone."""
    n, sums, matrix = scatter(vectors)
    common = math.gcd(*matrix.ravel().tolist())
    if not common:
        return Components(n, sums, [], [], np.zeros((len(sums), 0)))
    matrix //= common
    polynomial = characteristic_polynomial(vectors.sparkSession, matrix)
    rank = len(matrix) - next(k for k, x in enumerate(polynomial) if x)
    roots = largest_roots(polynomial, min(most, rank))
    unit = Fraction(common, n * n << ROOT_BITS)
    return Components(n, sums, [float(x * unit) for x in roots], [float(Fraction(x, int(np.trace(matrix)) << ROOT_BITS)) for x in roots],
                      null_vectors(matrix, roots))


def whitened(vectors: DataFrame, fitted: Components) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every usable row of ``vectors (vec_id, embedding,
    ...)``: the vector on each component, in units of its standard deviation. ``deviation``
    is the squared distance from the mean, on the grid and times n², exactly.

    Vectors that are null or empty, hold null or non-finite entries or have another length than
    most take no part. Without any variance there are no components, and ``whitened`` is empty."""
    n, sums = fitted.n, fitted.sums
    scale = np.sqrt(np.array(fitted.values))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values in grid_vectors(batch):
                if values.shape[1] != len(sums):
                    continue
                largest = n * int(np.abs(values).max(initial=0)) + max(map(abs, sums))
                # Python's integers take over where 64 bits could overflow.
                kind = np.int64 if largest**2 * len(sums) < 1 << 63 else object
                spread = n * values.astype(kind) - sums.astype(kind)
                squares = [int(x) for x in (spread * spread).sum(1)]
                points = (spread / n).astype(float) @ fitted.vectors / scale
                ends = np.arange(len(points) + 1, dtype=np.int32) * len(scale)
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array(squares, _WHOLE), pa.ListArray.from_arrays(pa.array(ends), pa.array(points.ravel()))],
                    names=["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(points: DataFrame, components: int) -> float | None:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    entry = lambda i: F.col("whitened")[i]
    errors = [F.abs(F.covar_pop(entry(i), entry(j)) - F.lit(float(i == j))) for i in range(components) for j in range(i + 1)]
    return points.agg(F.array_max(F.array(*errors))).first()[0] if errors else None


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on each of the main components, with how well these whiten the table."""
    vectors = table(spark, data_dir, "embeddings")
    fitted = fit(vectors)
    points = stored(whitened(vectors, fitted), "whitened")
    error = identity_error(points, len(fitted.values))
    shares = F.array(*map(F.lit, fitted.shares)).cast("array<double>")
    return points.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
