"""Whitening of embedding vectors along exactly determined principal components.

Entries become integers, so the scatter matrix of all vectors is known exactly.
Its characteristic polynomial follows from Hessenberg reductions modulo many
primes, put together by Chinese remaindering.  All its roots are real, so the
signs of shifted coefficients count the roots above any bound, and halving
intervals isolates them to any precision.  Inverse iteration in long decimals
then finds each component as the null space of the scatter less its eigenvalue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import stored

#: Steps per unit of an entry, and what is added to each integer.
STEPS = 1024
SHIFT = 100_000
#: Entries count as at most this many steps, so that sums of squares stay exact in 38 digits.
LARGEST_STEP = 1 << 50
#: Rows multiplied at once, and the digits by which their products stay exact in doubles.
BLOCK_ROWS = 1 << 10
DIGIT_BITS = 21
#: Eigenvalues are isolated to this many bits below the largest; closer ones share an eigenspace.
ROOT_BITS = 160
DECIMALS = 120


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return rows.filter(F.col(vector).isNotNull() & finite)


def steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix of whole steps; shorter ones get zeros behind."""
    lengths = np.asarray(vectors.value_lengths())
    values = np.floor(np.asarray(vectors.flatten(), float) * STEPS)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.clip(values, -LARGEST_STEP, LARGEST_STEP)
    return matrix


def exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x as Python integers, by products of short digits that doubles hold exactly."""
    digits, total = [], 0
    while x.any():
        low = ((x + (1 << DIGIT_BITS - 1)) & ((1 << DIGIT_BITS) - 1)) - (1 << DIGIT_BITS - 1)
        digits.append(low.astype(float))
        x = (x - low) >> DIGIT_BITS
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total = total + ((a.T @ b).astype(np.int64).astype(object) << DIGIT_BITS * (i + j))
    return total


@dataclass
class Moments:
    """Number of vectors, their sums per dimension and the sums of products of every two dimensions, all exact."""

    n: int
    sums: list[int]
    products: np.ndarray

    def scatter(self) -> np.ndarray:
        """n squared times the covariance, an integer matrix."""
        sums = np.array(self.sums, object)
        return self.n * self.products - np.outer(sums, sums)


def moments(rows: DataFrame, vector: str) -> Moments:
    """Exact moments of all vectors, summed in the tasks first; only they reach the driver."""
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            x = steps(batch[0], width)
            for begin in range(0, len(x), BLOCK_ROWS):
                block = x[begin : begin + BLOCK_ROWS]
                count += len(block)
                sums = sums + block.sum(axis=0).astype(object)
                products = products + exact_products(block)
        if count:
            values = [Decimal(int(v)) for v in (count, *sums, *products.ravel())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array(values, pa.decimal128(38, 0))], ["place", "value"]
            )

    parts = rows.select(vector).mapInArrow(partial, "place int, value decimal(38,0)")
    # one row for the count and each entry of the moments
    found = {r["place"]: int(r["total"]) for r in parts.groupBy("place").agg(F.sum("value").alias("total")).collect()}
    values = [found.get(i, 0) for i in range(1 + width + width * width)]
    return Moments(values[0], values[1 : 1 + width], np.array(values[1 + width :], object).reshape(width, width))


def primes_below(bound: int, bits: int) -> list[int]:
    """The largest primes below ``bound`` whose product has more than ``bits`` bits."""
    small = [p for p in range(2, isqrt(bound) + 1) if all(p % q for q in range(2, isqrt(p) + 1))]
    found, top, have = [], bound, 0
    while have <= bits:
        window = np.ones(1 << 12, bool)
        begin = top - len(window)
        for p in small:
            window[-begin % p :: p] = False
        for offset in np.flatnonzero(window)[::-1]:
            if have <= bits:
                found.append(begin + int(offset))
                have += found[-1].bit_length() - 1
        top = begin
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo a prime below 2^31, constant first.

    Similarity steps clear everything below the first subdiagonal; a recurrence
    over the leading blocks of that Hessenberg form gives the polynomial.
    """
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(n - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        pivot, row = k + 1 + int(pivots[0]), k + 1
        h[[row, pivot]] = h[[pivot, row]]
        h[:, [row, pivot]] = h[:, [pivot, row]]
        factors = h[row + 1 :, k] * pow(int(h[row, k]), -1, p) % p
        h[row + 1 :] = (h[row + 1 :] - factors[:, None] * h[row] % p) % p
        h[:, row] = (h[:, row] + (h[:, row + 1 :] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        blocks[k + 1, 1:] = blocks[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a positive semidefinite integer matrix.

    Every prime is a row of its own, so Spark's tasks share the reductions.
    """
    size = len(matrix)
    # coefficients are sums of products of eigenvalues, none above the trace
    bits = size * (int(np.trace(matrix)).bit_length() + 1) + 2
    primes = primes_below(1 << 31, bits)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "values": [polynomial_modulo(matrix, int(p)) for p in batch["p"]]})

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 16))
    total, product = [0] * (size + 1), 1
    for p, values in rows.mapInPandas(reduce, "p long, values array<long>").collect():  # a row per prime
        lift = pow(product, -1, p)
        total = [t + product * ((v - t) * lift % p) for t, v in zip(total, values)]
        product *= p
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], bound: int, shift_bits: int) -> int:
    """How many roots lie above bound / 2^shift_bits, multiple ones counted as often, if all roots are real.

    By the rule of signs, that is the number of sign changes after moving the bound to zero.
    """
    top = len(polynomial) - 1
    values = [c << shift_bits * (top - i) for i, c in enumerate(polynomial)]
    for i in range(top):
        for j in range(top - 1, i - 1, -1):
            values[j] += bound * values[j + 1]
    signs = [v > 0 for v in values if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots of a polynomial with real roots only, falling, to ROOT_BITS bits."""
    span = max(map(abs, polynomial[-2:-1] or [0])).bit_length()  # the trace bounds all roots
    shift = ROOT_BITS - span if span < ROOT_BITS else 0
    found = []
    for nth in range(1, count + 1):
        low, high, single = 0, 1 << span + shift, False
        if roots_above(polynomial, 0, shift) < nth:
            break
        while high - low > 1:
            middle = (low + high) // 2
            if single:  # the sign alone tells the side
                value = 0
                for i, c in enumerate(reversed(polynomial)):
                    value = value * middle + (c << shift * i)
                above = value < 0 if nth % 2 else value > 0
            else:
                beyond = roots_above(polynomial, middle, shift)
                above = beyond >= nth
            low, high = (middle, high) if above else (low, middle)
            if not single:
                single = roots_above(polynomial, low, shift) == nth and roots_above(polynomial, high, shift) == nth - 1
        found.append(Fraction(2 * low + 1, 2 << shift))
    return found


def eigenvectors(matrix: np.ndarray, values: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors (rows) of a symmetric integer matrix for given eigenvalues.

    Equal eigenvalues get orthogonal vectors.  The sign makes the largest entry positive.
    """
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = DECIMALS
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        start = np.random.default_rng(0)
        for nth, value in enumerate(values):
            rows = exact.copy()
            rows[np.diag_indices(size)] -= Decimal(value.numerator) / Decimal(value.denominator)
            tiny = abs(exact).max() * Decimal(10) ** (5 - DECIMALS)
            order, factors = [], []
            for k in range(size):
                pivot = k + int(np.argmax(abs(rows[k:, k])))
                rows[[k, pivot]] = rows[[pivot, k]]
                rows[k, k] = rows[k, k] or tiny
                order.append(pivot)
                factors.append(rows[k + 1 :, k] / rows[k, k])
                rows[k + 1 :, k:] -= np.outer(factors[-1], rows[k, k:])
            same = [v for v, other in zip(found, values) if other == value]
            vector = np.array([Decimal(int(v)) for v in start.integers(1, 1 << 30, size)], object)
            for _ in range(3):
                for k in range(size):
                    vector[[k, order[k]]] = vector[[order[k], k]]
                    vector[k + 1 :] -= factors[k] * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - rows[k, k + 1 :].dot(vector[k + 1 :])) / rows[k, k]
                for _ in same:  # twice or more, so that rounding leaves nothing of the earlier ones
                    for other in same:
                        vector = vector - other * other.dot(vector)
                vector = vector / vector.dot(vector).sqrt()
            found.append(vector if vector[int(np.argmax(abs(vector)))] > 0 else -vector)
    return np.array(found, float).reshape(len(found), size)


@dataclass
class Whitener:
    """Projection of vectors onto unit components, each scaled to variance one."""

    moments: Moments
    values: list[Fraction]
    vectors: np.ndarray

    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        trace = int(np.trace(self.moments.scatter()))
        return [float(v / trace) for v in self.values]

    def transform(self, rows: DataFrame, vector: str) -> DataFrame:
        """``rows`` with whitened (array of double) and deviation (decimal), the exact sum of squares
        of n times the vector less the sums."""
        n, width = self.moments.n, len(self.moments.sums)
        centre = [round(Fraction(s, n)) for s in self.moments.sums]
        rest = np.array([float(Fraction(s, n) - c) for s, c in zip(self.moments.sums, centre)])
        left = np.array([s - n * c for s, c in zip(self.moments.sums, centre)], np.int64)  # below n
        centre = np.array(centre, np.int64)
        # the scatter is n squared times the covariance
        scale = np.array([float(Fraction(n) ** 2 / v) ** 0.5 for v in self.values])
        projection = self.vectors.T * scale

        @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                x = steps(batch, width) - centre
                far = n * (float(np.abs(x).max(initial=0)) + 1)
                y = n * (x if far**2 * width < 2**62 else x.astype(object)) - left
                squares = [Decimal(int(d)) if d < 10**38 else None for d in (y * y).sum(axis=1)]
                whitened = (x - rest) @ projection
                places = pa.array(np.arange(len(x) + 1) * whitened.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(places, pa.array(whitened.ravel()))
                yield pa.StructArray.from_arrays([lists, pa.array(squares, pa.decimal128(38, 0))], ["whitened", "deviation"])

        return rows.withColumn("_white", project(F.col(vector))).select(*[F.col(f"`{c}`") for c in rows.columns], "_white.*")


def fit_whitener(rows: DataFrame, vector: str, components: int) -> Whitener:
    """Learn from all vectors; components without variance are left out, so there may be fewer."""
    known = moments(rows, vector)
    scatter = known.scatter()
    if not known.n or not np.trace(scatter):
        return Whitener(known, [], np.zeros((0, len(known.sums))))
    values = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), min(components, len(scatter)))
    return Whitener(known, values, eigenvectors(scatter, values))


def identity_error(white: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened`` less the identity, in absolute value."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    entries = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]
    row = white.agg(*[e.alias(f"c{k}") for k, e in enumerate(entries)]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Embeddings along their principal components, without correlation and with variance one.

    Vectors that are null or hold null, NaN or infinite entries are left out.
    Shorter vectors count as followed by zeros, entries beyond 2^40 as 2^40;
    repeated rows count each.  Components without variance have no rows, so
    equal vectors and an empty table give an empty result.  Returns a row per
    vector and component: vec_id, component (from 1), n (vectors), deviation
    (null beyond the range of a long), whitened, explained and identity_error.
    """
    rows = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    whitener = fit_whitener(rows, "embedding", components)
    found = len(whitener.values)
    if found:
        white = stored(whitener.transform(rows, "embedding").drop("embedding"), "whitened")
        error = identity_error(white, found)
    else:
        white = rows.limit(0).select("vec_id", F.array(F.lit(0.0)).alias("whitened"), F.lit(0).alias("deviation"))
        error = 0.0
    explained = F.array(*map(F.lit, whitener.explained() if found else [0.0]))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.moments.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("value").alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
