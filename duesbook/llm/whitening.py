"""Whitening of embeddings with components from an exact characteristic polynomial.

Vectors are made whole numbers first, so that the scatter matrix Spark sums up is
exact.  Its characteristic polynomial is found modulo many primes, one Spark task
for some of them each (Hessenberg reduction), and put together by Chinese
remaindering.  All its roots are real, so the number of roots above a point is
the number of sign changes in the shifted coefficients: halving an interval by
that count isolates each root to any precision.  Inverse iteration in long
decimals then gives the component of each root.

Only figures whose size depends on the number of dimensions reach the driver.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.scratch import Scratch

#: Binary digits after the point to which roots are found, and decimal digits of the inverse iteration.
ROOT_BITS, DIGITS = 80, 90
#: Entries of this size and more can't be summed exactly.
TOO_LARGE = 2.0**32


class Components(NamedTuple):
    """The fitted transformation: n fit vectors with sums, and per component its direction, variance and share."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: list[float]
    shares: list[float]


def whole_vectors(embeddings: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Columns id and x: each entry times `scale`, rounded down."""
    entries = F.col(vector_column).cast("array<double>")
    good = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    rows = embeddings.where(entries.isNotNull() & good).select(F.col(id_column).alias("id"), F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))
    usual = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where((F.size("x") == (usual.n if usual else 0)) & (F.size("x") > 0))


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact matrix of sums of products, from digits that doubles can multiply without rounding."""
    sign, rest, digits = np.sign(x), np.abs(x), []
    while rest.any():
        digits.append((sign * (rest & 0xFFFF)).astype(np.float64))
        rest = rest >> 16
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << 16 * (i + j)
    return total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's count (i = j = -1), sums (j = -1) and sums of products."""
    n, sums, products = 0, 0, 0
    for b in batches:
        if b.num_rows:
            x = _whole(b.column("x"))
            n, sums, products = n + len(x), sums + x.sum(0).astype(object), products + _products(x)
    if n:
        d = len(sums)
        i, j = np.indices((d, d)).reshape(2, -1)
        values = [decimal.Decimal(int(v)) for v in [n, *sums, *products.ravel()]]
        yield pa.record_batch(
            [pa.array(np.concatenate(([-1], np.arange(d), i)).astype(np.int32)), pa.array(np.concatenate(([-1], np.full(d, -1), j)).astype(np.int32)), pa.array(values, pa.decimal128(38, 0))],
            names=["i", "j", "value"],
        )


def _primes(bits: int) -> list[int]:
    """Primes below 2**28 whose product has more than so many binary digits."""
    small = np.arange(3, 2**14, 2)
    found, candidate, total = [], 2**28 - 1, 0
    while total <= bits:
        if (candidate % small).all():
            found.append(candidate)
            total += candidate.bit_length() - 1
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2**28, from the constant on."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        rows = np.flatnonzero(h[k + 1 :, k])
        if not len(rows):
            continue
        r = k + 1 + rows[0]
        h[[k + 1, r]] = h[[r, k + 1]]
        h[:, [k + 1, r]] = h[:, [r, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, d + 1):
        own = np.roll(found[k - 1], 1)
        below = 1
        own = own - h[k - 1, k - 1] * found[k - 1] % p
        for i in range(k - 1, 0, -1):
            below = below * int(h[i, i - 1]) % p
            if not below:
                break
            own = own - int(h[i - 1, k - 1]) * below % p * found[i - 1] % p
        found[k] = own % p
    return found[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a symmetric matrix of whole numbers without negative roots, from the constant on."""
    d = len(matrix)
    bits = d * (1 + int(np.trace(matrix)) // d).bit_length() + d + 2
    primes = _primes(bits)
    pieces = spark.sparkContext.parallelize(primes, min(len(primes), 32)).map(lambda p: (p, polynomial_modulo(matrix, p))).collect()
    whole, found = 1, [0] * (d + 1)
    for p, part in pieces:
        inverse = pow(whole, -1, p)
        found = [c + whole * ((r - c) * inverse % p) for c, r in zip(found, part, strict=True)]
        whole *= p
    return [c - whole if 2 * c > whole else c for c in found]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots (with their multiplicity) lie above a point, if all are real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        shifted[:end] = accumulate(shifted[:end], lambda total, c: total * point + c)
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in pairwise(signs))


def largest_roots(polynomial: list[int], count: int) -> list[decimal.Decimal]:
    """The largest roots above zero of a polynomial with real roots only, repeated ones repeatedly."""
    d = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (d - k) for k, c in enumerate(polynomial)]
    top = 1 << max(0, -scaled[d - 1]).bit_length() if d else 0
    out = []
    for nth in range(1, min(count, _roots_above(scaled, 0)) + 1):
        low, high = 0, top
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(scaled, middle) >= nth else (low, middle)
        top = high
        with decimal.localcontext(prec=DIGITS):
            out.append(decimal.Decimal(2 * low + 1) / (2 << ROOT_BITS))
    return out


def component(matrix: np.ndarray, root: decimal.Decimal, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that the matrix stretches by a root, at right angles to the others, by inverse iteration."""
    with decimal.localcontext(prec=DIGITS):
        d = len(matrix)
        exact = np.array([[decimal.Decimal(int(c)) for c in row] for row in matrix], dtype=object)
        left = exact - np.diag([root] * d)
        found = np.array([decimal.Decimal((k * k + 7 * len(others) * k) % 101 + 1) for k in range(d)], dtype=object)
        # Elimination with row exchanges; the last pivot is nearly zero, which is what makes the component stand out.
        order = np.arange(d)
        for k in range(d):
            r = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, r]], order[[k, r]] = left[[r, k]], order[[r, k]]
            if not left[k, k]:
                left[k, k] = root.scaleb(-DIGITS) or decimal.Decimal(1).scaleb(-DIGITS)
            left[k + 1 :, k] /= left[k, k]
            left[k + 1 :, k + 1 :] -= np.outer(left[k + 1 :, k], left[k, k + 1 :])
        for _ in range(3):
            found = found[order]
            for k in range(1, d):
                found[k] -= left[k, :k] @ found[:k]
            for k in range(d - 1, -1, -1):
                found[k] = (found[k] - left[k, k + 1 :] @ found[k + 1 :]) / left[k, k]
            for other in others:
                found = found - other * (other @ found)
            found = found / (found @ found).sqrt()
        return found if found[int(np.argmax(np.abs(found)))] > 0 else -found


def fit_components(fit: DataFrame, count: int) -> Components | None:
    """The components of largest variance above zero of the vectors in column x, each row counting once."""
    sums = {(r.i, r.j): int(r.value) for r in fit.select("x").mapInArrow(_moments, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    if not sums:
        return None
    n, d = sums[-1, -1], max(i for i, _ in sums) + 1
    total = [sums[i, -1] for i in range(d)]
    scatter = np.array([[n * sums[i, j] - total[i] * total[j] for j in range(d)] for i in range(d)], dtype=object)
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, scatter), count)
    directions: list[np.ndarray] = []
    for root in roots:
        directions.append(component(scatter, root, directions))
    trace = decimal.Decimal(int(np.trace(scatter)))
    return Components(n, total, np.array(directions, dtype=np.float64).reshape(-1, d), [float(r / (n * n)) for r in roots], [float(r / trace) for r in roots])


def _deviations(x: np.ndarray, fitted: Components) -> tuple[np.ndarray, pa.Array]:
    """n * x - sums, and the exact sum of its squares (null where that doesn't fit a long)."""
    largest = fitted.n * int(np.abs(x).max(initial=0)) + max(map(abs, fitted.sums))
    kind = np.int64 if x.shape[1] * largest * largest < 2**63 else object
    off = x.astype(kind) * fitted.n - np.array(fitted.sums, dtype=kind)
    squares = (off * off).sum(1)
    return off, pa.array([v if v < 2**63 else None for v in squares] if kind is object else squares, pa.int64())


def _project(fitted: Components):
    weights = fitted.directions.T / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                off, squares = _deviations(_whole(b.column("x")), fitted)
                whitened = (off.astype(np.float64) / fitted.n) @ weights
                lists = pa.ListArray.from_arrays(np.arange(len(off) + 1, dtype=np.int32) * weights.shape[1], pa.array(whitened.ravel()))
                yield pa.record_batch([b.column("id"), squares, lists], names=["id", "deviation", "whitened"])

    return run


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project vectors on the components of largest variance, each scaled to variance 1.

    Entries are multiplied by `scale` and rounded down.  Mean, variances and
    components are those of the distinct vectors.  Returns a row per vector and
    component: the id column, component (from 1), n (distinct vectors), deviation
    (exact sum of the squares of n * x - sums; null where a long can't hold it),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of whitened is from the identity).

    Null vectors, those with null or non-finite entries, with entries of 2**32 or
    more, and vectors of another length than most are left out.  Components
    without variance are left out too, so one distinct vector gives no rows.
    Repeated rows each keep theirs.  Other columns are ignored.
    """
    scratch = Scratch(embeddings.sparkSession)
    rows = whole_vectors(embeddings, id_column, vector_column, scale)
    kind = rows.schema["id"].dataType.simpleString()
    fit = scratch.write(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_components(fit, components)
    if fitted is None or not fitted.variances:
        empty = f"{id_column} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], empty)
    project = lambda df: df.mapInArrow(_project(fitted), f"id {kind}, deviation long, whitened array<double>")
    pairs = [(i, j) for i in range(len(fitted.variances)) for j in range(i + 1)]
    own = project(fit.withColumn("id", F.lit(None).cast(kind)))
    covariances = own.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True))
    shares = F.array(*map(F.lit, fitted.shares))
    flat = project(rows).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return flat.select(
        F.col("id").alias(id_column), (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("k")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
