"""Embeddings as uncorrelated components of variance 1, by spectral divide and conquer.

The covariance is summed over all vectors by Spark. It is a small table, as wide
as a vector is long, and its eigenvectors are found by halving: the polar factor of
the shifted covariance is +1 on the directions whose variance lies above the shift
and -1 on the others. So it splits the space in two invariant subspaces, which are
split on until each holds one component. The few leading components then travel
to all tasks, which project their vectors.

Entries are compared as whole numbers, ``floor(scale * entry) + offset``, so that
sums over all vectors are exact.

- Null vectors and vectors with null or non-finite entries are left out, and so are
  vectors that are shorter or longer than most, and those with an entry beyond 2^37.
- Components without variance can't be brought to variance 1 and are left out. If all
  vectors are equal, or the table is empty, the result is empty.
- Repeated rows count as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.vectors import as_doubles, usable_rows

SCALE, OFFSET = 1024, 100_000
LARGEST_ENTRY = 2.0 ** 37  # whole numbers of a batch then add up without overflow
COMPONENTS = 8
EPSILON = np.finfo(float).eps
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by weighted Halley steps.

    ``low`` bounds the smallest singular value from below. It sets the weights that
    bring all singular values to 1 in six steps or so, whatever their range is.
    """
    size = len(matrix)
    step = matrix / np.linalg.norm(matrix)
    low, eye = EPSILON, np.eye(size)
    while 1 - low > 10 * EPSILON:
        square = low * low
        root = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + root) + np.sqrt(
            8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * step, eye]))[0]
        step = b / c * step + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
    return step


def invariant_halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two subspaces that ``matrix`` maps to themselves, larger eigenvalues first."""
    size = len(matrix)
    random = np.random.default_rng(size)
    middle = np.trace(matrix) / size  # lies between the smallest and the largest eigenvalue
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    for nudge in (0, 1e-3, -1e-3, 1e-2, -1e-2):  # in case the shift is an eigenvalue itself
        shift = middle + nudge * spread / size
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        start = projector @ random.standard_normal((size, rank))
        start = projector @ np.linalg.qr(start)[0]
        basis = np.linalg.qr(start, mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(lower.T @ matrix @ upper) <= 100 * size * EPSILON * np.linalg.norm(matrix):
            return upper, lower
    raise ArithmeticError("the covariance can't be split")


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    noise = 4 * len(matrix) * EPSILON * np.linalg.norm(matrix)

    def split(basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        """Components inside the invariant subspace that ``basis`` spans, largest first."""
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        size = len(inner)
        if np.linalg.norm(inner - np.trace(inner) / size * np.eye(size)) <= noise:
            # One direction, or several of equal variance: any of their bases will do.
            return [(float(inner[i, i]), basis[:, i]) for i in range(min(size, wanted))]
        upper, lower = invariant_halves(inner)
        found = split(basis @ upper, wanted)
        if len(found) < wanted:
            found += split(basis @ lower, wanted - len(found))
        return found

    found = split(np.eye(len(matrix)), min(count, len(matrix)))
    found = sorted((f for f in found if f[0] > noise), key=lambda f: -f[0])
    vectors = np.array([v for _, v in found]).reshape(len(found), len(matrix))
    return np.array([e for e, _ in found]), vectors.T


@dataclass(frozen=True)
class Whitening:
    """What a fit on ``rows`` vectors found; small enough for every task."""
    length: int
    rows: int
    sums: tuple[int, ...]  # exact, per dimension
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers - self.mean) @ self.directions / np.sqrt(self.variances)


def whole_numbers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors in the batch, and their entries as whole numbers."""
    rows, matrix = usable_rows(vectors, length)
    fit = (np.abs(matrix) < LARGEST_ENTRY).all(axis=1)
    return rows[fit], np.floor(SCALE * matrix[fit]).astype(np.int64) + OFFSET


def summed(vectors: DataFrame, length: int, width: int,
           part: Callable[[np.ndarray], np.ndarray]) -> list:
    """``part`` (a flat array of ``width`` numbers) of all vectors, batch by batch, added up.

    Whole numbers add up exactly. Tasks combine the sums of their batches before they
    send them, so what travels depends on the width alone.
    """
    exact = np.issubdtype(part(np.zeros((0, length), dtype=np.int64)).dtype, np.integer)
    kind, total = ("long", "decimal(38,0)") if exact else ("double", "double")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = part(whole_numbers(batch.column("vector"), length)[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums)],
                                             ["at", "value"])

    sums = (vectors.select("vector").mapInArrow(add, f"at long, value {kind}")
            .groupBy("at").agg(F.sum(F.col("value").cast(total)).alias("value")))
    found = {row["at"]: row["value"] for row in sums.collect()}
    return [found.get(i, 0) for i in range(width)]


def covariance(vectors: DataFrame, length: int, rows: int, width: int,
               centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``centred`` makes of each vector: ``width`` numbers of mean 0."""
    def products(numbers: np.ndarray) -> np.ndarray:
        values = centred(numbers)
        return (values.T @ values).ravel()

    return np.array(summed(vectors, length, width * width, products)) \
        .reshape(width, width) / rows


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Leading components of all usable vectors, or None where there are none."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    most = lengths.orderBy(F.desc("count"), "length").first()
    if most is None:
        return None
    length = most["length"]
    *sums, rows = map(int, summed(vectors, length, length + 1,
                                  lambda x: np.append(x.sum(axis=0), len(x))))
    if rows == 0:
        return None
    mean = np.array([s / rows for s in sums])
    spread = covariance(vectors, length, rows, length, lambda x: x - mean)
    variances, directions = leading_components(spread, count)
    if not len(variances):
        return None
    return Whitening(length, rows, tuple(sums), mean, variances, directions,
                     variances / np.trace(spread))


def deviations(numbers: np.ndarray, fit: Whitening) -> pa.Array:
    """Squared distance of each row from the mean, times the squared number of rows.

    Exact: sums of 64-bit numbers are right up to a multiple of 2^64, which the
    estimate in doubles settles. Null where the result needs more than 63 bits.
    """
    sums = np.array([s % 2 ** 64 for s in fit.sums], dtype=np.uint64).astype(np.int64)
    apart = numbers * np.int64(fit.rows) - sums
    exact = (apart * apart).sum(axis=1)
    rough = ((numbers - fit.mean) ** 2).sum(axis=1)
    too_large = (rough * float(fit.rows) ** 2 > 2.0 ** 63.5) | (exact < 0)
    return pa.array(exact, mask=too_large)


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component (from 1): its whitened coordinate.

    ``n`` is the number of vectors in the fit, ``deviation`` the exact squared length of
    n times the whole numbers less their sums, ``explained`` the component's share of the
    whole variance, and ``identity_error`` the largest difference between the covariance of
    all whitened vectors and the identity.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", as_doubles("embedding").alias("vector"))
    fit = fit_whitening(vectors, count)
    if fit is None:
        return spark.createDataFrame([], RESULT)
    kept = len(fit.variances)
    white = covariance(vectors, fit.length, fit.rows, kept, fit.apply)
    error = float(np.abs(white - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = whole_numbers(batch.column("vector"), fit.length)
            each = pa.array(np.repeat(np.arange(len(rows)), kept))
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)).take(each),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(size, fit.rows)), deviations(numbers, fit).take(each),
                pa.array(fit.apply(numbers).ravel()),
                pa.array(np.tile(fit.explained, len(rows))), pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained",
                 "identity_error"])

    return vectors.mapInArrow(project, RESULT)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All stored embeddings on their eight leading components."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
