"""Least squares and ridge regression from distributed sums.

A fit needs only the column means and the centred cross-product (Gram)
matrix of the features and label: p(p+1)/2 + p sums computed by one
aggregation over the rows, wherever they are. The p x p solve then runs on
the driver; with p = 25 that is a 25 x 25 matrix whatever the row count.
Prediction is a column expression, evaluated inside whole-stage code
generation with no model object shipped to executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    rows: int

    def predict(self) -> Column:
        """b0 + x . b as a column expression over the feature columns."""
        expr = F.lit(self.intercept)
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.col(name) * F.lit(b)
        return expr

    def terms(self, spark: SparkSession) -> DataFrame:
        """One row per term: 'intercept', then each feature, with its coefficient."""
        rows = [("intercept", float(self.intercept))]
        rows += [(f, float(b)) for f, b in zip(self.features, self.coefficients)]
        schema = T.StructType([T.StructField("term", T.StringType()),
                               T.StructField("coefficient", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


def centred_moments(df: DataFrame, features: list[str], label: str):
    """Row count, means, centred Gram matrix X'X and X'y, by two aggregations.

    The second pass unfolds every row's centred values into its products with
    the values after it (two array explodes in the scan's stage) and sums them
    grouped by the (i, j) position: combined map-side, so each task ships one
    partial sum per entry of the (p+1) x (p+1) upper triangle, and only that
    triangle reaches the driver.
    """
    cols = [*features, label]
    first = df.agg(F.count(F.lit(1)).alias("n"),
                   *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    n = int(first["n"])
    if n == 0:
        raise ValueError("no rows to fit")
    means = {c: float(first[c]) for c in cols}
    size = len(cols)
    centred = df.select(F.array(*[F.col(c).cast("double") - F.lit(means[c]) for c in cols])
                        .alias("v"))
    firsts = centred.select("v", F.posexplode("v").alias("i", "x"))
    products = firsts.select(
        "i", "x", F.posexplode(F.slice("v", F.col("i") + 1, F.lit(size) - F.col("i")))
        .alias("k", "y"))
    sums = (products.groupBy("i", (F.col("i") + F.col("k")).alias("j"))
            .agg(F.sum(F.col("x") * F.col("y")).alias("s")).collect())
    full = np.zeros((size, size))
    for row in sums:
        full[row["i"], row["j"]] = full[row["j"], row["i"]] = float(row["s"] or 0.0)
    p = len(features)
    return n, means, full[:p, :p], full[:p, p]


@dataclass(frozen=True)
class Moments:
    """Sums of products of (1, features, label), each less a fixed centre.

    Those of disjoint sets of rows add up, and those of a part can be taken from those
    of the whole, so one pass over the rows serves a fit for every part left out.
    """
    features: tuple[str, ...]
    centre: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.features, self.centre, self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.features, self.centre, self.products - other.products)

    def fit(self, ridge_alpha: float) -> LinearFit:
        """The fit on these rows; a penalty of 0 gives least squares."""
        rows, sums = self.products[0, 0], self.products[0, 1:]
        gram = self.products[1:, 1:] - np.outer(sums, sums) / rows
        b = solve(gram[:-1, :-1], gram[:-1, -1], ridge_alpha)
        means = self.centre + sums / rows
        return LinearFit(self.features, float(means[-1] - means[:-1] @ b), tuple(b.tolist()),
                         round(rows))


def grouped_moments(df: DataFrame, features: list[str], label: str, by: str) -> dict:
    """Moments of the rows of each ``by`` value, by two aggregations.

    ``by`` must have few values, such as seasons: the driver gets one small matrix for each.
    """
    cols = [*features, label]
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    centre = np.array([means[c] or 0.0 for c in cols])
    values = F.array(F.lit(1.0), *[F.col(c).cast("double") - F.lit(float(m))
                                   for c, m in zip(cols, centre)])
    firsts = df.select(F.col(by).alias("g"), values.alias("v")).select(
        "g", "v", F.posexplode("v").alias("i", "x"))
    sums = (firsts.select("g", "i", "x", F.posexplode("v").alias("j", "y")).where("i <= j")
            .groupBy("g", "i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("s")).collect())
    size = len(cols) + 1
    found: dict = {row["g"]: np.zeros((size, size)) for row in sums}
    for g, i, j, value in sums:
        found[g][i, j] = found[g][j, i] = value
    return {g: Moments(tuple(features), centre, m) for g, m in found.items()}


def fitted_value(features: Sequence[str], terms: Column) -> Column:
    """A fit's prediction from an array column of its intercept and coefficients."""
    value = terms[0]
    for i, name in enumerate(features, 1):
        value = value + F.col(name) * terms[i]
    return value


def predict_by_group(df: DataFrame, fits: dict, by: str, out: str) -> DataFrame:
    """Rows whose ``by`` value has a fit of its own, with that fit's prediction."""
    some = next(iter(fits.values()), None)
    if some is None:
        return df.withColumn(out, F.lit(None).cast("double")).limit(0)
    table = df.sparkSession.createDataFrame(
        [(g, [fit.intercept, *fit.coefficients]) for g, fit in fits.items()],
        T.StructType([T.StructField(by, df.schema[by].dataType),
                      T.StructField("_b", T.ArrayType(T.DoubleType()))]))
    return (df.join(F.broadcast(table), by)
            .withColumn(out, fitted_value(some.features, F.col("_b"))).drop("_b"))


def min_norm_solve(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """The smallest-norm b minimising |y - Xb|^2, from the Gram matrix.

    Eigenvalues below a relative tolerance count as zero, so a rank-deficient
    fit (fewer rows than features, constant or collinear columns) returns the
    minimum-norm solution instead of an unstable one.
    """
    vals, vecs = np.linalg.eigh(gram)
    top = vals.max() if vals.size else 0.0
    tol = max(top, 0.0) * gram.shape[0] * np.finfo(float).eps * 16
    keep = vals > tol
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return vecs @ (inv * (vecs.T @ xty))


def solve(gram: np.ndarray, xty: np.ndarray, ridge_alpha: float) -> np.ndarray:
    if ridge_alpha > 0:
        return np.linalg.solve(gram + ridge_alpha * np.eye(len(gram)), xty)
    return min_norm_solve(gram, xty)


def fit_linear(df: DataFrame, features: list[str], label: str,
               ridge_alpha: float = 0.0) -> LinearFit:
    """Least squares with intercept; with ``ridge_alpha`` > 0 the coefficients (not
    the intercept) are penalised by alpha * |b|^2 on the unstandardised features."""
    n, means, gram, xty = centred_moments(df, features, label)
    b = solve(gram, xty, ridge_alpha)
    b0 = means[label] - float(np.dot([means[f] for f in features], b))
    return LinearFit(tuple(features), float(b0), tuple(float(v) for v in b), n)
