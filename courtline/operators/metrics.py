"""Model quality metrics as aggregations: RMSE, weighted rank error, correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.numbers import round_half_even
from courtline.operators.ranking import average_rank_desc

# Weights of the weighted rank error: first place, second place, everyone else.
RANK_WEIGHTS = (3, 2, 1)


def rmse(df: DataFrame, label: str, pred: str, places: int | None = 2) -> DataFrame:
    """Root mean squared error as a one-row DataFrame (column rmse)."""
    value = F.sqrt(F.avg(F.pow(F.col(label) - F.col(pred), 2)))
    if places is not None:
        value = round_half_even(value, places)
    return df.agg(value.alias("rmse"))


def weighted_rank_differences(df: DataFrame, pred: str, actual: str, by: Sequence[str],
                              out: str, weight_by: str = "actual",
                              weights: tuple[int, int, int] = RANK_WEIGHTS) -> DataFrame:
    """|predicted rank - true rank| x weight of each row, as column ``out``."""
    ranked = average_rank_desc(df, by, pred, "_pred_rank")
    ranked = average_rank_desc(ranked, by, actual, "_true_rank")
    basis = F.col("_true_rank") if weight_by == "actual" else F.col("_pred_rank")
    weight = F.when(basis == 1, weights[0]).when(basis == 2, weights[1]).otherwise(weights[2])
    return ranked.withColumn(out, F.abs(F.col("_pred_rank") - F.col("_true_rank")) * weight) \
        .drop("_pred_rank", "_true_rank")


def mean_per_group(total: Column, by: Sequence[str]) -> Column:
    """A sum over all rows per number of ``by`` groups, to 0 places, halves to even."""
    groups = F.count_distinct(*[F.col(c) for c in by]) if by else F.lit(1)
    return round_half_even(F.sum(total) / groups, 0).cast("double")


def weighted_rank_error(df: DataFrame, pred: str, actual: str,
                        by: Sequence[str] = ("league_id", "season"),
                        weight_by: str = "actual",
                        weights: tuple[int, int, int] = RANK_WEIGHTS) -> DataFrame:
    """Sum of |predicted rank - true rank| x weight over all rows, per group count.

    Ranks are average ranks (largest first) within each ``by`` group. The
    weight follows the true rank (``weight_by='actual'``) or the predicted
    rank (``'pred'``): first place weighs ``weights[0]``, second ``weights[1]``,
    others ``weights[2]``. Rounded to 0 places, halves to even. One row.
    """
    by = list(by)
    ranked = weighted_rank_differences(df, pred, actual, by, "_diff", weight_by, weights)
    return ranked.agg(mean_per_group(F.col("_diff"), by).alias("weighted_error"))


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, diagonal included.

    Each pair uses the rows where both of its columns are not NULL. Every row
    is unfolded into its p(p+1)/2 unordered (x, y) pairs by two array
    explodes inside the scan's stage, and one grouped aggregation keyed by the pair takes population
    variances and covariance: combined map-side, so each task ships one
    partial row per pair and the shuffle stays p(p+1)/2 rows per task
    however many rows there are. Fewer than two rows or a constant column
    gives NULL. Output: col_a, col_b, corr.
    """
    columns = list(columns)
    p = len(columns)
    names = F.array(*[F.lit(c) for c in columns])
    values = df.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("v"))
    firsts = values.select("v", F.posexplode("v").alias("i", "x"))
    # For column i, the columns i..p-1 as the second of the pair.
    unfolded = firsts.select(
        "i", "x", F.posexplode(F.slice("v", F.col("i") + 1, F.lit(p) - F.col("i")))
        .alias("k", "y")).select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("i") + F.col("k") + 1).alias("col_b"), "x", "y")
    both = unfolded.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = both.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cov"),
        (F.var_pop("x") * F.var_pop("y")).alias("spread"))
    corr = F.when((F.col("n") >= 2) & (F.col("spread") > 0),
                  F.try_divide(F.col("cov"), F.sqrt(F.col("spread"))))
    upper = stats.select("col_a", "col_b", corr.alias("corr"))
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    # Pairs with no row where both are present still get a (NULL) row.
    every_pair = df.sparkSession.createDataFrame(
        [(a, b) for a in columns for b in columns], "col_a string, col_b string")
    return every_pair.join(upper.unionByName(lower), ["col_a", "col_b"], "left")
