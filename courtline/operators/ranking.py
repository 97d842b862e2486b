"""Ranks, top-N and arg-max per group.

Ranks that only depend on how many *distinct larger values* or *rows with
larger values* a group holds are computed over a pre-aggregated table of
(group, value, rows) and joined back. That keeps a group with millions of
rows from becoming one sorted window partition in one task: the window only
ever sees one row per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize


def _value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows")))


def dense_rank_desc(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """1 + number of distinct larger ``value`` in the same ``by`` group; NULL stays NULL.

    With ``by`` empty the rank is global: the window then runs over the
    distinct values only, never over the rows.
    """
    distinct_values = df.where(F.col(value).isNotNull()).select(*by, value).distinct()
    w = Window.partitionBy(*by).orderBy(F.col(value).desc()) if by else \
        Window.orderBy(F.col(value).desc())
    ranks = distinct_values.withColumn(out, F.dense_rank().over(w).cast("int"))
    return df.join(ranks, [*by, value], "left")


def average_rank_desc(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean of the 1-based positions a row's tie group takes, largest first.

    rank = (rows with a larger value) + (rows in the tie group + 1) / 2, e.g.
    3, 1, 3, 2 gives 1.5, 4, 1.5, 3. NULL values get a NULL rank.
    """
    counts = _value_counts(df, by, value)
    w = (Window.partitionBy(*by).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        *by, value,
        (F.coalesce(F.sum("_rows").over(w), F.lit(0))
         + (F.col("_rows") + F.lit(1)) / F.lit(2.0)).cast("double").alias(out))
    return df.join(ranks, [*by, value], "left")


def total_before(df: DataFrame, order: Sequence[Column], amount: Column, out: str) -> DataFrame:
    """Sum of ``amount`` over all rows that come before a row, without a global window.

    The rows are dealt into ranges of the order and stored. Each range adds up its own
    rows and the total of the ranges before it, so the only table that one task sorts
    alone has a row per range. Rows that tie in ``order`` come in any order.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(df.withColumn("_amount", amount.cast("long"))
                        .repartitionByRange(ranges, *order)
                        .withColumn("_range", F.spark_partition_id()), "ranges")

    def so_far(column: str, window) -> Column:
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    offsets = dealt.groupBy("_range").agg(F.sum("_amount").alias("_all")).select(
        "_range", so_far("_all", Window.orderBy("_range")).alias("_before"))
    own = so_far("_amount", Window.partitionBy("_range").orderBy(*order))
    return (dealt.withColumn("_own", own).join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col("_before") + F.col("_own"))
            .drop("_range", "_amount", "_own", "_before"))


def global_positions(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Number all rows of the table from 1 in ``order``."""
    return total_before(df, order, F.lit(1), out).withColumn(out, F.col(out) + 1)


def global_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """1 + number of rows with a larger ``value`` in the whole table; NULL stays NULL.

    Equal values are counted first, so a value that many rows share is ranked once.
    """
    ranks = total_before(_value_counts(df, [], value), [F.desc(value)], F.col("_rows"), out)
    return df.join(ranks.select(value, (F.col(out) + 1).alias(out)), value, "left")


def dense_rank_within(df: DataFrame, by: Sequence[str], order: Column, out: str) -> DataFrame:
    """Dense rank by a window; for groups known to be small (a ballot, a top list)."""
    return df.withColumn(out, F.dense_rank().over(
        Window.partitionBy(*by).orderBy(order)).cast("int"))


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
          position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ``order`` must be total.

    Planned as a window group limit: each task keeps its own best ``n`` per
    group before the shuffle, so a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= n))


def arg_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            columns: Sequence[str] | None = None) -> DataFrame:
    """For each ``keys`` group the row with the largest ``order`` tuple.

    A ``max_by`` aggregate over a struct: it combines map-side, so a group is
    reduced inside every task before the shuffle and no group is ever sorted
    or held whole. ``order`` must break ties (add a unique column last).
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
