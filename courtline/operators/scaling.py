"""Min-max scaling fitted over a whole table or within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.numbers import round_half_even


def min_max_bounds(df: DataFrame, columns: Sequence[str],
                   by: Sequence[str] = ()) -> DataFrame:
    """Smallest and largest non-null value of each column, per ``by`` group.

    One partial/final aggregate; with ``by`` empty the result is one row.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"_min_{c}"),
                 F.max(c).cast("double").alias(f"_max_{c}")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def bounds_long(bounds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A one-row bounds table as one row per column: column_name, min_value, max_value."""
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"_min_{c}").alias("min_value"),
                        F.col(f"_max_{c}").alias("max_value")) for c in columns]
    return bounds.select(F.explode(F.array(*entries)).alias("b")).select("b.*")


def min_max_scale(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                  places: int = 2) -> DataFrame:
    """(x - min) / (max - min) rounded half-even to ``places``; 0 when max = min.

    Global bounds are a single row joined by broadcast (its size is fixed at
    one row). Per-group bounds have one row per group and are joined on the
    group keys; adaptive execution picks broadcast or shuffle from their
    measured size.
    """
    bounds = min_max_bounds(df, columns, by)
    joined = df.crossJoin(F.broadcast(bounds)) if not by else df.join(bounds, list(by), "left")
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(hi == lo, F.lit(0.0)) \
            .otherwise((F.col(c) - lo) / (hi - lo))
        joined = joined.withColumn(c, round_half_even(scaled, places))
    return joined.drop(*[f"_{k}_{c}" for c in columns for k in ("min", "max")])
