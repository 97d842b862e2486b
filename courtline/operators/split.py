"""Splitting a table by whole seasons (groups), never by single rows."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hash_order_split(df: DataFrame, group: str = "season", seed: int = 42,
                     parts: Sequence[tuple[str, int]] = (("test", 4),),
                     rest: str = "train") -> DataFrame:
    """Assign every distinct ``group`` value to a part by a seeded hash order.

    Groups are ordered by the lower-case hex MD5 of '<seed>:<group>'; the
    first n1 go to the first part, the next n2 to the second, and so on;
    the remainder to ``rest``. Returns (group, split). Every task picks the first
    groups of its own, so there may be many groups, and only those of the parts
    reach the driver.
    """
    groups = df.select(group).where(F.col(group).isNotNull()).distinct()
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(group).cast("string")))
    labels = [name for name, size in parts for _ in range(size)]
    first = groups.orderBy(order, group).limit(len(labels)).collect()
    schema = T.StructType([groups.schema[group], T.StructField("split", T.StringType())])
    named = df.sparkSession.createDataFrame(
        [(row[0], label) for row, label in zip(first, labels)], schema)
    return groups.join(F.broadcast(named), group, "left").select(
        group, F.coalesce("split", F.lit(rest)).alias("split"))


def attach_split(df: DataFrame, split: DataFrame, group: str = "season") -> DataFrame:
    """Join the split label onto the rows; the split table has one row per group."""
    return df.join(F.broadcast(split), group, "inner")


def seeded_sample(spark: SparkSession, lo: int, hi: int, k: int, seed: int = 42) -> DataFrame:
    """k distinct integers from lo..hi drawn with Python's seeded sampler.

    Only k integers exist on the driver; the range bounds come from an
    aggregate. Returns (draw, season) with draw 1-based in drawing order.
    """
    picks = random.Random(seed).sample(range(lo, hi + 1), min(k, hi - lo + 1))
    schema = T.StructType([T.StructField("draw", T.IntegerType()),
                           T.StructField("season", T.IntegerType())])
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(picks)], schema)
