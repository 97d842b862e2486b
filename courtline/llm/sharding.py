"""Sharding by jump consistent hashing.

A document's key and the number of shards decide its shard, with no table of
ring positions. Going from n to n + 1 shards moves about one row in n + 1, all
of them into the new shard.

A null text has no bytes. Rows with a null key share one shard. Rows repeated
with the same key share a shard too and get slots of their own. An empty table
gives no rows, and other columns pass through ``assign_shards`` unchanged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import read_documents, text_or_empty
from courtline.session import materialize

SHARDS = 24
BLOCK_ROWS = 250_000  # rows that one task numbers in one go
RECORD_OVERHEAD = 8  # bytes that a stored record takes besides its text


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key; all keys jump together until each has landed."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while moving.size:
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = 2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        target = np.floor((shard[moving] + 1) * scale)
        on = target < shards
        moving = moving[on]
        shard[moving] = target[on].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def number_within(rows: DataFrame, group: str, order: list[str], count: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2 … within each group, however large the group is.

    A group is cut into blocks by a hash of the ordering columns. Each task
    numbers one block, and the blocks before it give the number to start at.
    """
    blocks = max(1, math.ceil(count / BLOCK_ROWS))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy(group, "block").agg(F.count("*").alias("size"))
              .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .drop("size"))
    within = Window.partitionBy(group, "block").orderBy(*order)
    return (blocked.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, [group, "block"])
            .withColumn("slot", F.col("start") + F.col("place"))
            .drop("block", "start", "place"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: its shard, its place there, and its shard after growing by one."""
    text = text_or_empty()
    rows = materialize(docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")), "shards")
    numbered = number_within(rows, "shard", ["doc_id", "text_crc32", "size"], rows.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet, one folder for each shard."""
    (docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
        .hint("rebalance", "shard")
        .write.partitionBy("shard").parquet(path))


def place_documents(spark: SparkSession, tables: str) -> DataFrame:
    return shard_documents(read_documents(spark, tables))
