"""Near-duplicate embeddings: all pairs of one label whose cosine reaches a threshold.

For unit vectors, a cosine of c is a squared distance of 2 - 2c. A fixed random rotation
spreads every vector evenly over its dimensions, which are cut into blocks. Each block
gets its share of the allowed squared distance. Two linked vectors can't exceed the
share in every block, so comparing block by block finds every link:

1. Each block is cut into cells by the signs of its coordinates. A vector goes to every
   cell within half of the block's radius. Two vectors within the radius then share one.
2. Inside a cell, coordinates rounded to bytes tell which vectors may be that close.
   What they connect, over all blocks, are groups of candidates. Most vectors are in none.
3. Inside these groups, cosines in double precision decide.

Cells grow in number with the label's rows. Crowded cells and groups are dealt out in parts,
and one task compares two parts, so no task holds a group whole. What leaves a task is a
count and one link per vector, never all pairs. Equal vectors are compared only once.

- Vectors that are null, empty or zero, or that hold null or non-finite entries, and rows
  without a label link with nothing. They are their own component and are kept.
- Only vectors of equal length are compared.
- A repeated row counts as a further vector. Where different vectors share a vec_id, their
  links are added up. A row without a vec_id links with nothing and has no component.
- Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.vectors import as_doubles, usable_rows
from courtline.session import materialize

LEAST_COSINE = 0.98
BLOCKS = 4
PART_ROWS = 1500  # a task compares two parts at most
STEPS = 127  # to which coordinates of unit vectors are rounded
SAME_VECTOR = ["label", "hash", "second_hash"]
SLACK = 1 + 1e-9  # for rounding errors at a cell's or block's border


@cache
def rotation(length: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow now
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def blocks_of(length: int, least: float) -> Iterator[tuple[slice, float]]:
    """Each block's dimensions and radius: its share of the squared distance, as a length."""
    for part in np.array_split(np.arange(length), min(BLOCKS, length)):
        share = len(part) / length
        yield slice(part[0], part[-1] + 1), np.sqrt(share * (2 - 2 * least)) * SLACK


def near_cells(block: np.ndarray, bits: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for every cell within ``reach`` of a row.

    A cell is named by the signs of its first ``bits`` coordinates. Crossing into the
    next one costs the squared coordinate.
    """
    rows, cells, cost = np.arange(len(block)), np.zeros(len(block), np.int64), np.zeros(len(block))
    for i in range(min(block.shape[1], int(bits.max(initial=0)))):
        used, values = bits[rows] > i, block[rows, i]
        crossed = cost + values ** 2
        over = used & (crossed <= reach ** 2)
        sign = values > 0
        cells, other = cells | (used & sign) << i, (cells | ~sign << np.int64(i))[over]
        rows, cells = np.append(rows, rows[over]), np.append(cells, other)
        cost = np.append(cost, crossed[over])
    return rows, cells


def cell_rows(least: float) -> Callable:
    """Maps (id, kind, length, bits, vector) to one row for each cell that the vector reaches."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch.column("length").unique().to_pylist():
                rows, vectors = usable_rows(batch.column("vector"), length)
                turned = unit(vectors) @ rotation(length)
                bits = batch.column("bits").take(pa.array(rows)).to_numpy()
                for number, (dimensions, radius) in enumerate(blocks_of(length, least)):
                    block = turned[:, dimensions]
                    at, cells = near_cells(block, bits, radius / 2)
                    rounded = np.rint(block * STEPS).astype(np.int8)
                    packed = pa.array([r.tobytes() for r in rounded], pa.binary())
                    source = pa.array(rows[at])
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id").take(source), batch.column("kind").take(source),
                        batch.column("length").take(source),
                        pa.array(cells * BLOCKS + number), packed.take(pa.array(at))],
                        ["id", "kind", "length", "cell", "block"])
    return place


def roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row connected with it."""
    root = np.arange(len(near))
    while True:
        least = np.where(near, root, len(near)).min(axis=1, initial=len(near))
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def may_be_close(least: float) -> Callable[[pa.Table], np.ndarray]:
    """Whether blocks of rounded coordinates can lie within their radius."""
    def near(table: pa.Table) -> np.ndarray:
        size = len(table.column("block")[0].as_py())
        block = np.frombuffer(b"".join(table.column("block").to_pylist()), np.int8)
        block = block.reshape(-1, size).astype(np.float32)
        length, number = table.column("length")[0].as_py(), table.column("cell")[0].as_py() % BLOCKS
        radius = list(blocks_of(length, least))[number][1]
        squares = (block ** 2).sum(axis=1)
        apart = squares[:, None] + squares - 2 * (block @ block.T)
        # Rounding moves each coordinate of a difference by one step at most.
        return apart <= (STEPS * radius + np.sqrt(size)) ** 2
    return near


def are_close(least: float) -> Callable[[pa.Table], np.ndarray]:
    """Whether whole vectors reach the cosine."""
    def near(table: pa.Table) -> np.ndarray:
        vectors = table.column("vector").combine_chunks()
        vectors = unit(usable_rows(vectors, table.column("length")[0].as_py())[1])
        return vectors @ vectors.T >= least
    return near


def links_within(rows: DataFrame, group: list[str], near: Callable[[pa.Table], np.ndarray]
                 ) -> DataFrame:
    """Compare the rows of each group: (id, root, links) for each row with a link.

    ``root`` is the smallest id connected with it inside the task, ``links`` the number of
    vectors linked with it, copies included. Groups of more than PART_ROWS rows are dealt
    into parts, and every two parts meet in one task. ``kind`` and ``copies`` are columns
    of ``rows``; only rows of one kind are compared.
    """
    crowded = (rows.groupBy(*group).count().where(F.col("count") > PART_ROWS)
               .select(*group, F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (rows.join(crowded, group, "left")
             .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("one", F.least("part", "other"))
             .withColumn("two", F.greatest("part", "other")).drop("parts", "other"))

    def compare(table: pa.Table) -> pa.Table:
        found = []
        kinds = table.column("kind").to_numpy()
        for kind in np.unique(kinds):
            same = table.take(pa.array(np.flatnonzero(kinds == kind)).cast(pa.int64()))
            same = same.sort_by("id")
            ids, part = same.column("id").to_numpy(), same.column("part").to_numpy()
            links = near(same)
            if table.column("one")[0] != table.column("two")[0]:
                links &= part[:, None] != part  # others are compared elsewhere
            np.fill_diagonal(links, False)
            linked = np.flatnonzero(links.any(axis=1))
            found.append(pa.table({
                "id": ids[linked], "root": ids[roots(links)][linked],
                "links": (links @ same.column("copies").to_numpy())[linked]}))
        return pa.concat_tables(found)

    return dealt.groupBy(*group, "one", "two").applyInArrow(
        compare, "id long, root long, links long")


def comparable(embeddings: DataFrame) -> DataFrame:
    """Rows that can have links, with what tells equal vectors apart from others."""
    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vectors = embeddings.select("vec_id", "label", as_doubles("embedding").alias("vector"))
    return vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", number)
        & F.exists("vector", lambda x: x != 0)).select(
        "*", F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("second_hash"))


def link_embeddings(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: its number of links, and the smallest vec_id that links lead to."""
    rows = comparable(embeddings)
    repeated = materialize(rows.groupBy(*SAME_VECTOR).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("copies > 1"), "copies")
    kind = F.xxhash64("label", F.size("vector"))
    columns = ["id", "copies", kind.alias("kind"), F.size("vector").alias("length"), "vector"]
    vectors = materialize(
        rows.join(repeated, SAME_VECTOR, "left_anti")
        .select("*", F.col("vec_id").alias("id"), F.lit(1).cast("long").alias("copies"))
        .select(*columns).unionByName(
            rows.join(repeated, SAME_VECTOR).where("vec_id = id").dropDuplicates(SAME_VECTOR)
            .select(*columns)), "vectors")

    sizes = vectors.groupBy("kind").agg(
        F.greatest(F.ceil(F.log2(F.count("*") / PART_ROWS)), F.lit(0)).cast("int").alias("bits"))
    cells = materialize(vectors.join(sizes, "kind").select("id", "kind", "length", "bits", "vector")
                        .mapInArrow(cell_rows(least), "id long, kind long, length int, cell long, "
                                                      "block binary"), "cells")
    maybe = links_within(cells.withColumn("copies", F.lit(1).cast("long")), ["kind", "cell"],
                         may_be_close(least))
    candidates = components(maybe.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # Small groups of candidates share a task. Vectors of other groups are never close.
    grouped = materialize(candidates.unionByName(candidates.select(
        F.col("root").alias("node"), "root").distinct()), "candidates")
    large = grouped.groupBy("root").count().where(F.col("count") > PART_ROWS / 2).select(
        "root", F.lit(True).alias("large"))
    tasks = max(1, grouped.count() // (PART_ROWS // 2))
    members = vectors.join(grouped.join(large, "root", "left").select(
        F.col("node").alias("id"), F.when(F.col("large"), F.col("root")).otherwise(
            -1 - F.pmod(F.xxhash64("root"), F.lit(tasks))).alias("group")), "id")
    found = materialize(links_within(members, ["group"], are_close(least)), "links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    connected = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    first = (rows.join(repeated, SAME_VECTOR).groupBy("vec_id")
             .agg(F.min("id").alias("first"), F.max("copies").alias("copies")))
    return (embeddings.select("vec_id").join(first, "vec_id", "left")
            .withColumn("id", F.coalesce("first", "vec_id"))
            .join(links, "id", "left")
            .join(connected.withColumnRenamed("node", "id"), "id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
                    .alias("n_links"), F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def link_stored_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all stored embeddings."""
    return link_embeddings(spark.read.parquet(f"{tables}/embeddings.parquet"))
