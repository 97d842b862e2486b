"""Draw documents that resemble a target corpus, by importance weights of hashed n-grams.

Runs of one to three words are hashed to buckets. How much more often a bucket occurs in
the target than in the documents is its gain, and a document weighs the sum of the gains
of its runs. Gumbel noise, fixed by seed and doc_id, is added to the weights. The largest
sums are then a random draw without replacement in which heavier documents are likelier.

Each batch of texts is joined to one byte string with separators, so that a single
pattern finds all of its words. The position of a word tells its document, and runs
that would cross from one document to the next are left out before the counts.

- A null or empty text, or one without words, has no features and weight 0. Documents
  with fewer than ``least_words`` words are never drawn.
- Very long texts are hashed in steps, but as one text.
- Repeated rows are documents of their own. They share their score, and so their order
  among themselves is left open; a null doc_id is hashed as an empty one and comes last.
- Without documents the result is empty. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import read_documents, steps
from courtline.operators.ranking import global_positions
from courtline.session import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8
SEPARATOR = b"\n"
LONGEST_RUN = 3
BUCKETS = 10_000
SEED = 42
PERCENT = 5
LEAST_WORDS = 20
BATCH_BYTES = 4 << 20
STEP_WORDS = 500_000


def runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(document, bucket, length) of all word runs in the texts, by run length and step."""
    joined = SEPARATOR.join(texts).lower()  # of bytes: A to Z only
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = WORD.finditer(joined)
    words, documents = [], np.zeros(0, np.int64)  # begin with the last words of the step before
    while matches := list(islice(found, STEP_WORDS)):
        known = len(words)
        at = np.fromiter((m.start() for m in matches), np.int64, len(matches))
        documents = np.append(documents, np.searchsorted(starts, at, "right") - 1)
        words += [m[0] for m in matches]
        following = [b" " + w for w in words]
        hashes = list(map(crc32, words))
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:  # go on from the hash of the run without its last word
                hashes = list(map(crc32, following[length - 1:], hashes))
            new = slice(max(known - length + 1, 0), None)
            first, last = documents[:len(hashes)][new], documents[length - 1:][new]
            buckets = np.array(hashes[new], np.int64) % BUCKETS
            yield first[first == last], buckets[first == last], length
        words, documents = words[1 - LONGEST_RUN:], documents[1 - LONGEST_RUN:]


def text_steps(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """The batch in steps of bounded size: first row, end, and texts as UTF-8."""
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    for first, end in steps(sizes, BATCH_BYTES):
        part = texts.slice(first, end - first).fill_null("").cast(pa.binary())
        yield first, end, part.to_pylist()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for *_, part in text_steps(batch.column("text")):
                for _, buckets, _ in runs(part):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)],
                                         ["bucket", "count"])

    sums = (texts.select("text").mapInArrow(count, "bucket long, count long")
            .groupBy("bucket").agg(F.sum("count").alias("count")))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # one row per bucket
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of how much likelier each bucket is in the target, in thousandths, rounded down."""
    all_source, all_target = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())])


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, rounded down, the same in every run."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    number = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((number + 0.5) / 2 ** 32)))


def weigh(documents: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """Each document's number of words and features, its weight, and its score with noise."""
    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            words, features, weights = (np.zeros(size, np.int64) for _ in range(3))
            for first, end, part in text_steps(batch.column("text")):
                for document, buckets, length in runs(part):
                    counts = np.bincount(document, minlength=end - first)
                    features[first:end] += counts
                    if length == 1:
                        words[first:end] += counts
                    weights[first:end] += np.bincount(
                        document, gains[buckets], end - first).astype(np.int64)
            chance = np.array([noise(i, seed) for i in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weights,
                                                         weights + chance))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh_batches, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """All documents with their score; ``rank`` numbers the drawn ones from 1, best first.

    ``percent`` of the documents with enough words are drawn. Equal scores go to the smaller
    doc_id. ``target`` needs a column text only.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = materialize(weigh(documents, gains, seed), "weights")
    able = weighed.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    placed = global_positions(able, [F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return (placed.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")
            .unionByName(weighed.where(F.col("n_words") < least_words)
                         .withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank", "n_words"))


def resample_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents drawn to resemble the benchmark texts."""
    return resample(read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
