"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index without moving the
index, and what is new is appended. Later batches then find the texts of
earlier ones.

Texts are equal when they are identical after each run of ASCII white space
becomes one space. A null text counts as empty; an empty text is a text like
any other. Of equal texts the row with the smallest ``doc_id`` stays, unless an
earlier batch already brought the text. A null id comes after all others. Of
rows repeated with the same id and text, one stays. An empty batch gives no
rows. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import SPACE, read_documents, without_rows
from courtline.session import materialize, work_dir

INDEX_BUCKETS = 64

DEDUP_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def normal_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256))


def open_index(spark: SparkSession, path: str, buckets: int = INDEX_BUCKETS) -> str:
    """Register the digest index stored at ``path``, new or old, and return its table name.

    An index keeps the number of buckets that it was made with. About one
    bucket for each 10 million digests keeps its sorted files near 500 MB.
    """
    name = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT)
        USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
        LOCATION '{path}'""")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Compare ``docs`` with the index and each other, and append the new texts to the index.

    Returns one row per document: doc_id, keep_id, group_size (equal texts in
    this batch), kept, text_sha256 and repeat (true for all but one of the rows
    with the same id and text). A batch that is run again after a failure finds
    its own entries and gets the same answer.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        normal_digest(F.col("text")).alias("digest"),
        F.monotonically_increasing_id().alias("row_no")), "digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no"))
    texts = materialize(
        rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "texts")

    known = spark.table(index)
    (texts.join(known.hint("merge"), "digest", "left_anti")
        .select("digest", F.col("first.doc_id").alias("keep_id"))
        .repartition(buckets, "digest")
        .write.insertInto(index))

    entries = materialize(texts.join(spark.table(index).hint("merge"), "digest"), "entries")
    own = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(entries, "digest").select(
        "doc_id", "keep_id", "group_size",
        (own & (F.col("row_no") == F.col("first.row_no"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        (own & (F.col("row_no") != F.col("first.row_no"))).alias("repeat"))


def deduplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents stay when each text is wanted once, starting from an empty index."""
    index = open_index(spark, f"{work_dir(spark, 'digest-index')}/table")
    return deduplicate(read_documents(spark, tables), index).drop("repeat")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged."""
    spark = docs.sparkSession
    index = open_index(spark, f"{work_dir(spark, 'digest-index')}/table")
    verdicts = materialize(
        deduplicate(docs, index).withColumn("digest", F.unhex("text_sha256")), "verdicts")
    dropped = verdicts.where(~F.col("kept") & ~F.col("repeat"))
    return without_rows(docs, dropped.select("doc_id", "digest"),
                        verdicts.where("repeat").select("doc_id", "digest"), normal_digest)
