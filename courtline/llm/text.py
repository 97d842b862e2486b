"""Words, digests and row selection shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BITMAP_BITS = 32_768  # what Spark's bitmap functions put into one row
BITS_PER_KEY = 16
MOST_BITMAPS = 4096  # 16 MB; for more keys the bitmaps let more other rows through


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def likely_among(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """The ``rows`` whose key occurs in the stored table ``wanted``, and about one in 16 others.

    Every wanted key sets one bit. The bits are small enough to be sent to all tasks, so a
    join of wide rows with ``wanted`` needs to shuffle only the rows left here.
    """
    bitmaps = min(wanted.count() * BITS_PER_KEY // BITMAP_BITS + 1, MOST_BITMAPS)
    place = F.pmod(F.xxhash64(*key), F.lit(bitmaps * BITMAP_BITS))
    number, bit = (F.floor(place / BITMAP_BITS).alias("bitmap_no"), F.pmod(place, F.lit(BITMAP_BITS)))
    bits = wanted.groupBy(number).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (rows.withColumn("bitmap_no", number).join(F.broadcast(bits), "bitmap_no")
            .where(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1)
            .select(*rows.columns))


def steps(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows, (first, end), of about ``limit`` in total size."""
    first = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit or end == len(sizes):
            yield first, end
            first, total = end, 0


def without_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame,
                 digest=text_digest) -> DataFrame:
    """``docs`` less the dropped rows, with one row for each repeated document.

    Both other tables are stored tables with the columns (doc_id, digest). Rows
    with the same id and digest are repeats of one document. They are rare, so
    only they are collapsed by a shuffle of whole rows. Ids may be null.
    """
    def matches(other: DataFrame) -> Column:
        return (docs["doc_id"].eqNullSafe(other["doc_id"])
                & (digest(docs["text"]) == other["digest"]))

    if repeated.isEmpty():
        return docs.join(dropped, matches(dropped), "left_anti")
    key = max(docs.columns, key=len) + "_"  # longer than any name in use
    repeats = docs.join(repeated, matches(repeated), "left_semi")
    gone = dropped.unionByName(repeated)
    single = docs.join(gone, matches(gone), "left_anti")
    return single.unionByName(
        repeats.withColumn(key, digest(F.col("text"))).dropDuplicates(["doc_id", key]).drop(key))
