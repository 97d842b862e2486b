"""Remove passages that documents repeat, byte by byte.

A byte goes when a string of 100 bytes covers it that also starts earlier: in a
document with a smaller id, or further up in the same one. Strings are judged on
the texts as they came, and matches never cross documents.

The smallest hash of a 32-byte string inside each 100-byte string names the
shard where it is compared, so equal strings always meet. Only strings whose
smallest hash occurs twice travel, with the bytes around them. Each shard sorts
its suffixes by induced sorting and reads off which strings repeat from the
common prefixes of neighbours. A name with more passages than one shard should
hold, such as that of a line in many texts, is dealt out by the strings
themselves.

Null texts are empty, and texts under 100 bytes lose nothing. A later copy of a
whole text is removed whole without further search. Rows repeated with the same
id and text count as one document and get the same result. Null ids come last.
An empty table gives no rows. Columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.suffix_array import repeats_previous, suffix_array
from courtline.llm.text import read_documents, steps, text_digest
from courtline.session import materialize

LENGTH = 100  # bytes that must repeat
GRAM = 32
SHARD_BYTES = 1_000_000  # what one suffix array covers
PIECE_BYTES = 120_000  # of text that is hashed in one step; the arrays then fit a processor cache
LAST = 2**63 - 1

BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=8)
def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1 … modulo 2**64."""
    out, done = np.ones(size, np.uint64), 1
    while done < size:
        more = min(done, size - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on, never 0."""
    room = 1 << int(len(data)).bit_length()
    sums = np.append(np.uint64(0), np.cumsum(LETTERS[data] * powers(BASE, room)[:len(data)]))
    x = (sums[GRAM:] - sums[:-GRAM]) * powers(pow(BASE, -1, 2**64), room)[:len(data) - GRAM + 1]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(BASE)
    return (x ^ (x >> np.uint64(29))) | np.uint64(1)


def slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = best(values[:-size], values[size:]), size * 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if size < width \
        else values


def names(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid end to end: the smallest hash in the 100 bytes from each place on.

    It is 0 where the text has fewer bytes left. The second result has all hashes.
    """
    if len(data) < LENGTH:
        return np.zeros(len(data), np.uint64), np.zeros(len(data), np.uint64)
    hashes = gram_hashes(data)
    least = np.append(slide(hashes, LENGTH - GRAM + 1, np.minimum), np.zeros(LENGTH - 1, np.uint64))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    least[left < LENGTH] = 0
    return least, hashes


def batches_of(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in steps of PIECE_BYTES: first text, joined bytes and sizes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    for a, b in steps(sizes.tolist(), PIECE_BYTES):
        yield a, np.frombuffer(b"".join(texts[a:b]), np.uint8), sizes[a:b]


def as_bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_names(text: Column) -> Column:
    """The names of all 100-byte strings of a text, once for each place that gives the name."""
    @F.arrow_udf("array<long>")
    def names_of(column: pa.Array) -> pa.Array:
        found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, sizes in batches_of(as_bytes(column)):
            least, hashes = names(data, sizes)
            width = LENGTH - GRAM + 1
            # A place names a string if it is the smallest in one of the strings that hold it.
            around = slide(np.append(np.zeros(width - 1, np.uint64), least), width, np.maximum)
            chosen = np.flatnonzero(hashes == around[:len(hashes)]) if least.any() else \
                np.zeros(0, np.int64)
            found.append(hashes[chosen])
            owner = np.searchsorted(np.cumsum(sizes), chosen, side="right")
            counts.append(np.bincount(owner, minlength=len(sizes)))
        offsets = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))

    return names_of(text)


def cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose strings share one repeated name, with their bytes."""
    for batch in batches:
        doc, text_no = batch["doc"].to_numpy(), batch["text_no"].to_numpy()
        marked = batch["names"]
        for first, data, sizes in batches_of(as_bytes(batch["text"])):
            least, _ = names(data, sizes)
            wanted = marked.slice(first, len(sizes)).flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            edge = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (least[1:] != least[:-1])))
            end = np.append(edge[1:], len(data))
            keep = (least[edge] > 0) & np.isin(least[edge], wanted)
            edge, end = edge[keep], end[keep]
            raw = data.tobytes()
            passages = [raw[a:b + LENGTH - 1] for a, b in zip(edge, end, strict=True)]
            begin = (np.cumsum(sizes) - sizes)[owner[edge]]
            codes = [int.from_bytes(hashlib.blake2b(p, digest_size=8).digest(), "little", signed=True)
                     for p in passages]
            yield pa.RecordBatch.from_pydict({
                "name": least[edge].view(np.int64), "code": pa.array(codes, pa.int64()),
                "doc": doc[first + owner[edge]], "text_no": text_no[first + owner[edge]],
                "start": edge - begin, "passage": pa.array(passages, pa.binary())})


def earliest_strings(table: pa.Table) -> pa.Table:
    """For each passage of a shard: the strings that start nowhere earlier than in its first text.

    They are given as places [a, b, a, b …) relative to the passage.
    """
    passages = table["passage"].to_pylist()
    sizes = np.array([len(p) for p in passages], np.int64)
    text = np.frombuffer(b"\xff".join(passages) + b"\xff\xff", np.uint8).astype(np.uint16) + 1
    text[-1] = 0
    begin = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(owner)) - begin[owner]
    full = np.append(place <= sizes[owner] - LENGTH, False)
    order = suffix_array(text, LENGTH)
    order = order[full[np.minimum(order, len(full) - 1)]]
    group = np.cumsum(~repeats_previous(text, order, LENGTH))
    doc, start = table["doc"].to_numpy(), table["start"].to_numpy()
    text_no = table["text_no"].to_numpy()
    by = np.lexsort((start[owner[order]] + place[order], text_no[owner[order]],
                     doc[owner[order]], group))
    leader = order[by][np.append(True, np.diff(group[by]) > 0)] if len(by) else order
    mine = np.zeros(len(owner) + 1, np.int8)
    mine[leader] = 1
    edges = np.flatnonzero(np.diff(np.append(0, mine)))  # a passage's end is never a leader
    at = owner[np.minimum(edges, len(owner) - 1)]
    at[1::2] = at[::2]
    return pa.table({"name": table["name"], "code": table["code"], "first_doc": doc,
                     "first_text": text_no, "first_start": start,
                     "mine": pa.ListArray.from_arrays(
                         pa.array(np.append(0, np.cumsum(np.bincount(at, minlength=len(sizes))))
                                  .astype(np.int32)), pa.array((edges - begin[at]).astype(np.int32))),
                     "places": sizes - LENGTH + 1})


def earliest_of_crowded(distinct: DataFrame) -> DataFrame:
    """What ``earliest_strings`` gives, for names whose passages are too many for one shard.

    Each string goes its own way by digest, and only its earliest place is kept.
    """
    places = F.octet_length("passage") - LENGTH + 1
    digests = F.transform(F.sequence(F.lit(1), places), lambda at: F.unhex(F.md5(
        F.substring(F.col("passage"), at, F.lit(LENGTH)))))
    earliest = (distinct.select("name", "code", "doc", "text_no", "start",
                                F.posexplode(digests).alias("place", "string"))
                .groupBy("string").agg(F.min(F.struct(
                    "doc", "text_no", F.col("start") + F.col("place"), "name", "code", "place"))
                    .alias("first")))
    mine = (earliest.groupBy("first.name", "first.code")
            .agg(F.sort_array(F.collect_list("first.place")).alias("own")))
    edges = F.flatten(F.transform("own", lambda at: F.array(at, at + 1)))
    return (distinct.select("name", "code", F.col("doc").alias("first_doc"),
                            F.col("text_no").alias("first_text"),
                            F.col("start").alias("first_start"), places.cast("long").alias("places"))
            .join(mine, ["name", "code"], "left")
            .select("name", "code", "first_doc", "first_text", "first_start",
                    F.coalesce(edges, F.array().cast("array<int>")).alias("mine"), "places"))


def strip(text: Column, spans: Column) -> Column:
    """What is left of a text without the bytes in ``spans``: removed, runs and the rest."""
    @F.arrow_udf("struct<n_removed: long, n_spans: long, rest: binary>")
    def stripped(column: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, pairs in zip(as_bytes(column), ranges.to_pylist(), strict=True):
            rest, done, removed, runs = [], 0, 0, 0
            for a, b in sorted((p["a"], p["b"]) for p in pairs or []):
                if a > done or not runs:
                    rest.append(text[done:a])
                    runs += 1
                    done = a
                removed += max(0, b - done)
                done = max(done, b)
            rest.append(text[done:])
            rows.append({"n_removed": removed, "n_spans": runs, "rest": b"".join(rest)})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("rest", pa.binary())]))

    return stripped(text, spans)


def repeated_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All distinct texts (digest, first doc), and the spans of bytes that each must lose."""
    spark = docs.sparkSession
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    keyed = docs.select(doc.alias("doc"), text_digest(F.col("text")).alias("digest"), "text")
    texts = materialize(
        keyed.select("doc", "digest", text_names(F.col("text")).alias("names"))
        .groupBy("digest").agg(F.min("doc").alias("doc"), F.first("names").alias("names")), "texts")
    # The digest's first bytes number the texts; the id of the document tells them apart for sure.
    number = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    named = texts.select("doc", number.alias("text_no"), F.explode("names").alias("name"))
    repeated = materialize(named.groupBy("name").count().where("count > 1").select("name"), "names")
    marked = materialize(named.join(repeated, "name").groupBy("doc", "text_no")
                         .agg(F.collect_set("name").alias("names")), "marked")
    passages = materialize(
        keyed.select("doc", number.alias("text_no"), "text").join(marked, ["doc", "text_no"])
        .dropDuplicates(["doc", "text_no"]).select("doc", "text_no", "names", "text")
        .mapInArrow(cut_passages, "name long, code long, doc long, text_no long, start long, "
                                  "passage binary"), "passages")

    first = F.min(F.struct("doc", "text_no", "start")).alias("first")
    distinct = materialize(passages.groupBy("name", "code", "passage").agg(first)
                           .select("name", "code", "passage", "first.*"), "distinct-passages")
    sizes = distinct.groupBy("name").agg(F.sum(F.octet_length("passage")).alias("bytes"))
    # Each crowded name fills a shard, so they are far fewer than the passages.
    volume, crowded = sizes.agg(
        F.coalesce(F.sum("bytes"), F.lit(0)),
        F.collect_list(F.when(F.col("bytes") > SHARD_BYTES, F.col("name")))).first()
    shard = F.pmod(F.xxhash64("name"), F.lit(volume // SHARD_BYTES + 1))
    earliest = (distinct.where(~F.col("name").isin(crowded)).groupBy(shard.alias("shard"))
                .applyInArrow(earliest_strings,
                              "name long, code long, first_doc long, first_text long, "
                              "first_start long, mine array<int>, places long"))
    if crowded:
        earliest = earliest.unionByName(
            earliest_of_crowded(distinct.where(F.col("name").isin(crowded))))
    earliest = materialize(earliest, "earliest")

    own = ((F.col("doc") == F.col("first_doc")) & (F.col("text_no") == F.col("first_text"))
           & (F.col("start") == F.col("first_start")))
    # Between the strings that a text has first lie those that it repeats.
    kept = F.when(own, F.col("mine")).otherwise(F.array().cast("array<int>"))
    edges = F.concat(F.array(F.lit(0)), kept, F.array(F.col("places").cast("int")))
    gaps = F.transform(F.sequence(F.lit(0), F.size("edges") - 1, F.lit(2)), lambda i: F.struct(
        F.get("edges", i).alias("a"), F.get("edges", i + 1).alias("b")))
    spans = (passages.drop("passage").join(earliest, ["name", "code"])
             .withColumn("edges", edges)
             .select("doc", "text_no", "start", F.explode(gaps).alias("gap"))
             .where("gap.a < gap.b")
             .groupBy("doc", "text_no").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("gap.a")).alias("a"),
                 (F.col("start") + F.col("gap.b") + LENGTH - 1).alias("b"))).alias("spans")))
    return (texts.select("digest", F.col("doc").alias("first_doc"), number.alias("text_no")),
            materialize(spans, "spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the bytes that are left."""
    texts, spans = repeated_spans(docs)
    losses = materialize(
        texts.join(spans.withColumnRenamed("doc", "first_doc"), ["first_doc", "text_no"], "left")
        .select("digest", "first_doc", "spans"), "losses")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("n_bytes").alias("b")))
    copy = (F.col("doc") != F.col("first_doc")) & (F.col("n_bytes") >= LENGTH)
    rows = (docs.select("doc_id", doc.alias("doc"), text_digest(F.col("text")).alias("digest"),
                        size.alias("n_bytes"), "text")
            .join(losses, "digest")
            .withColumn("spans", F.when(copy, whole).otherwise(F.col("spans"))))
    return (rows.select("doc_id", "n_bytes", strip(F.col("text"), F.col("spans")).alias("left"))
            .select("doc_id", "n_bytes", "left.*"))


def strip_documents(spark: SparkSession, tables: str) -> DataFrame:
    return remove_repeats(read_documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
