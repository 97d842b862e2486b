"""Join documents whose word 5-grams overlap, with a MinHash LSH forest.

Each text gets one MinHash signature per tree, and texts that share a prefix of
it meet in a node of that tree. The join starts with long prefixes, compares
the texts of each node exactly, and shortens the prefix until pairs of the
lowest similarity that counts are found with the target recall. A pair of
similarity s shares a prefix of d values in one of t trees with probability
1 - (1 - s**d)**t. So the links found elsewhere don't decide whether a pair is.

Two texts are linked when the Jaccard similarity of their sets of 5-word
shingles is 0.8 or more. Texts of one to four words have a single shingle of
all their words. Texts without words have none and link to nothing. Equal texts
are compared once and share their links; null counts as empty. Texts are told
apart by their digests, so ids may be null, repeated or shared by several texts.
An empty table gives no rows, and columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.text import likely_among, read_documents, steps, text_digest, without_rows
from courtline.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTHS = [6, 5, 4]  # prefix lengths; the last finds 99.98 % of the pairs of similarity 0.8
RECALL = 0.999
BLOCK_SHINGLES = 2_000_000  # what one task compares at once
BLOCK_TEXTS = 2_000
STEP_CHARS = 1_000_000  # of text that a worker hashes at once
SEED = 5

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts in one array, and how many each text has."""
    ids: dict[bytes, int] = {}
    split = [t.encode("utf-8", "replace").split() for t in texts]  # bytes split on ASCII space
    counts = np.fromiter(map(len, split), np.int64, len(split))
    codes = np.fromiter((ids.setdefault(w, len(ids)) for s in split for w in s), np.int64,
                        int(counts.sum()))
    word_hashes = np.fromiter((stable_hash(w) for w in ids), np.uint64, len(ids))[codes]
    padded = np.concatenate([word_hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(codes))  # words from here to the text's end
    hashes = np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE_WORDS):
        word = np.where(left > k, padded[k:k + len(codes)], np.uint64(0))
        hashes = mix(hashes ^ word)
    first = np.arange(len(codes)) == np.repeat(ends - counts, counts)
    whole = (left >= SHINGLE_WORDS) | first
    return hashes[whole], np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)


def stable_hash(word: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(word)


def forest_keys(texts: list[str]) -> np.ndarray:
    """For each text with words: the keys of its prefixes, by depth and tree."""
    hashes, counts = shingle_hashes(texts)
    kept = counts[counts > 0]
    starts = np.cumsum(kept) - kept
    random = np.random.default_rng(SEED)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(kept), len(DEPTHS), TREES), np.uint64)
    for tree in range(TREES):
        prefix = np.full(len(kept), tree, np.uint64)
        for depth in range(1, max(DEPTHS) + 1):
            a, b = random.integers(0, 2**32, 2, dtype=np.uint32)
            if len(kept):
                least = np.minimum.reduceat(short * (a | np.uint32(1)) ^ b, starts)
                prefix = mix(prefix ^ least.astype(np.uint64))
            if depth in DEPTHS:
                keys[:, DEPTHS.index(depth), tree] = prefix
    return keys.reshape(len(kept), -1)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def forest(text: Column) -> Column:
    """Prefix keys of a text column, depth by depth; an empty array for texts without words."""
    def keys_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        has = np.array([bool(t.encode("utf-8", "replace").split()) for t in texts])
        return forest_keys(texts).ravel(), has * len(DEPTHS) * TREES

    return by_steps(keys_of)(text)


def shingle_set(text: Column) -> Column:
    def sets_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingle_hashes(texts)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return hashes[new], np.bincount(owner[new], minlength=len(counts))

    return by_steps(sets_of)(text)


def by_steps(hashes_of):
    """A column function from texts to lists of hashes that holds few texts at a time."""
    @F.arrow_udf("array<long>")
    def column_of(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        parts = [hashes_of(texts[a:b]) for a, b in steps([len(t) for t in texts], STEP_CHARS)]
        return lists(*map(np.concatenate, zip(*parts, strict=True))) if parts else \
            pa.array([], pa.list_(pa.int64()))

    return column_of


def similarities(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of all pairs of sets, which lie one after the other."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, held = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = held[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    width = 4096
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [start, start + width]))
        holds = np.zeros((len(sizes), width), np.float32)
        holds[owner[part], code[part] - start] = 1
        common += holds @ holds.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Each text's smallest connected id, given a symmetric matrix of links."""
    roots = ids.copy()
    a, b = np.nonzero(linked)
    while True:
        lower = roots.copy()
        np.minimum.at(lower, a, roots[b])
        if (lower == roots).all():
            return roots
        roots = lower


def compare_block(level: int):
    """Compare the texts of one node, or of two blocks of it, at one prefix length.

    A pair is compared in the first tree where it meets, and not again when a
    shorter prefix brings it together once more.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids = table["text_id"].to_numpy()
        tree, one, two = (table[c][0].as_py() for c in ("tree", "one", "two"))
        block = table["block"].to_numpy()
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1, TREES)
        new = np.triu(np.ones((len(ids), len(ids)), bool), 1)
        if one != two:
            new = new & (block[:, None] != block[None, :])
        for earlier in range(tree):
            new &= keys[:, level, earlier, None] != keys[None, :, level, earlier]
        if level:
            for every in range(TREES):
                new &= keys[:, level - 1, every, None] != keys[None, :, level - 1, every]
        if new.any():
            sets = table["shingles"].combine_chunks()
            likeness = similarities(sets.flatten().to_numpy(), sets.value_lengths().to_numpy())
            new &= likeness >= SIMILARITY - 1e-6
        linked = new | new.T
        return pa.table({"text_id": ids, "root": local_roots(linked, ids),
                         "links": linked.sum(1)})

    return compare


def links_at(texts: DataFrame, sets_of, level: int) -> DataFrame:
    """Links between texts that share a prefix of this length, but no longer one."""
    at = level * TREES
    nodes = texts.select("text_id", F.posexplode(F.slice("keys", at + 1, TREES)).alias("tree", "key"))
    if level:
        longer = F.explode(F.arrays_zip(
            F.sequence(F.lit(0), F.lit(TREES - 1)).alias("tree"),
            F.slice("keys", at + 1, TREES).alias("key"),
            F.slice("keys", at - TREES + 1, TREES).alias("child")))
        nodes = texts.select("text_id", longer.alias("n")).select("text_id", "n.*")
    nodes = materialize(nodes, "forest-nodes")
    children = [F.min("child").alias("low"), F.max("child").alias("high")] if level else []
    shared = (nodes.groupBy("tree", "key")
              .agg(F.count("*").alias("size"),
                   F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("members"), *children)
              .where("size > 1" + (" AND low <> high" if level else "")))
    # Nodes of several trees often hold the same texts; the first of them is enough.
    first = materialize(shared.groupBy("size", "members")
                        .agg(F.min(F.struct("tree", "key")).alias("node"))
                        .select("node.tree", "node.key", "size"), "shared-nodes")
    members = materialize(nodes.select("text_id", "tree", "key").join(first, ["tree", "key"]),
                          "members")
    sets = sets_of(members.select("text_id").distinct())
    sized = members.join(sets.select("text_id", F.size("shingles").alias("n")), "text_id")
    blocks = (sized.groupBy("tree", "key").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int")
        .alias("blocks")))
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    partners = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("one"), F.greatest(F.col("block"), other).alias("two")))
    dealt = (members.join(materialize(blocks, "blocks"), ["tree", "key"])
             .withColumn("block", block)
             .select("text_id", "tree", "key", "block", F.inline(partners)))
    return (dealt.join(sets, "text_id")
            .groupBy("tree", "key", "one", "two")
            .applyInArrow(compare_block(level),
                          "text_id long, root long, links long"))


def numbered_texts(rows: DataFrame) -> DataFrame:
    """One row per digest, numbered (text_id) by the smallest doc_id that has the text."""
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("copy_of"),
                                       F.count("*").alias("copies"), F.first("keys").alias("keys"))
    # Ranges of the order lie in successive partitions, so these numbers rise with it.
    return materialize(texts.orderBy(F.asc_nulls_last("copy_of"), "digest")
                       .withColumn("text_id", F.monotonically_increasing_id()), "texts")


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, links, copy_of, copies, first and the text's digest.

    ``class_id`` is the smallest doc_id among all documents that links connect
    with this one, ``links`` the number of other texts that it is linked to,
    ``copy_of`` the smallest doc_id with an equal text, and ``copies`` their number.
    ``first`` marks the document that stands for its class. Ids are null where
    all documents concerned have none.
    """
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"),
        forest(F.col("text")).alias("keys")), "signatures")
    texts = numbered_texts(rows)
    compared = texts.where("size(keys) > 0").select("text_id", "keys")

    def sets_of(wanted: DataFrame) -> DataFrame:
        chosen = materialize(texts.select("text_id", "digest", "copy_of")
                             .join(wanted, "text_id", "left_semi"), "wanted")
        source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             text_digest(F.col("text")).alias("digest"))
        source = likely_among(source, chosen, "digest")
        same = (source["digest"] == chosen["digest"]) & source["doc_id"].eqNullSafe(chosen["copy_of"])
        sets = source.join(chosen, same).select("text_id", shingle_set(F.col("text")).alias("shingles"))
        # A row repeated with its id and text would give its set twice.
        repeat = F.row_number().over(Window.partitionBy("text_id").orderBy("text_id"))
        return materialize(sets.join(compared, "text_id").withColumn("repeat", repeat)
                           .where("repeat = 1").drop("repeat"), "shingle-sets")

    found = None
    for level, depth in enumerate(DEPTHS):
        links = materialize(links_at(compared, sets_of, level), "links")
        found = links if found is None else found.unionByName(links)
        if 1 - (1 - SIMILARITY ** depth) ** TREES >= RECALL:
            break
    roots = components(found.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    heads = texts.select(F.col("text_id").alias("root"), F.col("copy_of").alias("class_id"))
    members = materialize(roots.join(heads, "root").select(
        F.col("node").alias("text_id"), "class_id", F.lit(False).alias("head")), "class-members")
    counts = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    head = F.coalesce("head", F.lit(True))
    classes = (texts.drop("keys").join(members, "text_id", "left").join(counts, "text_id", "left")
               .select("digest", F.when(head, F.col("copy_of")).otherwise(F.col("class_id"))
                       .alias("class_id"),
                       F.coalesce("links", F.lit(0)).alias("links"), "copy_of", "copies",
                       head.alias("head")))
    return (rows.select("doc_id", "digest").join(materialize(classes, "classes"), "digest")
            .withColumn("first", F.col("head") & F.col("doc_id").eqNullSafe(F.col("copy_of")))
            .drop("head"))


def join_documents(spark: SparkSession, tables: str) -> DataFrame:
    return join_similar(read_documents(spark, tables)).drop("digest")


def different_documents(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with its columns unchanged."""
    verdicts = materialize(join_similar(docs), "verdicts")
    repeated = verdicts.where("first").groupBy("doc_id", "digest").count().where("count > 1")
    return without_rows(docs, verdicts.where("NOT first").select("doc_id", "digest"),
                        materialize(repeated.select("doc_id", "digest"), "repeated"))
