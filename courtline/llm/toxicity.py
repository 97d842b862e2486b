"""Toxicity scores from the nearest labelled examples.

Labelled documents tell which terms mark toxic texts. A term is a word, or the
first letters that its forms share, seen once, twice or more often in a text. So
rare forms of one word add up to evidence, and one chance form weighs less than
several. Terms count when chance alone would hardly bring in any of them, however
many there are; copies of a text are counted once. Examples and documents become
TF-IDF vectors over these terms, and each document is compared with its
nearest examples by exact cosine. The examples lie in an inverted index cut into
blocks. Each block knows the largest weight of every term, so blocks that can't
hold a nearer example are left out. The votes of the nearest examples, weighted
by cosine, give the score, and their ids are the evidence.

Only the text decides a score. Texts without any marked term, empty and null
ones among them, get the share of toxic texts among such labelled documents.
Learning uses at most ``LABELLED`` documents with labels, drawn by a hash of
their ids, so the labels can be sent to where the texts are. Repeated rows get equal scores,
ties go to the example that comes first, and an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import read_documents, steps
from courtline.session import materialize

LABELLED = 50_000  # labelled documents to learn from
TERMS = 8_000  # the most telling terms kept
EXAMPLES = 4_000  # labelled documents of each class in the index
MIN_LIFT = 3.0  # how much likelier a term must make label 1
CHANCE = 0.01  # how likely any term at all may get in without a link to the label
STEMS = [5, 6, 7]  # first letters that stand for all forms of a word
REPEATS = 4  # up to which the uses of a term in one text are told apart
STEP_WORDS = 200_000  # whose terms a worker counts at once
NEAREST = 15
BLOCK = 64
DOUBT = 0.05  # weight of the overall share of label 1 among the votes
THRESHOLD = 0.3


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+"), "")


def terms(words: Iterable[str]) -> list[str]:
    """The terms of a text: each word and stem with 1, 2 … for its first, second … use."""
    uses: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for form in {word, *(word[:k] for k in STEMS)}:
            uses[form] += n
    return [f"{form} {k}" for form, n in uses.items() for k in range(1, min(n, REPEATS) + 1)]


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each term occurs."""
    for batch in batches:
        for a, b in steps(batch["words"].value_lengths().to_pylist(), STEP_WORDS):
            seen: Counter[str] = Counter()
            toxic: Counter[str] = Counter()
            part = batch.slice(a, b - a)
            for words, label in zip(part["words"], part["toxic"].to_pylist(), strict=True):
                found = terms(words.as_py())
                seen.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64()),
                "toxic": pa.array([toxic[t] for t in seen], pa.int64())})


def needed_evidence(spread: dict[int, int], share: float) -> float:
    """The evidence that unrelated terms reach with a probability of CHANCE in all.

    ``spread`` tells how many terms occur in how many texts. An unrelated term has
    evidence x or more with a probability of exp(-x / 2) at most. Terms too rare to
    reach x, even if all their texts are toxic, take no part.
    """
    able = sum(spread.values())
    for n, count in sorted(spread.items()):
        needed = 2 * np.log(able / CHANCE)
        if 0 < share < 1 and needed <= -2 * n * np.log(share):
            return float(needed)
        able -= count
    return float("inf")


def evidence_for(n: Column, toxic: Column, share: float) -> Column:
    """Log-likelihood ratio: how surely a term is commoner in toxic texts than chance allows."""
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (part(toxic, n * share) + part(n - toxic, n * (1 - share)))


@dataclass
class ExampleIndex:
    """Inverted index over unit vectors: per term and block, the weights and their maximum."""

    weight: dict[str, float]  # inverse document frequency of each term
    number: dict[str, int]
    postings: np.ndarray  # term, example
    largest: np.ndarray  # term, block
    labels: np.ndarray
    ids: np.ndarray
    base: float  # share of label 1 where no term is present

    def vector(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = [t for t in terms(found) if t in self.number]
        values = np.array([self.weight[t] for t in known])
        return np.array([self.number[t] for t in known], int), values / np.linalg.norm(values)

    def nearest(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, from the most promising block on."""
        rows, values = self.vector(found)
        bounds = values @ self.largest[rows]
        best, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == NEAREST and bounds[block] < cosines[-1]:
                break
            members = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.labels)))
            best = np.concatenate([best, members])
            cosines = np.concatenate([cosines, values @ self.postings[rows][:, members]])
            order = np.lexsort((best, -cosines))[:NEAREST]
            best, cosines = best[order], cosines[order]
        return best[cosines > 0], cosines[cosines > 0]

    def score(self, found: list[str]) -> tuple[float, list[int]]:
        if not any(t in self.number for t in terms(found)):
            return self.base, []
        best, cosines = self.nearest(found)
        votes = (cosines @ self.labels[best] + DOUBT * self.base) / (cosines.sum() + DOUBT)
        return float(votes), self.ids[best].tolist()


def build_index(weight: dict[str, float], examples: list[tuple[int, int, list[str]]],
                base: float) -> ExampleIndex:
    """``examples`` are (id, label, words); those without a weighted term are left out."""
    number = {t: i for i, t in enumerate(weight)}
    used = [e for e in examples if any(t in number for t in terms(e[2]))]
    blocks = -(-len(used) // BLOCK)
    index = ExampleIndex(weight, number, np.zeros((len(number), blocks * BLOCK), np.float32),
                         np.zeros((len(number), blocks)), np.array([e[1] for e in used], float),
                         np.array([e[0] for e in used], np.int64), base)
    for i, (_, _, found) in enumerate(used):
        rows, values = index.vector(found)
        index.postings[rows, i] = values
    index.largest = index.postings.reshape(len(number), blocks, BLOCK).max(2)
    return index


def marked_words(words: Column, weight: Iterable[str]) -> Column:
    """The words that can belong to a weighted term."""
    forms = sorted({term.split(" ")[0] for term in weight})
    return F.filter(words, lambda w: reduce(
        lambda x, y: x | y, [F.substring(w, 1, k).isin(forms) for k in STEMS], w.isin(forms)))


def learn(labelled: DataFrame) -> ExampleIndex:
    """Fit the index on ``labelled``: doc_id, text and toxic (0 or 1)."""
    rows = materialize(labelled.where("toxic IS NOT NULL").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
        F.col("toxic").cast("int").alias("toxic"), words_of(F.col("text")).alias("words")),
        "labelled")
    texts = materialize(rows.select("toxic", "words", F.xxhash64("words").alias("key"))
                        .dropDuplicates(["key", "toxic"]).select("toxic", "words"), "texts")
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / total if total else 0.0
    counted = materialize(
        texts.mapInArrow(count_terms, "term string, n long, toxic long")
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "terms")
    spread = dict(counted.groupBy(F.least("n", F.lit(1000))).count().collect())
    chosen = (counted
              .where((F.col("toxic") > F.lit(MIN_LIFT * share) * F.col("n"))
                     & (evidence_for(F.col("n"), F.col("toxic"), share)
                        >= needed_evidence(spread, share)))
              .orderBy(F.desc("toxic"), "n", "term").limit(TERMS).collect())
    weight = {r.term: float(np.log(1 + total / r.n)) for r in chosen}
    if not weight:
        return build_index({"": 1.0}, [], share)

    @F.pandas_udf("boolean")
    def has_term(found: pd.Series) -> pd.Series:
        return pd.Series([any(t in weight for t in terms(f)) for f in found], dtype=bool)

    marked = materialize(
        rows.select("doc_id", "toxic", marked_words(F.col("words"), weight).alias("words"))
        .withColumn("marked", has_term("words")), "marked")
    plain = marked.where(~F.col("marked")).agg(F.avg("toxic")).first()[0]
    sample = [r for label in (0, 1) for r in
              marked.where(F.col("marked") & (F.col("toxic") == label))
              .orderBy(F.xxhash64("words", "doc_id")).limit(EXAMPLES).collect()]
    return build_index(weight, [(r.doc_id, r.toxic, r.words) for r in sample], plain or 0.0)


def score(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` and the ids of the examples behind it."""
    @F.pandas_udf("score double, evidence array<long>")
    def scored(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.score(list(f)) for f in found], columns=["score", "evidence"])

    known = marked_words(words_of(F.col("text")), index.number)
    return (docs.select("doc_id", scored(known).alias("found"))
            .select("doc_id", "found.score", "found.evidence"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_documents(spark, tables)
    labels = (spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
              .where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    learned = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return score(docs, learn(learned)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
