"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each rule that the document fails. Policies are named sets of
rules, so a new policy, or the effect of leaving one rule out, needs only bit
operations on the ledger and never the texts.

Words are runs of characters other than ASCII white space. A null text has no
words, fails ``too_few_words`` and is rejected. Repeated rows get the same
verdict each, an empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import WORD, let, read_documents, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Failing conditions over the measurements, in bit order. New rules go last.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_exclamations > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}
BASE = ["too_few_words", "repeated_passages"]
POLICIES = {
    "base": BASE,
    "standard": [*BASE, "many_symbols", "repeated_lines", "shouting", "odd_word_length"],
}


def mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_window_words(text_words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Sorting the hashes puts equal windows
    side by side, so the work grows as n log n with the length of the text.
    """
    def window_hashes(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda word, i: F.struct(
                F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")))

    def repeated_places(s: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"])
                     | x["h"].eqNullSafe(F.get(s, k + 1)["h"])),
            lambda x: x["at"]))

    covered = F.aggregate(
        let(F.sort_array(let(text_words, window_hashes)), repeated_places),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n"), (at + 3).alias("end")))
    return covered["n"]


def measure(docs: DataFrame) -> DataFrame:
    """Each document as a struct, beside the counts that the rules look at."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("words")),
        "n_exclamations": F.regexp_count("text", F.lit("!")),
        "n_lines": F.size("lines"),
    }
    return (docs.select(F.struct("*").alias("document"), text.alias("text"),
                        words(text).alias("words"), has_word.alias("lines"))
            .select("document", *[n.cast("long").alias(name) for name, n in counts.items()]))


def failure_bits() -> Column:
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0))
            for i, fails in enumerate(RULES.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements with ``failures``, the bits of the rules that each document fails."""
    return measure(docs).withColumn("failures", failure_bits())


def passes(policy: str) -> Column:
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger of all documents with the verdict of the standard policy."""
    return rule_ledger(read_documents(spark, tables)).select(
        "document.doc_id", *MEASURES, (~passes("base")).alias("base_failed"),
        passes("standard").alias("kept"), "failures")


def rule_ablation(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it keeps out."""
    rules = POLICIES[policy]
    counts = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("failures"))
              .agg(F.count("*").alias("documents")))
    each = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in rules]))
    fails = F.col("failures").bitwiseAND(F.col("each.bit")) != 0
    alone = F.col("failures") == F.col("each.bit")
    return (counts.withColumn("each", each).groupBy(F.col("each.rule").alias("rule"))
            .agg(F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failed"),
                 F.sum(F.when(alone, F.col("documents")).otherwise(0)).alias("failed_alone")))


def good_documents(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    return rule_ledger(docs).where(passes(policy)).select("document.*")
