"""Mix sources to target weights under one token budget.

Documents form a tree of domains, languages and sources. Weights run from the
root down: siblings share their parent's budget by weight. A branch that holds
too few tokens gives what it lacks to its siblings, and only what all of them
together can't use goes back to the level above. Each leaf then passes over its
documents in a seeded order, once per epoch, and takes them from the front
until its budget is used up.

A token is a word here. Texts without words are never drawn. Null levels are a
branch of their own with the default weight. A weight of 0 leaves a branch out;
where all siblings have it, their parent's budget goes to its siblings. Weights
below 0 are an error. Rows repeated with the same id and text are drawn
together. An empty table or budget gives no rows. Columns other than ``doc_id``,
``text``, ``lang`` and ``source`` are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import WORD, read_documents, text_digest, without_rows
from courtline.session import materialize

LONG_FORM_WORDS = 1000
LEVELS = ["domain", "lang", "source"]
# Target weights of branches, by their path from the root. Others weigh 1.
WEIGHTS = {
    "long": 2.0,
    "short": 3.0,
    "long/en": 3.0,
    "short/en": 3.0,
}
BUDGET = 0.8  # of all tokens there are
EPOCHS = 2
SEED = 17
BLOCK_BITS = 12  # each leaf's order is cut into 2**12 blocks


def path(depth: int) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c), F.lit("?")) for c in LEVELS[:depth]])


def share_out(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, up to what each can use.

    ``nodes`` has parent, budget (the parent's), weight and capacity. Children
    are taken in order of capacity per weight. The first ones whose fair share
    exceeds their capacity are filled up, and the rest share what is left.
    """
    order = [F.col("capacity") / F.col("weight"), F.col("node")]
    before = Window.partitionBy("parent").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    onward = Window.partitionBy("parent").orderBy(*order).rowsBetween(
        0, Window.unboundedFollowing)
    # With the children before it filled up, this is the level that the others reach. It first
    # stops rising at the child where filling ends, so its maximum is the level of them all.
    level = ((F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (nodes.withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy("parent")))
            .withColumn("budget", F.least("capacity", F.col("level") * F.col("weight")))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, budget: Column, weights: dict[str, float]) -> DataFrame:
    """``leaves`` (the levels and tokens) with the tokens that each leaf may take.

    Leaves of branches that weigh 0 are left out.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    closed = [name for name, weight in weights.items() if weight == 0]
    for depth in range(1, len(LEVELS) + 1):
        leaves = leaves.where(~path(depth).isin(closed))
    plan = leaves.select(*LEVELS, "tokens", "capacity", budget.alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        nodes = (plan.groupBy(path(depth).alias("node"), path(depth - 1).alias("parent"))
                 .agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
                 .withColumn("weight", F.coalesce(F.try_element_at(known, "node"), F.lit(1.0))))
        plan = (plan.drop("budget").withColumn("node", path(depth))
                .join(share_out(nodes).select("node", "budget"), "node").drop("node"))
    return plan


def draw(docs: DataFrame, budget: float = BUDGET, epochs: int = EPOCHS,
         weights: dict[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The drawn documents: doc_id, digest, the levels, epoch, tokens and the leaf's budget."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = F.regexp_count(text, F.lit(WORD)).cast("long")
    rows = materialize(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), "lang", "source",
                    tokens.alias("tokens"))
        .withColumn("domain", F.when(F.col("tokens") >= LONG_FORM_WORDS, "long").otherwise("short"))
        .where("tokens > 0"), "mixing-rows")
    leaves = materialize(
        rows.groupBy(*LEVELS).agg(F.sum("tokens").cast("double").alias("tokens"))
        .withColumn("capacity", F.col("tokens") * epochs), "mixing-leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0.0))).first()[0]
    plan = materialize(
        leaf_budgets(leaves, F.lit(total * budget), weights or WEIGHTS)
        .select(path(len(LEVELS)).alias("leaf"), "tokens", "budget"), "mixing-plan")

    order = F.xxhash64(F.lit(seed), "epoch", "digest", "doc_id")
    block = F.shiftrightunsigned(order, 64 - BLOCK_BITS)
    offered = (rows.withColumn("leaf", path(len(LEVELS)))
               .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
               .withColumns({"order": order, "block": block}))
    earlier = Window.partitionBy("leaf").orderBy("epoch", "block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (offered.groupBy("leaf", "epoch", "block").agg(F.sum("tokens").alias("held"))
              .withColumn("start", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
              .join(plan.select("leaf", "budget"), "leaf")
              .where("start < budget"))
    blocks = materialize(blocks, "mixing-blocks")
    place = ["leaf", "epoch", "block"]
    whole = offered.join(blocks.where("start + held <= budget"), place)
    # The order is cut inside one block of each leaf, so only that block is summed row by row.
    running = Window.partitionBy(*place).orderBy("order", "digest", "doc_id")
    split = (offered.join(blocks.where("start + held > budget"), place)
             .withColumn("end", F.col("start") + F.sum("tokens").over(running))
             .where("end <= budget").drop("end"))
    return whole.unionByName(split).select(
        "doc_id", *LEVELS, "epoch", "tokens", F.col("budget").alias("leaf_budget"), "digest")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    return draw(read_documents(spark, tables)).drop("digest")


def mixed_documents(docs: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The documents drawn in a single epoch, with their columns unchanged."""
    chosen = materialize(draw(docs, budget, epochs=1).select("doc_id", "digest"), "mixed")
    every = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    same = every["doc_id"].eqNullSafe(chosen["doc_id"]) & (every["digest"] == chosen["digest"])
    dropped = materialize(every.join(chosen, same, "left_anti"), "unmixed")
    return without_rows(docs, dropped, dropped.limit(0))
