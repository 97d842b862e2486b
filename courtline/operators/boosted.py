"""Boosted regression trees with row-weighted squared error and early stopping.

For squared error with weight w, the gradient of a row is (p - y) w and its second
derivative w, so all a split needs is their sums on each side, by node, feature and bin.

The rows stay in blocks on the executors, with their bins and their prediction so far. One
job per tree level adds up these sums over all blocks, and the driver picks the splits from
the totals, whose number doesn't depend on the rows. The first level's sums are also split by
the features that are likely to part the rows there. If one of them does, they hold the second
level's sums as well, whichever the bin, and save its job. Every few rounds the blocks take in
the newest trees, so a round costs about the same however many trees came before it. A
lost block is worked out anew from its rows and the trees.

The model starts from the mean label, every tree is shrunk by the learning rate, and the
number of trees with the lowest validation error is kept. If these trees do not beat the
mean on the validation rows by more than chance explains, none is kept: a handful of
validation rows would otherwise let through a model that is worse than no model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 32
ROWS_PER_TASK = 100_000
TREES_APART = 25  # that the rows' stored predictions may lack
BLOCKS_AT_ONCE = 50  # whose sums the driver takes directly; more are added up in tasks first
LIKELY_FEATURES = 2  # for a tree's first split, by their gain in the tree before


def rank_weight(rank: Column, weights: tuple[int, int, int] = (3, 2, 1)) -> Column:
    """Row weight from a rank: first place, second place, everyone else."""
    return (F.when(rank == 1, F.lit(float(weights[0])))
            .when(rank == 2, F.lit(float(weights[1])))
            .otherwise(F.lit(float(weights[2]))))


@dataclass
class Tree:
    """A full binary tree. The children of node n are 2n + 1 and 2n + 2.

    A row goes right if its bin is larger than the node's. A node that isn't split has
    the last bin, so that all rows go left.
    """
    depth: int
    features: np.ndarray = None
    bins: np.ndarray = None
    gains: np.ndarray = None
    leaves: np.ndarray = None

    def __post_init__(self):
        inner = 2 ** self.depth - 1
        self.features = np.zeros(inner, np.int64)
        self.bins = np.full(inner, BINS)
        self.gains = np.zeros(inner)
        self.leaves = np.zeros(inner + 1)

    def nodes(self, binned: np.ndarray, level: int) -> np.ndarray:
        """Each row's place, from 0, among the nodes that ``level`` splits lead to.

        Every node compares one whole column, which is much faster than to look up
        each row's own feature.
        """
        place = np.zeros(len(binned), np.min_scalar_type(2 ** self.depth))
        for above in range(level):
            right = np.zeros(len(binned), bool)
            for at in range(2 ** above):
                node = 2 ** above - 1 + at
                if self.bins[node] < BINS:
                    right |= (place == at) & (binned[:, self.features[node]] > self.bins[node])
            place = 2 * place + right
        return place

    def predict(self, binned: np.ndarray) -> np.ndarray:
        return self.leaves[self.nodes(binned, self.depth)]

    def sql(self, names: Sequence[str], edges: list[np.ndarray], step: float, node: int = 0) -> str:
        """The tree's shrunk prediction; a missing feature goes left."""
        if node >= len(self.features):
            return f"{float(step * self.leaves[node - len(self.features)])!r}D"
        left = self.sql(names, edges, step, 2 * node + 1)
        if self.bins[node] == BINS:
            return left
        feature = self.features[node]
        edge = float(edges[feature][self.bins[node]])
        return (f"CASE WHEN `{names[feature]}` > {edge!r}D "
                f"THEN {self.sql(names, edges, step, 2 * node + 2)} ELSE {left} END")


def sum_sql(terms: list[str]) -> str:
    """The terms added up in pairs, so that the expression stays flat."""
    if len(terms) == 1:
        return terms[0]
    half = len(terms) // 2
    return f"({sum_sql(terms[:half])} + {sum_sql(terms[half:])})"


@dataclass
class BoostedFit:
    features: tuple[str, ...]
    base: float
    step: float
    edges: list[np.ndarray]
    trees: list[Tree]
    train_rmse: list[float] = field(default_factory=list)
    valid_rmse: list[float] = field(default_factory=list)

    @property
    def best_rounds(self) -> int:
        return len(self.trees)

    def prediction(self) -> Column:
        """The mean plus all trees, as one expression over the feature columns."""
        trees = [tree.sql(self.features, self.edges, self.step) for tree in self.trees]
        return F.expr(sum_sql([f"{self.base!r}D", *trees]))

    def predict(self, df: DataFrame, out: str = "pred_share") -> DataFrame:
        return df.withColumn(out, self.prediction())

    def round_log(self, spark: SparkSession, every: int = 10) -> DataFrame:
        """Train and validation RMSE after 0, every, 2*every, ... trees."""
        rows = [(r, self.train_rmse[r], self.valid_rmse[r])
                for r in range(0, len(self.valid_rmse), every)]
        schema = T.StructType([T.StructField("round", T.IntegerType()),
                               T.StructField("train_rmse", T.DoubleType()),
                               T.StructField("valid_rmse", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Each feature's part of the error that all splits removed; 0 without trees."""
        total = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(total, tree.features, tree.gains)
        if total.sum() > 0:
            total = total / total.sum()
        schema = T.StructType([T.StructField("feature", T.StringType()),
                               T.StructField("importance", T.DoubleType())])
        return spark.createDataFrame(
            [(f, float(v)) for f, v in zip(self.features, total)], schema)


def bin_edges(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Up to BINS - 1 edges per feature, at its quantiles; bin b ends at edge b."""
    shares = [i / BINS for i in range(1, BINS)]
    return [np.unique(np.array(q, float))
            for q in rows.approxQuantile(list(features), shares, 1 / (4 * BINS))]


def binned_rows(rows: DataFrame, features: Sequence[str], edges: list[np.ndarray]) -> DataFrame:
    """(valid, label, weight, bins): each row's features as one byte each."""
    def digitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.searchsorted(edge, batch.column(name).fill_null(-math.inf).to_numpy(
                zero_copy_only=False)) for name, edge in zip(features, edges)]
            table = np.array(columns, np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("valid", "label", "weight")),
                 pa.array([row.tobytes() for row in table], pa.binary())],
                ["valid", "label", "weight", "bins"])

    doubles = [F.col(f).cast("double").alias(f) for f in features]
    return rows.select("valid", "label", "weight", *doubles).mapInArrow(
        digitise, "valid boolean, label double, weight double, bins binary")


@dataclass(frozen=True)
class Block:
    """Some rows of a fit, with their predictions so far; only train rows have a weight."""
    binned: np.ndarray
    valid: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    predicted: np.ndarray

    @classmethod
    def of(cls, rows: Iterator[Row], width: int, base: float) -> Block:
        valid, label, weight, bins = list(zip(*rows)) or [()] * 4
        binned = np.frombuffer(b"".join(bins), np.uint8).reshape(-1, width)
        valid = np.array(valid, bool)
        return cls(np.asfortranarray(binned), valid, np.array(label, float),
                   np.where(valid, 0.0, np.array(weight, float)), np.full(len(valid), base))

    def after(self, trees: list[Tree], step: float) -> Block:
        return replace(self, predicted=self.predicted + step * sum(
            tree.predict(self.binned) for tree in trees))

    def sums(self, tree: Tree, level: int) -> np.ndarray:
        """Gradients and weights by node of this level, feature and bin."""
        return self.sums_by(tree.nodes(self.binned, level), 2 ** level)

    def sums_by_bin(self, features: Sequence[int]) -> np.ndarray:
        """For each of these features, gradients and weights by its bin, feature and bin."""
        return np.array([self.sums_by(self.binned[:, feature], BINS) for feature in features])

    def sums_by(self, place: np.ndarray, nodes: int) -> np.ndarray:
        width = self.binned.shape[1]
        found = np.zeros((2, nodes, width, BINS))
        first = place.astype(np.int64) * BINS
        gradient = (self.predicted - self.label) * self.weight
        for feature in range(width):
            bins = first + self.binned[:, feature]
            for part, values in enumerate((gradient, self.weight)):
                found[part, :, feature] = np.bincount(bins, values, nodes * BINS).reshape(nodes, BINS)
        return found

    def errors(self, base: float) -> np.ndarray:
        """For train and validation rows each: rows, squared errors, and how much smaller
        they are than those of the mean, plain and squared."""
        error = (self.label - self.predicted) ** 2
        gained = (self.label - base) ** 2 - error
        return np.array([[of.sum(), error[of].sum(), gained[of].sum(), (gained[of] ** 2).sum()]
                         for of in (~self.valid, self.valid)], float)


@dataclass
class Boosting:
    """A fit in progress: its rows and the trees found so far."""
    rows: RDD
    base: float
    step: float
    penalty: float
    least_weight: float
    trees: list[Tree] = field(default_factory=list)
    likely: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        self.blocks, self.taken_in = self.rows, 0
        self.many = self.rows.getNumPartitions() > BLOCKS_AT_ONCE

    def total(self, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
        """The sum of a measure over all blocks, once they know all trees."""
        newest, step = self.trees[self.taken_in:], self.step
        measured = self.blocks.map(lambda block: measure(block.after(newest, step)))
        return measured.treeReduce(np.add) if self.many else measured.reduce(np.add)

    def add(self, tree: Tree) -> None:
        self.trees.append(tree)
        if len(self.trees) - self.taken_in == TREES_APART:
            trees, step, old = list(self.trees), self.step, self.blocks
            self.blocks = self.rows.map(lambda block: block.after(trees, step)).persist(
                StorageLevel.MEMORY_AND_DISK)
            self.taken_in = len(trees)
            if old is not self.rows:
                old.unpersist()

    def end(self) -> None:
        self.blocks.unpersist()
        self.rows.unpersist()

    def grow(self, tree: Tree, by_bin: np.ndarray) -> None:
        """Split all levels, given the sums by bin of the likely features."""
        used = self.likely
        self.split(tree, 0, by_bin[0].sum(axis=1, keepdims=True))
        for level in range(1, tree.depth):
            if level == 1 and tree.features[0] in used:
                sums, last = by_bin[used.index(tree.features[0])], tree.bins[0] + 1
                sums = np.stack([sums[:, :last].sum(axis=1), sums[:, last:].sum(axis=1)], axis=1)
            else:
                sums = self.total(lambda block: block.sums(tree, level))
            self.split(tree, level, sums)

    def split(self, tree: Tree, level: int, sums: np.ndarray) -> None:
        """Split every node of the level where the error falls most, or not at all."""
        for place, (gradients, weights) in enumerate(zip(*sums)):
            node = 2 ** level - 1 + place
            left, left_weight = gradients.cumsum(axis=1), weights.cumsum(axis=1)
            all_, all_weight = left[0, -1], left_weight[0, -1]
            right, right_weight = all_ - left, all_weight - left_weight

            def drop(gradient, weight):
                return gradient ** 2 / (weight + self.penalty)

            enough = np.minimum(left_weight, right_weight) >= self.least_weight
            gain = np.where(enough, drop(left, left_weight) + drop(right, right_weight)
                            - drop(all_, all_weight), 0.0)
            feature, last = np.unravel_index(gain.argmax(), gain.shape)
            if level == 0:
                self.likely = np.argsort(-gain.max(axis=1))[:LIKELY_FEATURES].tolist()
            sides = [(all_, all_weight), (0.0, 0.0)]
            if gain[feature, last] > 1e-12:
                tree.features[node], tree.bins[node] = feature, last
                tree.gains[node] = gain[feature, last]
                sides = [(left[feature, last], left_weight[feature, last]),
                         (right[feature, last], right_weight[feature, last])]
            if level == tree.depth - 1:
                tree.leaves[2 * place:2 * place + 2] = [-g / (w + self.penalty) for g, w in sides]


def fit_boosted(train: DataFrame, valid: DataFrame, features: list[str], label: str,
                weight: str, max_rounds: int = 1000, patience: int = 50, depth: int = 3,
                step: float = 0.1, penalty: float = 1.0, least_weight: float = 1.0,
                certainty: float = 2.0) -> BoostedFit:
    """Boost depth-``depth`` trees on weighted squared error; stop after ``patience``
    rounds without a lower validation RMSE and keep the best number of trees.

    ``penalty`` is added to the weight of a leaf and so draws it to 0, ``least_weight`` is
    the smallest weight on either side of a split. The trees are kept if the mean is worse
    on the validation rows by more than ``certainty`` standard errors.
    """
    rows = train.withColumn("valid", F.lit(False)).unionByName(
        valid.withColumn("valid", F.lit(True)), allowMissingColumns=True).select(
        "valid", F.col(label).cast("double").alias("label"),
        F.coalesce(F.col(weight).cast("double"), F.lit(0.0)).alias("weight"), *features)
    size = train.agg(F.count(label), F.avg(label)).first()
    base = float(size[1]) if size[0] else 0.0
    edges = bin_edges(train, features)
    width = len(features)
    blocks = (binned_rows(rows, features, edges).repartition(1 + size[0] // ROWS_PER_TASK).rdd
              .mapPartitions(lambda part: [Block.of(part, width, base)])
              .persist(StorageLevel.MEMORY_AND_DISK))
    state = Boosting(blocks, base, step, penalty, least_weight)
    fit = BoostedFit(tuple(features), base, step, edges, [])
    best, beaten = 0, []
    for done in range(max_rounds + 1):
        tree = Tree(depth)
        likely = state.likely
        first = state.total(lambda block: np.concatenate(
            [block.errors(base).ravel(), block.sums_by_bin(likely).ravel()]))
        (count, train_squares, *_), (valid_count, squares, gained, gained_squares) = (
            first[:8].reshape(2, 4))
        fit.train_rmse.append(math.sqrt(train_squares / count) if count else math.nan)
        fit.valid_rmse.append(math.sqrt(squares / valid_count) if valid_count else math.nan)
        beaten.append(gained > certainty * math.sqrt(
            max(gained_squares - gained ** 2 / valid_count, 0)) if valid_count else False)
        if fit.valid_rmse[done] < fit.valid_rmse[best]:
            best = done
        if done == max_rounds or done - best >= patience or not valid_count:
            break
        state.grow(tree, first[8:].reshape(len(likely), 2, BINS, width, BINS))
        state.add(tree)
    state.end()
    fit.trees = state.trees[:best] if beaten[best] else []
    return fit
