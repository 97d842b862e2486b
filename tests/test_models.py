"""Model operators against brute-force numpy and Python on small built rows.

Rows include ties, NULLs, a constant column and repeated rows.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import boosted
from courtline.operators.boosted import fit_boosted, rank_weight
from courtline.operators.linear import fit_linear
from courtline.operators.metrics import correlation_long, rmse, weighted_rank_error
from courtline.operators.ranking import arg_max, average_rank_desc, dense_rank_desc


def _design(seed: int = 7, n: int = 40):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 0.4 + x @ np.array([0.5, -1.25, 2.0]) + rng.normal(scale=0.1, size=n)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    rows += rows[:3]  # repeated rows
    return rows


def test_least_squares_matches_numpy(spark):
    rows = _design()
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = fit_linear(df, ["a", "b", "c"], "y")
    arr = np.array(rows)
    design = np.column_stack([np.ones(len(arr)), arr[:, :3]])
    want = np.linalg.lstsq(design, arr[:, 3], rcond=None)[0]
    assert fit.intercept == pytest.approx(want[0], abs=1e-9)
    assert list(fit.coefficients) == pytest.approx(list(want[1:]), abs=1e-9)


def test_ridge_matches_closed_form(spark):
    rows = _design(seed=3)
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = fit_linear(df, ["a", "b", "c"], "y", ridge_alpha=0.5)
    arr = np.array(rows)
    x, y = arr[:, :3], arr[:, 3]
    xc, yc = x - x.mean(axis=0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc + 0.5 * np.eye(3), xc.T @ yc)
    assert list(fit.coefficients) == pytest.approx(list(b), abs=1e-9)
    assert fit.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ b, abs=1e-9)


def test_least_squares_with_constant_and_duplicate_column(spark):
    rows = [(float(i), 1.0, float(i), 2.0 * i + 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, k double, a2 double, y double")
    fit = fit_linear(df, ["a", "k", "a2"], "y")
    preds = [fit.intercept + fit.coefficients[0] * a + fit.coefficients[1] * k
             + fit.coefficients[2] * a2 for a, k, a2, _ in rows]
    assert preds == pytest.approx([r[3] for r in rows], abs=1e-8)
    assert fit.coefficients[0] == pytest.approx(fit.coefficients[2], abs=1e-9)


def _average_ranks(values):
    """Average 1-based positions, largest first; None stays None."""
    present = sorted((v for v in values if v is not None), reverse=True)
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        positions = [i + 1 for i, p in enumerate(present) if p == v]
        out.append(sum(positions) / len(positions))
    return out


def test_average_and_dense_rank_match_brute_force(spark):
    rows = [(1, 3.0), (1, 1.0), (1, 3.0), (1, 2.0), (1, None), (2, 5.0), (2, 5.0), (2, 5.0),
            (3, 0.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got_avg = [tuple(r) for r in average_rank_desc(df, ["g"], "v", "r").collect()]
    got_dense = [tuple(r) for r in dense_rank_desc(df, ["g"], "v", "r").collect()]
    want_avg, want_dense = [], []
    for g in sorted({r[0] for r in rows}):
        vals = [v for k, v in rows if k == g]
        distinct = sorted({v for v in vals if v is not None}, reverse=True)
        for v, a in zip(vals, _average_ranks(vals)):
            want_avg.append((g, v, a))
            want_dense.append((g, v, None if v is None else distinct.index(v) + 1))
    key = lambda t: (t[0], -1e9 if t[1] is None else t[1], t[2] or 0)
    assert sorted(got_avg, key=key) == sorted(want_avg, key=key)
    assert sorted(got_dense, key=key) == sorted(want_dense, key=key)


def test_arg_max_picks_largest_order_with_ties_broken(spark):
    rows = [("a", 1, 10), ("a", 3, 11), ("a", 3, 12), ("b", None, 13), ("b", 2, 14),
            ("c", 5, 15)]
    df = spark.createDataFrame(rows, "k string, g int, id int")
    got = {r["k"]: r["id"] for r in
           arg_max(df, ["k"], [F.col("g"), -F.col("id")], columns=["id"]).collect()}
    assert got == {"a": 11, "b": 14, "c": 15}


def _weighted_rank_error(rows, weight_by):
    groups = {}
    for g, pred, actual in rows:
        groups.setdefault(g, []).append((pred, actual))
    total = 0.0
    for pairs in groups.values():
        pr = _average_ranks([p for p, _ in pairs])
        tr = _average_ranks([a for _, a in pairs])
        for p_rank, t_rank in zip(pr, tr):
            basis = t_rank if weight_by == "actual" else p_rank
            w = 3 if basis == 1 else 2 if basis == 2 else 1
            total += abs(p_rank - t_rank) * w
    value = total / len(groups)
    return float(round(value))  # Python rounds halves to even, as the job does


@pytest.mark.parametrize("weight_by", ["actual", "pred"])
def test_weighted_rank_error_matches_brute_force(spark, weight_by):
    rows = [(1, 0.9, 0.5), (1, 0.8, 0.7), (1, 0.1, 0.9), (1, 0.1, 0.2),
            (2, 0.3, 0.3), (2, 0.2, 0.4), (2, 0.2, 0.4), (3, 0.5, 0.5)]
    df = spark.createDataFrame(rows, "g int, pred double, actual double")
    got = weighted_rank_error(df, "pred", "actual", ["g"], weight_by=weight_by).first()[0]
    assert got == _weighted_rank_error(rows, weight_by)


def test_rmse_matches_numpy(spark):
    rows = [(0.1, 0.3), (0.5, 0.5), (0.9, 0.2), (0.4, 0.4)]
    df = spark.createDataFrame(rows, "y double, p double")
    want = math.sqrt(np.mean([(y - p) ** 2 for y, p in rows]))
    assert rmse(df, "y", "p", None).first()[0] == pytest.approx(want, abs=1e-12)


def test_correlation_matches_numpy_and_constant_is_null(spark):
    rows = [(float(a), float(b), 1.0) for a, b in
            [(1, 2), (2, 1), (3, 5), (4, 3), (5, 8), (6, 6)]]
    df = spark.createDataFrame(rows, "a double, b double, k double")
    got = {(r["col_a"], r["col_b"]): r["corr"]
           for r in correlation_long(df, ["a", "b", "k"]).collect()}
    arr = np.array(rows)
    want = np.corrcoef(arr[:, 0], arr[:, 1])[0, 1]
    assert got[("a", "b")] == pytest.approx(want, abs=1e-12)
    assert got[("b", "a")] == pytest.approx(want, abs=1e-12)
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "k")] is None and got[("k", "k")] is None
    assert len(got) == 9


def test_boosted_beats_the_mean_and_stops_early(spark):
    rng = np.random.default_rng(11)

    def rows(n, part):
        x = rng.uniform(size=(n, 2))
        y = np.where(x[:, 0] > 0.5, 0.8, 0.2) + 0.3 * x[:, 1] + rng.normal(scale=0.02, size=n)
        return [(part, float(a), float(b), float(t), int(1 + i % 5))
                for i, ((a, b), t) in enumerate(zip(x, y))]

    schema = "part string, a double, b double, y double, rank int"
    data = spark.createDataFrame(rows(200, "train") + rows(60, "valid") + rows(60, "test"),
                                 schema).withColumn("w", rank_weight(F.col("rank")))
    train, valid, test = (data.where(F.col("part") == p) for p in ("train", "valid", "test"))
    fit = fit_boosted(train, valid, ["a", "b"], "y", "w", max_rounds=60, patience=10)
    scored = fit.predict(test)
    model_rmse = rmse(scored, "y", "pred_share", None).first()[0]
    mean_y = train.agg(F.avg("y")).first()[0]
    base_rmse = rmse(test.withColumn("m", F.lit(mean_y)), "y", "m", None).first()[0]
    assert model_rmse < 0.5 * base_rmse
    assert 0 < fit.best_rounds <= 60
    log = fit.round_log(spark).collect()
    assert [r["round"] for r in log] == list(range(0, len(fit.valid_rmse), 10))
    assert min(fit.valid_rmse) == pytest.approx(fit.valid_rmse[fit.best_rounds])
    importance = {r["feature"]: r["importance"] for r in fit.importances(spark).collect()}
    assert sum(importance.values()) == pytest.approx(1.0)
    assert importance["a"] > importance["b"]


def test_first_tree_is_the_best_one_and_scores_as_it_predicts(spark):
    """The first splits and leaves against a search over every edge of every feature."""
    rng = np.random.default_rng(2)
    x, w = rng.integers(0, 6, (60, 3)) / 3, rng.choice([1.0, 2.0, 3.0], 60)
    y = np.where(x[:, 1] > 1, 1.0, 0.0) + x[:, 0] * (x[:, 1] > 1) + rng.normal(scale=0.01, size=60)
    rows = spark.createDataFrame(
        [(*map(float, a), float(b), float(c)) for a, b, c in zip(x, y, w)],
        "a double, b double, c double, y double, w double")
    fit = fit_boosted(rows, rows, ["a", "b", "c"], "y", "w", max_rounds=1, depth=2, step=0.5)

    def best_split(part):
        """Gain, feature, edge and leaf values of the best split, if any, with a penalty of 1."""
        g, h = (y.mean() - y[part]) * w[part], w[part]
        found = [(0.0, 0, np.inf, [-g.sum() / (h.sum() + 1), 0.0])]
        for f in range(3):
            for edge in np.unique(x[part, f])[:-1]:
                left = x[part, f] <= edge
                sides = [(g[s].sum(), h[s].sum()) for s in (left, ~left)]
                gain = sum(a * a / (b + 1) for a, b in sides) - g.sum() ** 2 / (h.sum() + 1)
                found.append((gain, f, edge, [-a / (b + 1) for a, b in sides]))
        return max(found, key=lambda s: s[0])

    _, feature, edge, _ = best_split(np.ones(60, bool))
    want = np.full(60, y.mean())
    for side in (x[:, feature] <= edge, x[:, feature] > edge):
        _, f, e, leaves = best_split(side)
        want[side] += 0.5 * np.where(x[side, f] <= e, leaves[0], leaves[1])
    got = [r.pred_share for r in fit.predict(rows).collect()]
    assert got == pytest.approx(want.tolist())
    assert fit.valid_rmse[1] == pytest.approx(np.sqrt(np.mean((y - want) ** 2)))


def test_no_tree_is_kept_without_a_sure_gain(spark):
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), 1.0) for a, b in rng.normal(size=(60, 2))]
    data = spark.createDataFrame(rows, "a double, y double, w double")
    fit = fit_boosted(data.limit(50), data.subtract(data.limit(50)), ["a"], "y", "w", max_rounds=5)
    assert fit.best_rounds == 0 and len(fit.valid_rmse) == 6
    assert {r.pred_share for r in fit.predict(data).collect()} == {fit.base}
    assert boosted.sum_sql(["1", "2", "3"]) == "(1 + (2 + 3))"


def test_stored_predictions_follow_the_trees(spark, monkeypatch):
    """Rows take in new trees every few rounds; the errors stay those of all trees so far."""
    monkeypatch.setattr(boosted, "TREES_APART", 3)
    predicted = []
    monkeypatch.setattr(boosted.Boosting, "total", lambda self, measure, total=boosted.Boosting.total:
                        predicted.append(len(self.trees) - self.taken_in) or total(self, measure))
    rng = np.random.default_rng(5)
    x = rng.uniform(size=200)
    rows = spark.createDataFrame([(float(a), float(a * a), 1.0) for a in x], "a double, y double, w double")
    fit = fit_boosted(rows, rows, ["a"], "y", "w", max_rounds=8)
    assert max(predicted) == 2 and fit.best_rounds == 8
    assert fit.valid_rmse[8] == pytest.approx(
        np.sqrt(np.mean([(r.pred_share - r.y) ** 2 for r in fit.predict(rows).collect()])))


def test_rows_reach_the_leaf_that_a_walk_down_the_tree_finds():
    rng = np.random.default_rng(6)
    tree, binned = boosted.Tree(3), rng.integers(0, boosted.BINS, (300, 4)).astype(np.uint8)
    tree.features, tree.bins = rng.integers(0, 4, 7), rng.integers(5, 25, 7)
    tree.bins[[1, 5]] = boosted.BINS  # these nodes aren't split
    tree.leaves = np.arange(8.0)
    for row, leaf in zip(binned, tree.predict(binned)):
        node = 0
        while node < 7:
            node = 2 * node + 1 + int(row[tree.features[node]] > tree.bins[node])
        assert leaf == node - 7
        assert tree.nodes(row[None], 2)[0] == (node - 1) // 2 - 3


@pytest.mark.parametrize("at_once", [50, 0])
def test_one_job_serves_the_first_two_levels(spark, monkeypatch, at_once):
    """With every feature among the likely ones, a tree of two levels takes one job, not two."""
    rng = np.random.default_rng(8)
    x = rng.integers(0, 9, (150, 2)) / 4
    rows = spark.createDataFrame([(float(a), float(b), float(a * b + (a > 1)), 1.0 + i % 3)
                                  for i, (a, b) in enumerate(x)], "a double, b double, y double, w double")
    monkeypatch.setattr(boosted, "BLOCKS_AT_ONCE", at_once)
    jobs = []
    monkeypatch.setattr(boosted.Boosting, "total", lambda self, measure, total=boosted.Boosting.total:
                        jobs.append(len(self.trees)) or total(self, measure))

    def fit():
        jobs.clear()
        return fit_boosted(rows, rows, ["a", "b"], "y", "w", max_rounds=5, depth=2)

    shared = fit()
    assert jobs.count(0) <= 2 and [jobs.count(tree) for tree in range(1, 6)] == [1] * 5
    monkeypatch.setattr(boosted.Boosting, "grow", lambda self, tree, by_bin: [
        self.split(tree, level, self.total(lambda block: block.sums(tree, level))) for level in (0, 1)])
    apart = fit()
    assert jobs.count(1) == 3 and shared.best_rounds == apart.best_rounds == 5
    assert shared.valid_rmse == pytest.approx(apart.valid_rmse)
    for one, other in zip(shared.trees, apart.trees):
        assert one.features.tolist() == other.features.tolist()
        assert one.bins.tolist() == other.bins.tolist()
        assert one.leaves == pytest.approx(other.leaves)
