"""Model validation jobs against numpy, which fits every model anew from its rows."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from courtline.plans import models, validation
from courtline.plans.features import FEATURES
from courtline.plans.training import training_set
from courtline.plans.votes import award_winners


def ridge(rows: list[dict], penalty: float):
    """Prediction of a ridge fit on ``rows`` with an intercept that is not penalised."""
    x = np.array([[r[f] for f in FEATURES] for r in rows], float)
    y = np.array([r["share"] for r in rows])
    centred = x - x.mean(axis=0)
    b = np.linalg.solve(centred.T @ centred + penalty * np.eye(len(FEATURES)),
                        centred.T @ (y - y.mean()))
    return lambda r: y.mean() + (np.array([r[f] for f in FEATURES]) - x.mean(axis=0)) @ b


def predicted_without_season(rows: list[dict], penalty: float) -> list[float]:
    fits = {s: ridge([r for r in rows if r["season"] != s], penalty)
            for s in {r["season"] for r in rows}}
    return [fits[r["season"]](r) for r in rows]


@pytest.fixture(scope="module")
def training(spark, tables_dir):
    return [r.asDict() for r in training_set(spark, tables_dir).collect()]


def by_season(rows, predicted):
    groups = defaultdict(list)
    for row, p in zip(rows, predicted):
        groups[row["league_id"], row["season"]].append((row, p))
    return groups


def test_backtest_refits_without_each_season(spark, tables_dir, training):
    got = {(r.league_id, r.season): r for r in
           validation.award_winner_backtest(spark, tables_dir).collect()}
    groups = by_season(training, predicted_without_season(training, 0.5))
    assert got.keys() == groups.keys() and len(groups) > 20
    for key, group in groups.items():
        real = min(group, key=lambda g: (-g[0]["share"], -g[0]["first"], g[0]["player"], g[0]["tm"]))
        named = min(group, key=lambda g: (-g[1], g[0]["player"], g[0]["tm"]))
        row = got[key]
        assert row.candidates == len(group) and row.winner == real[0]["player"]
        assert row.predicted_winner == named[0]["player"]
        assert row.hit == (named[0]["actual_rank"] == 1)
        assert [row.winner_pred_share, row.predicted_share] == pytest.approx([real[1], named[1]])


def test_own_shares_never_change_a_season(spark, tables_dir):
    rows = training_set(spark, tables_dir)
    season = rows.agg({"season": "max"}).first()[0]
    changed = rows.withColumn("share", rows["share"] + (rows["season"] == season).cast("int") * 5)

    def of_season(df):
        return sorted(r.pred_share for r in
                      validation.predict_unseen(df).where(f"season = {season}").collect())

    assert of_season(changed) == pytest.approx(of_season(rows), abs=1e-9)


def test_one_season_has_nothing_to_learn_from(spark, tables_dir):
    rows = training_set(spark, tables_dir)
    one = rows.where(rows["season"] == rows.agg({"season": "max"}).first()[0])
    assert validation.predict_unseen(one).collect() == []
    assert validation.predict_unseen(rows.limit(0)).collect() == []


def test_penalty_search(spark, tables_dir):
    rows = [r.asDict() for r in models.share_models(spark, tables_dir).linear_split().collect()]
    train, test = ([r for r in rows if r["split"] == s] for s in ("train", "test"))
    got = {r.penalty: r for r in validation.ridge_penalty_search(spark, tables_dir).collect()}
    assert sorted(got) == list(validation.PENALTIES)

    def rmse(part, predicted):
        return math.sqrt(np.mean([(r["share"] - p) ** 2 for r, p in zip(part, predicted)]))

    for penalty, row in got.items():
        unseen, final = predicted_without_season(train, penalty), ridge(train, penalty)
        assert row.cv_rmse == pytest.approx(rmse(train, unseen))
        assert row.test_rmse == pytest.approx(rmse(test, [final(r) for r in test]))
        first = [min(g, key=lambda x: (-x[1], x[0]["player"], x[0]["tm"]))[0]
                 for g in by_season(train, unseen).values()]
        assert row.winners_named == sum(r["actual_rank"] == 1 for r in first)
    assert [p for p, r in got.items() if r.chosen] == [min(got, key=lambda p: (got[p].cv_rmse, -p))]


def test_bias_of_repeat_winners(spark, tables_dir, training):
    won = {(r.league_id, r.season, r.player) for r in award_winners(spark, tables_dir).collect()}
    groups = defaultdict(list)
    for row, p in zip(training, predicted_without_season(training, 0.5)):
        wins = len({s for league, s, player in won if s < row["season"]
                    and (league, player) == (row["league_id"], row["player"])})
        groups[wins].append((row["share"], p))
    got = {r.earlier_wins: r for r in validation.repeat_winner_bias(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for wins, pairs in groups.items():
        share, predicted = np.array(pairs).T
        error = share - predicted
        assert got[wins].candidates == len(pairs)
        assert list(got[wins])[2:] == pytest.approx(
            [share.mean(), predicted.mean(), error.mean(), error.std()], abs=1e-9)


def test_errors_of_each_split(spark, tables_dir, monkeypatch):
    """One fit serves all three rows, and the test row equals the predictions' own errors."""
    fits = []
    fit = models.fit_boosted
    monkeypatch.setattr(models, "fit_boosted",
                        lambda *a, **k: fits.append(fit(*a, **k, max_rounds=4)) or fits[-1])
    got = {r.split: r for r in validation.boosted_split_errors(spark, tables_dir).collect()}
    assert len(fits) == 1 and got.keys() == {"train", "valid", "test"}
    predictions = models.boosted_share_model(spark, tables_dir)
    rows = predictions.collect()
    assert got["test"].rows == len(rows)
    assert got["test"].league_seasons == len({(r.league_id, r.season) for r in rows})
    error = math.sqrt(np.mean([(r.share - r.pred_share) ** 2 for r in rows]))
    assert got["test"].rmse == pytest.approx(error, abs=0.005)
    rank_error = models.weighted_rank_error(predictions, "pred_share", "share").first()[0]
    assert got["test"].weighted_error == rank_error
