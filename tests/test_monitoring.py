"""Feature drift against means and spreads that pandas takes from the feature table."""

from __future__ import annotations

import numpy as np
import pytest

from courtline.plans import features, models, monitoring


def test_drift_compares_each_season_with_the_training_seasons(spark, tables_dir):
    table = features.feature_table(spark, tables_dir).toPandas()
    held_out = {r.season for r in models.ols_share_model(spark, tables_dir)
                .select("season").distinct().collect()}
    ballots = {r.season for r in models.share_models(spark, tables_dir).training
               .select("season").distinct().collect()}
    train = table[table.season.isin(ballots - held_out)]
    rows = monitoring.season_feature_drift(spark, tables_dir).collect()
    seasons = {(r.league_id, r.season) for r in rows}
    assert len(rows) == len(seasons) * len(features.FEATURES)
    assert seasons >= set(zip(table.league_id, table.season, strict=True))
    for r in rows:
        values = train[r.feature].astype(float)
        assert r.train_mean == pytest.approx(values.mean())
        assert r.train_spread == pytest.approx(np.std(values))
        assert r["shift"] == pytest.approx((r["mean"] - r.train_mean) / r.train_spread)
        assert r.drifted == (abs(r["shift"]) > 0.5)
        if r.season != models.RUNNING_SEASON:
            own = table[(table.league_id == r.league_id) & (table.season == r.season)][r.feature]
            assert (r.n, r["mean"], r.spread) == (
                len(own), pytest.approx(own.mean()), pytest.approx(np.std(own), abs=1e-9))
