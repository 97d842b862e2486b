"""Estimating jobs against exact answers computed by brute force.

Distinct counts must be within 3% of the exact count for at least 95% of
leagues; every quantile must sit within 1% of n of its ideal rank; the seeded
season draw must equal Python's seeded sampler over the same range.
"""

from __future__ import annotations

import os
import random
from bisect import bisect_left, bisect_right

import pytest

from courtline.plans import features, models, stat_lines
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_players_within_three_percent(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    exact = dict(duck_for(base).execute(
        "SELECT league_id, count(DISTINCT player) FROM per_game_rows "
        "WHERE player IS NOT NULL AND rk IS DISTINCT FROM 'Rk' GROUP BY league_id").fetchall())
    got = {r["league_id"]: r["players"]
           for r in stat_lines.approx_distinct_players(spark, base).collect()}
    assert set(got) == set(exact)
    close = [abs(got[k] - exact[k]) <= 0.03 * exact[k] for k in exact]
    assert sum(close) >= 0.95 * len(close)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_quantiles_within_one_percent_rank(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    by_season = {}
    for season, pts in duck_for(base).execute(
            f"SELECT season, pts FROM ({stat_lines.CLEAN_STAT_LINES_SQL}) "
            "WHERE pts IS NOT NULL").fetchall():
        by_season.setdefault(season, []).append(pts)
    rows = stat_lines.approx_points_quantiles(spark, base).collect()
    assert {r["season"] for r in rows} == set(by_season)
    for r in rows:
        values = sorted(by_season[r["season"]])
        n = len(values)
        for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            # The value covers ranks lo..hi (1-based) among the season's values.
            lo, hi = bisect_left(values, r[name]) + 1, bisect_right(values, r[name])
            ideal = p * n
            assert lo - 0.01 * n - 1 <= ideal <= hi + 0.01 * n + 1, (r["season"], name)


def test_seeded_season_draw_matches_python_sampler(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    lo, hi = duck_for(base).execute(
        "SELECT min(season), max(season) FROM award_ballots").fetchone()
    want = random.Random(42).sample(range(lo, hi + 1), 4)
    got = [r["season"] for r in
           models.season_sample_seeded(spark, base).orderBy("draw").collect()]
    assert got == want


def test_feature_quantiles_within_one_percent_rank(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    feature_rows = duck_for(base).execute(features.FEATURE_TABLE_SQL)
    names = [d[0] for d in feature_rows.description]
    values = {}
    for row in feature_rows.fetchall():
        record = dict(zip(names, row))
        for f in features.FEATURES:
            if record[f] is not None:
                values.setdefault((record["season"], f), []).append(record[f])
    rows = features.approx_feature_quantiles(spark, base).collect()
    seasons = {season for season, _ in values}
    assert {(r["season"], r["feature"]) for r in rows} == \
        {(s, f) for s in seasons for f in features.FEATURES}
    for r in rows:
        column = sorted(values.get((r["season"], r["feature"]), []))
        if not column:
            assert r["q10"] is None and r["q50"] is None and r["q90"] is None
            continue
        n = len(column)
        for name, p in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9)):
            lo, hi = bisect_left(column, r[name]) + 1, bisect_right(column, r[name])
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (r["season"], name)
