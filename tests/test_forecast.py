"""Forecasts, the race by scrape and checks of page-built statistics."""

from __future__ import annotations

import pytest

from courtline.plans import season_stats
from courtline.sources.tables import LeagueTables


def dense_ranks(values: list[float]) -> list[int]:
    distinct = sorted(set(values), reverse=True)
    return [distinct.index(v) + 1 for v in values]


def test_a_rebuilt_season_table_keeps_other_seasons(spark, tables_dir, tmp_path):
    table, part = str(tmp_path / "table"), str(tmp_path / "part")
    whole = season_stats.season_stats_build(spark, tables_dir, table)
    size = whole.count()
    tables = LeagueTables(spark, tables_dir)
    for name in ("per_game_rows", "advanced_rows", "standings_rows"):
        getattr(tables, name).where("season = 2020").write.parquet(f"{part}/{name}.parquet")
    tables.franchise_names.limit(0).write.parquet(f"{part}/franchise_names.parquet")
    rebuilt = season_stats.season_stats_build(spark, part, table)
    assert {(r.season, r.wins) for r in rebuilt.collect()} == {(2020, None)}
    stored = season_stats.read_rows(spark, table, season_stats.SEASON_SCHEMA, ["season"])
    assert stored.count() == size
    assert stored.where("season = 2020 AND wins IS NOT NULL").count() == 0
    assert stored.where("season <> 2020 AND wins IS NOT NULL").count() > 0
