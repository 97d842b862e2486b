"""The season statistics built straight from scraped rows."""

from __future__ import annotations

import pytest

from courtline.plans.season_stats import (ADVANCED_MEASURES, PER_GAME_MEASURES, join_miss_counts,
                                          season_stats_build, season_stats_df,
                                          season_stats_from_lines)
from courtline.plans.stat_lines import (STINT_KEY, clean_advanced_lines_df, clean_stat_lines_df,
                                        stint_pairs)
from courtline.plans.standings import team_wins_df
from courtline.sources.tables import LeagueTables
from tests.conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_players_lines_meet_in_one_shuffle(spark, tables_dir, folder):
    """Both tables' lines are shuffled by player together, with the rows of a join of the two."""
    tables = LeagueTables(spark, tables_dir.replace("sf0.001", folder))
    built = season_stats_df(tables)
    plan = built._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert sum("player#" in line for line in shuffles) == 1
    assert_same_rows(spark_rows(built), spark_rows(season_stats_from_lines(
        clean_stat_lines_df(tables.per_game_rows), clean_advanced_lines_df(tables.advanced_rows),
        team_wins_df(tables.standings_rows, tables.franchise_names))))


def test_cleaned_lines_are_not_shuffled_again(spark, tables_dir):
    """Cleaning shuffles either table by player; joining them adds no shuffle, however large they are."""
    tables, limit = LeagueTables(spark, tables_dir), "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        built = season_stats_from_lines(
            clean_stat_lines_df(tables.per_game_rows), clean_advanced_lines_df(tables.advanced_rows),
            team_wins_df(tables.standings_rows, tables.franchise_names))
        plan = built._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert sum("player#" in line for line in shuffles) == 2


def test_lines_without_a_partner(spark):
    """Lines that differ in team, lack a number or stand alone are missing and counted on their side."""
    def lines(measures, *stints):
        schema = "league_id long, season int, player string, pos string, age int, tm string, g int"
        rows = spark.createDataFrame([(1, 2020, name, "C", 20, tm, g) for name, tm, g in stints], schema)
        return rows.selectExpr(*STINT_KEY, *[f"1.5D AS {c}" for c in measures])

    per_game = lines(PER_GAME_MEASURES, ("Both", "ABC", 5), ("Moved", "ABC", 5), ("Null", "ABC", None),
                     ("Alone", "ABC", 5))
    advanced = lines(ADVANCED_MEASURES, ("Both", "ABC", 5), ("Moved", "XYZ", 5), ("Null", "ABC", None))
    wins = spark.createDataFrame([(1, 2020, "ABC", 10), (1, 2020, "ABC", 11), (1, 2020, None, 12)],
                                 "league_id long, season int, tm string, wins int")
    built = season_stats_from_lines(per_game, advanced, wins)
    assert sorted((r.player, r.wins) for r in built.collect()) == [("Both", 10), ("Both", 11)]
    assert sorted(spark_rows(join_miss_counts(stint_pairs(per_game, advanced)))) == [
        ("advanced", 1, 2020, 2), ("per_game", 1, 2020, 3)]


def test_the_built_table_is_read_without_the_scraped_rows(spark, tables_dir, tmp_path):
    """What a caller reads are the stored seasons; the scraped rows are not searched for them again."""
    built = season_stats_build(spark, tables_dir, str(tmp_path / "table"))
    assert built.inputFiles()
    assert not any("per_game_rows" in file for file in built.inputFiles())
