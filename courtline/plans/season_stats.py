"""The season statistics table: per-game and advanced lines joined, team wins attached."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.plans.stat_lines import (STINT_KEY, clean_advanced_lines_df, clean_stat_lines_df,
                                        matched_lines, stint_pairs)
from courtline.plans.standings import team_wins_df
from courtline.session import materialize, shared_folder, work_dir
from courtline.sources.tables import LeagueTables
from courtline.sources.versions import read_rows, replace_groups

PER_GAME_MEASURES = [
    "gs", "mp", "fg", "fga", "fg_pct", "p3", "p3a", "p3_pct", "p2", "p2a", "p2_pct", "efg_pct",
    "ft", "fta", "ft_pct", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]
ADVANCED_MEASURES = [
    "per", "ts_pct", "p3ar", "ftr", "orb_pct", "drb_pct", "trb_pct", "ast_pct", "stl_pct",
    "blk_pct", "tov_pct", "usg_pct", "ows", "dws", "ws", "ws_48", "obpm", "dbpm", "bpm", "vorp",
]
MEASURES = [*PER_GAME_MEASURES, *ADVANCED_MEASURES]
SEASON_COLUMNS = [*STINT_KEY, *MEASURES, "wins"]


def season_schema() -> T.StructType:
    types = {"league_id": T.LongType(), "season": T.IntegerType(), "age": T.IntegerType(),
             "g": T.IntegerType(), "gs": T.IntegerType(), "wins": T.IntegerType(),
             "player": T.StringType(), "pos": T.StringType(), "tm": T.StringType()}
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in SEASON_COLUMNS])


SEASON_SCHEMA = season_schema()


def season_stats_from_lines(per_game: DataFrame, advanced: DataFrame, wins: DataFrame,
                            store_misses: bool = False) -> DataFrame:
    """Matched stint pairs with the team's wins (NULL when no team row matches).

    With ``store_misses``, the number of lines without a partner is stored as well. The
    pairs are then stored first, so that both results read them.
    """
    pairs = stint_pairs(per_game.drop("line_id"), advanced.drop("line_id", "mp_total"))
    if store_misses:
        pairs = materialize(pairs, "stint-pairs")
        materialize(join_miss_counts(pairs), "join-misses")
    return with_wins(pairs.where("_matched"), wins).select(*SEASON_COLUMNS)


def with_wins(lines: DataFrame, wins: DataFrame) -> DataFrame:
    team = wins.where(F.col("tm").isNotNull()).select("league_id", "season", "tm", "wins")
    return lines.join(team, ["league_id", "season", "tm"], "left")


def season_stats_from_rows(per_game_rows: DataFrame, advanced_rows: DataFrame, wins: DataFrame,
                           columns: Sequence[str] = SEASON_COLUMNS) -> DataFrame:
    """The wanted ``columns`` of the season statistics, straight from scraped rows."""
    measures = [c for c in columns if c in MEASURES]
    return with_wins(matched_lines(per_game_rows, advanced_rows, measures), wins).select(*columns)


def season_stats_df(tables: LeagueTables, season: int | None = None,
                    columns: Sequence[str] = SEASON_COLUMNS) -> DataFrame:
    """Season statistics of one season, or of all; a single season is all that is read then."""
    def wanted(rows: DataFrame) -> DataFrame:
        return rows if season is None else rows.where(F.col("season") == season)

    return season_stats_from_rows(
        wanted(tables.per_game_rows), wanted(tables.advanced_rows),
        team_wins_df(wanted(tables.standings_rows), tables.franchise_names), columns)


def season_stats_build(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Season statistics for every season: joined lines with team wins attached.

    The seasons replace those of the season table at ``table``; seasons that the scraped
    tables don't hold stay there. Without a path, the table lies in the shared folder and
    belongs to the tables folder. The number of lines without a partner is stored beside it.
    """
    table = table or f"{shared_folder(spark)}/season-stats-{sha256(base.encode()).hexdigest()[:12]}"
    tables = LeagueTables(spark, base)
    rebuilt = materialize(tables.per_game_rows.select("season").distinct(), "seasons")
    replace_groups(table, season_stats_from_lines(
        clean_stat_lines_df(tables.per_game_rows), clean_advanced_lines_df(tables.advanced_rows),
        team_wins_df(tables.standings_rows, tables.franchise_names), store_misses=True),
        rebuilt, ["season"])
    return read_rows(spark, table, SEASON_SCHEMA, ["season"]).join(
        F.broadcast(rebuilt), "season", "left_semi").select(*SEASON_COLUMNS)  # a few dozen seasons


def join_miss_counts(pairs: DataFrame) -> DataFrame:
    """Number of cleaned lines without a partner, per side, league and season."""
    counts = pairs.where(~F.col("_matched")).groupBy("league_id", "season").agg(
        F.count("_pg").alias("per_game"), F.count("_adv").alias("advanced"))
    return counts.unpivot(["league_id", "season"], ["per_game", "advanced"], "side", "misses").where(
        "misses > 0").select("side", "league_id", "season", "misses")


# CSV options that make a write/read round trip exact: RFC 4180 quoting, no
# white-space trimming, NULL as an unquoted empty field and '' as a quoted one.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
    "encoding": "UTF-8", "multiLine": "true",
}


def write_season_csv(season: DataFrame, path: str) -> None:
    """The season table as CSV files with one header line each, no row index."""
    season.select(*SEASON_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_season_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read season CSV files back with the fixed season schema."""
    return spark.read.schema(SEASON_SCHEMA).options(**CSV_OPTIONS).csv(path)


def season_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The season table written as CSV with a header and read back with its schema."""
    path = f"{work_dir(spark, 'season-csv')}/season_stats"
    write_season_csv(season_stats_build(spark, base), path)
    return read_season_csv(spark, path)


def _season_stats_sql() -> str:
    from courtline.plans.stat_lines import CLEAN_ADVANCED_LINES_SQL, CLEAN_STAT_LINES_SQL
    from courtline.plans.standings import TEAM_WINS_SQL
    stint = ", ".join(STINT_KEY)
    cols = ", ".join([stint] + [f"pg.{c}" for c in PER_GAME_MEASURES]
                     + [f"adv.{c}" for c in ADVANCED_MEASURES] + ["w.wins"])
    return f"""
WITH pg AS ({CLEAN_STAT_LINES_SQL}), adv AS ({CLEAN_ADVANCED_LINES_SQL}),
w AS (SELECT league_id, season, tm, wins FROM ({TEAM_WINS_SQL}) WHERE tm IS NOT NULL)
SELECT {cols} FROM pg JOIN adv USING ({stint}) LEFT JOIN w USING (league_id, season, tm)"""


# Reference SQL (DuckDB) stating what the season table holds.
SEASON_STATS_BUILD_SQL = _season_stats_sql()
