"""Model features from season statistics.

win_contrib estimates how much of the team's wins a player carried:
minutes share x games share x usage share x team wins. Counting stats are
min-max scaled so that seasons and leagues of different pace compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.numbers import round_half_even
from courtline.operators.ranking import global_rank_desc, top_n
from courtline.operators.scaling import bounds_long, min_max_bounds, min_max_scale
from courtline.plans.season_stats import SEASON_STATS_BUILD_SQL, season_stats_df
from courtline.session import materialize
from courtline.sources.tables import LeagueTables

ID_COLUMNS = ["league_id", "season", "player", "tm"]
# The 25 model features, in model order.
FEATURES = ["g", "p3", "p3_pct", "p2", "p2_pct", "ft", "ft_pct", "trb", "ast", "stl", "blk",
            "tov", "pts", "per", "ts_pct", "trb_pct", "ast_pct", "tov_pct", "usg_pct", "ows",
            "dws", "obpm", "dbpm", "win_contrib", "minutes"]
# Features min-max scaled before modelling.
SCALED = ["p3", "p3_pct", "p2", "p2_pct", "ft", "ft_pct", "trb", "ast", "stl", "blk", "tov",
          "pts", "win_contrib"]
# The season statistics that the features are derived from.
SOURCES = [*ID_COLUMNS, "g", "mp", *[c for c in SCALED if c != "win_contrib"], "per", "ts_pct",
           "trb_pct", "ast_pct", "tov_pct", "usg_pct", "ows", "dws", "obpm", "dbpm", "wins"]
GAMES_IN_SEASON = 82
MINUTES_IN_GAME = 48


def derive(stats: DataFrame, games: Column | None = None) -> DataFrame:
    """win_contrib (1 place), g as a share of the season's games, minutes as a share
    of a game, usage as a fraction (2 places). ``games`` defaults to 82."""
    games = games if games is not None else F.lit(GAMES_IN_SEASON)
    mp, g, usg, wins = F.col("mp"), F.col("g"), F.col("usg_pct"), F.col("wins")
    win_contrib = mp / MINUTES_IN_GAME * g / games * usg / 100 * wins
    return stats.select(
        *ID_COLUMNS,
        round_half_even(g / games, 2).alias("g"),
        *[F.col(c).cast("double") for c in SCALED if c != "win_contrib"],
        *[F.col(c) for c in ["per", "ts_pct", "trb_pct", "ast_pct", "tov_pct"]],
        round_half_even(usg / 100, 2).alias("usg_pct"),
        *[F.col(c) for c in ["ows", "dws", "obpm", "dbpm"]],
        round_half_even(win_contrib, 1).alias("win_contrib"),
        round_half_even(mp / MINUTES_IN_GAME, 2).alias("minutes"))


def features_from_stats(stats: DataFrame, by: Sequence[str] = (),
                        games: Column | None = None) -> DataFrame:
    """Derived, scaled (globally or per ``by`` group) and filtered to win_contrib > 0.

    The filter runs after the scaler's bounds are taken, as scaling is fitted
    on every input row. The derived rows are materialised first: the bounds
    and the scaled rows both read them, and the season table behind them is
    built once rather than once per branch.
    """
    scaled = min_max_scale(materialize(derive(stats, games)), SCALED, by)
    return scaled.where(F.col("win_contrib") > 0).select(*ID_COLUMNS, *FEATURES)


def feature_table_df(tables: LeagueTables) -> DataFrame:
    return features_from_stats(season_stats_df(tables, columns=SOURCES))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Model features of every player line, min-max scaled over all rows."""
    return feature_table_df(LeagueTables(spark, base))


def min_max_scale_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Model features with the scaling fitted within each league-season."""
    return features_from_stats(season_stats_df(LeagueTables(spark, base), columns=SOURCES),
                               by=["league_id", "season"])


def feature_table_calendar_games(spark: SparkSession, base: str) -> DataFrame:
    """Model features that divide games by each season's scheduled games, not 82."""
    tables = LeagueTables(spark, base)
    # One row per season over a fixed season span: a bounded broadcast.
    calendar = F.broadcast(tables.season_calendar.select("season", "scheduled_games"))
    stats = season_stats_df(tables, columns=SOURCES).join(calendar, "season", "left")
    return features_from_stats(stats, games=F.col("scheduled_games"))


def scaler_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Minimum and maximum behind the global feature scaling, one row per scaled column."""
    derived = derive(season_stats_df(LeagueTables(spark, base), columns=SOURCES))
    return bounds_long(min_max_bounds(derived, SCALED), SCALED)


def win_contrib_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Ten players with the largest scaled win contribution in each league-season."""
    features = feature_table(spark, base)
    top = top_n(features, ["league_id", "season"],
                [F.col("win_contrib").desc(), F.col("player"), F.col("tm"),
                 *[F.col(c) for c in FEATURES if c != "win_contrib"]], 10)
    return top.select("league_id", "season", "position", "player", "tm", "win_contrib")


def win_contrib_all_time(spark: SparkSession, base: str) -> DataFrame:
    """Every player season with known team wins, ranked over all leagues by its part in them.

    The factors are decimals, so their exact product ranks the rows and tells which are equal.
    """
    stats = season_stats_df(LeagueTables(spark, base), columns=SOURCES).where("wins IS NOT NULL")

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(9,3)")

    mp, g, usg, wins = (F.col(c) for c in ("mp", "g", "usg_pct", "wins"))
    rows = stats.select(
        *ID_COLUMNS, (mp / MINUTES_IN_GAME * g / GAMES_IN_SEASON * usg / 100 * wins)
        .alias("win_contrib"), (exact("mp") * g * exact("usg_pct") * wins).alias("product"))
    return global_rank_desc(materialize(rows, "contributions"), "product", "place").select(
        "place", *ID_COLUMNS, "win_contrib")


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each feature per season.

    percentile_approx merges sketches map-side, so a large season never sits
    whole in one task; relative rank error is 1/10000.
    """
    features = feature_table(spark, base)
    aggs = [F.percentile_approx(F.col(c), [0.1, 0.5, 0.9], 10000).alias(c) for c in FEATURES]
    per_season = features.groupBy("season").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in FEATURES]
    long = per_season.select("season", F.explode(F.array(*entries)).alias("e"))
    return long.select("season", F.col("e.feature").alias("feature"),
                       F.col("e.q")[0].alias("q10"), F.col("e.q")[1].alias("q50"),
                       F.col("e.q")[2].alias("q90"))


# Reference SQL (DuckDB) stating what the feature jobs return.
def _round_sql(x: str, places: int) -> str:
    scale = float(10 ** places)
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def _derived_sql(games: str = str(GAMES_IN_SEASON)) -> str:
    plain = [c for c in SCALED if c != "win_contrib"]
    return ", ".join(
        ["league_id", "season", "player", "tm", f"{_round_sql(f'g / {games}', 2)} AS g"]
        + [f"CAST({c} AS DOUBLE) AS {c}" for c in plain]
        + ["per", "ts_pct", "trb_pct", "ast_pct", "tov_pct",
           f"{_round_sql('usg_pct / 100', 2)} AS usg_pct", "ows", "dws", "obpm", "dbpm",
           f"{_round_sql(f'mp / 48 * g / {games} * usg_pct / 100 * wins', 1)} AS win_contrib",
           f"{_round_sql('mp / 48', 2)} AS minutes"])


def _features_sql(stats_sql: str, by: list[str] | None = None,
                  games: str = str(GAMES_IN_SEASON)) -> str:
    by = by or []
    bounds = ", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}" for c in SCALED)
    group = f" GROUP BY {', '.join(by)}" if by else ""
    join = f"JOIN b USING ({', '.join(by)})" if by else "CROSS JOIN b"
    scaled = ", ".join(_round_sql(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN max_{c} = min_{c} THEN 0.0 "
        f"ELSE ({c} - min_{c}) / (max_{c} - min_{c}) END", 2) + f" AS {c}" for c in SCALED)
    keep = [c for c in ["league_id", "season", "player", "tm", *FEATURES] if c not in SCALED]
    return f"""
WITH d AS (SELECT {_derived_sql(games)} FROM ({stats_sql})),
b AS (SELECT {", ".join(by) + ", " if by else ""}{bounds} FROM d{group}),
s AS (SELECT {", ".join(f"d.{c}" if c in by else c for c in keep)}, {scaled} FROM d {join})
SELECT {", ".join(["league_id", "season", "player", "tm", *FEATURES])} FROM s
WHERE win_contrib > 0"""


def _sql(name: str) -> str:
    if name == "feature_table":
        return _features_sql(SEASON_STATS_BUILD_SQL)
    if name == "min_max_scale_by_season":
        return _features_sql(SEASON_STATS_BUILD_SQL, ["league_id", "season"])
    if name == "feature_table_calendar_games":
        stats = (f"SELECT s.*, c.scheduled_games FROM ({SEASON_STATS_BUILD_SQL}) s "
                 "LEFT JOIN season_calendar c USING (season)")
        return _features_sql(stats, games="scheduled_games")
    if name == "scaler_bounds":
        rows = " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
            f"CAST(max({c}) AS DOUBLE) AS max_value FROM d" for c in SCALED)
        return f"WITH d AS (SELECT {_derived_sql()} FROM ({SEASON_STATS_BUILD_SQL})) {rows}"
    raise KeyError(name)


FEATURE_TABLE_SQL = _sql("feature_table")
MIN_MAX_SCALE_BY_SEASON_SQL = _sql("min_max_scale_by_season")
FEATURE_TABLE_CALENDAR_GAMES_SQL = _sql("feature_table_calendar_games")
SCALER_BOUNDS_SQL = _sql("scaler_bounds")
WIN_CONTRIB_ALL_TIME_SQL = f"""
SELECT rank() OVER (ORDER BY CAST(mp AS DECIMAL(9,3)) * g * CAST(usg_pct AS DECIMAL(9,3)) * wins
                    DESC) AS place,
       league_id, season, player, tm, mp / 48 * g / 82 * usg_pct / 100 * wins AS win_contrib
FROM ({SEASON_STATS_BUILD_SQL}) WHERE wins IS NOT NULL"""
_LEADER_REST = ", ".join(f"{c} NULLS FIRST" for c in FEATURES if c != "win_contrib")
WIN_CONTRIB_LEADERS_SQL = f"""
SELECT league_id, season, position, player, tm, win_contrib FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY win_contrib DESC,
    player NULLS FIRST, tm NULLS FIRST, {_LEADER_REST}) AS INTEGER) AS position
  FROM ({FEATURE_TABLE_SQL})) WHERE position <= 10"""
