"""Team standings: team codes and wins per league-season, plus standings checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.text import clean_team, record_part, strip_ws, wins_from_record
from courtline.operators.latest import latest_scrape
from courtline.sources.tables import LeagueTables

TEAM_KEY = ["league_id", "season", "team", "tm"]


def team_codes(franchise_names: DataFrame) -> DataFrame:
    """Distinct (league_id, trimmed team name, tm) pairs of the name mapping."""
    return (franchise_names.select("league_id", strip_ws(F.col("team")).alias("team"), "tm")
            .distinct())


def team_wins_df(standings_rows: DataFrame, franchise_names: DataFrame) -> DataFrame:
    """Wins per (league_id, season, cleaned team, tm) from the newest standings scrape.

    A team name missing from the mapping keeps tm NULL; a name with several
    codes gives one row per code.
    """
    latest = latest_scrape(standings_rows).distinct()
    teams = latest.select("league_id", "season", clean_team(F.col("team")).alias("team"),
                          wins_from_record(F.col("overall")).alias("wins"))
    mapped = teams.join(team_codes(franchise_names), ["league_id", "team"], "left")
    return mapped.groupBy(*TEAM_KEY).agg(F.max("wins").alias("wins"))


def team_wins(spark: SparkSession, base: str) -> DataFrame:
    """Team code and wins per league, season and team from the newest standings scrape."""
    t = LeagueTables(spark, base)
    return team_wins_df(t.standings_rows, t.franchise_names)


def lookup_misses_df(wins: DataFrame) -> DataFrame:
    return (wins.where(F.col("tm").isNull())
            .groupBy("league_id", "team")
            .agg(F.count_distinct("season").alias("seasons"),
                 F.min("season").alias("first_season"),
                 F.max("season").alias("last_season")))


def lookup_misses_report(spark: SparkSession, base: str) -> DataFrame:
    """Standings team names with no team code in the mapping, and the seasons they cover."""
    return lookup_misses_df(team_wins(spark, base))


def standings_record_check(spark: SparkSession, base: str) -> DataFrame:
    """Standings rows whose records do not add up, with the first failing reason.

    unparsable: overall, home or road is not digits-digits; sum: home plus
    road differs from overall; too_many_games: more games than the season's
    schedule (seasons missing from the calendar are not checked).
    """
    t = LeagueTables(spark, base)
    rows = t.standings_rows
    # The calendar is a fixed table of one row per season, so broadcasting it is bounded.
    calendar = F.broadcast(t.season_calendar.select("season", "scheduled_games"))
    checked = rows.join(calendar, "season", "left")
    w = {c: record_part(F.col(c), 1) for c in ("overall", "home", "road")}
    lo = {c: record_part(F.col(c), 2) for c in ("overall", "home", "road")}
    unparsable = w["overall"].isNull() | w["home"].isNull() | w["road"].isNull()
    mismatch = (((w["home"] + w["road"]) != w["overall"])
                | ((lo["home"] + lo["road"]) != lo["overall"]))
    too_many = (w["overall"] + lo["overall"]) > F.col("scheduled_games")
    reason = (F.when(unparsable, "unparsable").when(mismatch, "sum")
              .when(F.coalesce(too_many, F.lit(False)), "too_many_games"))
    return (checked.select("league_id", "season", "team", "overall", "scraped_at",
                           reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def running_season_progress(spark: SparkSession, base: str, season: int = 2025) -> DataFrame:
    """How each team's record grew over the repeated scrapes of the running season."""
    rows = LeagueTables(spark, base).standings_rows.where(F.col("season") == season).distinct()
    per_scrape = (rows.select("league_id", clean_team(F.col("team")).alias("team"),
                              "scraped_at",
                              record_part(F.col("overall"), 1).alias("wins"),
                              record_part(F.col("overall"), 2).alias("losses"))
                  .groupBy("league_id", "team", "scraped_at")
                  .agg(F.max("wins").alias("wins"), F.max("losses").alias("losses")))
    order = Window.partitionBy("league_id", "team").orderBy("scraped_at")
    return per_scrape.select("league_id", "team", "scraped_at",
                             F.dense_rank().over(order).cast("int").alias("scrape_no"),
                             "wins", "losses")


# Reference SQL (DuckDB) stating what the standings jobs return.
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim_sql(x: str) -> str:
    return _TRIM.format(x=x)


def _record_sql(x: str, part: int) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]+-[0-9]+') "
            f"THEN CAST(regexp_extract({x}, '^([0-9]+)-([0-9]+)$', {part}) AS INTEGER) END")


_CLEAN_TEAM_SQL = _trim_sql(f"regexp_replace({_trim_sql('team')}, '\\*$', '')")

TEAM_WINS_SQL = f"""
WITH latest AS (
  SELECT DISTINCT s.* FROM standings_rows s JOIN (
    SELECT league_id, season, max(scraped_at) AS newest FROM standings_rows GROUP BY ALL) n
  ON s.league_id = n.league_id AND s.season = n.season AND s.scraped_at = n.newest),
teams AS (SELECT league_id, season, {_CLEAN_TEAM_SQL} AS team, {_record_sql("overall", 1)} AS wins
          FROM latest),
codes AS (SELECT DISTINCT league_id, {_trim_sql("team")} AS team, tm FROM franchise_names)
SELECT league_id, season, team, tm, max(wins) AS wins
FROM teams LEFT JOIN codes USING (league_id, team) GROUP BY league_id, season, team, tm"""

LOOKUP_MISSES_REPORT_SQL = f"""
SELECT league_id, team, count(DISTINCT season) AS seasons, min(season) AS first_season,
       max(season) AS last_season
FROM ({TEAM_WINS_SQL}) WHERE tm IS NULL GROUP BY league_id, team"""

STANDINGS_RECORD_CHECK_SQL = f"""
SELECT league_id, season, team, overall, scraped_at, reason FROM (
  SELECT s.*, CASE
    WHEN {_record_sql("overall", 1)} IS NULL OR {_record_sql("home", 1)} IS NULL
      OR {_record_sql("road", 1)} IS NULL THEN 'unparsable'
    WHEN {_record_sql("home", 1)} + {_record_sql("road", 1)} <> {_record_sql("overall", 1)}
      OR {_record_sql("home", 2)} + {_record_sql("road", 2)} <> {_record_sql("overall", 2)}
      THEN 'sum'
    WHEN {_record_sql("overall", 1)} + {_record_sql("overall", 2)} > c.scheduled_games
      THEN 'too_many_games' END AS reason
  FROM standings_rows s LEFT JOIN season_calendar c USING (season)
) WHERE reason IS NOT NULL"""

RUNNING_SEASON_PROGRESS_SQL = f"""
SELECT league_id, team, scraped_at,
       CAST(dense_rank() OVER (PARTITION BY league_id, team ORDER BY scraped_at) AS INTEGER)
         AS scrape_no, wins, losses
FROM (SELECT league_id, {_CLEAN_TEAM_SQL} AS team, scraped_at,
             max({_record_sql("overall", 1)}) AS wins, max({_record_sql("overall", 2)}) AS losses
      FROM (SELECT DISTINCT * FROM standings_rows WHERE season = 2025)
      GROUP BY ALL)"""
