"""Jobs that watch the inputs and tables: missing pages, lost votes, histories and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.features import FEATURES, SOURCES, features_from_stats
from courtline.plans.models import RUNNING_SEASON, share_models
from courtline.plans.pages import FAILED_PAGE_FETCHES_SQL, failure_reason
from courtline.plans.season_stats import SEASON_STATS_BUILD_SQL, season_stats_df
from courtline.plans.stat_lines import SEASON_TOTAL
from courtline.plans.training import TOP_VOTES, TRAINING_SET_SQL, training_from
from courtline.plans.votes import (AWARD_VOTES_BUILD_SQL, award_votes_build, top_votes_df,
                                   votes_df)
from courtline.session import materialize
from courtline.sources.tables import LeagueTables

GROUP = ["league_id", "season"]
PAGE_KINDS = ["per_game", "advanced", "standings", "mvp"]
PAGE_URL = "https://hoopsdata.example/leagues/L%d_%d_%s.html"
DRIFT_LIMIT = 0.5  # in standard deviations of the training rows


def player_award_history(spark: SparkSession, base: str) -> DataFrame:
    """Every ballot row of each player, with the how-manieth season on a ballot it is.

    More than one row in a season, or more than one birth year, hints at
    namesakes or at repeats that cleaning did not merge.
    """
    player = ["league_id", "player"]
    votes = award_votes_build(spark, base)
    career = Window.partitionBy(*player)
    born = F.collect_set(F.col("season") - F.col("age")).over(career)
    return votes.select(
        *player, F.dense_rank().over(career.orderBy("season")).alias("appearance"), "season",
        "tm", "age", "rank", "share",
        F.count("*").over(Window.partitionBy(*player, "season")).alias("season_rows"),
        F.size(born).cast("long").alias("birth_years"))


def pages_to_fetch(spark: SparkSession, base: str,
                   running_season: int = RUNNING_SEASON) -> DataFrame:
    """Every expected league-season page without a usable stored fetch.

    All leagues have one page of each kind per season of the calendar, but no
    ballot page from the running season on.
    """
    tables = LeagueTables(spark, base)
    seasons = tables.season_calendar.select("season").distinct()  # a few dozen rows
    expected = (tables.franchise_names.select("league_id").distinct().crossJoin(seasons)
                .withColumn("kind", F.explode(F.array(*map(F.lit, PAGE_KINDS))))
                .where((F.col("kind") != "mvp") | (F.col("season") < running_season))
                .select(F.format_string(PAGE_URL, "league_id", "season", "kind").alias("url"),
                        *GROUP, "kind"))
    fetched = tables.stat_pages.groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
        F.bool_or(failure_reason().isNull()).alias("usable"))
    return (expected.join(fetched, "url", "left").where(~F.coalesce("usable", F.lit(False)))
            .select("url", *GROUP, "kind", F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    "last_status"))


def training_join_misses(spark: SparkSession, base: str) -> DataFrame:
    """Leading vote getters that the training table lacks, each with the first reason."""
    tables = LeagueTables(spark, base)
    votes = votes_df(tables.award_ballots)
    stats = materialize(season_stats_df(tables), "season-stats")
    training = training_from(votes, features_from_stats(stats))
    lines = stats.groupBy(*GROUP, "player").agg(
        F.collect_set("tm").alias("teams"),
        F.collect_set(F.when(F.col("wins").isNotNull(), F.col("tm"))).alias("teams_with_wins"))

    def among(teams: str):
        return F.coalesce(F.array_contains(teams, F.col("tm")), F.lit(False))

    reason = (F.when(F.col("tm") == SEASON_TOTAL, "traded")
              .when(F.col("teams").isNull(), "no_line")
              .when(~among("teams"), "other_team")
              .when(~among("teams_with_wins"), "no_wins")
              .otherwise("filtered"))
    return (top_votes_df(votes, TOP_VOTES).select(*GROUP, "player", "tm", "share")
            .join(training.select(*GROUP, "player", "tm"), [*GROUP, "player", "tm"], "left_anti")
            .join(lines, [*GROUP, "player"], "left")
            .select(*GROUP, "player", "tm", "share", reason.alias("reason")))


def feature_summary(rows: DataFrame, by: list[str]) -> DataFrame:
    """Count, mean and spread of every feature, in long form."""
    values = rows.select(*by, *[F.col(c).cast("double").alias(c) for c in FEATURES]).unpivot(
        by, FEATURES, "feature", "value")
    return values.groupBy(*by, "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("spread"),
        (F.max("value") > F.min("value")).alias("varies"))


def season_feature_drift(spark: SparkSession, base: str, limit: float = DRIFT_LIMIT,
                         running_season: int = RUNNING_SEASON) -> DataFrame:
    """How far each feature's mean in a league-season lies from that of the training seasons.

    The running season's features are scaled on that season alone, as they are
    when its players are scored.
    """
    models = share_models(spark, base)
    features = models.features
    seasons = (models.linear_split().where(F.col("split") == "train")
               .select("season").distinct())
    trained = feature_summary(features.join(seasons, "season", "left_semi"), []).select(
        "feature", F.col("mean").alias("train_mean"), F.col("spread").alias("train_spread"),
        F.col("varies").alias("train_varies"))
    running = features_from_stats(season_stats_df(models.tables, running_season, SOURCES))
    compared = features.where(F.col("season") != running_season).unionByName(running)
    shift = F.when(F.col("train_varies"),
                   (F.col("mean") - F.col("train_mean")) / F.col("train_spread"))
    return (feature_summary(compared, GROUP).join(trained, "feature", "left")
            .withColumn("shift", shift)
            .select(*GROUP, "feature", "n", "mean", "spread", "train_mean", "train_spread",
                    "shift", (F.abs("shift") > limit).alias("drifted")))


# Reference SQL (DuckDB) stating what these jobs return.
PLAYER_AWARD_HISTORY_SQL = f"""
SELECT league_id, player,
       CAST(dense_rank() OVER (PARTITION BY league_id, player ORDER BY season) AS INTEGER)
         AS appearance, season, tm, age, rank, share,
       count(*) OVER (PARTITION BY league_id, player, season) AS season_rows,
       count(DISTINCT season - age) OVER (PARTITION BY league_id, player) AS birth_years
FROM ({AWARD_VOTES_BUILD_SQL})"""

PAGES_TO_FETCH_SQL = f"""
WITH expected AS (
  SELECT 'https://hoopsdata.example/leagues/L' || league_id || '_' || season || '_' || kind
           || '.html' AS url, league_id, season, kind
  FROM (SELECT DISTINCT league_id FROM franchise_names),
       (SELECT DISTINCT season FROM season_calendar),
       (SELECT unnest(['per_game', 'advanced', 'standings', 'mvp']) AS kind)
  WHERE kind <> 'mvp' OR season < {RUNNING_SEASON}),
fetched AS (
  SELECT url, count(*) AS fetches, arg_max(status, (fetched_at, page_id)) AS last_status,
         bool_or(page_id NOT IN (SELECT page_id FROM ({FAILED_PAGE_FETCHES_SQL}))) AS usable
  FROM stat_pages GROUP BY url)
SELECT url, league_id, season, kind, coalesce(fetches, 0) AS fetches, last_status
FROM expected LEFT JOIN fetched USING (url) WHERE usable IS NOT TRUE"""

TRAINING_JOIN_MISSES_SQL = f"""
WITH stats AS ({SEASON_STATS_BUILD_SQL}), training AS ({TRAINING_SET_SQL}),
votes AS (
  SELECT league_id, season, player, tm, share FROM ({AWARD_VOTES_BUILD_SQL})
  QUALIFY row_number() OVER (PARTITION BY league_id, season
                             ORDER BY pts_won DESC, player, tm) <= {TOP_VOTES})
SELECT league_id, season, player, tm, share, CASE
    WHEN tm = 'TOT' THEN 'traded'
    WHEN NOT EXISTS (FROM stats s WHERE s.league_id = v.league_id AND s.season = v.season
                     AND s.player = v.player) THEN 'no_line'
    WHEN NOT EXISTS (FROM stats s WHERE s.league_id = v.league_id AND s.season = v.season
                     AND s.player = v.player AND s.tm = v.tm) THEN 'other_team'
    WHEN NOT EXISTS (FROM stats s WHERE s.league_id = v.league_id AND s.season = v.season
                     AND s.player = v.player AND s.tm = v.tm AND s.wins IS NOT NULL) THEN 'no_wins'
    ELSE 'filtered' END AS reason
FROM votes v ANTI JOIN training USING (league_id, season, player, tm)"""
