"""The training table: the top vote getters of each league-season with their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.ranking import dense_rank_desc
from courtline.operators.split import hash_order_split
from courtline.plans.features import FEATURES, feature_table_df
from courtline.plans.votes import top_votes_df, votes_df
from courtline.session import materialize
from courtline.sources.tables import LeagueTables

GROUP = ["league_id", "season"]
TRAINING_COLUMNS = ["league_id", "season", "player", "age", "tm", "actual_rank", "first",
                    "share", *FEATURES]
# Numeric columns of the training table, in table order.
NUMERIC_COLUMNS = ["age", "actual_rank", "first", "share", *FEATURES]
TOP_VOTES = 5


def training_from(votes: DataFrame, features: DataFrame) -> DataFrame:
    """Top vote getters joined to their features, ranked by share within league-season.

    The vote side has at most five rows per league-season, so after the
    join the dense-rank window only ever sorts five rows per group.
    """
    top = top_votes_df(votes, TOP_VOTES).select(*GROUP, "player", "age", "tm", "first", "share")
    joined = top.join(features, [*GROUP, "player", "tm"], "inner").na.drop("any")
    return dense_rank_desc(joined, GROUP, "share", "actual_rank").select(*TRAINING_COLUMNS)


def training_set_df(tables: LeagueTables) -> DataFrame:
    return training_from(votes_df(tables.award_ballots), feature_table_df(tables))


def training_set(spark: SparkSession, base: str) -> DataFrame:
    """Top five vote getters of every league-season with features and actual rank."""
    return materialize(training_set_df(LeagueTables(spark, base)), "training")


def season_split(training: DataFrame, seed: int = 42, k: int = 4) -> DataFrame:
    """Seasons of the training table as valid (first k//2), test (next), train (rest)."""
    return hash_order_split(training, "season", seed,
                            parts=(("valid", k // 2), ("test", k - k // 2)), rest="train")


def season_split_three_way(spark: SparkSession, base: str) -> DataFrame:
    """Every season of the training table assigned to train, valid or test by a seeded
    hash order of whole seasons (seed 42, k 4)."""
    return season_split(training_set(spark, base)).select(
        F.col("season").cast("int"), "split")


def _training_sql() -> str:
    from courtline.plans.features import FEATURE_TABLE_SQL
    from courtline.plans.votes import AWARD_VOTES_BUILD_SQL, TOP5_VOTES_PER_SEASON_SQL
    top = TOP5_VOTES_PER_SEASON_SQL.replace(
        "SELECT league_id, season, position, player, tm, pts_won, share FROM",
        "SELECT league_id, season, player, age, tm, first, share FROM", 1)
    assert top != TOP5_VOTES_PER_SEASON_SQL and AWARD_VOTES_BUILD_SQL in top
    feature_cols = ", ".join(f"f.{c}" for c in FEATURES)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in
                            ["league_id", "season", "player", "age", "tm", "first", "share",
                             *FEATURES])
    return f"""
WITH v AS ({top}), f AS ({FEATURE_TABLE_SQL}),
j AS (SELECT v.league_id, v.season, v.player, v.age, v.tm, v.first, v.share, {feature_cols}
      FROM v JOIN f ON v.league_id = f.league_id AND v.season = f.season
       AND v.player = f.player AND v.tm = f.tm)
SELECT league_id, season, player, age, tm,
       CAST(dense_rank() OVER (PARTITION BY league_id, season ORDER BY share DESC) AS INTEGER)
         AS actual_rank, first, share, {", ".join(FEATURES)}
FROM j WHERE {not_null}"""


# Reference SQL (DuckDB) stating what the training table and its split hold.
TRAINING_SET_SQL = _training_sql()
SEASON_SPLIT_THREE_WAY_SQL = f"""
SELECT CAST(season AS INTEGER) AS season,
       CASE WHEN pos <= 2 THEN 'valid' WHEN pos <= 4 THEN 'test' ELSE 'train' END AS split
FROM (SELECT season, row_number() OVER (ORDER BY md5('42:' || CAST(season AS VARCHAR)), season)
        AS pos FROM (SELECT DISTINCT season FROM ({TRAINING_SET_SQL})))"""
