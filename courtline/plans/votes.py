"""Award ballots: the clean votes table, its self-checks, ranks and winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.numbers import round_half_even
from courtline.operators.ranking import average_rank_desc, dense_rank_desc, top_n
from courtline.session import materialize
from courtline.sources.tables import AWARD_BALLOTS, LeagueTables

GROUP = ["league_id", "season"]
# Ballot numbers that are NULL when the player had no votes or no attempts.
ZERO_WHEN_MISSING = ["first", "fg_pct", "p3_pct", "ft_pct"]
VOTE_COLUMNS = [f.name for f in AWARD_BALLOTS.fields]


def votes_df(award_ballots: DataFrame) -> DataFrame:
    """Distinct ballot rows with missing first-place votes and percentages as 0."""
    distinct_rows = award_ballots.distinct()
    return distinct_rows.select(*[
        F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ZERO_WHEN_MISSING else F.col(c)
        for c in VOTE_COLUMNS])


def award_votes_build(spark: SparkSession, base: str) -> DataFrame:
    """The clean votes table: every distinct ballot row once, missing numbers as 0."""
    return materialize(votes_df(LeagueTables(spark, base).award_ballots), "votes", ["season"])


def _total_order() -> list:
    """pts_won largest first, then player and tm; remaining columns make the order total."""
    rest = [c for c in VOTE_COLUMNS if c not in ("league_id", "season", "pts_won", "player", "tm")]
    return [F.col("pts_won").desc(), F.col("player"), F.col("tm"), *[F.col(c) for c in rest]]


def top_votes_df(votes: DataFrame, n: int = 5) -> DataFrame:
    return top_n(votes, GROUP, _total_order(), n)


def top5_votes_per_season(spark: SparkSession, base: str) -> DataFrame:
    """The five largest vote-point rows of each league-season's ballot."""
    top = top_votes_df(award_votes_build(spark, base))
    return top.select(*GROUP, "position", "player", "tm", "pts_won", "share")


def dense_rank_share_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of vote share within each league-season, largest first."""
    votes = award_votes_build(spark, base).select(*GROUP, "player", "tm", "share")
    return dense_rank_desc(votes, GROUP, "share", "rank").select(
        *GROUP, "player", "tm", "share", "rank")


def average_rank_share_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Average rank of vote share within each league-season (ties share the mean position)."""
    votes = award_votes_build(spark, base).select(*GROUP, "player", "tm", "share")
    return average_rank_desc(votes, GROUP, "share", "avg_rank").select(
        *GROUP, "player", "tm", "share", "avg_rank")


def dense_rank_share_global(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of vote share rounded to 2 places over the whole votes table."""
    votes = award_votes_build(spark, base).select(
        *GROUP, "player", round_half_even(F.col("share"), 2).alias("share2"))
    return dense_rank_desc(votes, [], "share2", "rank").select(
        *GROUP, "player", "share2", "rank")


def award_winners(spark: SparkSession, base: str) -> DataFrame:
    """The winner of each league-season: largest share, then more first-place votes,
    then the smaller name."""
    votes = award_votes_build(spark, base)
    rest = [F.col(c) for c in VOTE_COLUMNS
            if c not in ("league_id", "season", "share", "first", "player")]
    best = top_n(votes, GROUP, [F.col("share").desc(), F.col("first").desc(),
                                F.col("player"), *rest], 1)
    return best.select(*GROUP, "player", "tm", "share", "first")


def ballot_counts_per_season(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ballot rows, first-place votes and points possible per league-season."""
    votes = award_votes_build(spark, base)
    return votes.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum("first").alias("first_votes"),
                                     F.max("pts_max").alias("pts_max"))


def share_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Ballot rows whose share is not points won over points possible (3 places)."""
    ballots = LeagueTables(spark, base).award_ballots
    expected = F.when(F.col("pts_max") != 0,
                      round_half_even(F.col("pts_won") / F.col("pts_max"), 3))
    checked = ballots.withColumn("expected", expected)
    failing = (F.col("pts_max") == 0) | (F.abs(F.col("share") - F.col("expected")) > 0.0005)
    return checked.where(failing).select(*GROUP, "player", "share", "expected")


# Reference SQL (DuckDB) stating what the ballot jobs return.
_VOTE_SELECT = ", ".join(f"coalesce({c}, 0.0) AS {c}" if c in ZERO_WHEN_MISSING else c
                         for c in VOTE_COLUMNS)
AWARD_VOTES_BUILD_SQL = f"SELECT {_VOTE_SELECT} FROM (SELECT DISTINCT * FROM award_ballots)"
_REST = [c for c in VOTE_COLUMNS if c not in ("league_id", "season", "pts_won", "player", "tm")]
_TOP_ORDER = ", ".join(["pts_won DESC", "player NULLS FIRST", "tm NULLS FIRST",
                        *[f"{c} NULLS FIRST" for c in _REST]])
TOP5_VOTES_PER_SEASON_SQL = f"""
SELECT league_id, season, position, player, tm, pts_won, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY {_TOP_ORDER})
                 AS INTEGER) AS position
  FROM ({AWARD_VOTES_BUILD_SQL})) WHERE position <= 5"""
DENSE_RANK_SHARE_BY_SEASON_SQL = f"""
SELECT league_id, season, player, tm, share,
       CAST(dense_rank() OVER (PARTITION BY league_id, season ORDER BY share DESC) AS INTEGER)
         AS rank
FROM ({AWARD_VOTES_BUILD_SQL})"""
AVERAGE_RANK_SHARE_BY_SEASON_SQL = f"""
SELECT league_id, season, player, tm, share,
       rank() OVER (PARTITION BY league_id, season ORDER BY share DESC)
       + (count(*) OVER (PARTITION BY league_id, season, share) - 1) / 2.0 AS avg_rank
FROM ({AWARD_VOTES_BUILD_SQL})"""
DENSE_RANK_SHARE_GLOBAL_SQL = f"""
SELECT league_id, season, player, share2,
       CAST(dense_rank() OVER (ORDER BY share2 DESC) AS INTEGER) AS rank
FROM (SELECT *, round_even(share * 100.0, 0) / 100.0 AS share2 FROM ({AWARD_VOTES_BUILD_SQL}))"""
_WINNER_REST = [c for c in VOTE_COLUMNS
                if c not in ("league_id", "season", "share", "first", "player")]
AWARD_WINNERS_SQL = f"""
SELECT league_id, season, player, tm, share, first FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY share DESC, first DESC,
    player NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in _WINNER_REST)}) AS rn
  FROM ({AWARD_VOTES_BUILD_SQL})) WHERE rn = 1"""
BALLOT_COUNTS_PER_SEASON_SQL = f"""
SELECT league_id, season, count(*) AS rows, sum(first) AS first_votes, max(pts_max) AS pts_max
FROM ({AWARD_VOTES_BUILD_SQL}) GROUP BY league_id, season"""
SHARE_CONSISTENCY_CHECK_SQL = """
SELECT league_id, season, player, share, expected FROM (
  SELECT *, CASE WHEN pts_max <> 0 THEN round_even(pts_won / pts_max * 1000.0, 0) / 1000.0 END
    AS expected FROM award_ballots)
WHERE pts_max = 0 OR abs(share - expected) > 0.0005"""
