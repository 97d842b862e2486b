"""Refresh the running season's award leaders as new scrapes stream in.

The per-game, advanced and standings rows are read as three streams; each
keeps only running-season rows and stages them in its own table (one folder
per micro-batch, written idempotently). After every batch the leaders are
recomputed from the staged running-season rows alone, with the ridge model
fitted once from the stored tables, and the leaders table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.linear import LinearFit
from courtline.plans.features import features_from_stats
from courtline.plans.models import RIDGE_ALPHA, RUNNING_SEASON, SCORE_COLUMNS, leaders, \
    share_models
from courtline.plans.season_stats import season_stats_from_lines
from courtline.plans.stat_lines import clean_advanced_lines_df, clean_stat_lines_df
from courtline.plans.standings import team_wins_df
from courtline.session import work_dir
from courtline.sources.tables import SCHEMAS, LeagueTables, table_path
from courtline.streaming.common import read_stream, run_available, table_exists

SCRAPED = ["per_game_rows", "advanced_rows", "standings_rows"]


def running_leaders(per_game_rows: DataFrame, advanced_rows: DataFrame,
                    standings_rows: DataFrame, franchise_names: DataFrame,
                    fit: LinearFit, season: int = RUNNING_SEASON) -> DataFrame:
    """Each league's five leaders of ``season`` from scraped rows and a linear fit."""
    def of_season(df: DataFrame) -> DataFrame:
        return df.where(F.col("season") == season)
    stats = season_stats_from_lines(clean_stat_lines_df(of_season(per_game_rows)),
                                    clean_advanced_lines_df(of_season(advanced_rows)),
                                    team_wins_df(of_season(standings_rows), franchise_names))
    features = features_from_stats(stats).where((F.col("g") > 0.5) & (F.col("minutes") > 0.5))
    return leaders(features.withColumn("pred_share", fit.predict()))


def start_running_scores(spark: SparkSession, base: str, root: str, fit: LinearFit,
                         sources: dict[str, str] | None = None,
                         max_files_per_trigger: int | None = None,
                         season: int = RUNNING_SEASON) -> list:
    """Start the three streams; staged rows and leaders live below ``root``."""
    sources = sources or {name: table_path(base, name) for name in SCRAPED}
    franchise_names = LeagueTables(spark, base).franchise_names
    leaders_path = f"{root}/leaders"

    def staged(name: str) -> DataFrame:
        path = f"{root}/staged/{name}"
        if table_exists(spark, path):
            return spark.read.schema(SCHEMAS[name]).parquet(path).select(
                *[f.name for f in SCHEMAS[name].fields])
        return spark.createDataFrame([], SCHEMAS[name])

    def refresh() -> None:
        board = running_leaders(staged("per_game_rows"), staged("advanced_rows"),
                                staged("standings_rows"), franchise_names, fit, season)
        board.write.mode("overwrite").parquet(leaders_path)

    def each_batch_for(name: str):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            rows = batch.where(F.col("season") == season)
            rows.write.mode("overwrite").parquet(f"{root}/staged/{name}/batch={batch_id}")
            refresh()
        return each_batch

    queries = []
    for name in SCRAPED:
        stream = read_stream(spark, sources[name], SCHEMAS[name], max_files_per_trigger)
        queries.append(stream.writeStream
                       .option("checkpointLocation", f"{root}/checkpoint/{name}")
                       .foreachBatch(each_batch_for(name))
                       .trigger(availableNow=True).start())
        run_available(queries[-1])
    return queries


def read_leaders(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/leaders").select(*SCORE_COLUMNS)


def stream_running_season_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored scrapes and return the refreshed running-season leaders."""
    root = work_dir(spark, "running-scores")
    fit = share_models(spark, base).linear(RIDGE_ALPHA)
    start_running_scores(spark, base, root, fit)
    return read_leaders(spark, root)
