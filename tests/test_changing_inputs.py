"""Jobs over tables that change between runs, and page text with odd references."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from courtline.plans import models
from courtline.plans.incremental import GROUP, merge_season_table
from courtline.plans.season_stats import SEASON_SCHEMA, season_stats_df
from courtline.sources.tables import SCHEMAS, LeagueTables
from courtline.sources.versions import read_rows
from tests.conftest import assert_same_rows, spark_rows


def copy_tables(spark, tables_dir, folder, change):
    for name in SCHEMAS:
        rows = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        change(name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_season_table_follows_its_inputs(spark, tables_dir, tmp_path):
    """A newer scrape that holds only a header row empties its league-season."""
    first = LeagueTables(spark, tables_dir)
    group = season_stats_df(first).select(*GROUP).first()

    def add_empty_scrape(name, rows):
        if name != "per_game_rows":
            return rows
        header = (rows.where((F.col("league_id") == group[0]) & (F.col("season") == group[1]))
                  .limit(1).withColumns({"rk": F.lit("Rk"), "line_id": F.lit(-1).cast("long"),
                                         "scraped_at": F.lit(dt.datetime(2030, 1, 1))}))
        return rows.unionByName(header)

    second = LeagueTables(spark, copy_tables(spark, tables_dir, tmp_path / "new", add_empty_scrape))
    table = str(tmp_path / "table")
    assert merge_season_table(spark, first, table) > 1
    assert merge_season_table(spark, second, table) == 1
    assert merge_season_table(spark, second, table) == 0
    merged = read_rows(spark, table, SEASON_SCHEMA, GROUP)
    assert merged.where((F.col("league_id") == group[0]) & (F.col("season") == group[1])).isEmpty()
    assert_same_rows(spark_rows(merged), spark_rows(season_stats_df(second)))


def test_models_see_new_tables(spark, tables_dir, tmp_path):
    folder = tmp_path / "tables"
    copy_tables(spark, tables_dir, folder, lambda name, rows: rows)
    before = models.share_models(spark, str(folder)).training.count()
    ballots = spark.read.parquet(f"{tables_dir}/award_ballots.parquet")
    last = ballots.agg(F.max("season")).first()[0]
    ballots.where(F.col("season") < last).write.mode("overwrite").parquet(
        f"{folder}/award_ballots.parquet")
    assert models.share_models(spark, str(folder)).training.count() < before


def test_running_season_is_all_that_is_read(spark, tables_dir):
    plan = season_stats_df(LeagueTables(spark, tables_dir), 2025)._jdf.queryExecution().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "rows" in line]
    assert scans and all("EqualTo(season,2025)" in s for s in scans if "franchise" not in s)
