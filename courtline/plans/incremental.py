"""Incremental maintenance of the stored season table.

Each run fingerprints the inputs of every league-season (row count, newest
scrape and an order-free sum of row hashes per scraped table, plus the
league's team-name mapping), compares them with the fingerprints stored by
the last run, and rebuilds only the changed league-seasons. Their rows and
fingerprints take effect together, also where no rows are left, so a run stopped
in between is simply redone by the next one, and a run with no new input writes
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.season_stats import SEASON_SCHEMA, season_stats_from_lines
from courtline.plans.stat_lines import clean_advanced_lines_df, clean_stat_lines_df
from courtline.plans.standings import team_wins_df
from courtline.session import materialize, work_dir
from courtline.sources.tables import LeagueTables
from courtline.sources.versions import read_groups, read_rows, replace_groups

GROUP = ["league_id", "season"]

def _table_print(df: DataFrame, by: list[str], tag: str) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(20,0)")
    return df.groupBy(*by).agg(F.concat_ws(
        ":", F.lit(tag), F.count(F.lit(1)).cast("string"),
        F.coalesce(F.max(F.col("scraped_at")).cast("string"), F.lit("")) if "scraped_at" in
        df.columns else F.lit(""),
        F.sum(row_hash).cast("string")).alias(tag))


def input_fingerprints(tables: LeagueTables) -> DataFrame:
    """One fingerprint per (league_id, season) over all inputs of that league-season."""
    parts = [_table_print(tables.per_game_rows, GROUP, "pg"),
             _table_print(tables.advanced_rows, GROUP, "adv"),
             _table_print(tables.standings_rows, GROUP, "st")]
    seasons = reduce(lambda a, b: a.join(b, GROUP, "full_outer"), parts)
    mapping = _table_print(tables.franchise_names, ["league_id"], "fr")
    joined = seasons.join(mapping, "league_id", "left")
    return joined.select(*GROUP, F.sha2(F.concat_ws(
        "|", *[F.coalesce(F.col(c), F.lit("-")) for c in ("pg", "adv", "st", "fr")]), 256)
        .alias("fingerprint"))


def merge_season_table(spark: SparkSession, tables: LeagueTables, table: str) -> int:
    """Bring the season table at ``table`` up to date; returns how many league-seasons changed."""
    current = materialize(input_fingerprints(tables), "fingerprints")
    stored = read_groups(spark, table)
    if stored is None:
        changed = current
    else:
        gone = (stored.where("fingerprint <> ''").join(current, GROUP, "left_anti")
                .select(*GROUP, F.lit("").alias("fingerprint")))
        changed = current.join(stored, [*GROUP, "fingerprint"], "left_anti").unionByName(gone)
    changed = materialize(changed, "changed")
    count = changed.count()
    if not count:
        return 0

    def of_changed(df: DataFrame) -> DataFrame:
        return df.join(changed, GROUP, "left_semi")

    rebuilt = season_stats_from_lines(
        clean_stat_lines_df(of_changed(tables.per_game_rows)),
        clean_advanced_lines_df(of_changed(tables.advanced_rows)),
        team_wins_df(of_changed(tables.standings_rows), tables.franchise_names))
    replace_groups(table, rebuilt, changed, GROUP)
    return count


def incremental_season_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the stored scrapes into a season table and rerun (a no-op); return the table."""
    table = work_dir(spark, "season-table")
    tables = LeagueTables(spark, base)
    merge_season_table(spark, tables, table)
    merge_season_table(spark, tables, table)
    return read_rows(spark, table, SEASON_SCHEMA, GROUP)
