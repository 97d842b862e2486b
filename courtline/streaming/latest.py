"""Newest standings record per team and newest fetch per page url, as streams.

Both are streaming aggregations whose state holds one row per key (team of
a league-season, or url), never the rows themselves. Each micro-batch emits
the keys it changed (update mode) and upserts them into a table stored by
season, writing only the seasons it touched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.html import url_season
from courtline.functions.text import clean_team, record_part
from courtline.session import work_dir
from courtline.sources.tables import SCHEMAS, table_path
from courtline.sources.versions import read_rows
from courtline.streaming.common import read_stream, run_available, upsert_groups

LEAGUE_SEASON = ["league_id", "season"]
STANDINGS_LATEST = T.StructType([
    T.StructField("league_id", T.LongType()), T.StructField("season", T.IntegerType()),
    T.StructField("team", T.StringType()), T.StructField("overall", T.StringType()),
    T.StructField("wins", T.IntegerType()), T.StructField("games", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
])
FETCH_LATEST = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
])


def _upsert_each_batch(path: str, keys: list[str], group: list[str], schema: T.StructType):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_groups(path, batch, keys, group, schema)
    return write


def start_standings_upsert(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Newest record per (league_id, season, cleaned team) kept in the table at ``out``."""
    rows = read_stream(spark, source, SCHEMAS["standings_rows"], max_files_per_trigger)
    cleaned = rows.select("league_id", "season", clean_team(F.col("team")).alias("team"),
                          "overall", "scraped_at")
    newest = cleaned.groupBy("league_id", "season", "team").agg(
        F.max_by(F.struct("overall", "scraped_at"), F.col("scraped_at")).alias("r"))
    out_rows = newest.select("league_id", "season", "team", F.col("r.overall").alias("overall"),
                             F.col("r.scraped_at").alias("scraped_at"))
    out_rows = out_rows.select("league_id", "season", "team", "overall",
                               record_part(F.col("overall"), 1).alias("wins"),
                               (record_part(F.col("overall"), 1)
                                + record_part(F.col("overall"), 2)).alias("games"),
                               "scraped_at")
    writer = (out_rows.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_each_batch(out, ["league_id", "season", "team"],
                                               LEAGUE_SEASON, STANDINGS_LATEST)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_standings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored standings and return the newest record per team."""
    root = work_dir(spark, "standings-upsert")
    out = f"{root}/standings_latest"
    run_available(start_standings_upsert(spark, table_path(base, "standings_rows"), out,
                                         f"{root}/checkpoint"))
    return read_rows(spark, out, STANDINGS_LATEST, LEAGUE_SEASON)


def start_latest_page_fetch(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Newest fetch per url (ties to the larger page_id) kept in the table at ``out``.

    Only (url, page_id, fetched_at, status) enter the state; page bodies are
    never held.
    """
    fetches = read_stream(spark, source, SCHEMAS["stat_pages"], max_files_per_trigger)
    newest = fetches.groupBy("url").agg(F.max_by(
        F.struct("page_id", "fetched_at", "status"),
        F.struct("fetched_at", "page_id")).alias("r"))
    out_rows = newest.select("url", F.col("r.page_id").alias("page_id"),
                             F.col("r.fetched_at").alias("fetched_at"),
                             F.col("r.status").alias("status"),
                             F.coalesce(url_season(F.col("url")), F.lit(0)).alias("season"))
    writer = (out_rows.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_each_batch(out, ["url"], ["season"], FETCH_LATEST)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_latest_page_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored fetches and return the newest fetch of every url."""
    root = work_dir(spark, "latest-fetch")
    out = f"{root}/fetch_latest"
    run_available(start_latest_page_fetch(spark, table_path(base, "stat_pages"), out,
                                          f"{root}/checkpoint"))
    return read_rows(spark, out, FETCH_LATEST, ["season"]).select(
        "url", "page_id", "fetched_at", "status")
