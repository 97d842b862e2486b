"""Keep cleaned main-team stat lines current while per-game scrapes stream in.

Two tables carry the state between micro-batches: the raw rows of the newest scrape of every league-season, and
the cleaned lines derived from them. A batch touches only the league-seasons
it holds: their stored raw rows and the batch's rows are merged, the newest
scrape wins (rows of an older scrape arriving late are dropped), and those
league-seasons are cleaned again and written back. Merging by line_id makes
a replayed batch write the same content again, so restarts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.latest import latest_scrape
from courtline.plans.stat_lines import clean_stat_lines_df
from courtline.session import materialize, work_dir
from courtline.sources.tables import PER_GAME_ROWS, table_path
from courtline.sources.versions import read_rows, replace_groups
from courtline.streaming.common import read_stream, run_available

GROUP = ["league_id", "season"]


def _clean_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], PER_GAME_ROWS)
    return clean_stat_lines_df(empty).schema


def one_row_per_line(rows: DataFrame) -> DataFrame:
    """The rows without those that repeat a ``line_id``.

    Ids that occur more than once are found first, and only their rows are brought
    together. The others, wide with text cells, are neither shuffled nor stored for it.
    """
    repeated = materialize(rows.groupBy(F.col("line_id").alias("_id")).count()
                           .where("count > 1").select("_id"), "repeated")
    is_repeated = F.col("line_id").eqNullSafe(F.col("_id"))
    kept = materialize(rows.join(repeated, is_repeated, "left_semi")
                       .dropDuplicates(["line_id"]), "kept")
    return rows.join(repeated, is_repeated, "left_anti").unionByName(kept)


def merge_scrape_batch(spark: SparkSession, batch: DataFrame, raw_path: str,
                       clean_path: str) -> None:
    """Fold one batch of scraped rows into the raw-latest and cleaned tables."""
    touched = materialize(batch.select(*GROUP).distinct(), "touched")
    stored = read_rows(spark, raw_path, PER_GAME_ROWS, GROUP).join(touched, GROUP, "left_semi")
    candidates = one_row_per_line(stored.unionByName(batch.select(*stored.columns)))
    # The table is stored by season, so each task sorts its rows; this bounds how many they are.
    rows = latest_scrape(candidates).hint("rebalance", "season")
    folder = replace_groups(raw_path, rows, touched, GROUP)
    newest = spark.read.schema(PER_GAME_ROWS).parquet(folder).select(*stored.columns)
    replace_groups(clean_path, clean_stat_lines_df(newest), touched, GROUP)


def start_latest_stat_lines(spark: SparkSession, source: str, root: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Start the stream; tables live below ``root`` (raw_latest/, clean_lines/,
    checkpoint/)."""
    rows = read_stream(spark, source, PER_GAME_ROWS, max_files_per_trigger)
    raw_path, clean_path = f"{root}/raw_latest", f"{root}/clean_lines"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_scrape_batch(batch.sparkSession, batch, raw_path, clean_path)
        batch.unpersist()

    writer = (rows.writeStream.option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(each_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_rows(spark, f"{root}/clean_lines", _clean_schema(spark), GROUP)


def stream_latest_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored per-game rows and return the cleaned lines table."""
    root = work_dir(spark, "latest-stat-lines")
    run_available(start_latest_stat_lines(spark, table_path(base, "per_game_rows"), root))
    return read_clean_lines(spark, root)

