"""Keep the votes table deduplicated while ballot rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.votes import VOTE_COLUMNS, ZERO_WHEN_MISSING
from courtline.session import work_dir
from courtline.sources.tables import AWARD_BALLOTS, table_path
from courtline.streaming.common import read_stream, run_available


def start_ballot_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream ballot rows from ``source`` into a deduplicated votes table at ``out``.

    The dedupe state holds one key per distinct ballot row (the size of the
    votes table itself); a repeat arriving in a later batch matches the
    state and adds nothing. The Parquet sink commits each batch once, so a
    restart from ``checkpoint`` resumes without loss or repeats.
    """
    rows = read_stream(spark, source, AWARD_BALLOTS, max_files_per_trigger)
    distinct_rows = rows.dropDuplicates(VOTE_COLUMNS)
    filled = distinct_rows.select(*[
        F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ZERO_WHEN_MISSING else F.col(c)
        for c in VOTE_COLUMNS])
    writer = (filled.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_ballot_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored ballots through the dedupe job and return the votes table."""
    root = work_dir(spark, "ballot-dedupe")
    out = f"{root}/votes"
    run_available(start_ballot_dedupe(spark, table_path(base, "award_ballots"), out,
                                      f"{root}/checkpoint"))
    return spark.read.schema(AWARD_BALLOTS).parquet(out).select(*VOTE_COLUMNS)
