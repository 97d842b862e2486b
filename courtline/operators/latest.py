"""Keep only the newest scrape of every group of a scraped table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize


def newest_per_group(df: DataFrame, keys: Sequence[str], ts: str = "scraped_at") -> DataFrame:
    """One row per group with the largest ``ts`` (aggregated map-side first)."""
    return df.groupBy(*keys).agg(F.max(ts).alias(ts))


def latest_scrape(df: DataFrame, keys: Sequence[str] = ("league_id", "season"),
                  ts: str = "scraped_at") -> DataFrame:
    """Rows whose ``ts`` equals the largest ``ts`` of their group in the table.

    The per-group maxima (one row per group) are stored first, and the rows are
    kept with a left-semi join on (keys, ts). So their size is known when the
    join is planned: they are broadcast while they are small, and the rows, wide
    with text cells, stay where they are instead of being shuffled.
    """
    newest = materialize(newest_per_group(df, keys, ts), "newest")
    return df.join(newest, [*keys, ts], "left_semi")
