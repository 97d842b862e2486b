"""courtline: league statistics pipelines on Apache Spark.

Scraped per-game, advanced and standings rows, award ballots and stored web
pages are cleaned, joined into season tables, turned into model features,
fitted with least-squares, ridge and boosted-tree models, and scored into
award predictions. Every job is a DataFrame plan that Spark partitions and
shuffles; only a handful of fitted coefficients ever reach the driver.
"""

from courtline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
