"""Fixed schemas and readers for the stored league tables.

Scraped tables keep every cell as text, exactly as the page showed it; the
cleaning jobs type them. Reading with a declared schema (never inference)
keeps column types stable across files and lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text cells of a per-game table row, in page order after the rank cell.
PER_GAME_CELLS = [
    "player", "pos", "age", "tm", "g", "gs", "mp", "fg", "fga", "fg_pct", "p3", "p3a",
    "p3_pct", "p2", "p2a", "p2_pct", "efg_pct", "ft", "fta", "ft_pct", "orb", "drb",
    "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]
# Text cells of an advanced table row, in page order after the rank cell.
ADVANCED_CELLS = [
    "player", "pos", "age", "tm", "g", "mp", "per", "ts_pct", "p3ar", "ftr", "orb_pct",
    "drb_pct", "trb_pct", "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ows",
    "dws", "ws", "ws_48", "obpm", "dbpm", "bpm", "vorp",
]


def _scraped_schema(cells: list[str]) -> T.StructType:
    fields = [
        T.StructField("line_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("rk", T.StringType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in cells]
    fields.append(T.StructField("scraped_at", T.TimestampType()))
    return T.StructType(fields)


PER_GAME_ROWS = _scraped_schema(PER_GAME_CELLS)
ADVANCED_ROWS = _scraped_schema(ADVANCED_CELLS)

STANDINGS_ROWS = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("overall", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("road", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

FRANCHISE_NAMES = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("tm", T.StringType()),
])

BALLOT_NUMBERS = ["first", "pts_won", "pts_max", "share", "g", "mp", "pts", "trb", "ast",
                  "stl", "blk", "fg_pct", "p3_pct", "ft_pct", "ws", "ws_48"]
AWARD_BALLOTS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("rank", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("tm", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in BALLOT_NUMBERS]
)

STAT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SEASON_CALENDAR = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("scheduled_games", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "per_game_rows": PER_GAME_ROWS,
    "advanced_rows": ADVANCED_ROWS,
    "standings_rows": STANDINGS_ROWS,
    "franchise_names": FRANCHISE_NAMES,
    "award_ballots": AWARD_BALLOTS,
    "stat_pages": STAT_PAGES,
    "season_pages": STAT_PAGES,
    "season_calendar": SEASON_CALENDAR,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table below ``base`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class LeagueTables:
    """The stored league tables of one folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
