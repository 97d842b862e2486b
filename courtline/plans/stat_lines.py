"""Cleaning scraped per-game and advanced rows into one typed line per player.

A scraped table keeps every load of a league-season page. Cleaning keeps the
newest scrape, drops header and spacer rows and rows with missing cells, types
the cells ('' is 0), drops the season-total 'TOT' rows of traded players, and
keeps the stint with the most games as the player's main line.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.numbers import cell_to_double, cell_to_int, is_number_cell
from courtline.functions.text import nfc_stripped
from courtline.operators.latest import latest_scrape, newest_per_group
from courtline.operators.ranking import arg_max
from courtline.session import materialize
from courtline.sources.tables import ADVANCED_CELLS, PER_GAME_CELLS, LeagueTables

KEY = ["league_id", "season", "player"]
# Columns that stay text in a cleaned line; every other cell becomes a number.
TEXT_CELLS = ["player", "pos", "tm"]
PER_GAME_INTS = ["age", "g", "gs"]
ADVANCED_INTS = ["age", "g"]
# The columns the per-game and advanced lines of one player must share to join.
STINT_KEY = ["league_id", "season", "player", "pos", "age", "tm", "g"]
ADVANCED_STINT = {c: f"advanced_{c}" for c in STINT_KEY if c not in KEY}
SEASON_TOTAL = "TOT"


def data_rows(rows: DataFrame) -> DataFrame:
    """Rows that hold a player: not a spacer (player NULL), not a repeated header."""
    return rows.where(F.col("player").isNotNull() & ~F.col("rk").eqNullSafe("Rk"))


def no_null_cell(cells: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["rk", *cells]])


def _typed(rows: DataFrame, cells: list[str], ints: list[str],
           rename: dict[str, str]) -> DataFrame:
    cols = [F.col("league_id"), F.col("season")]
    for c in cells:
        if c in TEXT_CELLS:
            expr = F.col(c)
        elif c in ints:
            expr = cell_to_int(F.col(c))
        else:
            expr = cell_to_double(F.col(c))
        cols.append(expr.alias(rename.get(c, c)))
    cols.append(F.col("line_id"))
    return rows.select(*cols)


def main_team() -> list[Column]:
    """What is largest in the line of a player's main team: its games, then the first line."""
    return [F.col("g"), -F.col("line_id")]


def stint_lines(rows: DataFrame, cells: list[str], ints: list[str],
                rename: dict[str, str] | None = None) -> DataFrame:
    """The newest scrape's typed lines, one per player and team, without season totals."""
    kept = data_rows(latest_scrape(rows)).where(no_null_cell(cells))
    return _typed(kept, cells, ints, rename or {}).where(F.col("tm") != SEASON_TOTAL)


def clean_lines(rows: DataFrame, cells: list[str], ints: list[str],
                rename: dict[str, str] | None = None) -> DataFrame:
    """One typed main-team line per (league_id, season, player).

    Exact repeats (equal but for line_id) need no separate pass: they carry
    equal g, and the arg-max breaks ties to the smallest line_id, so the kept
    row is the one a de-duplication would have kept. That leaves a single
    shuffle (the map-side-combined arg-max) after a broadcast semi-join.
    """
    typed = stint_lines(rows, cells, ints, rename)
    return arg_max(typed, KEY, main_team(), columns=typed.columns)


def clean_stat_lines_df(per_game_rows: DataFrame) -> DataFrame:
    return clean_lines(per_game_rows, PER_GAME_CELLS, PER_GAME_INTS)


def clean_advanced_lines_df(advanced_rows: DataFrame) -> DataFrame:
    return clean_lines(advanced_rows, ADVANCED_CELLS, ADVANCED_INTS, {"mp": "mp_total"})


def matched_lines(per_game_rows: DataFrame, advanced_rows: DataFrame,
                  measures: Sequence[str]) -> DataFrame:
    """Players' main-team lines whose per-game and advanced cells agree on the stint key.

    The same rows as a join of both cleaned tables. But the lines of both tables are
    brought together by player once, with no more than the wanted ``measures``.
    """
    sides = {"per_game": stint_lines(per_game_rows, PER_GAME_CELLS, PER_GAME_INTS),
             "advanced": stint_lines(advanced_rows, ADVANCED_CELLS, ADVANCED_INTS,
                                     {"mp": "mp_total"})}
    stint = [c for c in STINT_KEY if c not in KEY]
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in stint])
    wanted = {name: [c for c in measures if c in lines.columns] for name, lines in sides.items()}
    per_game, advanced = (
        lines.select(*KEY, F.struct(F.when(whole, F.struct(*stint)).alias("stint"),
                                    *wanted[name]).alias(name),
                     F.struct(*main_team()).alias(f"{name}_order")) for name, lines in sides.items())
    players = per_game.unionByName(advanced, allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.max_by(name, f"{name}_order").alias(name) for name in sides])
    return players.where("per_game.stint = advanced.stint").select(
        *KEY, "per_game.stint.*", *[F.col(f"{name}.{c}") for name in sides for c in wanted[name]])


def clean_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned per-game lines: one typed main-team line per player, league and season."""
    lines = clean_stat_lines_df(LeagueTables(spark, base).per_game_rows)
    return materialize(lines, "clean-lines", ["season"])


def clean_advanced_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned advanced lines (season minutes as mp_total), one per player, league and season.

    Rows that hold no line are stored beside them with the reason.
    """
    rows = LeagueTables(spark, base).advanced_rows
    materialize(rows.select("line_id", "league_id", "season",
                            no_line_reason(ADVANCED_CELLS).alias("reason"))
                .where("reason IS NOT NULL"), "advanced-quarantine")
    return materialize(clean_advanced_lines_df(rows), "advanced-lines", ["season"])


def no_line_reason(cells: list[str]) -> Column:
    """Why a scraped row holds no player's line, or NULL."""
    return (F.when(F.col("rk") == "Rk", "header")
            .when(F.col("player").isNull(), "spacer")
            .when(~no_null_cell(cells), "null_cell"))


def quarantine_df(rows: DataFrame, cells: list[str]) -> DataFrame:
    """Rows unfit for loading, each with the first reason that applies.

    header, spacer, null_cell, bad_number, repeat (an equal row with a smaller
    line_id exists), stale (a newer scrape of the league-season exists).
    """
    numeric = [c for c in cells if c not in TEXT_CELLS]
    same_row = [c for c in rows.columns if c != "line_id"]
    first_of_repeat = F.min("line_id").over(Window.partitionBy(*same_row))
    newest = newest_per_group(rows, ["league_id", "season"]).withColumnRenamed(
        "scraped_at", "_newest")
    checked = rows.join(newest, ["league_id", "season"], "left").withColumn(
        "_first", first_of_repeat)
    bad_number = reduce(lambda a, b: a | b, [~is_number_cell(F.col(c)) for c in numeric])
    reason = (no_line_reason(cells)
              .when(bad_number, "bad_number")
              .when(F.col("line_id") > F.col("_first"), "repeat")
              .when(F.col("scraped_at") < F.col("_newest"), "stale"))
    return (checked.select("line_id", "league_id", "season", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Scraped per-game rows set aside before loading, with the first reason that applies."""
    return materialize(quarantine_df(LeagueTables(spark, base).per_game_rows, PER_GAME_CELLS),
                       "quarantine")


def namesake_report(spark: SparkSession, base: str) -> DataFrame:
    """Names that stand for more than one (pos, age) identity in one league-season.

    Name-keyed cleaning merges such players into one line; this lists them.
    """
    rows = LeagueTables(spark, base).per_game_rows
    kept = (data_rows(latest_scrape(rows)).where(no_null_cell(PER_GAME_CELLS))
            .where(F.col("tm") != SEASON_TOTAL))
    distinct_rows = kept.drop("line_id").distinct()
    return (distinct_rows.groupBy(*KEY)
            .agg(F.count_distinct("pos", "age").alias("identities"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("identities") > 1))


def name_variant_report(spark: SparkSession, base: str) -> DataFrame:
    """Player names that differ between the per-game and advanced tables only by
    Unicode form (NFC) or outer white space, per league-season."""
    tables = LeagueTables(spark, base)

    def names(rows: DataFrame, alias: str) -> DataFrame:
        distinct_names = (data_rows(latest_scrape(rows))
                          .select("league_id", "season", F.col("player").alias(alias))
                          .distinct())
        return distinct_names.withColumn("_key", nfc_stripped(F.col(alias)))

    joined = names(tables.per_game_rows, "per_game_name").join(
        names(tables.advanced_rows, "advanced_name"), ["league_id", "season", "_key"])
    return (joined.where(F.col("per_game_name") != F.col("advanced_name"))
            .select("league_id", "season", "per_game_name", "advanced_name").distinct())


def stint_pairs(per_game: DataFrame, advanced: DataFrame) -> DataFrame:
    """Players' cleaned per-game and advanced lines side by side, one row per player.

    Cleaning deals either table by player and leaves one line each, so this join
    shuffles nothing again. ``_pg`` and ``_adv`` tell which lines there are, and
    ``_matched`` whether both agree on the stint key. The rest of the advanced
    line's stint key is kept under the names in ``ADVANCED_STINT``.
    """
    pairs = per_game.withColumn("_pg", F.lit(True)).join(
        advanced.withColumnsRenamed(ADVANCED_STINT).withColumn("_adv", F.lit(True)),
        KEY, "full_outer")
    agree = reduce(Column.__and__, [F.col(c) == F.col(a) for c, a in ADVANCED_STINT.items()])
    return pairs.withColumn("_matched", F.coalesce(agree, F.lit(False)))


def stint_join_misses(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned main-team lines found on only one side of the per-game/advanced join."""
    tables = LeagueTables(spark, base)
    pairs = stint_pairs(clean_stat_lines_df(tables.per_game_rows),
                        clean_advanced_lines_df(tables.advanced_rows))
    sides = F.array(
        F.when(F.col("_pg"), F.struct(F.lit("per_game").alias("side"), *STINT_KEY)),
        F.when(F.col("_adv"), F.struct(F.lit("advanced").alias("side"), *[
            F.col(ADVANCED_STINT.get(c, c)).alias(c) for c in STINT_KEY])))
    return pairs.where(~F.col("_matched")).select(F.inline(sides)).where("side IS NOT NULL")


def approx_distinct_players(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct player names per league over all scrapes.

    HyperLogLog++ sketches (1% relative standard deviation) merge map-side,
    so no league's names are ever gathered in one place.
    """
    rows = data_rows(LeagueTables(spark, base).per_game_rows)
    return rows.groupBy("league_id").agg(
        F.approx_count_distinct("player", rsd=0.01).alias("players"))


def approx_points_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of points per game per season,
    over cleaned main-team lines (rank error 1/10000)."""
    lines = clean_stat_lines(spark, base)
    q = F.percentile_approx("pts", [0.5, 0.9, 0.99], 10000)
    per_season = lines.groupBy("season").agg(q.alias("q"))
    return per_season.select("season", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                             F.col("q")[2].alias("q99"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the cleaning jobs return; the tests compare the jobs with it.
_SQL_DECIMAL = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _typed_sql(cells: list[str], ints: list[str], rename: dict[str, str]) -> str:
    out = []
    for c in cells:
        if c in TEXT_CELLS:
            out.append(c)
        elif c in ints:
            out.append(f"CASE WHEN {c} = '' THEN 0 WHEN regexp_full_match({c}, '-?[0-9]+') "
                       f"THEN TRY_CAST({c} AS INTEGER) END "
                       f"AS {rename.get(c, c)}")
        else:
            out.append(f"CASE WHEN {c} = '' THEN 0.0 WHEN regexp_full_match({c}, "
                       f"'{_SQL_DECIMAL}') THEN TRY_CAST({c} AS DOUBLE) END "
                       f"AS {rename.get(c, c)}")
    return ", ".join(out)


def _latest_data_rows_sql(table: str, cells: list[str]) -> str:
    not_null = " AND ".join(f"r.{c} IS NOT NULL" for c in ["rk", *cells])
    return f"""SELECT r.* FROM {table} r JOIN (
      SELECT league_id, season, max(scraped_at) AS newest FROM {table} GROUP BY league_id, season
    ) n ON r.league_id = n.league_id AND r.season = n.season AND r.scraped_at = n.newest
    WHERE r.player IS NOT NULL AND r.rk <> 'Rk' AND {not_null}"""


def _clean_lines_sql(table: str, cells: list[str], ints: list[str],
                     rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, player
                               ORDER BY g DESC NULLS LAST, line_id) AS rn
  FROM (SELECT league_id, season, {_typed_sql(cells, ints, rename)}, line_id
        FROM ({_latest_data_rows_sql(table, cells)}) WHERE tm <> 'TOT')
) WHERE rn = 1"""


CLEAN_STAT_LINES_SQL = _clean_lines_sql("per_game_rows", PER_GAME_CELLS, PER_GAME_INTS)
CLEAN_ADVANCED_LINES_SQL = _clean_lines_sql("advanced_rows", ADVANCED_CELLS, ADVANCED_INTS,
                                            {"mp": "mp_total"})

_NUMBER_CHECKS = " OR ".join(
    f"NOT ({c} = '' OR regexp_full_match({c}, '{_SQL_DECIMAL}'))"
    for c in PER_GAME_CELLS if c not in TEXT_CELLS)
_SAME_ROW = ", ".join(["league_id", "season", "rk", *PER_GAME_CELLS, "scraped_at"])
QUARANTINE_STAT_LINES_SQL = f"""
SELECT line_id, league_id, season, reason FROM (
  SELECT r.line_id, r.league_id, r.season, CASE
    WHEN rk = 'Rk' THEN 'header'
    WHEN player IS NULL THEN 'spacer'
    WHEN NOT ({" AND ".join(f"{c} IS NOT NULL" for c in ["rk", *PER_GAME_CELLS])}) THEN 'null_cell'
    WHEN {_NUMBER_CHECKS} THEN 'bad_number'
    WHEN line_id > min(line_id) OVER (PARTITION BY {_SAME_ROW}) THEN 'repeat'
    WHEN scraped_at < n.newest THEN 'stale' END AS reason
  FROM per_game_rows r JOIN (SELECT league_id, season, max(scraped_at) AS newest
                             FROM per_game_rows GROUP BY ALL) n USING (league_id, season)
) WHERE reason IS NOT NULL"""

NAMESAKE_REPORT_SQL = f"""
SELECT league_id, season, player, count(DISTINCT (pos, age)) AS identities, count(*) AS rows
FROM (SELECT DISTINCT * EXCLUDE (line_id)
      FROM ({_latest_data_rows_sql("per_game_rows", PER_GAME_CELLS)}) WHERE tm <> 'TOT')
GROUP BY league_id, season, player HAVING count(DISTINCT (pos, age)) > 1"""


def _names_sql(table: str) -> str:
    return f"""SELECT DISTINCT r.league_id, r.season, r.player FROM {table} r JOIN (
      SELECT league_id, season, max(scraped_at) AS newest FROM {table} GROUP BY ALL) n
      ON r.league_id = n.league_id AND r.season = n.season AND r.scraped_at = n.newest
      WHERE r.player IS NOT NULL AND r.rk IS DISTINCT FROM 'Rk'"""


NAME_VARIANT_REPORT_SQL = f"""
WITH pg AS ({_names_sql("per_game_rows")}), adv AS ({_names_sql("advanced_rows")})
SELECT DISTINCT pg.league_id, pg.season, pg.player AS per_game_name, adv.player AS advanced_name
FROM pg JOIN adv ON pg.league_id = adv.league_id AND pg.season = adv.season
 AND trim(nfc_normalize(pg.player), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))
   = trim(nfc_normalize(adv.player), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))
WHERE pg.player <> adv.player"""

_STINT = ", ".join(STINT_KEY)
STINT_JOIN_MISSES_SQL = f"""
WITH pg AS ({CLEAN_STAT_LINES_SQL}), adv AS ({CLEAN_ADVANCED_LINES_SQL})
SELECT 'per_game' AS side, {_STINT} FROM (SELECT {_STINT} FROM pg ANTI JOIN adv USING ({_STINT}))
UNION ALL
SELECT 'advanced' AS side, {_STINT} FROM (SELECT {_STINT} FROM adv ANTI JOIN pg USING ({_STINT}))"""
