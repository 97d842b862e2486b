"""Streamed upserts against brute-force Python over the stored rows.

Each job reads its table as a file stream into a table kept by key; the
result must equal the newest row per key computed directly.
"""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from courtline.operators.latest import latest_scrape
from courtline.plans.stat_lines import clean_stat_lines_df
from courtline.session import materialize
from courtline.sources.tables import PER_GAME_ROWS, LeagueTables
from courtline.sources.versions import read_rows
from courtline.streaming import latest, stat_lines
from courtline.streaming.common import run_available, upsert_groups
from tests.conftest import assert_same_rows, spark_rows


def _rows(base, table, columns):
    data = pq.read_table(f"{base}/{table}.parquet", columns=columns)
    return list(zip(*[data.column(c).to_pylist() for c in columns]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standings_upsert_keeps_newest_record(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    newest = {}
    for league_id, season, team, overall, scraped_at in _rows(
            base, "standings_rows", ["league_id", "season", "team", "overall", "scraped_at"]):
        name = team.strip()
        if name.endswith("*"):
            name = name[:-1]
        key = (league_id, season, name)
        if key not in newest or scraped_at > newest[key][1]:
            newest[key] = (overall, scraped_at)
    want = []
    for (league_id, season, team), (overall, scraped_at) in newest.items():
        m = re.fullmatch(r"([0-9]+)-([0-9]+)", overall or "")
        wins = int(m.group(1)) if m else None
        games = int(m.group(1)) + int(m.group(2)) if m else None
        want.append((league_id, season, team, overall, wins, games, scraped_at))
    got = [tuple(r) for r in latest.stream_standings_upsert(spark, base).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_page_fetch_per_url(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    newest = {}
    for page_id, url, fetched_at, status in _rows(
            base, "stat_pages", ["page_id", "url", "fetched_at", "status"]):
        if url not in newest or (fetched_at, page_id) > newest[url][:2]:
            newest[url] = (fetched_at, page_id, status)
    want = [(url, page_id, fetched_at, status)
            for url, (fetched_at, page_id, status) in newest.items()]
    got = [tuple(r) for r in latest.stream_latest_page_fetch(spark, base).collect()]
    assert_same_rows(got, want)


def test_standings_go_on_from_saved_progress(spark, tables_dir, tmp_path):
    """Newer scrapes arrive first, older ones after a stop, and the last batch is repeated."""
    rows = pq.read_table(f"{tables_dir}/standings_rows.parquet").sort_by("scraped_at")
    source, out, half = tmp_path / "source", str(tmp_path / "out"), len(rows) // 2
    source.mkdir()
    batches = []
    for name, part in [("a", rows.slice(half)), ("b", rows.slice(0, half))]:
        pq.write_table(part, source / f"{name}.parquet")
        query = latest.start_standings_upsert(spark, str(source), out, str(tmp_path / "progress"))
        run_available(query)
        batches.append(sum(p["numInputRows"] for p in query.recentProgress))
    assert batches == [len(rows) - half, half]
    want = spark_rows(latest.stream_standings_upsert(spark, tables_dir))
    stored = read_rows(spark, out, latest.STANDINGS_LATEST, latest.LEAGUE_SEASON)
    assert_same_rows(spark_rows(stored), want)
    upsert_groups(out, stored.limit(20), ["league_id", "season", "team"], latest.LEAGUE_SEASON,
                  latest.STANDINGS_LATEST)
    again = read_rows(spark, out, latest.STANDINGS_LATEST, latest.LEAGUE_SEASON)
    assert_same_rows(spark_rows(again), want)


def test_repeated_scrapes_leave_one_row_per_line(spark, tables_dir, tmp_path):
    """Newer scrapes arrive first and twice over, then all rows, then the last batch again."""
    rows, raw, clean = LeagueTables(spark, tables_dir).per_game_rows, *[
        str(tmp_path / name) for name in ("raw", "clean")]
    late = rows.where("line_id % 2 = 0 OR season = 2025")
    for batch in (late.unionByName(late), rows, rows):
        stat_lines.merge_scrape_batch(spark, batch, raw, clean)
    lines = clean_stat_lines_df(rows)
    stored = read_rows(spark, clean, lines.schema, stat_lines.GROUP)
    assert_same_rows(spark_rows(stored), spark_rows(lines))
    kept = read_rows(spark, raw, PER_GAME_ROWS, stat_lines.GROUP)
    assert_same_rows(spark_rows(kept), spark_rows(latest_scrape(rows).select(*kept.columns)))


def test_scraped_rows_are_stored_once(spark, tables_dir, tmp_path, monkeypatch):
    """A batch's rows go straight to the table of newest scrapes, without copies on the way."""
    copies = []

    def noted(df, name):
        stored = materialize(df, name)
        copies.append(stored.count() if "pts" in stored.columns else 0)
        return stored

    monkeypatch.setattr(stat_lines, "materialize", noted)
    stat_lines.merge_scrape_batch(spark, LeagueTables(spark, tables_dir).per_game_rows,
                                  str(tmp_path / "raw"), str(tmp_path / "clean"))
    assert sum(copies) == 0


def test_one_row_per_line(spark):
    """Of rows with the same id one stays, also where the id is missing."""
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "d"), (None, "e"),
                                  (3, None)], "line_id long, player string")
    kept = spark_rows(stat_lines.one_row_per_line(rows))
    assert sorted(str(line_id) for line_id, _ in kept) == ["1", "2", "3", "None"]
    assert {(1, "a"), (3, None)} < set(kept) < set(spark_rows(rows))
    assert spark_rows(stat_lines.one_row_per_line(rows.limit(0))) == []


def test_a_season_is_written_together(spark, tables_dir, tmp_path):
    """Rows are brought together by season before they are written, so no task sorts a whole source file."""
    rows = LeagueTables(spark, tables_dir).per_game_rows.repartition(6)
    stat_lines.merge_scrape_batch(spark, rows, str(tmp_path / "raw"), str(tmp_path / "clean"))
    seasons = list((tmp_path / "raw" / "rows").glob("folder=*/season=*"))
    assert seasons and all(len(list(s.glob("*.parquet"))) == 1 for s in seasons)
