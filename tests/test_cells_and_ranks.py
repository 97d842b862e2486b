"""Number cells, page tables written in different styles, global ranks and hash splits."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from courtline.functions.numbers import cell_to_double, cell_to_int
from courtline.operators.ranking import global_positions, global_rank_desc
from courtline.operators.split import hash_order_split


def test_only_decimal_text_is_a_number(spark):
    cells = {"": 0.0, "12": 12.0, "12.3": 12.3, ".456": 0.456, "-.021": -0.021, "-1": -1.0,
             "NaN": None, "Infinity": None, "1e3": None, "1d": None, " 1": None, "+1": None, "-": None}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert {r[0]: r[1] for r in rows.select("cell", cell_to_double(F.col("cell"))).collect()} == cells
    whole = {r[0]: r[1] for r in rows.select("cell", cell_to_int(F.col("cell"))).collect()}
    assert whole == {c: {"": 0, "12": 12, "-1": -1}.get(c) for c in cells}


# One table in three styles: every tag closed, end tags left out, and upper case without sections.
STYLES = {
    "closed": '<div id="stats"><table><thead><tr><th colspan="2">A</th><th>B</th></tr>'
              '<tr><th>x</th><th>y</th><th>z</th></tr></thead><tbody>'
              '<tr><th>1</th><td>O&apos;Neal</td><td class="n">2</td></tr><tr></tr>'
              '<tr><th>2</th><td></td><td>4 &lt; 5</td></tr></tbody></table></div>',
    "open": "<div class=a id='stats'><table>\n<thead>\n<tr><th colspan='2'>A<th>B"
            "<tr><th>x<th>y<th>z\n<tbody><tr><th>1<td>O&#39;Neal<td class=n>2"
            "<tr><tr><th>2<td><td>4 &lt; 5</table></div>",
    "capitals": "<DIV ID=stats><TABLE><THEAD><TR><TH COLSPAN=2>A</TH><TH>B</TH></TR>"
                "<TR><TH>x</TH><TH>y</TH><TH>z</TH></TR></THEAD>"
                "<TR><TH>1<TD>O&apos;Neal<TD CLASS=n>2</TR><TR></TR><TR><TH>2<TD><TD>4 &lt; 5</TABLE>",
}


def test_global_ranks_and_positions(spark):
    rng = random.Random(3)
    values = [rng.choice([1.5, 1.5, 2.0, None, rng.random() * 9]) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, value double").repartition(5)
    got = {r.id: r.place for r in global_rank_desc(rows, "value", "place").collect()}
    known = [v for v in values if v is not None]
    assert got == {i: None if v is None else 1 + sum(k > v for k in known)
                   for i, v in enumerate(values)}
    placed = global_positions(rows, [F.desc("value"), F.asc("id")], "place").collect()
    order = sorted(range(400), key=lambda i: (-(values[i] if values[i] is not None else -1), i))
    assert [r.id for r in sorted(placed, key=lambda r: r.place)] == order
    assert sorted(r.place for r in placed) == list(range(1, 401))
    assert global_positions(rows.limit(0), [F.asc("id")], "place").collect() == []


def test_hash_order_split_of_many_groups(spark):
    groups = list(range(3000))
    rows = spark.createDataFrame([(g,) for g in groups * 2], "season int")
    got = {r.season: r.split for r in hash_order_split(
        rows, parts=(("valid", 2), ("test", 5))).collect()}
    order = sorted(groups, key=lambda g: hashlib.md5(f"42:{g}".encode()).hexdigest())
    want = dict.fromkeys(groups, "train") | dict.fromkeys(order[:2], "valid") \
        | dict.fromkeys(order[2:7], "test")
    assert got == want
