"""Importance resampling against plain Python, which hashes every run of words by itself."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from courtline.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
TARGET = ["the quick brown fox", None, "Grüße an alle, 3 mal!", ""]
TEXTS = [None, "", "  ,.;", "Fox", "the quick brown fox jumps", "THE QUICK\nbrown-fox", "ÄÖ Äö äö",
         "one two three four five six seven", "the quick brown fox " * 400, "x\x00y\n\n z", "Fox",
         "a b c d e f g", "grüße an alle"]


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(CAPITALS))
    found = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in found]


def expected(documents, target, least_words, percent):
    source = Counter(b for _, text in documents for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in documents:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(buckets), weight, score, None, words])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("step_words", [1, 2, 5, 500_000])
def test_scores_and_ranks(spark, monkeypatch, step_words):
    """Few words a step: runs go on from one step to the next."""
    monkeypatch.setattr(resampling, "STEP_WORDS", step_words)
    documents = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in documents],
                                 "doc_id long, text string, score double").coalesce(1)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, percent=50, least_words=3)
    assert sorted(map(tuple, got.collect())) == expected(documents, TARGET, 3, 50)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c")],
                                 "doc_id long, text string")
    target = spark.createDataFrame([("a b",)], "text string")
    got = resampling.resample(docs, target, percent=100, least_words=1).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3]
    assert len({r.score for r in got if r.doc_id == 7}) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample(docs, some).collect() == []
    assert [r.rank for r in resampling.resample(some, docs).collect()] == [None]
