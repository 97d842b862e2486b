"""Corpus operators against brute force, round trips and odd rows, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import (exact_dedup, license_scan, mixing, ngram_join, quality_rules,
                           repeated_passages, sharding, suffix_array, text, toxicity, warc)
from courtline.llm import sentencepiece_codec as codec
from courtline.llm.components import components
from courtline.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, digest string, first int"


def word(rng):
    return "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7)))


def sample_rows():
    """Plain texts, copies, near copies, shared passages, and rows that are odd in some way."""
    rng = random.Random(4)
    texts = [" ".join(word(rng) for _ in range(rng.randint(55, 160))) for _ in range(30)]
    near = texts[0].split()
    near[3] = "changed"
    texts += [texts[1], texts[1].replace(" ", "\t\n"), " ".join(near), texts[2] + " " + texts[3],
              "", None, " ", "one two", "one two", "é😀 " * 300, texts[4][:300] * 9, "x" * 5000]
    rows = [(i, t, "en", f"s{i % 3}", "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[6], None, None, None, None),
            (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def found(frame):
    return {r["doc_id"]: r for r in frame.collect() if r["doc_id"] is not None}


def test_exact_dedup_keeps_the_smallest_id_and_remembers(spark, docs, none):
    index = exact_dedup.open_index(spark, work_dir(spark, "index"))
    rows = exact_dedup.deduplicate(docs, index).collect()
    same = {}
    for i, text, *_ in sample_rows():
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert len(rows) == len(sample_rows())
    assert sum(r.kept for r in rows) == len(same)
    for text, ids in same.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        got = [r for r in rows if r.text_sha256 == digest]
        assert {r.keep_id for r in got} == {min(i for i in ids if i is not None)}
        assert {r.group_size for r in got} == {len(ids)}
    later = docs.where("doc_id = 1").withColumn("doc_id", F.lit(500).cast("long"))
    assert [tuple(r)[:4] for r in exact_dedup.deduplicate(later, index).collect()] == \
        [(500, 1, 1, False)]
    assert exact_dedup.deduplicate(none, index).count() == 0
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(same)


def test_shards_have_gapless_slots_and_grow_into_the_new_one(docs, none, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 7)
    rows = sharding.shard_documents(docs, 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert sharding.shard_documents(none).count() == 0
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    small, large = sharding.jump_hash(keys, 10), sharding.jump_hash(keys, 11)
    assert set(large[small != large]) == {10} and 0.08 < (small != large).mean() < 0.1


def test_quality_measures_match_plain_python(docs, none):
    got = found(quality_rules.rule_ledger(docs).select("document.doc_id", *quality_rules.MEASURES))
    for i, text, *_ in sample_rows():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} \
            if len(windows) < 2000 else set()
        if i is not None:
            assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
            assert got[i].n_repeat_words == len(covered)
    assert quality_rules.good_documents(none).count() == 0
    ablation = quality_rules.rule_ablation(quality_rules.rule_ledger(docs)).collect()
    assert {r.rule for r in ablation} == set(quality_rules.RULES)
    assert all(r.failed_alone <= r.failed for r in ablation)


def test_licence_notices_are_found_in_any_surroundings(spark, none):
    filler = " ".join(word(random.Random(9)) for _ in range(40))
    notices = [(i, f"{filler} {text} {filler}") for i, (_, text) in
               enumerate(license_scan.NOTICES)]
    rows = spark.createDataFrame([*notices, (-1, filler), (-2, None), (-3, "")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.scan(rows).collect()}
    assert got >= {(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)}
    assert not {i for i, _ in got} & {-1, -2, -3}
    assert license_scan.scan(none).count() == 0


def test_usual_wordings_name_one_licence(spark):
    wordings = [
        ("MIT", "This project is licensed under the MIT License"),
        ("Apache-2.0", "Licensed under the Apache License 2.0"),
        ("GPL-2.0", "Distributed under the GNU General Public License version 2"),
        ("LGPL-2.1", "redistribute it and/or modify it under the terms of the GNU Lesser General "
                     "Public License as published by the Free Software Foundation; either version "
                     "2.1 of the License, or (at your option) any later version."),
        ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by "
                     "the Free Software Foundation, either version 3 of the License"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike "
                         "4.0 International License."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose "
                "with or without fee is hereby granted, provided that"),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version "
                    "1.1 (the \"License\"); you may not use this file except in compliance with the "
                    "License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may "
                       "not use this file except in compliance with the License. You may obtain a "
                       "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
        ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("LGPL-2.1", "Released under the GNU Lesser General Public License version 2.1"),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
        ("CC-BY-SA-3.0", "Text under CC BY-SA 3.0, see below"),
        ("CC-BY-NC-SA-4.0", "Images: CC BY-NC-SA 4.0"),
    ]
    rows = spark.createDataFrame([(i, f"one two. {text} three four") for i, (_, text) in
                                  enumerate(wordings)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_scan.scan(rows).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(wordings)]


def test_similar_texts_are_linked_as_by_brute_force(docs, none):
    def grams(text):
        w = text.encode().split()
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {t: grams(t) for t in {r[1] or "" for r in sample_rows()}}
    got = found(ngram_join.join_similar(docs))
    for i, text, *_ in sample_rows():
        mine = sets[text or ""]
        links = sum(1 for t, s in sets.items() if t != (text or "") and s and
                    len(s & mine) >= 0.8 * len(s | mine))
        if i is not None:
            assert got[i].links == links
    assert got[32].class_id == 0 and got[31].class_id == 1
    assert ngram_join.join_similar(none).count() == 0


def test_texts_that_meet_no_other_are_not_shuffled(spark, monkeypatch):
    """Every wanted row passes the bitmaps, and few others do, also with few bits for many keys."""
    rows = spark.range(40_000).select("id", F.md5(F.col("id").cast("string")).alias("digest"))
    wanted = rows.where("id % 10 = 0")
    for most, others in ((4096, 0.1), (1, 0.2)):
        monkeypatch.setattr(text, "MOST_BITMAPS", most)
        found = text.likely_among(rows, wanted, "digest")
        assert found.columns == rows.columns
        assert found.where("id % 10 = 0").count() == 4000
        assert found.where("id % 10 > 0").count() < others * 36_000
    assert text.likely_among(rows, wanted.limit(0), "digest").count() == 0


def test_ids_do_not_decide_which_texts_are_alike(spark, none):
    rng = random.Random(8)
    words = [word(rng) + word(rng) for _ in range(80)]
    one, two, three = (" ".join([*words, *end]) for end in (["a"], ["b"], ["c"]))
    other, copy = (" ".join([*words[::-1], end]) for end in ("d", "e"))
    rows = [(4, one), (4, one), (7, two), (7, other), (None, three), (None, copy), (9, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.links, r.class_id, r["first"])
                  for r in ngram_join.join_similar(frame).collect()))
    assert got == [(0, 1, 7, False), (0, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True),
                   (7, 1, 7, True), (7, 2, 4, False), (9, 0, 9, True)]
    kept = ngram_join.different_documents(frame).collect()
    assert sorted(map(tuple, kept)) == [(4, one), (7, other), (9, "alone")]
    unnamed = frame.where("doc_id IS NULL").unionByName(frame.where("doc_id IS NULL"))
    assert sorted(r.text for r in ngram_join.different_documents(unnamed).collect()) == \
        sorted([three, copy])


def test_borderline_links_do_not_depend_on_other_texts(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(400):  # pairs of similarity 0.8: 4 of 36 shingles differ on each side
        words = [word(rng) + word(rng) for _ in range(40)]
        texts += [" ".join(words), " ".join([*words[:-4], *(word(rng) + "x" for _ in range(4))])]
    alike = " ".join(word(rng) for _ in range(200))
    group = [f"{alike} {i}" for i in range(120)]  # thousands of links that are easy to find
    frame = spark.createDataFrame(list(enumerate(texts + group)), "doc_id long, text string")
    links = {r.doc_id: r.links for r in ngram_join.join_similar(frame).collect()}
    assert [links[i] for i in range(len(texts))] == [1] * len(texts)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(3, 59)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long"))
             .collect()}
    assert {roots[i] for i in range(101, 141)} == {100}
    assert {roots[i] for i in [7, *range(10, 60)]} == {3}


def test_budgets_go_to_siblings_before_ancestors(spark, docs, none):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10.0), ("a", "x", "2", 500.0), ("a", "y", "1", 500.0),
         ("b", "x", "1", 30.0)], "domain string, lang string, source string, tokens double"
    ).withColumn("capacity", F.col("tokens"))
    got = {(r.domain, r.lang, r.source): round(r.budget, 6)
           for r in mixing.leaf_budgets(leaves, F.lit(400.0), {}).collect()}
    assert got == {("b", "x", "1"): 30, ("a", "x", "1"): 10, ("a", "x", "2"): 175,
                   ("a", "y", "1"): 185}
    drawn = mixing.draw(docs, 0.5, 2)
    spent = drawn.groupBy(*mixing.LEVELS).agg(F.sum("tokens").alias("n"), F.first("leaf_budget"))
    assert all(r[3] <= r[4] for r in spent.collect()) and drawn.count() > 0
    assert mixing.draw(none).count() == 0


def test_branches_of_weight_zero_are_left_out(docs):
    sources = {r.source for r in mixing.draw(docs).collect()}
    drawn = mixing.draw(docs, weights={"short/en/s1": 0.0, "long": 0.0}).collect()
    assert {r.source for r in drawn} == sources - {"s1"} and {r.domain for r in drawn} == {"short"}
    assert mixing.draw(docs, weights={"short": 0.0, "long": 0.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.draw(docs, weights={"short": -1.0})


def test_toxic_words_are_learned_from_examples(spark, none):
    rng = random.Random(2)  # "grobulous" stands in for an insult
    rows = [(i, " ".join([word(rng) for _ in range(30)] + ["grobulous"] * (i % 4 == 0)),
             int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn(frame.where("doc_id < 300"))
    scored = found(toxicity.score(frame.where("doc_id >= 300"), index))
    assert all((scored[i].score >= 0.3) == bool(label) for i, _, label in rows[300:])
    best, cosines = index.nearest(["grobulous"])
    exact = index.vector(["grobulous"])[1] @ index.postings[index.vector(["grobulous"])[0]]
    assert np.allclose(cosines, np.sort(exact)[::-1][:len(best)])
    assert toxicity.score(none, index).count() == 0


def test_rare_forms_of_a_toxic_word_add_up(spark):
    rng = random.Random(3)  # "grobulo" with an ending stands in for the forms of an insult
    rows = [(i, " ".join([word(rng) for _ in range(30)]
                         + [f"grobulo{word(rng)}" for _ in range(3 * (i % 8 == 0))]),
             int(i % 8 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn(frame.where("doc_id < 300"))
    scored = found(toxicity.score(frame.where("doc_id >= 300"), index))
    assert all((scored[i].score >= 0.3) == bool(label) for i, _, label in rows[300:])


def test_archived_pages_come_back(spark, tmp_path):
    body = "<p>café\r\n\r\nWARC/1.1\r\n</p>" * 9
    rows = [(5, "http://a.test/x?y", body), (2, "http://b.test", body), (3, None, "short"),
            (4, "http://c.test/", "short"), (6, "http://d.test/", None), (6, "http://d.test/", None)]
    path = str(tmp_path / "archive")
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = warc.captures(warc.read_records(spark, path)).collect()
    by_id = {bytes(r.metadata.payload).decode().strip(): r for r in got}
    assert len(got) == 6 and all(r.request is not None for r in got)
    assert by_id["page-id: 2"].response.payload == body.encode()
    assert by_id["page-id: 5"].response.type == "revisit"
    assert by_id["page-id: 5"].response.payload_bytes == len(body.encode())
    assert by_id["page-id: 4"].response.type == by_id["page-id: 3"].response.type == "response"


def test_every_gzip_member_is_one_record(spark, tmp_path):
    """Readers seek by member, so none may hold less or more than a record."""
    rows = [(i, f"http://a.test/{i}", "é" * i) for i in range(5)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string")
                     .coalesce(1), f"{tmp_path}/warc")
    kinds = []
    for file in tmp_path.glob("warc/part-*"):
        rest = file.read_bytes()
        while rest:
            unpacker = zlib.decompressobj(wbits=31)
            record = unpacker.decompress(rest)
            rest = unpacker.unused_data
            head, block = record.split(b"\r\n\r\n", 1)
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert block[size:] == b"\r\n\r\n"
            kinds.append(re.search(rb"WARC-Type: (\w+)", head)[1].decode())
    assert kinds == ["request", "response", "metadata", "warcinfo"] * 5


def test_archived_pages_are_described_in_full(spark, tmp_path):
    bodies = {5: "é" * 60, 2: "é" * 60, 9: "é" * 60, 3: "short", 4: "short", 6: None, 7: "x" * 5000}
    (spark.createDataFrame([(i, f"http://a.test/{i}", t) for i, t in bodies.items()],
                           "page_id long, url string, html string")
     .write.parquet(f"{tmp_path}/pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, str(tmp_path)).collect()}
    assert got == {
        i: (len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest(),
            "revisit" if i in (5, 9) else "response", 2 if i in (5, 9) else None)
        for i, t in bodies.items()}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = np.append(rng.integers(1, rng.integers(2, 5), rng.integers(1, 60)), 0)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array.suffix_array(text, 1000).tolist() == order


def assert_repeats_removed(got, rows):
    seen = set()
    for i, text in sorted(rows.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        assert bytes(got[i].rest) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert got[i].n_removed == gone.sum()
        assert got[i].n_spans == (np.diff(np.append(0, gone.astype(int))) == 1).sum()


def test_repeated_bytes_are_removed_as_by_brute_force(docs, none):
    got = found(repeated_passages.remove_repeats(docs))
    assert_repeats_removed(got, {r[0]: r[1] for r in sample_rows() if r[0] is not None})
    assert repeated_passages.remove_repeats(none).count() == 0


def test_a_line_of_many_texts_does_not_fill_one_shard(spark, monkeypatch):
    rng = random.Random(8)
    line = " ".join(word(rng) for _ in range(40))
    rows = {i: " ".join([*(word(rng) for _ in range(20)), line[:90 if i % 3 else 130],
                         *(word(rng) for _ in range(20))]) for i in range(400)}
    whole = repeated_passages.earliest_strings

    def bounded(table):
        assert table["passage"].nbytes < 20_000
        return whole(table)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 5_000)
    monkeypatch.setattr(repeated_passages, "earliest_strings", bounded)
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    assert_repeats_removed(found(repeated_passages.remove_repeats(frame)), rows)


def test_tokens_equal_the_library_and_decode_to_the_text(docs, none):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], codec.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    got = codec.encoded_documents(docs, path).collect()
    assert all(r.restored for r in got)
    by_id = {r.doc_id: r.token_ids for r in got if r.doc_id is not None}
    assert all(by_id[i] == library.encode(t or "") for i, t, *_ in sample_rows() if i is not None)
    assert codec.encoded_documents(none, path).count() == 0


def test_viterbi_finds_the_best_path():
    pieces = [("<unk>", 0.0), *[(f"<{b}>", 0.0) for b in range(256)]]
    own = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "ba": -2.2, "aba": -5.5, "▁a": -3.5}
    made = codec.make_pieces(codec.UNIGRAM, pieces + list(own.items()),
                             {b: b + 1 for b in range(256)}, {0})

    def best(text):
        return max([own.get(text, -1e9)] + [
            own[text[:k]] + best(text[k:]) for k in range(1, len(text)) if text[:k] in own])

    for text in ["abab", "babba", "aabbaab"]:
        ids, _ = codec.encode_texts([text], made)
        names = [list(own)[i - 257] for i in ids]
        assert "".join(names) == "▁" + text
        assert sum(own[n] for n in names) == pytest.approx(best("▁" + text))
