"""Find licence notices in documents.

Texts and templates become hashed 5-word shingles of lower-case letters and
digits. Documents are cut into overlapping windows whose length follows that
of the template, so a notice fills at least a fifth of the shingles of one of
its windows. MinHash bands of one row each then meet with a probability of
1 - 0.8**BANDS or more, which is 0.999. Each window and template that meet in
a band are compared exactly: the share of the template's shingles that the
window holds decides.

A window without any shingle of any template can't match, so it gets no
signature. Null, empty and shorter texts than five words match nothing. Rows
repeated with the same id give one row per licence. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import let, read_documents

SHINGLE_WORDS = 5
BANDS = 32
MIN_CONTAINMENT = 0.8

# Wording by which public licences are declared: licence id and notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/"
                   "LICENSE-2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free "
                "Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free "
                "Software Foundation; either version 2 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose "
            "with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
]
# These leave out the first words, which the GNU notices share, so that 0.8 tells them apart.
NOTICES += [
    (name, f"of the GNU {kind} General Public License as published by the Free Software "
           f"Foundation, either version {version} of the License")
    for name, kind, version in [("LGPL-3.0", "Lesser", "3"), ("LGPL-2.1", "Lesser", "2.1"),
                                ("AGPL-3.0", "Affero", "3")]]

# Names by which short declarations call a licence, whatever verb comes before them.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
} | {f"{short}-{version}": [f"GNU {kind}General Public License{sign}{version.removesuffix('.0')}"
                            for sign in (" v", " version ")]
     for short, kind, version in [("GPL", "", "3.0"), ("GPL", "", "2.0"), ("AGPL", "Affero ", "3.0"),
                                  ("LGPL", "Lesser ", "3.0"), ("LGPL", "Lesser ", "2.1")]}
# The long LGPL names go without "under": with it, 4 of 5 shingles would fit the other version too.
NOTICES += [(name, f"{lead}the {called}") for name, all_names in NAMES.items()
            for called in all_names
            for lead in ([""] if name.startswith("LGPL") else ["under ", "of "])]
# Shorter names need a verb to make five words.
NOTICES += [(name, f"{lead} the {name} License") for name in ("MIT", "ISC", "BSD") for lead in (
    "licensed under", "distributed under", "available under", "published under",
    "provided under", "is under", "terms of")]
NOTICES += [("ISC", "released under the ISC License"), ("BSD", "released under the BSD License")]
NOTICES += [
    (f"CC-{short}-{version}", f"Creative Commons {kind} {version} {scope} License")
    for short, kind in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
    for version, scope in [("4.0", "International"), ("3.0", "Unported")]]
# Short names of the other Creative Commons licences have five words by themselves.
NOTICES += [(f"CC-{kind}-{version}", f"CC {kind} {version}")
            for kind in ("BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0")]
# Identifiers in source files, as far as they make five words with their tag.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in (
    "Apache-2.0", "MPL-1.1", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
    "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")]
NOTICES += [("BSD", f"SPDX-License-Identifier: BSD-{n}-Clause") for n in (2, 3)]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in text order."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return let(
        F.split(F.trim(plain), " "),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)])))


def bands(window: Column) -> Column:
    """One MinHash value per band: the smallest hash after flipping the band's own bits."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: let(
        F.xxhash64(band), lambda flips: F.struct(
            band.alias("band"),
            F.array_min(F.transform(window, lambda h: h.bitwiseXOR(flips))).alias("value"))))


def template_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """license, notice, its shingles, and the window stride for notices of its length."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice"))
                     for name, text in notices])
    return (spark.range(1).select(F.inline(rows))
            .withColumn("template", F.array_distinct(shingles(F.col("notice"))))
            .withColumn("stride", F.pow(2, F.ceil(F.log2(F.size("template")))).cast("int")))


def scan(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """doc_id, license, containment and the word at which the matching window starts."""
    templates = template_table(docs.sparkSession, notices or NOTICES)
    # The templates are an argument of the job, so this is a few hundred numbers at most.
    known = templates.agg(F.array_distinct(F.flatten(F.collect_list("template"))),
                          F.array_sort(F.collect_set("stride"))).first()
    strides = F.array(*map(F.lit, known[1]))

    def has_known(hashes: Column) -> Column:
        return F.exists(hashes, lambda h: h.isin(known[0]))

    def windows(hashes: Column, stride: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), stride)
        return F.filter(
            F.transform(starts, lambda at: F.struct(
                stride.alias("stride"), at.alias("at"),
                F.slice(hashes, at, stride * 2).alias("window"))),
            lambda w: has_known(w["window"]))

    cut = (docs.select("doc_id", shingles(F.col("text")).alias("hashes"))
           .where(has_known(F.col("hashes")))
           .select("doc_id", F.inline(F.flatten(
               F.transform(strides, lambda stride: windows(F.col("hashes"), stride))))))
    signed = cut.select("*", F.inline(bands(F.col("window"))))
    targets = templates.select("license", "template", "stride", F.inline(bands(F.col("template"))))
    contained = (F.size(F.array_intersect("window", "template")) / F.size("template"))
    return (signed.join(F.broadcast(targets), ["stride", "band", "value"])
            .withColumn("containment", contained)
            .where(F.col("containment") >= MIN_CONTAINMENT)
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"),
                 F.min(F.struct(-F.col("containment"), "at"))["at"].alias("at_word")))


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    return scan(read_documents(spark, tables))
