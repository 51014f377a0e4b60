"""Finds licence notices in documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import bind, stored, word_windows, words

CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
EITHER_BSD = "BSD-2-Clause OR BSD-3-Clause"
# Wording of common licence notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                   "or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    (EITHER_BSD, "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met"),
    # The two licences differ in what follows the second condition.
    ("BSD-2-Clause", "with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(name, f"This work is licensed under the GNU {title} General Public License, version {version}.".replace("  ", " "))
      for name, title, version in [("GPL-2.0", "", "2"), ("AGPL-3.0", "Affero", "3"), ("LGPL-2.1", "Lesser", "2.1"),
                                   ("LGPL-3.0", "Lesser", "3")]],
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    *[(name, "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             f"General Public License as published by the Free Software Foundation; either version {version} of the "
             "License, or (at your option) any later version.") for name, version in [("LGPL-2.1", "2.1"), ("LGPL-3.0", "3")]],
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide."),
    ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright "
                "and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(f"CC-{kind}-{version}", text) for kind, title in CC_KINDS.items()
      for version, area in [("4.0", "International"), ("3.0", "Unported")]
      for text in (f"Licensed under CC {kind} {version}.",
                   f"This work is licensed under a Creative Commons {title} {version} {area} License.")],
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
SHINGLE = 5
WINDOW, STRIDE = 4, 2
BANDS = 24


def marker_words(notices: list[tuple[str, str]], containment: float) -> list[str]:
    """Words of which every text that holds ``containment`` of a notice's shingles has at least one.

    For each notice, long words are taken until the shingles without any of them
    are too few to reach ``containment``.
    """
    chosen: set[str] = set()
    for _, text in notices:
        tokens = re.findall(r"[^\W\d_]+|\d+(?:[.,]\d+)*", text.lower())
        grams = [set(tokens[i:i + SHINGLE]) for i in range(max(1, len(tokens) - SHINGLE + 1))]
        while sum(not g & chosen for g in grams) >= containment * len(grams):
            open_words = Counter(w for g in grams if not g & chosen for w in g)
            chosen.add(max(open_words, key=lambda w: (min(len(w), 7), open_words[w], w)))
    return sorted(chosen)


def band_keys(shingles: Column) -> Column:
    """``BANDS`` min-hashes of a set of shingles, each with its band number."""
    return F.array(*[F.xxhash64(F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(b)))), F.lit(b))
                     for b in range(BANDS)])


def windows(shingles: Column, stride: int) -> Column:
    """Overlapping windows of ``WINDOW`` shingles, one every ``stride``."""
    return bind(shingles, lambda s: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(s) - 2, F.lit(0)), F.lit(stride)),
        lambda i: F.struct(i.alias("at"), F.slice(s, i + 1, WINDOW).alias("grams"))))


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  containment: float = 0.8) -> DataFrame:
    """One row per document and licence whose notice it holds.

    Texts become shingles of five words. Overlapping windows of four shingles
    are matched with the notices' windows through 24 single-value min-hash
    bands: a window that holds a whole notice of one shingle collides with
    probability 1 - (3/4)^24 = 0.999, and one inside a longer notice always.
    A match counts where at least ``containment`` of the notice's distinct
    shingles stand close to the window. Where notices of several licences match
    one window, as versions of a licence do, the best contained one counts.
    Notices of fewer than five words are looked up as they are. The sentence that
    two BSD licences share counts as either, unless the document holds more of one.

    Only windows with one of ``marker_words`` are hashed; a text without any of
    them cannot reach ``containment``. Null and empty texts hold no notice.
    Columns: ``doc_id``, ``license``, ``containment`` (the best) and
    ``first_word`` (of the first matching window).
    """
    spark = documents.sparkSession
    low = F.lower("text")
    phrases = [(n, re.findall(r"\w+", t.lower())) for n, t in notices if len(re.findall(r"\w+", t)) < SHINGLE]
    notices = [(n, t) for n, t in notices if len(re.findall(r"\w+", t)) >= SHINGLE]
    markers = marker_words(notices, containment)
    table = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(notices)], "notice int, license string, text string")
    table = stored(table.select("notice", "license", F.array_distinct(
        word_windows(words(F.lower("text")), SHINGLE)).alias("wanted")), "license-notices")
    bands = stored(table.select("notice", F.explode(windows(F.col("wanted"), 1)).alias("w"))
                   .select("notice", F.explode(band_keys(F.col("w.grams"))).alias("key")).distinct(), "license-bands")
    reach = max(len(re.findall(r"\w+", t)) for _, t in notices)

    has_marker = low.contains(markers[0])
    for m in markers[1:]:
        has_marker = has_marker | low.contains(m)

    def near_markers(s: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(s["grams"]) - 1, F.lit(0)), F.lit(STRIDE))
        marked = F.filter(starts, lambda i: F.exists(
            F.slice(s["tokens"], i + 1, WINDOW + SHINGLE - 1), lambda t: t.isin(markers)))
        return F.transform(marked, lambda i: F.struct(
            i.alias("at"), band_keys(F.slice(s["grams"], i + 1, WINDOW)).alias("keys"),
            F.slice(s["grams"], F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + WINDOW).alias("around")))

    found = (documents.where(has_marker).select("doc_id", words(low).alias("tokens"))
             .where(F.size("tokens") > 0)
             .select("doc_id", F.explode(bind(
                 F.struct("tokens", word_windows(F.col("tokens"), SHINGLE).alias("grams")), near_markers)).alias("w"))
             .select("doc_id", "w.at", "w.around", F.explode("w.keys").alias("key"))
             .join(bands, "key").dropDuplicates(["doc_id", "at", "notice"])
             .join(table, "notice")
             .withColumn("share", F.size(F.array_intersect("wanted", "around")) / F.size("wanted"))
             .where(F.col("share") >= containment)
             .withColumn("best", F.max("share").over(Window.partitionBy("doc_id", "at"))).where("share = best")
             .select("doc_id", "license", "share", "at"))
    for name, phrase in phrases:
        around = F.split(low, r"(?<![\p{L}\p{N}])" + r"[^\p{L}\p{N}]+".join(phrase) + r"(?![\p{L}\p{N}])", 2)
        found = found.union(documents.where(low.contains(max(phrase, key=len))).where(F.size(around) > 1).select(
            "doc_id", F.lit(name), F.lit(1.0), F.size(words(around[0]))))
    best = found.groupBy("doc_id", "license").agg(F.max("share").alias("containment"), F.min("at").alias("first_word"))
    exact = F.max(F.col("license").isin("BSD-2-Clause", "BSD-3-Clause")).over(Window.partitionBy("doc_id"))
    return best.withColumn("exact", exact).where(~F.col("exact") | (F.col("license") != EITHER_BSD)).drop("exact")
