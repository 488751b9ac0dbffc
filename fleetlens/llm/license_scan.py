"""Licence notices in documents, found by MinHash over windows of word shingles.

Every window of ``WINDOW`` neighbouring shingles is indexed under the least of
its shingles' hashes, once for each band (a band orders the hashes anew). A
copy that keeps ``similarity`` of a notice's shingles keeps at least one window
of it whole: each changed word costs up to five shingles, and what remains of a
notice of eight or more is never cut into runs shorter than a window. Whole
windows agree in every band, so such a copy is always retrieved. Notices of
fewer shingles are indexed by single ones. The share of the notice's shingles
that stand near the place decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import ascii_lower
from fleetlens.llm.decontamination import BROADCAST_ROWS, PLACE, PLACE_BITS, words

SHINGLE = 5
WINDOW = 6
LEAD = 3  # words by which notices shorter than a shingle are looked up
BANDS = (0, 0x5555555555555555)  # what the hashes are XORed with before the least is taken

# Notices under which texts are commonly published, by licence: sentences that stand in its headers and full texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("all-rights-reserved", "All rights reserved."),
]
# Licences whose notices differ in name and version only.
GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def versioned_notices() -> list[tuple[str, str]]:
    """(license, text) of the GNU and Creative Commons licences in their usual versions."""
    found = []
    for short, (kind, versions) in GNU.items():
        for version in versions:
            license = f"{short}-{version if '.' in version else version + '.0'}"
            name = f"GNU {kind} Public License"
            found += [(license, text) for text in (
                f"This work is licensed under the {name}, version {version}.", f"Licensed under the {name} v{version}.0",
                f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
                f"Foundation, either version {version} of the License, or (at your option) any later version.")]
    for short, name in CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            found += [(f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."),
                      (f"CC-{short}-{version}", f"Licensed under CC {short} {version}.")]
    return found


def known_notices() -> list[tuple[str, str]]:
    """(license, text) of all notices known here, each once, with the line that SPDX has for each licence."""
    found = list(dict.fromkeys(NOTICES + versioned_notices()))
    names = dict.fromkeys(license for license, _ in found if license not in ("BSD", "all-rights-reserved"))
    return found + [(license, f"SPDX-License-Identifier: {license}") for license in names]


def notices(spark: SparkSession) -> DataFrame:
    """(license, text) of the notices known here."""
    return spark.createDataFrame(known_notices(), "license string, text string")


def _runs(hashes: Column, size: int) -> Column:
    """The hash of every run of ``size`` neighbours; none if there are fewer."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + j) for j in range(1, size))))


def _indexed(texts: DataFrame, leads: list[int]) -> DataFrame:
    """``texts`` with arrays of hashes that hold their places.

    ``single`` has the shingles, ``least`` the windows, and ``lead`` the runs of each length in ``leads``.
    """
    placed = lambda value, i: value.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))
    out = texts.withColumn("w", F.transform("words", lambda x: F.xxhash64(F.lower(x)))).withColumn("s", _runs(F.col("w"), SHINGLE))
    windows = F.slice("s", F.lit(1), F.greatest(F.size("s") - WINDOW + 1, F.lit(0)))
    least = lambda band: F.transform(windows, lambda x, i: placed(F.least(
        x.bitwiseXOR(F.lit(band)), *(F.get("s", i + j).bitwiseXOR(F.lit(band)) for j in range(1, WINDOW))), i))
    lead = F.concat(F.array().cast("array<bigint>"), *(F.transform(_runs(F.col("w"), size), placed) for size in leads))
    return out.select(*texts.columns, F.transform("s", placed).alias("single"), F.concat(*map(least, BANDS)).alias("least"), lead.alias("lead"))


def _keyed(texts: DataFrame, keys: Column) -> DataFrame:
    # The outer form keeps the optimizer from computing the keys a second time in a filter on their number.
    out = texts.withColumn("k", F.explode_outer(keys)).drop("single", "least", "lead")
    return out.withColumns({"key": F.shiftright("k", PLACE_BITS), "place": F.col("k").bitwiseAND(F.lit(PLACE)).cast("int")}).drop("k")


def _shingles(found: Column, size: Column) -> Column:
    """The different shingles of a few words, as text."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(1))), lambda i: ascii_lower(
        F.concat_ws(" ", F.slice(found, i, size)))))


def scan_licenses(docs: DataFrame, templates: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, license, containment): notices that a document holds with at least ``similarity`` of their shingles.

    ``templates`` has rows (license, text). There is one row for each id and
    licence, with the highest share found; documents without a notice have none,
    and neither have NULL texts. Where versions of one licence (names that
    differ from the first "-" and digit on), or the GNU licences among
    themselves, match within a few words, the best counts. A notice of fewer than five words is one shingle, looked up by its
    first words, and one without words is never found. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    known = templates.select("license", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(SHINGLE))
    start = F.least(length, F.lit(LEAD))
    leads = sorted(r[0] for r in known.where(length < SHINGLE).select(start).distinct().collect())
    own = F.when(length == SHINGLE, F.when(F.size("single") < WINDOW + 2, F.col("single")).otherwise(F.col("least")))
    for size in leads:
        own = own.when(start == size, F.slice(F.transform(_runs(F.transform("words", lambda x: F.xxhash64(F.lower(x))), size), lambda x: x.bitwiseAND(F.lit(~PLACE))), 1, 1))
    marks = _keyed(_indexed(known, leads), own).select(
        F.col("key").alias("notice_key"), "license", F.size("words").alias("reach"), length.alias("size"),
        _shingles(F.col("words"), length).alias("notice")).distinct()
    blocks = max(1, -(-marks.count() // BROADCAST_ROWS))
    rows = _keyed(_indexed(texts, leads), F.concat("single", F.array_distinct("least"), "lead"))
    found = []
    for block in range(blocks):
        side = F.broadcast(marks.where(F.pmod(F.hash("notice_key"), F.lit(blocks)) == block))
        met = rows.join(side, F.col("key") == F.col("notice_key"))
        start = F.greatest(F.col("place") - F.col("reach"), F.lit(0))
        near = met.select("id", "license", "place", "notice", "size",
                          F.slice("words", start + 1, 2 * F.col("reach") + WINDOW + SHINGLE).alias("near"))
        share = F.size(F.array_intersect("notice", _shingles(F.col("near"), F.col("size")))) / F.size("notice")
        # Exploding one share keeps this comparison above the join, where few rows are left.
        found.append(near.select("id", "license", "place", F.explode_outer(F.array(share)).alias("containment")))
    enough = reduce(DataFrame.unionByName, found).where(F.col("containment") >= similarity)
    # One id can have several texts, whose places then compete; ids are unique in a table of documents.
    reach = 2 * (WINDOW + SHINGLE)
    rivals = Window.partitionBy("id", F.regexp_replace("license", "^[AL](?=GPL)|-[0-9].*$", "")).orderBy("place").rangeBetween(-reach, reach)
    best = enough.withColumn("best", F.max("containment").over(rivals)).where(F.col("containment") == F.col("best"))
    return best.groupBy(F.col("id").alias(id_col), "license").agg(F.max("containment").alias("containment"))
