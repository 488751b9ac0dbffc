import random

from fleetlens.llm import license_scan as ls
from tests.llm.test_decontamination import plain_words

LONG = ls.NOTICES[1][1] + " " + ls.NOTICES[4][1]


def plain_share(text, notice):
    """The highest share of the notice's shingles in any stretch of the text that is as long as the notice."""
    own, theirs = plain_words(text), plain_words(notice)
    size = min(5, len(theirs))
    cut = lambda w: {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
    return max((len(cut(own[i:i + len(theirs)]) & cut(theirs)) / len(cut(theirs)) for i in range(len(own) or 1)), default=0)


def test_finds_whole_cut_and_changed_notices(spark):
    rnd = random.Random(2)
    say = lambda n: " ".join(rnd.choice(["to", "the", "under", "License", "é"]) for _ in range(n))
    known = [*ls.NOTICES, ("long", LONG), ("short", "All rights reserved."), ("none", "--"), ("null", None)]
    rows = []
    for i in range(150):
        license, notice = rnd.choice(known[:-2])
        w = notice.split()
        for _ in range(rnd.randrange(3)):
            w[rnd.randrange(len(w))] = rnd.choice(["changed", ""])
        rows.append((i, f"{say(rnd.randrange(30))}\n{' '.join(w).upper()}\n{say(rnd.randrange(20))}", "x"))
    rows += [(None, ls.NOTICES[0][1], "x"), (900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = {(r.doc_id, r.license) for r in ls.scan_licenses(docs, spark.createDataFrame(known, "license string, text string")).collect()}
    must = {(i, license) for i, text, _ in rows for license, notice in known if notice and plain_words(notice) and text
            and plain_share(text, notice) >= 0.8}
    assert must <= got and len(got - must) <= 2  # a notice with words put in is longer than itself
    assert ls.scan_licenses(docs.limit(0), ls.notices(spark)).count() == 0
    assert ls.scan_licenses(docs, ls.notices(spark).limit(0)).count() == 0


def test_headers_versions_and_short_lines(spark):
    rows = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
        "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": {"GPL-3.0"},
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": {"LGPL-2.1"},
        "x Licensed under the MIT License. y": {"MIT"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "# SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "Copyright 2020 Someone. All rights reserved.": {"all-rights-reserved"},
        "All rights were reserved under the license of the time.": set(),
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {i: set() for i in range(len(rows))}
    for r in ls.scan_licenses(docs, ls.notices(spark)).collect():
        got[r.doc_id].add(r.license)
    assert list(got.values()) == list(rows.values())
