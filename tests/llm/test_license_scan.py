"""Licence notices against a direct comparison with every template."""

from __future__ import annotations

from plumbline.llm.license_scan import license_notices, marker_words, template_pairs
from plumbline.llm.license_templates import (
    AGPL_3_OPENING, APACHE_NOTICE, APACHE_OPENING, BSD_CONDITIONS, BSD_DISCLAIMER, BSD_THIRD_CLAUSE,
    GPL_2_OPENING, GPL_3_OPENING, GPL_NOTICE, LGPL_3_OPENING, MIT_GRANT, MPL_OPENING, TEMPLATES,
)


def best(passage: str) -> tuple[float, str]:
    pairs = template_pairs(passage)
    return max((2 * len(pairs & t) / max(1, len(pairs) + len(t)), name) for name, t in ((n, template_pairs(x)) for n, x in TEMPLATES))


def test_same_as_comparing_all(spark):
    passages = [
        "Released under the MIT License.", "released UNDER the  mit licence", "Licensed under CC BY-NC 4.0.", "under the by", "no words",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the Apache License, Version 2.0",
        "This is licensed under the GNU General Public License version 3", MIT_GRANT.replace("\n", " "), "license " * 40,
        " ".join(MIT_GRANT.split()[:120]), " ".join(MIT_GRANT.split()[:60]),
    ]
    docs = spark.createDataFrame(list(enumerate(passages)), "doc_id long, text string")
    got = {r["doc_id"]: [(round(m["dice"], 9), m["license"]) for m in r["licenses"]] for r in license_notices(docs).collect()}
    want = {i: [(round(d, 9), name)] if (d := best(p)[0]) >= 0.8 and (name := best(p)[1]) else [] for i, p in enumerate(passages)}
    assert got == want
    assert want[0] == [(1.0, "MIT")] and want[8] == [(1.0, "MIT")] and want[11] == []


def test_notices_inside_texts(spark):
    text = f"Title\n\n{APACHE_NOTICE}\n\nbody text\nReleased under the MIT License.\nmore"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, license string")
    rows = license_notices(docs).orderBy("doc_id").collect()
    assert {m["license"] for m in rows[0]["licenses"]} == {"Apache-2.0", "MIT"}
    assert rows[1]["licenses"] == [] and rows[2]["licenses"] == []
    assert license_notices(docs.limit(0)).count() == 0


def test_notices_across_and_within_lines(spark):
    mit = MIT_GRANT.replace("conditions:\n", "conditions:\n\n").replace("the Software. THE", "the Software.\n\nTHE").replace("\nthe Software.\n", " the Software.\n")
    gpl = GPL_NOTICE.replace("later version. ", "later version.\n\n")
    assert mit.count("\n\n") == 2 and gpl.count("\n\n") == 1
    prose = "some words of other prose about the weather in the hills " * 20
    texts = [
        "Copyright 2020 Foo. Released under the MIT License.",
        f"{prose}\n\n{mit}\n\n{prose}",
        f"{prose}\n{gpl}\n{prose}",
        f"{prose}Released under the MIT License. Licensed under CC BY 4.0. {prose}",
        prose + "under the general public",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: sorted((m["license"], m["dice"], m["passage"]) for m in r["licenses"]) for r in license_notices(docs).collect()}
    assert got == {
        0: [("MIT", 1.0, "Released under the MIT License.")],
        1: [("MIT", 1.0, mit)],
        2: [("GPL-3.0", 1.0, gpl)],
        3: [("CC-BY-4.0", 1.0, "Licensed under CC BY 4.0."), ("MIT", 1.0, "Released under the MIT License.")],
        4: [],
    }


def test_collections_of_licenses(spark):
    bsd2, bsd3 = f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}", f"{BSD_CONDITIONS}\n{BSD_THIRD_CLAUSE}\n\n{BSD_DISCLAIMER}"
    openings = {
        "AGPL-3.0": AGPL_3_OPENING, "Apache-2.0": APACHE_OPENING, "GPL-2.0": GPL_2_OPENING,
        "GPL-3.0": GPL_3_OPENING, "LGPL-3.0": LGPL_3_OPENING, "MPL-2.0": MPL_OPENING,
    }
    body = "\n\nthe terms of the license follow here and go on for many words " * 9
    texts = [
        "".join(f"Package {i}, copyright {1990 + i}\n\n{MIT_GRANT}\n\n" for i in range(9)),
        f"first\n\n{bsd2}\n\nsecond\n\n{bsd3}\n\nthird\n\n{MIT_GRANT}",
        *[opening + body for opening in openings.values()],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [[(m["license"], m["passage"]) for m in r["licenses"]] for r in license_notices(docs).orderBy("doc_id").collect()]
    assert got[0] == [("MIT", MIT_GRANT)]
    assert sorted(got[1]) == [("BSD-2-Clause", bsd2), ("BSD-3-Clause", bsd3), ("MIT", MIT_GRANT)]
    assert got[2:] == [[(name, opening)] for name, opening in openings.items()]


def test_every_match_has_a_marker():
    sets = [template_pairs(text) for _, text in TEMPLATES]
    markers = set(marker_words(sets, 0.8))
    for pairs in sets:
        left = sum(not markers & set(p) for p in pairs)
        # With only unmarked pairs, the best coefficient stays below the threshold.
        assert 2 * left / (left + len(pairs)) < 0.8
