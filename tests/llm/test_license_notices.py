"""Licence notices against a plain search over word lists. All texts are made up."""

from __future__ import annotations

import random
import re

from tessera.llm.license_notices import BASE, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def exact(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for notice in BASE:
        phrase = notice.phrase.split()
        found += [(i, notice.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return len(words), sorted(found)


def search(spark, docs):
    rows = license_notices(spark.createDataFrame(docs, "doc_id long, text string, notices int")).collect()
    return {r.doc_id: (r.n_words, [(n.label, n.first_word, n.end_word, n.errors) for n in r.notices]) for r in rows}


def test_exact_places_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["MIT", "license", "Apache", "General", "public", "License,", "é", "permit", "licenses", "the\n", "...", "mit-license"]
    docs = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(40))), 0) for i in range(300)]
    docs += [(1000, None, 0), (1001, "", 0), (1002, "the mit", 0), (1003, "license", None), (1004, "?" * 50000 + "apache LICENSE", 0)]
    got = search(spark, docs)
    for doc_id, text, _ in docs:
        n, found = got[doc_id]
        assert (n, sorted((a, label) for label, a, _, errors in found if not errors and label in ("mit", "apache", "gpl"))) == exact(text)


def test_errors_within_bounds_are_reported_with_their_span(spark):
    docs = [
        (1, "Under the Apache Licence, version 2", 0),
        (2, "this is GNU Genral Public Licence text", 0),
        (3, "the apathy lichen", 0),
        (4, "Mozila Public License", 0),
    ]
    got = search(spark, docs)
    assert got[1][1] == [("apache", 2, 4, 1)]
    assert got[2][1] == [("gpl", 3, 6, 2)]
    assert got[3][1] == []
    assert got[4][1] == [("mpl", 0, 3, 1)]


def test_no_documents(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
