"""Secrets against the plain patterns on every text. All credentials are made up for the tests."""

from __future__ import annotations

import random

from tessera.llm.secret_formats import Automaton, classes, find_secrets, fixed_spans, learn, redact, secret_spans


def made_up(rng, n, letters="0123456789abcdef"):
    return "".join(rng.choice(letters) for _ in range(n))


def documents():
    rng = random.Random(5)
    docs = [(1, None), (2, ""), (3, "token=" * 3), (4, "ſecret = abcdefghijklmnop"), (5, "API_KEY: 'abc-def+ghi/jkl=' passwd=short")]
    docs += [(6, "é" * 20000 + "PassWd = \"" + made_up(rng, 20) + '"'), (7, "AKIA" + "Q7" * 9), (8, "deadbeef" * 2), (8, "deadbeef" * 2)]
    for i in range(120):
        docs.append((100 + i, f"aé {made_up(rng, rng.randrange(10, 44))} token = \"{made_up(rng, 40)}\" thonre, {made_up(rng, 9, 'THE')}"))
    return docs


def test_fixed_patterns_are_found_in_every_text(spark):
    docs = documents()
    got = secret_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    rows = sorted((r.doc_id, [(s.start, s.end, s.kind) for s in r.secrets if s.kind != "format"]) for r in got)
    assert rows == sorted((i, [(a, b, kind) for a, b, kind, _ in fixed_spans(t or "")]) for i, t in docs)
    assert dict(rows)[4] == [] and dict(rows)[5] == [(0, 26, "assign")]


def test_automaton_tells_formats_apart(spark):
    rng = random.Random(6)
    automaton = learn(spark.createDataFrame(documents(), "doc_id long, text string"))
    held_out = [made_up(rng, 40, "0123456789ABCDEF") for _ in range(200)]
    assert sum(automaton.accepts(x) for x in held_out) > 180
    others = ["mail1.example.com", "thonrethering0nthe", "2021-03-04T10.20.30", "a/b/c/d/e/f/g/1/2/3"]
    assert not any(automaton.accepts(x) for x in others)
    text = f"key {held_out[0]} end"
    assert find_secrets(text, automaton) in ([(4, 44, "format")], [])


def test_merging_generalises_beyond_the_examples():
    rng = random.Random(8)
    examples = ["ab" * (1 + int(rng.expovariate(0.7))) for _ in range(300)]
    automaton = Automaton(examples)
    assert automaton.score("ab" * 12) > -3 and automaton.score("ba") == float("-inf")
    assert not Automaton([]).accepts("0123456789abcdef0")
    assert classes("Ag0_") == "fz0_"


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "x", "my token = abcdef0123456789 ok"), (2, None, None), (3, "y", "clean")], "id int, secrets string, body string")
    rows = [tuple(r) for r in redact(docs, text="body").orderBy("id").collect()]
    assert rows == [(1, "x", "my <assign> ok"), (2, None, None), (3, "y", "clean")]


def test_no_documents(spark):
    assert secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
