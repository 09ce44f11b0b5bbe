"""Benchmark decontamination against a brute-force search of every window. All texts are made up."""

from __future__ import annotations

import random
import re

from tessera.llm.winnowing import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(docs, items, span=13):
    out = []
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        hit, names = set(), set()
        for item_id, item in items:
            item_words = WORD.findall(lower(item))
            size = min(span, len(item_words))
            windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    if item_id is not None:
                        names.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=repr)


def test_every_window_is_found(spark):
    rng = random.Random(7)
    vocabulary = ["ab", "Öl", "c9", "the", "of", "x", "日本", "run"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([13, 14, 20, 40]))) for i in range(12)]
    items += [(50, "only four words here"), (51, "Zyx"), (52, ""), (53, None), (None, say(15)), (1, say(13)), items[0]]
    docs = [(1, None), (2, ""), (3, "  ...!"), (4, "x"), (4, "another text, zyx")]
    for i in range(60):
        part = (rng.choice(items[:12])[1]).split()
        a = rng.randrange(len(part))
        docs.append((10 + i, f"{say(rng.randrange(30))}--{'/'.join(part[a : a + rng.randrange(8, 30)]).upper()}; {say(rng.randrange(300))}"))
    docs += [(200, items[3][1]), (200, items[3][1]), (201, f"a only FOUR words_here {items[2][1]}"), (202, say(5000))]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = [(r.doc_id, r.n_words, r.n_hit, list(r.item_ids), r.contaminated) for r in got.collect()]
    assert sorted(rows, key=repr) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, items).collect()] == [False]
    assert contamination(docs.limit(0), items).count() == 0
