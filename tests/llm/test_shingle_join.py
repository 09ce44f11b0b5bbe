"""Near-duplicate groups against all pairs of shingle sets. All texts are made up."""

from __future__ import annotations

import random
import re

from tessera.llm import shingle_join
from tessera.llm.shingle_join import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, group_id string, _id int"


def shingles(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(texts):
    """Group number of each text, by comparing all pairs."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def documents():
    rng = random.Random(11)
    say = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(n)]
    passage, docs = say(40), []
    for _ in range(12):
        base = say(rng.choice([3, 6, 20, 80]))
        for _ in range(rng.randrange(1, 9)):  # chains of copies, each a little further away
            docs.append(" ".join(base))
            base = [w if rng.random() > 0.02 else rng.choice("xyz") for w in base]
            if len(base) > 10 and rng.random() < 0.3:
                base = base[1:]
    for _ in range(60):  # a passage that many documents share
        docs.append(" ".join(say(rng.randrange(5, 20)) + passage + say(rng.randrange(5, 30))))
    docs += [None, "", " \n\t ", "One", "one", "é É", "x " * 3000, "x " * 9, docs[0].upper(), docs[0].replace(" ", "\n ")]
    rng.shuffle(docs)
    return [(i, t, "g", 1) for i, t in enumerate(docs)]


def test_groups_equal_those_of_all_pairs(spark):
    docs = documents()
    label = components([t for _, t, *_ in docs])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {i: (len(shingles(t)), label[i]) for i, t, *_ in docs}


def test_large_groups_are_split_and_still_connected(spark, monkeypatch):
    """Groups of several blocks, where some members aren't linked with the first."""
    monkeypatch.setattr(shingle_join, "BLOCK", 5)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(w if rng.random() > 0.03 else f"x{rng.randrange(9)}" for w in base), "g", 1) for i in range(90)]
    label = components([t for _, t, *_ in docs])
    assert 2 < len(set(label)) < 60
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(docs, SCHEMA)).collect()} == dict(enumerate(label))


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "a", 1), (2, text.upper(), "b", 2), (2, text.upper(), "b", 2), (2, "quite another text", "c", 3), (None, text, "d", 4)]
    rows += [(7, None, "e", 5), (7, None, "e", 5), (8, "", None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[1], rows[3], rows[5], rows[6], rows[7]], key=repr)
    assert drop_near_duplicates(kept.limit(0)).count() == 0
