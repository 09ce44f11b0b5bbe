"""Associated tokens against a count of all pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tessera.operators.association import associated_tokens


@pytest.mark.parametrize("m", [1, 7, 1000])
def test_pairs_equal_a_count_of_all_pairs(spark, m):
    rng = random.Random(m)
    words = ["Ltd", "ltd", "é", "é", "a b", *map(str, range(25))]
    records = [(i, [*(["ltd"] * (i % 2)), *rng.choices(words, k=rng.randrange(8))]) for i in range(300)] + [(900, [])]
    held = [sorted(set(tokens)) for _, tokens in records if tokens]
    freq = Counter(t for tokens in held for t in tokens)
    pairs = Counter(p for tokens in held for p in itertools.combinations(tokens, 2))
    expected = {(a, b, freq[a], freq[b], n, n * len(held) / (freq[a] * freq[b])) for (a, b), n in pairs.items() if n * m >= len(held)}
    frame = spark.createDataFrame(records, "rid long, tokens array<string>")
    assert {tuple(r) for r in associated_tokens(frame, m).collect()} == expected


def test_no_records(spark):
    frame = spark.createDataFrame([], "rid long, tokens array<string>")
    assert associated_tokens(frame).count() == 0
    with pytest.raises(ValueError):
        associated_tokens(frame, 0)
