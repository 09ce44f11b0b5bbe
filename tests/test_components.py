"""Connected components against hand-made graphs and a union-find."""

from __future__ import annotations

import random

from tessera.operators.components import connected_components


def components(spark, links):
    out = connected_components(spark.createDataFrame(links, "a long, b long"))
    return {r.vertex: r.component for r in out.collect()}


def test_long_chain_whose_ids_fall_towards_the_end(spark):
    n = 200
    assert components(spark, [(n - i, n - i - 1) for i in range(n)]) == {i: 0 for i in range(n + 1)}


def test_self_links_repeats_nulls_and_no_links(spark):
    assert components(spark, [(5, 5), (3, 9), (9, 3), (None, 4), (7, None)]) == {5: 5, 3: 3, 9: 3}
    assert components(spark, []) == {}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    parent = {v: v for link in links for v in link}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert components(spark, links) == {v: root(v) for v in parent}
