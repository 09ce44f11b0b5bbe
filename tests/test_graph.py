"""Graph operators and single-source search on small hand-made graphs."""

from __future__ import annotations

import heapq
import random

import pytest

from tessera.operators import graph

F3 = [
    (0, 1, 10.0), (0, 2, 5.0), (2, 1, 3.0), (1, 3, 1.0), (2, 3, 9.0), (2, 4, 2.0),
    (4, 3, 2.0), (3, 10, 0.0), (0, 4, 7.0), (7, 0, 1.0), (0, 2, 6.0), (3, 3, 1.0),
]
WSCHEMA = "src long, dst long, weight double"


def result(df):
    return {r.node: (r.dist, list(r.path)) for r in df.collect()}


def test_reverse_adjacency_keeps_repeats(spark):
    edges = spark.createDataFrame([(10, 2), (9, 2), (9, 2), (2, 10), (3, 3), (1, 10)], "src long, dst long")
    got = {r.node: (list(r.sources), r.n_sources) for r in graph.reverse_adjacency(edges).collect()}
    assert got == {2: ([9, 9, 10], 3), 3: ([3], 1), 10: ([1, 2], 2)}


def test_top_in_degree(spark):
    edges = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 5), (4, 5)], "src long, dst long")
    got = [tuple(r) for r in graph.top_in_degree_nodes(edges, 5).collect()]
    assert got == [(1, 7, 3, 2), (2, 5, 2, 2)]


def dijkstra_paths(edges, source):
    """Dijkstra on (dist, hops, path) tuples; weights are non-negative here."""
    adj = {}
    nodes = set()
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
        nodes |= {s, d}
    if source not in nodes:
        return {}
    best = {}
    heap = [(0.0, 0, [source])]
    while heap:
        dist, hops, path = heapq.heappop(heap)
        node = path[-1]
        if node in best:
            continue
        best[node] = (dist, path)
        for d, w in adj.get(node, []):
            if d not in best:
                heapq.heappush(heap, (dist + w, hops + 1, path + [d]))
    return best
