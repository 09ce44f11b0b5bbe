"""Importance scores against a direct solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import importance
from tessera.operators.importance import page_rank


def _solved(edges, d):
    nodes = sorted({x for edge in edges for x in edge})
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    links = np.zeros((n, n))
    for src, dst in edges:
        links[at[dst], at[src]] += 1
    out = links.sum(0)
    passed = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - d * passed, np.full(n, (1 - d) / n)), strict=True))


def _random(seed):
    rng = np.random.default_rng(seed)
    hub = [(5, int(x)) for x in rng.integers(0, 90, 120)]  # one node with many edges, some repeated
    chain = [(200 + i, 201 + i) for i in range(30)]
    return [*hub, *chain, *((int(a), int(b)) for a, b in rng.integers(0, 70, (150, 2)))]


GRAPHS = {
    "cycle and tail": [(1, 2), (2, 3), (3, 1), (3, 4)],
    "repeated edges and self-loops": [(1, 2), (1, 2), (1, 3), (3, 3), (2, 1)],
    "two islands": [(1, 2), (2, 1), (10, 11), (11, 12)],
    "one node": [(7, 7)],
    "random": _random(1),
}


@pytest.mark.parametrize("name", GRAPHS)
@pytest.mark.parametrize("d", [0.0, 0.85])
def test_scores_solve_the_equations(spark, monkeypatch, name, d):
    monkeypatch.setattr(importance, "EDGES_PER_PART", 20)
    edges = GRAPHS[name]
    found = {r.node: r.score for r in page_rank(spark.createDataFrame(edges, "src long, dst long"), d).collect()}
    expected = _solved(edges, d)
    assert found.keys() == expected.keys()
    assert all(abs(found[v] / expected[v] - 1) < 1e-4 for v in expected)
    assert sum(found.values()) == pytest.approx(1)


def test_no_edges_and_wrong_share(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert page_rank(none).count() == 0
    with pytest.raises(ValueError):
        page_rank(none, 1.0)


def test_rounds_move_only_edges_between_nodes_that_pass_on(spark):
    """Edges to nodes without outgoing edges wait for the last step, and stored edges are not shuffled again."""
    edges = spark.createDataFrame([(1, 2), (2, 1), *((1, 10 + i) for i in range(50))], "src long, dst long")
    shares, nodes, ends = importance._prepared(edges)
    assert (shares.where("inner").count(), nodes.count(), ends) == (2, 2, 50)
    received = importance._received(nodes.withColumn("start", nodes.lost), shares.where("inner").hint("merge"))
    plan = received._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    prepared = received._jdf.queryExecution().executedPlan().toString()
    assert prepared.count("Exchange hashpartitioning(src") == 1
