"""Triangles, backbones and text search on small made-up tables."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.operators.backbone import network_backbone
from tessera.operators.triangles import triangle_counts
from tessera.plans import jobs


def test_triangles_of_a_random_graph_with_a_hub(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(90)] + [(0, i) for i in range(1, 25)] + [(77, 77)]
    near = {n: set() for e in edges for n in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = {}
    for node, others in near.items():
        closed = sum(b in near[a] for a, b in itertools.combinations(others, 2))
        pairs = len(others) * (len(others) - 1) / 2
        expected[node] = (len(others), closed, closed / pairs if pairs else None)
    found = triangle_counts(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: (r.neighbours, r.triangles, r.clustering) for r in found} == expected
    assert triangle_counts(spark.createDataFrame([], "src long, dst long")).count() == 0


def kruskal(edges):
    """Chosen line ids with their network's smallest node."""
    root = {n: n for e in edges for n in e[1:3]}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    chosen = []
    for line_id, a, b, _ in sorted(edges, key=lambda e: (e[3], e[0])):
        a, b = sorted((find(a), find(b)))
        if a != b:
            root[b] = a
            chosen.append(line_id)
    return {e[0]: find(e[1]) for e in edges if e[0] in chosen}


@pytest.mark.parametrize("seed", [1, 2])
def test_backbone_against_kruskal(spark, seed):
    rng = random.Random(seed)
    edges = [(i, rng.randrange(40), rng.randrange(40), rng.choice([-1.0, 0.0, -0.0, 2.5, 3.0])) for i in range(60)]
    edges += [(100 + i, 200 + i, 201 + i, 1.0) for i in range(20)] + [(500, 900, 900, 1.0)]
    found = network_backbone(spark.createDataFrame(edges, "line_id long, src long, dst long, weight double")).collect()
    assert {r.line_id: r.network_id for r in found} == kruskal(edges)
    assert len(found) == len({r.line_id for r in found})


def test_backbone_job_writes_lines_and_rejects(spark, tmp_path):
    lines = [(1, "a", 1, "e1 1 2 5"), (2, "a", 2, "e2 2 1 4"), (3, "a", 3, "e3 2"), (4, "a", 4, "e4 3 3 1"), (2, "a", 2, "e2 2 1 4")]
    landed = spark.createDataFrame(lines, "line_id long, path string, line_no long, line string")
    landed.selectExpr("*", "timestamp'2026-03-01' AS written_at", "timestamp'2026-03-01' AS landed_at").write.parquet(f"{tmp_path}/in")
    jobs.network_backbone_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [r.value for r in spark.read.text(f"{tmp_path}/out").collect()] == ["e2 2 1 4.0"]
    assert [(r.line_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/out_rejects").collect()] == [(3, "fields")]
