"""Connected components of an undirected graph given as an edge list.

Alternating large-star and small-star steps: each step re-links the neighbours of a vertex to the
least vertex among them, so the edges turn step by step into one star per component around its
least vertex. Neither step joins two components or parts one, and the edges stop changing exactly
when every component is such a star, so the loop needs no limit. Rounds grow with the logarithm of
the graph's size, whatever the order of ids along a chain. Each round is checkpointed to cut
lineage; only a row count and a checksum of the edges reach Spark's driver.

Before the first round, each task solves the part of the graph that it holds, in batches of bounded size,
so that most links are replaced by one per vertex and few rounds are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import in_fewer_tasks

LINKS_AT_ONCE = 1_000_000  # links that a task solves together, about 100 bytes each


def least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of vertices ``0`` to ``n - 1`` and links ``a - b``, the least vertex that each is connected with."""
    label = np.arange(n)
    while True:
        old = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == old).all():
            return label


def _solved(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One link for each vertex of these links, to the least that it is connected with by them."""
    table = pa.Table.from_batches(held)
    a, b = table.column("a").to_numpy(), table.column("b").to_numpy()
    vertex, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = vertex[least_labels(len(vertex), place[: len(a)], place[len(a) :])]
    return pa.RecordBatch.from_arrays([pa.array(vertex), pa.array(root)], ["a", "b"])


def _solve_parts(batches):
    """Solve a task's links, at most ``LINKS_AT_ONCE`` and a batch at a time."""
    held, links = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            links += batch.num_rows
        if links >= LINKS_AT_ONCE:
            yield _solved(held)
            held, links = [], 0
    if held:
        yield _solved(held)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a vertex to the least vertex around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its lesser neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return in_fewer_tasks(moved.unionByName(least.select("u", F.col("m").alias("v")))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex, component`` (least vertex id of its component) for every vertex in ``links``.

    Repeated links and links of a vertex to itself are allowed; a link with a null end is ignored.
    """
    ends = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = in_fewer_tasks(ends).checkpoint()
    ends = ends.mapInArrow(_solve_parts, "a long, b long").checkpoint()
    edges = ends.where("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()
    seen = None
    while True:
        edges = in_fewer_tasks(_small_star(in_fewer_tasks(_large_star(edges)))).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == seen:
            break
        seen = state
    vertices = ends.select(F.col("a").alias("vertex")).distinct()
    return vertices.join(edges, vertices.vertex == edges.u, "left").select(
        "vertex", F.coalesce("v", "vertex").alias("component")
    )


def component_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex, group_id, group_size`` for every vertex in ``links``."""
    comps = connected_components(links, a, b)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        "vertex", F.col("component").alias("group_id"), "group_size"
    )
