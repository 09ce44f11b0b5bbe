"""The cheapest edges that keep a network connected: a minimum spanning forest, by Borůvka's method.

Every network begins as a single node. In each round every network chooses its lightest edge to another
one, and networks joined by chosen edges become one. That at least halves their number, so rounds grow
with the logarithm of the nodes. Between two networks only the lightest edge is kept for the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components


def _lightest(edges: DataFrame, *keys: str) -> DataFrame:
    others = [c for c in ("weight", "line_id", "u", "v") if c not in keys]
    return edges.groupBy(*keys).agg(F.min(F.struct(*others)).alias("e")).select(*keys, "e.*")


def network_backbone(edges: DataFrame) -> DataFrame:
    """The chosen rows of ``edges`` (``line_id, src, dst, weight`` and others) with ``network_id``, the smallest
    node connected with them.

    Direction doesn't matter. Edges are preferred by weight, then ``line_id``, which must be unique.
    Self-loops are never chosen.
    """
    edges = edges.checkpoint()
    ends = F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    open_edges = _lightest(edges.where("src <> dst").select("weight", "line_id", *ends), "u", "v").checkpoint()
    chosen = edges.select("line_id").limit(0)
    while not open_edges.isEmpty():
        turned = open_edges.select("weight", "line_id", F.col("v").alias("u"), F.col("u").alias("v"))
        best = _lightest(open_edges.unionByName(turned), "u").checkpoint()
        chosen = chosen.unionByName(best.select("line_id"))
        joined = connected_components(best, "u", "v").checkpoint()
        label = lambda end, new: joined.select(F.col("vertex").alias(end), F.col("component").alias(new))
        moved = open_edges.join(label("u", "a"), "u").join(label("v", "b"), "v").where("a <> b")
        moved = moved.select("weight", "line_id", F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        open_edges = _lightest(moved, "u", "v").checkpoint()
    backbone = edges.join(chosen.distinct(), "line_id", "left_semi").checkpoint()
    networks = connected_components(backbone, "src", "dst")
    return backbone.join(networks.select(F.col("vertex").alias("src"), F.col("component").alias("network_id")), "src")
