"""Operators over directed edge lists ``src, dst[, weight]``.

Adjacency lists put all of a node's neighbours in one row by definition, so a hub's row is as
large as its degree. Everything before that row is built skew-safe: edges are first reduced to
distinct ``(src, dst)`` pairs with their multiplicity (a partial aggregate keyed by both ends,
so a hub's edges spread over many tasks), and per-node results are sums over those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)`` with the number of edge rows: ``src, dst, multiplicity``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity"))


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """In-neighbours of every node with an in-edge: ``node, sources, n_sources``.

    ``sources`` lists the ``src`` of every edge row into the node, ascending, repeats kept. The
    list is assembled from distinct sources with their multiplicities, then expanded.
    """
    pairs = distinct_edges(edges)
    grouped = pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("src", "multiplicity"))).alias("_m"),
        F.sum("multiplicity").alias("n_sources"),
    )
    sources = F.flatten(
        F.transform("_m", lambda m: F.array_repeat(m["src"], m["multiplicity"].cast("int")))
    )
    return grouped.select("node", sources.alias("sources"), "n_sources")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree, distinct_sources`` for every node with an in-edge."""
    return (
        distinct_edges(edges)
        .groupBy(F.col("dst").alias("node"))
        .agg(
            F.sum("multiplicity").alias("in_degree"),
            F.count(F.lit(1)).alias("distinct_sources"),
        )
    )


def top_in_degree_nodes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the most incoming edge rows:
    ``rank, node, in_degree, distinct_sources``; ties go to the smaller node."""
    return top_k(in_degrees(edges), k, (F.desc("in_degree"), F.asc("node")))


def weighted_adjacency(edges: DataFrame) -> DataFrame:
    """Outgoing edges of every node with one: ``node, out_edges`` (array of ``dst, weight``,
    ordered by ``dst`` then ``weight``; parallel edges kept)."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("out_edges")
    )


def min_weight_edges(edges: DataFrame) -> DataFrame:
    """The lightest edge per directed node pair: ``src, dst, weight, parallel``.

    Shortest paths over these rows equal shortest paths over all edges, since a heavier parallel
    edge can never be on a best path.
    """
    return edges.groupBy("src", "dst").agg(
        F.min("weight").alias("weight"), F.count(F.lit(1)).alias("parallel")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node that is an end of some edge: ``node``."""
    return (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
