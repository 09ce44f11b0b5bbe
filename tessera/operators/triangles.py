"""Triangles of an undirected graph, and how closely the neighbours of each node are linked.

Every link points from its end with fewer neighbours to the one with more (equal numbers: to the greater
id). A node then has at most about ``sqrt(2 * links)`` outgoing links, however many neighbours it has, and
the third corners of a link's triangles are what the outgoing lists of its two ends have in common. So no
hub's pairs of neighbours are ever listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``node, neighbours, triangles, clustering`` for every end of an edge in ``edges`` (``src, dst``).

    Direction, repeated edges and self-loops don't count, but a node with self-loops only has a row.
    ``clustering`` is the share of pairs of neighbours that are linked, null below two neighbours.
    """
    a, b = F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    links = edges.select(a, b).distinct().checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), (F.col("a") != F.col("b")).cast("long").alias("other"))
    degrees = ends.groupBy("node").agg(F.sum("other").alias("neighbours")).checkpoint()

    degree = lambda end: degrees.select(F.col("node").alias(end), F.col("neighbours").alias(f"n_{end}"))
    proper = links.where("a <> b").join(degree("a"), "a").join(degree("b"), "b")
    forward = F.col("n_a") <= F.col("n_b")  # a < b decides between equal numbers
    low, high = F.when(forward, F.col("a")).otherwise(F.col("b")), F.when(forward, F.col("b")).otherwise(F.col("a"))
    out = proper.select(low.alias("low"), high.alias("high")).checkpoint()
    lists = out.groupBy("low").agg(F.collect_list("high").alias("onward"))

    both = out.join(lists, "low").join(lists.select(F.col("low").alias("high"), F.col("onward").alias("further")), "high")
    found = both.select("low", "high", F.array_intersect("onward", "further").alias("third")).where(F.size("third") > 0)
    size = F.size("third").cast("long")
    corners = found.select(F.explode(F.array(F.struct(F.col("low").alias("node"), size.alias("n")), F.struct(F.col("high").alias("node"), size.alias("n")))).alias("c"))
    thirds = found.select(F.explode("third").alias("node"), F.lit(1).cast("long").alias("n"))
    counted = corners.select("c.*").unionByName(thirds).groupBy("node").agg(F.sum("n").alias("triangles"))

    neighbours, triangles = F.col("neighbours"), F.coalesce("triangles", F.lit(0))
    share = F.when(neighbours >= 2, triangles / (neighbours * (neighbours - 1) / 2)).cast("double")
    return degrees.join(counted, "node", "left").select("node", "neighbours", triangles.cast("long").alias("triangles"), share.alias("clustering"))
