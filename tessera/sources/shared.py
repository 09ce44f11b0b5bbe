"""Inputs derived from the shared warehouse tables (``lineitem``, ``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def part_order_edges(lineitem: DataFrame) -> DataFrame:
    """A weighted directed graph from line items: one edge per row with ``l_linenumber = 1``,
    ``src = l_partkey``, ``dst = l_orderkey div 10``, ``weight = l_quantity``.

    Rows with a null end or a null, NaN or infinite weight give no edge; repeated rows give
    parallel edges.
    """
    weight = F.col("l_quantity").cast("double")
    return lineitem.where(
        (F.col("l_linenumber") == 1)
        & F.col("l_partkey").isNotNull()
        & F.col("l_orderkey").isNotNull()
        & weight.isNotNull()
        & ~F.isnan(weight)
        & (F.abs(weight) < F.lit(float("inf")))
    ).select(
        F.col("l_partkey").cast("long").alias("src"),
        F.expr("l_orderkey div 10").cast("long").alias("dst"),
        weight.alias("weight"),
    )


def part_order_links(lineitem: DataFrame) -> DataFrame:
    """The same directed graph without weights: ``src, dst`` for every row with
    ``l_linenumber = 1`` and both ends present (the quantity plays no part)."""
    return lineitem.where(
        (F.col("l_linenumber") == 1) & F.col("l_partkey").isNotNull() & F.col("l_orderkey").isNotNull()
    ).select(
        F.col("l_partkey").cast("long").alias("src"),
        F.expr("l_orderkey div 10").cast("long").alias("dst"),
    )


def order_baskets(lineitem: DataFrame) -> DataFrame:
    """Order baskets: ``rid = l_orderkey``, ``tokens`` = its distinct part keys as decimal text.

    Distinct ``(order, part)`` pairs are formed first (keyed by both, so a huge order spreads
    over many tasks), then gathered per order.
    """
    pairs = (
        lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_orderkey").isNotNull())
        .select(F.col("l_orderkey").alias("rid"), F.col("l_partkey").cast("string").alias("token"))
        .distinct()
    )
    return pairs.groupBy("rid").agg(F.collect_list("token").alias("tokens"))
