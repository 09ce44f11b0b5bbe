"""Merging records that are near copies of each other into entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import similarity
from tessera.operators.components import connected_components


def record_entities(records: DataFrame, t: float = 0.8) -> DataFrame:
    """``rid, tokens, entity_id`` of every record: the smallest ``rid`` that links of Jaccard similarity at least
    ``t`` connect it with, directly or through others. Records like no other, also those without tokens, keep
    their own ``rid``. ``rid`` must be unique."""
    ordered = similarity.ordered_records(records)
    between, copies = similarity.distinct_set_pairs(ordered, t)
    links = between.select("rid1", "rid2").unionByName(copies.select(F.col("first_rid").alias("rid1"), F.col("rid").alias("rid2")))
    found = connected_components(links, "rid1", "rid2").withColumnRenamed("vertex", "rid")
    return ordered.join(found, "rid", "left").select("rid", "tokens", F.coalesce("component", "rid").alias("entity_id"))


def merged_entities(members: DataFrame) -> DataFrame:
    """``entity_id, n_records, tokens`` from :func:`record_entities`: every token of the entity once, ascending.

    Tokens are made distinct before they are gathered, so an entity costs no more than its distinct tokens.
    """
    held = members.select("entity_id", F.posexplode_outer("tokens").alias("pos", "token"))
    # A record counts with its first token, or with the row that stands for none.
    tokens = held.groupBy("entity_id", "token").agg(F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("records"))
    return tokens.groupBy("entity_id").agg(F.sum("records").alias("n_records"), F.array_sort(F.collect_list("token")).alias("tokens"))
