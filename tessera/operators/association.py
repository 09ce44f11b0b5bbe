"""Tokens that occur together in set records more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import skew
from tessera.operators.similarity import token_frequency


def associated_tokens(records: DataFrame, m: int = 1000) -> DataFrame:
    """Pairs of tokens that at least one in ``m`` records holds: ``token1, token2, freq1, freq2, together, lift``.

    ``records`` has ``rid`` (unique) and ``tokens``; those without tokens don't count. ``lift`` is how many times
    as often the two occur together as they would by chance.

    A pair is no more frequent than either of its tokens, so tokens too rare for any pair are dropped before
    pairs are formed; at most ``m`` times the mean size of a record are left, however many records there are.
    Pairs are formed within each record and counted by partial aggregates, so a token that half of all records
    hold is spread like any other.
    """
    if m < 1:
        raise ValueError(f"m must be at least 1, got {m}")
    records = records.where(F.size("tokens") > 0).select("rid", "tokens")
    n = records.count()
    frequent = token_frequency(records).where(F.col("freq") * m >= n).checkpoint()
    held = skew.lookup_join(records.select("rid", F.explode(F.array_distinct("tokens")).alias("token")), frequent, "token", "freq")
    kept = held.groupBy("rid").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    firsts = kept.select("tokens", F.posexplode("tokens").alias("pos", "token1"))
    pairs = firsts.select("token1", F.explode(F.slice("tokens", F.col("pos") + 2, F.size("tokens"))).alias("token2"))
    counted = pairs.groupBy("token1", "token2").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") * m >= n)
    for i in ("1", "2"):
        counted = counted.join(frequent.select(F.col("token").alias(f"token{i}"), F.col("freq").alias(f"freq{i}")), f"token{i}")
    lift = F.col("together").cast("double") * n / (F.col("freq1").cast("double") * F.col("freq2"))
    return counted.select("token1", "token2", "freq1", "freq2", "together", lift.alias("lift"))
