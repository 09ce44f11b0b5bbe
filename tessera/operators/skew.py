"""Joins that stay balanced when one key holds a large share of the rows.

Two shapes recur: looking up a per-key value for many fact rows (a token's frequency for every
record holding it), and pairing the rows of one key with each other (records sharing a token).
Both split the hottest keys off explicitly:

* The hot keys are the ``hot_keys`` largest by row count, found with a distributed top-k. Their
  number is fixed, so broadcasting them has a proven size bound, and every other key holds at most
  ``rows / hot_keys`` rows.
* A lookup takes hot keys' values from the broadcast and salts their fact rows so the shuffle
  join spreads them evenly; other keys join normally.
* A self-join splits each hot key's rows into ``b`` blocks and meets every pair of blocks in its
  own cell (the triangle of a ``b x b`` grid); each pair of rows is produced by exactly one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_KEYS = 10_000


def hottest_keys(counts: DataFrame, key: str, count_col: str, hot_keys: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """The ``hot_keys`` keys with the largest ``count_col`` (at most that many rows)."""
    return counts.orderBy(F.desc(count_col), F.asc(key)).limit(hot_keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    hot_keys: int = DEFAULT_HOT_KEYS,
) -> DataFrame:
    """Inner join of ``facts`` with ``lookup`` (one row per ``key``; ``count_col`` is the number of
    fact rows of the key), without sending a hot key's fact rows to one task.

    Hot keys take their lookup values from a broadcast (bounded by ``hot_keys`` rows); their fact
    rows then join on a salted key that spreads them evenly and matches nothing. One pass over
    ``facts``, one shuffle.
    """
    value_cols = [c for c in lookup.columns if c != key]
    hot = hottest_keys(lookup, key, count_col, hot_keys).select(
        key, *[F.col(c).alias(f"_hot_{c}") for c in value_cols], F.lit(True).alias("_hot")
    )
    tagged = facts.join(F.broadcast(hot), key, "left")
    salted = F.when(
        F.col("_hot").isNull(), F.col(key).cast("string")
    ).otherwise(F.concat(F.lit("\u0000hot:"), F.xxhash64(*[F.col(c) for c in facts.columns]).cast("string")))
    cold = lookup.select(F.col(key).cast("string").alias("_jk"), *[F.col(c).alias(f"_cold_{c}") for c in value_cols])
    joined = tagged.withColumn("_jk", salted).join(cold, "_jk", "left")
    out = joined.select(
        *facts.columns,
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in value_cols],
        F.col("_hot").isNotNull().alias("_is_hot"),
        F.col(f"_cold_{value_cols[0]}").isNotNull().alias("_in_cold"),
    )
    return out.where(F.col("_is_hot") | F.col("_in_cold")).drop("_is_hot", "_in_cold")


def self_pairs(
    rows: DataFrame,
    key: str,
    id_col: str,
    keep: Sequence[str] = (),
    condition: Column | None = None,
    hot_keys: int = DEFAULT_HOT_KEYS,
    rows_per_block: int = 2_000,
) -> DataFrame:
    """All pairs of rows sharing ``key`` with ``id1 < id2``: ``key, <id>1, <id>2, <keep>1, <keep>2``.

    ``condition`` is an optional extra predicate over the suffixed ``…1``/``…2`` columns.
    Keys with more than ``rows_per_block`` rows among the ``hot_keys`` largest are split into
    ``b`` blocks; a row of block ``i`` goes to the cells ``(min(i, j), max(i, j))`` for every
    block ``j``, and a pair is kept only in the cell of its own two blocks. Other keys form a
    single cell. Both sides of the join are the same tagged table, so Spark computes and
    shuffles it once and reuses the exchange.
    """
    cols = [id_col, *keep]
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = (
        hottest_keys(sizes, key, "_rows", hot_keys)
        .where(F.col("_rows") > rows_per_block)
        .select(
            key,
            F.ceil(F.col("_rows") / F.lit(rows_per_block)).cast("int").alias("_blocks"),
        )
    )
    tagged = rows.select(key, *cols).join(F.broadcast(hot), key, "left")
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    block = F.pmod(F.xxhash64(F.col(id_col)), blocks).cast("int")
    celled = (
        tagged.withColumn("_block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            key,
            *cols,
            "_block",
            F.least("_block", "_other").alias("_lo"),
            F.greatest("_block", "_other").alias("_hi"),
        )
    )
    # A fixed partition count: the join output is quadratic in the group sizes, so partitions that
    # look small in bytes before the join must not be coalesced into a few tasks.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    celled = celled.repartition(parts, key, "_lo", "_hi")
    left = celled.select(key, "_lo", "_hi", *[F.col(c).alias(f"{c}1") for c in cols], F.col("_block").alias("_b1"))
    right = celled.select(key, "_lo", "_hi", *[F.col(c).alias(f"{c}2") for c in cols], F.col("_block").alias("_b2"))
    cond = F.col(f"{id_col}1") < F.col(f"{id_col}2")
    if condition is not None:
        cond = cond & condition
    joined = left.join(right, [key, "_lo", "_hi"]).where(
        (F.least("_b1", "_b2") == F.col("_lo")) & (F.greatest("_b1", "_b2") == F.col("_hi")) & cond
    )
    return joined.select(key, *[f"{c}1" for c in cols], *[f"{c}2" for c in cols])
