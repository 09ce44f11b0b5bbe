"""Approximate counting with fixed-size sketches built by ordinary aggregates.

* Count-min sketch (Cormode and Muthukrishnan, 2005): ``depth`` rows of ``width`` counters; an
  item adds 1 to one counter per row, chosen by a per-row hash. The estimate is the least of its
  counters, never below the true count, and above it by at most ``e * total / width`` with
  probability ``1 - delta`` for ``depth = ceil(ln(1 / delta))``. The sketch is a
  ``groupBy(row, bucket).count()``: every map task emits at most ``depth * width`` rows, and the
  finished sketch has that many rows, a bound known before it is broadcast.
* The most frequent items come from a frequent-items sketch (Misra and Gries, 1982), Spark's
  ``approx_top_k``, which keeps a fixed number of counters and can be merged.
* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k


def sketch_shape(total: int, max_error: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` of a count-min sketch over ``total`` items whose estimates exceed the
    true counts by at most ``max_error`` with probability ``1 - delta`` per item."""
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    width = max(1, math.ceil(math.e * max(total, 1) / max(max_error, 1e-12)))
    return depth, width


def _buckets(item: str, depth: int, width: int):
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(depth - 1)),
            lambda i: F.struct(i.alias("row"), F.pmod(F.xxhash64(i, F.col(item)), F.lit(width)).alias("bucket")),
        )
    )


def count_min_sketch(items: DataFrame, item: str, depth: int, width: int) -> DataFrame:
    """Count-min sketch of the rows of ``items`` by ``item``: ``row, bucket, cnt``."""
    cells = items.select(_buckets(item, depth, width).alias("c")).select("c.row", "c.bucket")
    return cells.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("cnt"))


def estimate(keys: DataFrame, item: str, sketch: DataFrame, depth: int, width: int) -> DataFrame:
    """Count-min estimate for every row of ``keys`` (one per ``item``): ``item, est``.

    Spark chooses how to join the sketch by its size.
    """
    probes = keys.select(item, _buckets(item, depth, width).alias("c")).select(item, "c.row", "c.bucket")
    hits = probes.join(sketch, ["row", "bucket"], "left")
    return hits.groupBy(item).agg(F.min(F.coalesce("cnt", F.lit(0))).alias("est"))


def approx_frequency(items: DataFrame, item: str, max_error: float, delta: float = 0.01) -> DataFrame:
    """Every distinct ``item`` with its count-min estimate: ``item, est``.

    The estimate never falls below the true count and exceeds it by at most ``max_error`` with
    probability ``1 - delta``. The sketch width follows from the number of items, counted first.
    """
    total = items.count()
    depth, width = sketch_shape(total, max_error, delta)
    sketch = count_min_sketch(items, item, depth, width)
    keys = items.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).select(item)
    return estimate(keys, item, sketch, depth, width)


def approx_top_k(items: DataFrame, item: str, k: int, parts: int = 64, tracked: int = 1 << 14) -> DataFrame:
    """The ``k`` most frequent items with their estimated numbers of rows: ``rank, item, est``.

    One pass over ``items``. They are dealt by hash into ``parts``, and each part is summarised by a
    frequent-items sketch of at most ``tracked`` items, so the summaries neither grow with the input nor
    meet in one task. An estimate is never below the true number, and above it by at most 3.5 rows in
    every 4/3 ``tracked`` of the part (none while a part has fewer distinct items than ``tracked``).
    """
    wanted = max(int(k), 1)
    summary = F.expr(f"approx_top_k(`{item}`, {wanted}, {max(tracked, wanted)})")
    best = items.groupBy(F.pmod(F.xxhash64(item), F.lit(parts)).alias("part")).agg(summary.alias("top"))
    found = best.select(F.explode("top").alias("t")).select(F.col("t.item").alias(item), F.col("t.count").alias("est"))
    return top_k(found, k, (F.desc("est"), F.asc(item)))


def approx_distinct(items: DataFrame, item: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct ``item`` values: ``approx``.

    ``rsd = 0.005`` puts a 2% error at four standard deviations.
    """
    return items.agg(F.approx_count_distinct(item, rsd).cast("double").alias("approx"))
