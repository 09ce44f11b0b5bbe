"""Line-oriented text files: result tables written in their text layouts, and read back.

Layouts (one record per line, fields separated by TAB):

=============  ============================  ==============================
layout         line                          order
=============  ============================  ==============================
``averages``   ``a<TAB>3.5``                 letter
``terms``      ``ant<TAB>3``                 count descending, then term
``adjacency``  ``2<TAB>9,9,10``              node, numeric
``paths``      ``1<TAB>8.0<TAB>0->2->1``     node, numeric
``pairs``      ``(3,4)<TAB>0.6``             rid1, rid2 within each file
=============  ============================  ==============================

Doubles print as Java does (``1.0``, ``0.6``, ``1.0E7``), which is Spark's cast to string. A
globally ordered layout is range-partitioned by its order, so part files follow one another in
order and no single task sorts everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _s(col: str) -> Column:
    return F.col(col).cast("string")


LAYOUTS = {
    "averages": (lambda: F.concat_ws("\t", _s("initial"), _s("avg_len")), ("initial",)),
    "terms": (lambda: F.concat_ws("\t", _s("term"), _s("doc_freq")), ("-doc_freq", "term")),
    "adjacency": (
        lambda: F.concat_ws("\t", _s("node"), F.array_join(F.col("sources").cast("array<string>"), ",")),
        ("node",),
    ),
    "paths": (
        lambda: F.concat_ws(
            "\t", _s("node"), _s("dist"), F.array_join(F.col("path").cast("array<string>"), "->")
        ),
        ("node",),
    ),
}


def write_results(df: DataFrame, path: str, layout: str, single_file: bool = False) -> None:
    """Write a result table as ordered, tab-separated text lines in ``layout``."""
    line, names = LAYOUTS[layout]
    order = [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in names]
    ordered = df.orderBy(*order)
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    ordered.select(line().alias("value")).write.text(path)


def pair_line() -> Column:
    """``(rid1,rid2)<TAB>sim``."""
    return F.concat(
        F.lit("("), _s("rid1"), F.lit(","), _s("rid2"), F.lit(")\t"), _s("sim")
    )


def write_sorted_shards(pairs: DataFrame, path: str, n: int) -> None:
    """Write pairs into at most ``n`` files; all pairs of one ``rid1`` share a file, and each file
    is sorted by ``rid1`` then ``rid2`` numerically."""
    (
        pairs.repartition(max(int(n), 1), "rid1")
        .sortWithinPartitions("rid1", "rid2")
        .select(pair_line().alias("value"))
        .write.text(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read pair files written by :func:`write_sorted_shards`: ``rid1, rid2, sim, shard``, the last from
    the file's name."""
    parts = F.regexp_extract_all(F.col("value"), F.lit(r"[^(),\t]+"), 0)
    return spark.read.text(path).select(
        parts[0].cast("long").alias("rid1"),
        parts[1].cast("long").alias("rid2"),
        parts[2].cast("double").alias("sim"),
        F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("shard"),
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read pair files written by :func:`write_sorted_shards`: ``rid1, rid2, sim``."""
    return read_shards(spark, path).drop("shard")


def read_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read text written by :func:`write_results` back into typed columns."""
    f = F.split(F.col("value"), "\t", -1)
    raw = spark.read.text(path)
    if layout == "averages":
        return raw.select(f[0].alias("initial"), f[1].cast("double").alias("avg_len"))
    if layout == "terms":
        return raw.select(f[0].alias("term"), f[1].cast("long").alias("doc_freq"))
    if layout == "adjacency":
        return raw.select(
            f[0].cast("long").alias("node"), F.split(f[1], ",").cast("array<bigint>").alias("sources")
        )
    if layout == "paths":
        return raw.select(f[0].cast("long").alias("node"), f[1].cast("double").alias("dist"), f[2].alias("path"))
    raise ValueError(f"unknown layout {layout!r}")
