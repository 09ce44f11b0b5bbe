"""Set records keyed by ``rid``: keeping the current version, auditing deliveries.

A record line may be delivered again or corrected later; the current version of a ``rid`` is the
line that landed last (greatest ``landed_at``, then greater ``path``, then greater ``line_no``).
Choosing it is a ``max`` over a struct, a partial aggregate: duplicate deliveries and hot ids
collapse on the map side, and merging batches in any grouping gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources import finished

VERSION_ORDER = ("landed_at", "path", "line_no")


def _version(df: DataFrame):
    return F.struct(*VERSION_ORDER, "line_id", "tokens", "n")


def current_records(lines: DataFrame) -> DataFrame:
    """Latest version per ``rid``: ``rid, tokens, n, line_id`` from parsed record lines carrying
    ``rid, tokens, n, line_id, landed_at, path, line_no``."""
    latest = lines.groupBy("rid").agg(F.max(_version(lines)).alias("v"))
    return latest.select("rid", "v.tokens", "v.n", "v.line_id")


def current_versions(lines: DataFrame) -> DataFrame:
    """Latest version per ``rid`` with its ordering columns kept, so that it can be merged again:
    ``rid, tokens, n, line_id, landed_at, path, line_no``."""
    latest = lines.groupBy("rid").agg(F.max(_version(lines)).alias("v"))
    return latest.select("rid", "v.tokens", "v.n", "v.line_id", "v.landed_at", "v.path", "v.line_no")


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` record versions into ``current`` by ``rid``; an older version never
    replaces a newer one, whatever order batches arrive in."""
    cols = ["rid", "tokens", "n", "line_id", "landed_at", "path", "line_no"]
    return current_versions(current.select(*cols).unionByName(incoming.select(*cols)))


def record_versions(lines: DataFrame) -> DataFrame:
    """Delivery audit per ``rid`` from record lines that are already one row per ``line_id``:
    ``rid, versions, first_landed, last_landed, current_line_id, changed``.

    ``changed`` is true when the versions do not all hold the same token set; comparing the least
    and greatest sorted set is a partial aggregate.
    """
    token_set = F.array_sort(F.col("tokens"))
    audit = lines.groupBy("rid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max(_version(lines)).alias("v"),
        F.min(token_set).alias("_lo"),
        F.max(token_set).alias("_hi"),
    )
    return audit.select(
        "rid",
        "versions",
        "first_landed",
        "last_landed",
        F.col("v.line_id").alias("current_line_id"),
        (F.col("_lo") != F.col("_hi")).alias("changed"),
    )


def merge_into(spark, table: str, incoming: DataFrame) -> DataFrame:
    """Merge record versions into the records table kept under ``table`` and return the result.

    Each merge writes a new folder (the previous version plus ``incoming``, newest version per
    ``rid``), so readers of an older version are never disturbed. A merge that fails leaves the last
    complete version in place.
    """
    cols = ["rid", "tokens", "n", "line_id", "landed_at", "path", "line_no"]
    versions = finished.folders(spark, table)
    last = max(versions, default=0)
    if versions:
        merged = merge_versions(spark.read.parquet(versions[last]).select(*cols), incoming)
    else:
        merged = current_versions(incoming.select(*cols))
    folder = f"version={last + 1}-{uuid.uuid4().hex}"
    merged.write.parquet(f"{table.rstrip('/')}/{folder}")
    finished.record(spark, table, last + 1, folder)
    return spark.read.parquet(f"{table.rstrip('/')}/{folder}")
