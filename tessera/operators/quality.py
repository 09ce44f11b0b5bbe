"""Per-file delivery report over landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def landing_file_report(table_name: str, raw: DataFrame, valid: Column) -> DataFrame:
    """One row per landing file of ``raw``: ``table_name, path, rows, lines, valid, rejected,
    written_at, landed_at, late``.

    ``valid`` is a boolean column over ``raw`` telling whether a line is accepted. Lines are made
    distinct by ``line_id`` before counting per file, and the per-file counts are partial
    aggregates, so a file holding a third of all rows is spread over many tasks.
    """
    per_file_rows = raw.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("written_at").alias("written_at"),
        F.min("landed_at").alias("landed_at"),
    )
    lines = raw.select("line_id", "path", valid.alias("_ok")).dropDuplicates(["line_id"])
    per_file_lines = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_ok").cast("long")).alias("valid"),
    )
    report = per_file_rows.join(per_file_lines, "path")
    return report.select(
        F.lit(table_name).alias("table_name"),
        "path",
        "rows",
        "lines",
        "valid",
        (F.col("lines") - F.col("valid")).alias("rejected"),
        "written_at",
        "landed_at",
        (F.col("landed_at") > F.col("written_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
    )
