"""Delivery report over all four landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import landing_file_report as file_report
from tessera.plans import graphs, sets
from tessera.sources import landing


def landing_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file of each table: rows, distinct lines, valid and rejected lines, lateness."""
    corpus = landing.load_table(spark, root, landing.CORPUS)
    links = landing.parse_link_lines(landing.load_table(spark, root, landing.LINKS))
    weighted = landing.parse_weighted_link_lines(landing.load_table(spark, root, landing.WEIGHTED_LINKS))
    sets = landing.parse_set_lines(landing.load_table(spark, root, landing.SETS))
    parts = [
        file_report(landing.CORPUS, corpus, F.col("text").isNotNull()),
        file_report(landing.LINKS, links, F.col("reason").isNull()),
        file_report(landing.WEIGHTED_LINKS, weighted, F.col("reason").isNull()),
        file_report(landing.SETS, sets, F.col("reason").isNull()),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out




def _report_sql(table: str, valid_ids_sql: str) -> str:
    return f"""
SELECT '{table}' AS table_name, path, count(*) AS rows, count(DISTINCT line_id) AS lines,
       count(DISTINCT line_id) FILTER (WHERE line_id IN (SELECT line_id FROM ({valid_ids_sql}))) AS valid,
       count(DISTINCT line_id) FILTER (WHERE line_id NOT IN (SELECT line_id FROM ({valid_ids_sql}))) AS rejected,
       min(written_at) AS written_at, min(landed_at) AS landed_at,
       min(landed_at) > min(written_at) + INTERVAL 24 HOURS AS late
FROM {table} GROUP BY path"""


# Oracle SQL (DuckDB dialect) over the four landing views; validity as the readers define it.
LANDING_FILE_REPORT_SQL = " UNION ALL ".join(
    [
        _report_sql("corpus_lines", "SELECT line_id FROM corpus_lines WHERE text IS NOT NULL"),
        _report_sql("link_lines", graphs.READ_EDGES_SQL),
        _report_sql("weighted_link_lines", graphs.READ_WEIGHTED_EDGES_SQL),
        _report_sql("set_lines", sets.READ_SET_RECORDS_SQL),
    ]
)
