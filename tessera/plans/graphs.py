"""Graph queries over the ``link_lines`` and ``weighted_link_lines`` landing tables and the
graph derived from the shared ``lineitem`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, importance, paths, triangles
from tessera.session import scratch_path
from tessera.sources import landing, shared


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_edges(landing.load_table(spark, root, landing.LINKS))


def _weighted(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_weighted_edges(landing.load_table(spark, root, landing.WEIGHTED_LINKS))


def read_edges(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parsed edges, one row per line: ``line_id, src, dst``. Rejected lines are written, with
    their reason, to the parquet folder ``quarantine`` (a fresh scratch folder by default)."""
    raw = landing.load_table(spark, root, landing.LINKS)
    landing.link_line_rejects(raw).write.parquet(quarantine or scratch_path(spark, "link-line-rejects"))
    return landing.read_edges(raw)


def link_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Link lines that are not edges: ``line_id, path, line_no, reason``."""
    return landing.link_line_rejects(landing.load_table(spark, root, landing.LINKS))


def read_weighted_edges(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parsed weighted edges, one row per line: ``line_id, edge_id, src, dst, weight``. Rejected
    lines are written, with their reason, to the parquet folder ``quarantine``."""
    raw = landing.load_table(spark, root, landing.WEIGHTED_LINKS)
    landing.weighted_link_line_rejects(raw).write.parquet(
        quarantine or scratch_path(spark, "weighted-link-line-rejects")
    )
    return landing.read_weighted_edges(raw)


def weighted_link_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Weighted link lines that are not edges: ``line_id, path, line_no, reason``."""
    return landing.weighted_link_line_rejects(
        landing.load_table(spark, root, landing.WEIGHTED_LINKS)
    )


def reverse_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """In-neighbour lists of the link graph: ``node, sources, n_sources``."""
    return graph.reverse_adjacency(_edges(spark, root))


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed edges of the link graph: ``src, dst, multiplicity``."""
    return graph.distinct_edges(_edges(spark, root))


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """How closely each node's neighbours are linked with each other: ``node, neighbours, triangles, clustering``."""
    return triangles.triangle_counts(_edges(spark, root))


def top_in_degree_nodes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the most incoming edges: ``rank, node, in_degree, distinct_sources``."""
    return graph.top_in_degree_nodes(_edges(spark, root), k)


def page_rank(spark: SparkSession, root: str, d: float = 0.85) -> DataFrame:
    """Importance of every node of the link graph: ``node, score``."""
    return importance.page_rank(_edges(spark, root), d)


def hop_distances(spark: SparkSession, root: str, source: int = 0) -> DataFrame:
    """Least number of edges from ``source`` to every reachable node: ``node, hops``."""
    return paths.hop_distances(_edges(spark, root), source)


def weighted_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing ``(dst, weight)`` edges of every node: ``node, out_edges``."""
    return graph.weighted_adjacency(_weighted(spark, root))


def min_weight_edges(spark: SparkSession, root: str) -> DataFrame:
    """Lightest edge per directed node pair: ``src, dst, weight, parallel``."""
    return graph.min_weight_edges(_weighted(spark, root))


def relax_step(spark: SparkSession, root: str, source: int = 0, r: int = 1) -> DataFrame:
    """Search state after ``r`` rounds: ``node, dist, hops, path, changed``."""
    return paths.relax_rounds(_weighted(spark, root), source, r)


def shortest_paths(spark: SparkSession, root: str, source: int = 0, max_iter: int = 100) -> DataFrame:
    """Best paths from ``source``: ``node, dist, hops, path``."""
    return paths.shortest_paths(_weighted(spark, root), source, max_iter)


def reachable_paths(spark: SparkSession, root: str, source: int = 0) -> DataFrame:
    """Printable report of reached nodes: ``node, dist, path`` (``0->4->3``)."""
    return paths.reachable_paths(shortest_paths(spark, root, source))


def unreachable_nodes(spark: SparkSession, root: str, source: int = 0) -> DataFrame:
    """Nodes of the weighted graph no path from ``source`` reaches: ``node, out_degree, in_degree``."""
    edges = _weighted(spark, root)
    return paths.unreachable_nodes(edges, paths.shortest_paths(edges, source))


def shortest_paths_restart(
    spark: SparkSession, root: str, source: int = 0, stopped_after: int = 3, max_iter: int = 100
) -> DataFrame:
    """Shortest paths computed by a run stopped after ``stopped_after`` rounds and then resumed
    from its saved state: ``node, dist, hops, path``."""
    edges = _weighted(spark, root)
    state_dir = scratch_path(spark, "shortest-paths")
    paths.run_rounds(edges, source, state_dir, max_iter, stop_after=stopped_after)
    state, _ = paths.run_rounds(edges, source, state_dir, max_iter)
    return state.select("node", "dist", "hops", "path")


def _part_order_edges(spark: SparkSession, root: str) -> DataFrame:
    return shared.part_order_edges(landing.load_table(spark, root, "lineitem"))


def part_order_shortest_paths(spark: SparkSession, root: str, source: int = 0) -> DataFrame:
    """Shortest paths over the part/order graph: ``node, dist, path``."""
    return paths.reachable_paths(paths.shortest_paths(_part_order_edges(spark, root), source))


def part_order_reverse_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """In-neighbour lists of the part/order graph: ``node, sources``."""
    links = shared.part_order_links(landing.load_table(spark, root, "lineitem"))
    return graph.reverse_adjacency(links).select("node", "sources")


# Oracle SQL (DuckDB dialect) over the views ``link_lines``, ``weighted_link_lines`` and
# ``lineitem``.
EDGE_LINES_SQL = r"""
SELECT DISTINCT line_id, path, line_no, line,
       trim(f[1], ' ' || chr(13)) AS s, trim(f[2], ' ' || chr(13)) AS d, len(f) AS nf
FROM (SELECT *, string_split(line, chr(9)) AS f FROM link_lines)"""

READ_EDGES_SQL = f"""
SELECT line_id, TRY_CAST(s AS BIGINT) AS src, TRY_CAST(d AS BIGINT) AS dst FROM ({EDGE_LINES_SQL})
WHERE line IS NOT NULL AND nf >= 2
  AND regexp_matches(s, '^[+-]?[0-9]+$') AND regexp_matches(d, '^[+-]?[0-9]+$')
  AND TRY_CAST(s AS BIGINT) IS NOT NULL AND TRY_CAST(d AS BIGINT) IS NOT NULL"""

LINK_LINE_REJECTS_SQL = f"""
SELECT line_id, path, line_no,
  CASE WHEN line IS NULL THEN 'null'
       WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]*$') THEN 'blank'
       WHEN nf < 2 THEN 'fields' ELSE 'number' END AS reason
FROM ({EDGE_LINES_SQL}) WHERE line_id NOT IN (SELECT line_id FROM ({READ_EDGES_SQL}))"""

REVERSE_ADJACENCY_SQL = f"""
SELECT dst AS node, list(src ORDER BY src) AS sources, count(*) AS n_sources
FROM ({READ_EDGES_SQL}) GROUP BY dst"""

DISTINCT_EDGES_SQL = f"""
SELECT src, dst, count(*) AS multiplicity FROM ({READ_EDGES_SQL}) GROUP BY src, dst"""

TRIANGLE_COUNTS_SQL = f"""
WITH edges AS ({READ_EDGES_SQL}),
n AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
corner AS (
  SELECT x.a AS node, count(*) AS triangles FROM n x JOIN n y ON x.a = y.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a),
degree AS (SELECT a AS node, count(*) AS neighbours FROM n GROUP BY a)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours >= 2 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges) LEFT JOIN degree USING (node) LEFT JOIN corner USING (node)"""

TOP_IN_DEGREE_NODES_SQL = f"""
SELECT row_number() OVER (ORDER BY in_degree DESC, node) AS rank, node, in_degree, distinct_sources
FROM (SELECT dst AS node, count(*) AS in_degree, count(DISTINCT src) AS distinct_sources
      FROM ({READ_EDGES_SQL}) GROUP BY dst)
ORDER BY in_degree DESC, node LIMIT 10"""

HOP_DISTANCES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({READ_EDGES_SQL})),
bfs(node, hops) AS (
  SELECT 0::BIGINT, 0 WHERE EXISTS (SELECT 1 FROM e WHERE src = 0 OR dst = 0)
  UNION
  SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON e.src = bfs.node WHERE bfs.hops < 200)
SELECT node, min(hops)::INTEGER AS hops FROM bfs GROUP BY node"""

WEIGHTED_LINES_SQL = r"""
SELECT DISTINCT line_id, path, line_no, line, f[1] AS edge_id, f[2] AS s, f[3] AS d, f[4] AS w,
       len(f) AS nf
FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM weighted_link_lines)"""

READ_WEIGHTED_EDGES_SQL = f"""
SELECT line_id, edge_id, TRY_CAST(s AS BIGINT) AS src, TRY_CAST(d AS BIGINT) AS dst,
       TRY_CAST(w AS DOUBLE) AS weight
FROM ({WEIGHTED_LINES_SQL})
WHERE line IS NOT NULL AND nf >= 4
  AND regexp_matches(s, '^[+-]?[0-9]+$') AND regexp_matches(d, '^[+-]?[0-9]+$')
  AND regexp_matches(w, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
  AND TRY_CAST(s AS BIGINT) IS NOT NULL AND TRY_CAST(d AS BIGINT) IS NOT NULL
  AND isfinite(TRY_CAST(w AS DOUBLE))"""

WEIGHTED_LINK_LINE_REJECTS_SQL = f"""
SELECT line_id, path, line_no,
  CASE WHEN line IS NULL THEN 'null'
       WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]*$') THEN 'blank'
       WHEN nf < 4 THEN 'fields' ELSE 'number' END AS reason
FROM ({WEIGHTED_LINES_SQL})
WHERE line_id NOT IN (SELECT line_id FROM ({READ_WEIGHTED_EDGES_SQL}))"""

MIN_WEIGHT_EDGES_SQL = f"""
SELECT src, dst, min(weight) AS weight, count(*) AS parallel
FROM ({READ_WEIGHTED_EDGES_SQL}) GROUP BY src, dst"""


def relax_rounds_sql(edges_sql: str, source: int = 0, rounds: int = 1) -> str:
    """The search state after ``rounds`` rounds, with ``changed`` against the round before."""
    return f"""
WITH RECURSIVE edges AS ({edges_sql}),
st(round, node, dist, hops, path, changed) AS (
  SELECT 0, {source}::BIGINT, 0::DOUBLE, 0, [{source}::BIGINT], true
  WHERE EXISTS (SELECT 1 FROM edges WHERE src = {source} OR dst = {source})
  UNION ALL
  SELECT * FROM (
    SELECT round + 1 AS round, node, dist, hops, path, fresh FROM (
      SELECT round, node, dist, hops, path, false AS fresh FROM st
      UNION ALL
      SELECT s.round, e.dst, s.dist + e.weight, s.hops + 1, list_append(s.path, e.dst), true
      FROM st s JOIN edges e ON e.src = s.node WHERE s.changed)
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY dist, hops, path, fresh) = 1)
  WHERE round <= {rounds})
SELECT node, dist, hops::INTEGER AS hops, path, changed FROM st WHERE round = {rounds}"""


def bellman_ford_sql(edges_sql: str, source: int = 0) -> str:
    """Rounds of relaxation as a recursive query: the best entry per node after each round, until
    a round changes nothing. Returns ``node, dist, hops, path`` (path as a list)."""
    return f"""
WITH RECURSIVE edges AS ({edges_sql}),
st(round, node, dist, hops, path, changed) AS (
  SELECT 0, {source}::BIGINT, 0::DOUBLE, 0, [{source}::BIGINT], true
  WHERE EXISTS (SELECT 1 FROM edges WHERE src = {source} OR dst = {source})
  UNION ALL
  SELECT * FROM (
    SELECT round + 1, node, dist, hops, path, fresh FROM (
      SELECT round, node, dist, hops, path, false AS fresh FROM st
      UNION ALL
      SELECT s.round, e.dst, s.dist + e.weight, s.hops + 1, list_append(s.path, e.dst), true
      FROM st s JOIN edges e ON e.src = s.node WHERE s.changed)
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY dist, hops, path, fresh) = 1)
  QUALIFY bool_or(fresh) OVER ())
SELECT node, dist, hops::INTEGER AS hops, path
FROM st WHERE round = (SELECT max(round) FROM st)"""


SHORTEST_PATHS_SQL = bellman_ford_sql(f"SELECT src, dst, weight FROM ({READ_WEIGHTED_EDGES_SQL})")
SHORTEST_PATHS_RESTART_SQL = SHORTEST_PATHS_SQL
RELAX_STEP_SQL = relax_rounds_sql(f"SELECT src, dst, weight FROM ({READ_WEIGHTED_EDGES_SQL})", 0, 1)
REACHABLE_PATHS_SQL = f"""
SELECT node, dist, array_to_string(path, '->') AS path FROM ({SHORTEST_PATHS_SQL})"""

UNREACHABLE_NODES_SQL = f"""
SELECT node, sum(leaves)::BIGINT AS out_degree, sum(1 - leaves)::BIGINT AS in_degree
FROM (SELECT src AS node, 1 AS leaves FROM ({READ_WEIGHTED_EDGES_SQL})
      UNION ALL SELECT dst, 0 FROM ({READ_WEIGHTED_EDGES_SQL}))
WHERE node NOT IN (SELECT node FROM ({SHORTEST_PATHS_SQL})) GROUP BY node"""

WEIGHTED_ADJACENCY_SQL = f"""
SELECT src AS node, list({{'dst': dst, 'weight': weight}} ORDER BY dst, weight) AS out_edges
FROM ({READ_WEIGHTED_EDGES_SQL}) GROUP BY src"""

_PART_ORDER_EDGES_SQL = """
SELECT l_partkey AS src, l_orderkey // 10 AS dst, l_quantity::DOUBLE AS weight FROM lineitem
WHERE l_linenumber = 1 AND l_partkey IS NOT NULL AND l_orderkey IS NOT NULL
  AND l_quantity IS NOT NULL AND isfinite(l_quantity::DOUBLE)"""

PART_ORDER_SHORTEST_PATHS_SQL = f"""
SELECT node, dist, array_to_string(path, '->') AS path FROM ({bellman_ford_sql(_PART_ORDER_EDGES_SQL)})"""

PART_ORDER_REVERSE_ADJACENCY_SQL = """
SELECT l_orderkey // 10 AS node, list(l_partkey ORDER BY l_partkey) AS sources FROM lineitem
WHERE l_linenumber = 1 AND l_partkey IS NOT NULL AND l_orderkey IS NOT NULL GROUP BY 1"""

REVERSE_GRAPH_JOB_SQL = f"""
SELECT dst AS node, list(src ORDER BY src) AS sources FROM ({READ_EDGES_SQL}) GROUP BY dst"""
