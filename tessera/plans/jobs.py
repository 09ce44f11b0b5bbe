"""Whole jobs: read landed lines, compute, write text results to an output folder.

Each job takes an input path, an output folder and its parameters, and fails (raises) without
writing output when its input is missing or its parameters are invalid. The input is a landing table or,
with ``text_files=True``, a folder of plain text files; these are first loaded into a landing table next
to the output, so that a job that is run again loads only new files. The ``run_*`` functions
run a job over the tables under a root folder into fresh scratch folders and read the written
output back, so the written files themselves are what they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import backbone, entities, graph, paths, records, search, similarity, text
from tessera.plans.sets import CURRENT_SET_RECORDS_SQL, SIMILAR_RECORD_GROUPS_SQL
from tessera.session import scratch_path
from tessera.sources import landing
from tessera.sources import text_files as files
from tessera.sources import text_folders


def _landed(spark: SparkSession, input_path: str, output: str, kind: str, text_files: bool) -> DataFrame:
    """The landing table of ``kind`` that a job works on."""
    if not text_files:
        return spark.read.parquet(input_path)
    table = output.rstrip("/") + "_landed"
    text_folders.load_text_folder(spark, input_path, table, kind)
    return text_folders.read_loaded(spark, table, kind)


def text_landing_job(spark: SparkSession, folders: dict[str, str], output: str) -> None:
    """Load folders of plain text files, given by the kind of their lines (``corpus_lines``, ``link_lines``, ...),
    into the landing tables ``<output>/<kind>.parquet``. Each file is loaded once, however often the job runs.
    If a folder is missing, the job fails before it loads any."""
    for folder in folders.values():
        spark.read.text(folder)
    for kind, folder in folders.items():
        text_folders.load_text_folder(spark, folder, _table(output, kind), kind)


def word_length_job(spark: SparkSession, input_path: str, output: str, text_files: bool = False) -> None:
    """Mean word length per initial letter, written as ``letter<TAB>average`` by letter."""
    lines = landing.corpus_text(_landed(spark, input_path, output, landing.CORPUS, text_files))
    files.write_results(text.avg_word_length(lines), output, "averages")


def top_terms_job(spark: SparkSession, input_path: str, output: str, k: int, text_files: bool = False) -> None:
    """The ``k`` terms in the most lines, written as ``term<TAB>doc_freq`` in rank order."""
    lines = landing.corpus_text(_landed(spark, input_path, output, landing.CORPUS, text_files))
    files.write_results(text.top_k_terms(lines, int(k)), output, "terms", single_file=True)


def reverse_graph_job(spark: SparkSession, input_path: str, output: str, rejects: str | None = None, text_files: bool = False) -> None:
    """In-neighbour lists written as ``node<TAB>s1,s2,...`` by node; rejected lines are written
    as a parquet quarantine table next to the output."""
    raw = _landed(spark, input_path, output, landing.LINKS, text_files)
    files.write_results(graph.reverse_adjacency(landing.read_edges(raw)), output, "adjacency")
    landing.link_line_rejects(raw).write.parquet(rejects or output.rstrip("/") + "_rejects")


def shortest_path_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    source: int = 0,
    max_iter: int = 100,
    state_dir: str | None = None,
    text_files: bool = False,
) -> None:
    """Shortest paths written as ``node<TAB>dist<TAB>path`` by node.

    Every finished round is kept under ``state_dir`` (default: next to the output), so running
    the job again after a stop resumes from the last finished round. Exceeding ``max_iter``
    raises before anything is written to ``output``.
    """
    edges = landing.read_weighted_edges(_landed(spark, input_path, output, landing.WEIGHTED_LINKS, text_files))
    state_dir = state_dir or output.rstrip("/") + "_state"
    state, _ = paths.run_rounds(edges, source, state_dir, max_iter)
    files.write_results(state, output, "paths")


def _current_records(lines: DataFrame) -> DataFrame:
    parsed = landing.parse_set_lines(lines).where(F.col("reason").isNull())
    return records.current_records(parsed).select("rid", "tokens", "n")


def presorted_similarity_join_job(spark: SparkSession, input_path: str, output: str, t: float, n: int, text_files: bool = False) -> None:
    """Pairs with Jaccard at least ``t`` of records whose tokens share one order, written as
    ``(rid1,rid2)<TAB>sim`` into at most ``n`` files sorted by ``rid1, rid2``."""
    similarity.threshold(t)
    current = _current_records(_landed(spark, input_path, output, landing.SETS, text_files))
    pairs = similarity.jaccard_join_presorted(current, t)
    files.write_sorted_shards(pairs, output, n)


def similarity_join_job(
    spark: SparkSession, input_path: str, output: str, t: float, n: int, token_order: str | None = None, text_files: bool = False
) -> None:
    """Pairs with Jaccard at least ``t`` of records in any token order, written like
    :func:`presorted_similarity_join_job`. The global token order (``token, freq, rank``) is
    written first as a parquet table and drives the rarest-first reordering."""
    t = similarity.threshold(t)
    current = similarity.records_of(_current_records(_landed(spark, input_path, output, landing.SETS, text_files)))
    order_path = token_order or output.rstrip("/") + "_token_order"
    similarity.rank_tokens(similarity.token_frequency(current)).write.parquet(order_path)
    order = spark.read.parquet(order_path)
    ordered = similarity.order_by_frequency(current, order.select("token", "freq")).checkpoint()
    pairs = similarity.join_ordered(ordered, t)
    files.write_sorted_shards(pairs, output, n)


def merged_records_job(spark: SparkSession, input_path: str, output: str, t: float = 0.8, text_files: bool = False) -> None:
    """Merge records that are near copies into entities, written as a parquet table ``entity_id, n_records, tokens``.

    Next to it, ``<output>_members`` gives the ``entity_id`` of every current ``rid``, and ``<output>_rejects`` the
    lines that are not records, with the reason.
    """
    similarity.threshold(t)
    raw = _landed(spark, input_path, output, landing.SETS, text_files)
    landing.set_line_rejects(raw).write.parquet(output.rstrip("/") + "_rejects")
    members = entities.record_entities(_current_records(raw), t).checkpoint()
    members.select("rid", "entity_id").write.parquet(output.rstrip("/") + "_members")
    entities.merged_entities(members).write.parquet(output)


def text_search_job(spark: SparkSession, searches_path: str, documents_path: str, output: str, k: int = 10) -> None:
    """The ``k`` documents that answer each search text best, written as a parquet table
    ``item_id, rank, doc_id, score``."""
    found = search.best_documents(spark.read.parquet(searches_path), spark.read.parquet(documents_path), k)
    found.write.parquet(output)


def network_backbone_job(spark: SparkSession, input_path: str, output: str, text_files: bool = False) -> None:
    """The cheapest edges that connect all that the network connects, written as ``edge_id src dst weight`` lines.

    Next to them, ``<output>_edges`` is a parquet table of the same edges with their ``line_id`` and ``network_id``,
    and ``<output>_rejects`` holds the lines that are not edges, with the reason.
    """
    raw = _landed(spark, input_path, output, landing.WEIGHTED_LINKS, text_files)
    landing.weighted_link_line_rejects(raw).write.parquet(output.rstrip("/") + "_rejects")
    table = output.rstrip("/") + "_edges"
    chosen = backbone.network_backbone(landing.read_weighted_edges(raw))
    chosen.select("line_id", "edge_id", "src", "dst", "weight", "network_id").write.parquet(table)
    spark.read.parquet(table).select(F.concat_ws(" ", "edge_id", "src", "dst", "weight").alias("value")).write.text(output)


# ---------------------------------------------------------------- runs over a table root


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def run_word_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`word_length_job` on the corpus under ``root``; return the written averages."""
    out = scratch_path(spark, "word-length")
    word_length_job(spark, _table(root, landing.CORPUS), out)
    return files.read_layout(spark, out, "averages")


def run_top_terms_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Run :func:`top_terms_job`; return ``rank, term, doc_freq`` read from the written file."""
    out = scratch_path(spark, "top-terms")
    top_terms_job(spark, _table(root, landing.CORPUS), out, k)
    written = files.read_layout(spark, out, "terms")
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("doc_freq"), F.asc("term")))
    return written.select(rank.alias("rank"), "term", "doc_freq")


def run_reverse_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`reverse_graph_job`; return the written ``node, sources``."""
    out = scratch_path(spark, "reverse-graph")
    reverse_graph_job(spark, _table(root, landing.LINKS), out)
    return files.read_layout(spark, out, "adjacency")


def run_shortest_path_job(spark: SparkSession, root: str, source: int = 0, max_iter: int = 100) -> DataFrame:
    """Run :func:`shortest_path_job`; return the written ``node, dist, path``."""
    out = scratch_path(spark, "shortest-path")
    shortest_path_job(spark, _table(root, landing.WEIGHTED_LINKS), out, source, max_iter)
    return files.read_layout(spark, out, "paths")


def run_presorted_similarity_join_job(spark: SparkSession, root: str, t: float = 0.8, n: int = 4) -> DataFrame:
    """Run :func:`presorted_similarity_join_job`; return the written ``rid1, rid2, sim``."""
    out = scratch_path(spark, "presorted-join")
    presorted_similarity_join_job(spark, _table(root, landing.SETS), out, t, n)
    return files.read_pairs(spark, out)


def run_similarity_join_job(spark: SparkSession, root: str, t: float = 0.8, n: int = 4) -> DataFrame:
    """Run :func:`similarity_join_job`; return the written ``rid1, rid2, sim``."""
    out = scratch_path(spark, "similarity-join")
    similarity_join_job(spark, _table(root, landing.SETS), out, t, n)
    return files.read_pairs(spark, out)


def run_merged_records_job(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Run :func:`merged_records_job`; return the written ``entity_id, n_records, tokens``."""
    out = scratch_path(spark, "merged-records")
    merged_records_job(spark, _table(root, landing.SETS), out, t)
    return spark.read.parquet(out)


def run_text_search_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Run :func:`text_search_job` with the benchmark texts as searches; return ``item_id, rank, doc_id, score``."""
    out = scratch_path(spark, "text-search")
    text_search_job(spark, _table(root, "benchmark"), _table(root, "documents"), out, k)
    return spark.read.parquet(out)


def run_network_backbone_job(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`network_backbone_job`; return ``line_id, edge_id, src, dst, weight, network_id``."""
    out = scratch_path(spark, "network-backbone")
    network_backbone_job(spark, _table(root, landing.WEIGHTED_LINKS), out)
    return spark.read.parquet(f"{out}_edges")


def write_sorted_shards(spark: SparkSession, root: str, t: float = 0.8, n: int = 4) -> DataFrame:
    """Export the Jaccard pairs of the current set records at ``t`` into at most ``n`` sorted
    files and read them back, with the number of the file: ``rid1, rid2, sim, shard``."""
    pairs = similarity.jaccard_join(_current_records(spark.read.parquet(_table(root, landing.SETS))), t)
    out = scratch_path(spark, "pair-shards")
    files.write_sorted_shards(pairs, out, n)
    return files.read_shards(spark, out)


# Reference SQL (DuckDB dialect) over the view ``set_lines``: entities by walking the links of all-pairs Jaccard.
MERGED_RECORDS_SQL = f"""
WITH cur AS ({CURRENT_SET_RECORDS_SQL}), grouped AS ({SIMILAR_RECORD_GROUPS_SQL}),
member AS (SELECT cur.rid, tokens, coalesce(group_id, cur.rid) AS entity_id FROM cur LEFT JOIN grouped ON grouped.rid = cur.rid)
SELECT entity_id, count(*) AS n_records, list_sort(list_distinct(flatten(list(tokens)))) AS tokens FROM member GROUP BY entity_id"""

# The ten best documents per search, over the views ``benchmark`` and ``documents``.
TEXT_SEARCH_SQL = r"""
WITH pieces AS (
  SELECT doc_id, piece AS term FROM (
    SELECT doc_id, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))),
           '[ \t\n\r\f\x0B*$&#/"'',.:;?!\[\](){}<>~_-]+')) AS piece FROM documents)
  WHERE regexp_matches(piece, '^[a-z]')),
wanted AS (
  SELECT DISTINCT item_id, piece AS term FROM (
    SELECT item_id, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))),
           '[ \t\n\r\f\x0B*$&#/"'',.:;?!\[\](){}<>~_-]+')) AS piece FROM benchmark)
  WHERE regexp_matches(piece, '^[a-z]')),
lengths AS (SELECT doc_id, count(*) AS len FROM pieces GROUP BY doc_id),
held AS (SELECT doc_id, term, count(*) AS tf FROM pieces GROUP BY ALL),
known AS (SELECT term, count(*) AS df FROM held GROUP BY term),
total AS (SELECT count(*) AS n, avg(len) AS mean FROM lengths),
scored AS (
  SELECT item_id, doc_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))), 9) AS score
  FROM wanted JOIN held USING (term) JOIN known USING (term) JOIN lengths USING (doc_id), total GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored QUALIFY rank <= 10"""
