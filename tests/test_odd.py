"""The queries on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tessera.plans import corpus, graphs, landing_report, sets
from tests.helpers import assert_same_rows, data_root, duck, rows_of_spark, rows_of_sql

CASES = [
    (corpus.read_lines, corpus.READ_LINES_SQL),
    (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.avg_word_length, corpus.AVG_WORD_LENGTH_SQL),
    (corpus.top_k_terms, corpus.TOP_K_TERMS_SQL),
    (corpus.exact_duplicate_lines, corpus.EXACT_DUPLICATE_LINES_SQL),
    (graphs.read_edges, graphs.READ_EDGES_SQL),
    (graphs.link_line_rejects, graphs.LINK_LINE_REJECTS_SQL),
    (graphs.reverse_adjacency, graphs.REVERSE_ADJACENCY_SQL),
    (graphs.read_weighted_edges, graphs.READ_WEIGHTED_EDGES_SQL),
    (graphs.weighted_link_line_rejects, graphs.WEIGHTED_LINK_LINE_REJECTS_SQL),
    (graphs.shortest_paths, graphs.SHORTEST_PATHS_SQL),
    (graphs.triangle_counts, graphs.TRIANGLE_COUNTS_SQL),
    (graphs.part_order_reverse_adjacency, graphs.PART_ORDER_REVERSE_ADJACENCY_SQL),
    (sets.read_set_records, sets.READ_SET_RECORDS_SQL),
    (sets.set_line_rejects, sets.SET_LINE_REJECTS_SQL),
    (sets.current_set_records, sets.CURRENT_SET_RECORDS_SQL),
    (sets.set_record_versions, sets.SET_RECORD_VERSIONS_SQL),
    (sets.jaccard_join, sets.JACCARD_JOIN_SQL),
    (landing_report.landing_file_report, landing_report.LANDING_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, query, sql):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(rows_of_spark(query(spark, root)), rows_of_sql(duck(root), sql))


def test_smallest_scale_runs(spark):
    root = data_root("sf0.001")
    assert corpus.top_k_terms(spark, root).count() == 20
