"""Physical plan shape: pruned scans, pushed filters, no Python UDFs and no cartesian products."""

from __future__ import annotations

import re

import pytest

from tessera.plans import corpus, graphs, sets
from tests.helpers import data_root

QUERIES = [
    corpus.document_frequency,
    corpus.top_k_terms,
    corpus.avg_word_length,
    corpus.top_k_terms_per_file,
    graphs.reverse_adjacency,
    graphs.top_in_degree_nodes,
    graphs.part_order_reverse_adjacency,
    sets.current_set_records,
    sets.candidate_pairs,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian(spark, query):
    plan = plan_of(query(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(corpus.document_frequency(spark, data_root("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["line_id:bigint,text:string"]
    assert "IsNotNull(text)" in plan


def test_lineitem_filter_reaches_the_scan(spark):
    plan = plan_of(graphs.part_order_reverse_adjacency(spark, data_root("sf0.001")))
    assert "EqualTo(l_linenumber,1)" in plan
    assert "l_quantity" not in re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]


def test_global_top_k_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan_of(corpus.top_k_terms(spark, data_root("sf0.001")))
