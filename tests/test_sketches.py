"""Sketch error bounds against exact counts on the sf0.01 corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import sketches
from tessera.plans import corpus
from tests.helpers import data_root


def test_count_min_is_one_sided_and_bounded(spark):
    root = data_root("sf0.01")
    exact = {r.term: r.doc_freq for r in corpus.document_frequency(spark, root).collect()}
    est = {r.term: r.est_doc_freq for r in corpus.approx_document_frequency(spark, root).collect()}
    lines = corpus.vocabulary_size(spark, root).collect()[0].lines
    assert set(est) == set(exact)
    over = [est[t] - exact[t] for t in exact]
    assert min(over) >= 0
    assert sum(o > 0.001 * lines for o in over) <= 0.01 * len(over)


def test_approx_top_k_holds_the_clear_winners(spark):
    root = data_root("sf0.01")
    exact = corpus.top_k_terms(spark, root, 20).collect()
    approx = corpus.approx_top_k_terms(spark, root, 20).collect()
    assert len(approx) == 20
    lines = corpus.vocabulary_size(spark, root).collect()[0].lines
    kth = exact[-1].doc_freq
    exact_all = {r.term: r.doc_freq for r in corpus.document_frequency(spark, root).collect()}
    returned = {r.term for r in approx}
    assert all(t in returned for t, f in exact_all.items() if f >= kth + 0.001 * lines)
    assert all(exact_all[t] >= kth - 0.001 * lines for t in returned)


def test_hyperloglog_within_two_percent(spark):
    root = data_root("sf0.01")
    exact = corpus.vocabulary_size(spark, root).collect()[0].terms
    approx = corpus.approx_vocabulary_size(spark, root).collect()[0].approx_terms
    assert abs(approx - exact) <= 0.02 * exact


def test_sketch_is_bounded_in_size(spark):
    items = spark.range(100_000).select((F.col("id") % 5000).cast("string").alias("w"))
    depth, width = sketches.sketch_shape(100_000, 50.0, 0.01)
    assert sketches.count_min_sketch(items, "w", depth, width).count() <= depth * width


def test_frequent_items_of_a_long_tail(spark):
    """Far more distinct items than counters: the frequent ones are found, within the stated error."""
    tail = spark.range(200_000).select(F.concat(F.lit("rare"), "id").alias("w"))
    often = spark.range(60_000).select(F.concat(F.lit("often"), F.floor(F.sqrt(F.col("id") / 100))).alias("w"))
    items = tail.unionByName(often)
    true = {r.w: r["count"] for r in often.groupBy("w").count().collect()}
    top = sketches.approx_top_k(items, "w", 5, parts=4, tracked=1024).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    error = 3.5 / 1024 * 0.75 * items.count()
    fifth = sorted(true.values())[-5]
    assert all(true[r.w] <= r.est <= true[r.w] + error and true[r.w] >= fifth - error for r in top)


def test_frequent_items_of_small_tables(spark):
    items = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "w string")
    assert [tuple(r) for r in sketches.approx_top_k(items, "w", 5).collect()] == [(1, "b", 2), (2, "a", 1), (3, "c", 1)]
    assert sketches.approx_top_k(items, "w", 0).count() == 0
    assert sketches.approx_top_k(items.limit(0), "w", 5).count() == 0
