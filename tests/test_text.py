"""Tokenizers and corpus statistics on small hand-made corpora."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import text

# A made-up five-line corpus: case, repeats, non-letter initials, ties, the backslash.
CORPUS = [
    "Apple ant, APPLE! bee",
    "bee-hive 9lives ant_hill",
    "",
    "cat\\dog can't élan b2b",
    "ant bee a+b",
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(CORPUS)], "line_id long, text string")


def test_avg_word_length(docs):
    got = {r.initial: r.avg_len for r in text.avg_word_length(docs).collect()}
    assert got == {"a": 3.6666666666666665, "b": 3.0, "c": 3.0, "d": 3.0, "h": 4.0, "t": 1.0}


def test_top_k_terms_cuts_inside_ties(docs):
    got = [(r.rank, r.term, r.doc_freq) for r in text.top_k_terms(docs, 4).collect()]
    assert got == [(1, "ant", 3), (2, "bee", 3), (3, "a+b", 1), (4, "apple", 1)]
    longer = [r.term for r in text.top_k_terms(docs, 100).orderBy("rank").collect()]
    assert longer[4:] == ["b2b", "can", "cat\\dog", "hill", "hive", "t"]


@pytest.mark.parametrize("k", [0, -3])
def test_top_k_non_positive(docs, k):
    assert text.top_k_terms(docs, k).count() == 0


def test_tokenizers_differ_on_backslash_and_vertical_tab(spark):
    df = spark.createDataFrame([(1, "x\\y a\x0bb")], "line_id long, text string")
    words = [r.token for r in text.tokenize(df).orderBy("pos").collect()]
    terms = sorted(r.term for r in text.distinct_terms(df).collect())
    assert words == ["x", "y", "a\x0bb"]
    assert terms == ["a", "b", "x\\y"]


def test_unicode_lowercase_and_code_points(spark):
    df = spark.createDataFrame([(1, "İstan café café z\U0001d518z")], "line_id long, text string")
    words = [r.token for r in text.tokenize(df).orderBy("pos").collect()]
    assert words == ["i̇stan", "café", "café", "z\U0001d518z"]
    lengths = {r.initial: r.avg_len for r in text.avg_word_length(df).collect()}
    # i + U+0307 + 4 letters = 6 code points; the astral letter counts once.
    assert lengths["i"] == 6.0
    assert lengths["z"] == 3.0


def test_tokenize_positions_and_nulls(spark):
    df = spark.createDataFrame([(1, "9a b  c"), (2, None), (3, "   ")], "line_id long, text string")
    got = [(r.line_id, r.pos, r.token) for r in text.tokenize(df).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, "b"), (1, 2, "c")]


def test_exact_duplicates_ignore_order_case_and_repeats(spark):
    df = spark.createDataFrame(
        [(5, "b a a"), (3, "A, B"), (9, "c"), (7, "b.a")], "line_id long, text string"
    )
    got = [tuple(r) for r in text.exact_duplicate_sets(df).collect()]
    assert got == [(3, 3, 2)]


def test_vocabulary_size(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "b c b"), (3, "9 !")], "line_id long, text string")
    row = text.vocabulary_size(df).collect()[0]
    assert (row.terms, row.lines, row.occurrences) == (3, 2, 4)


def test_word_occurrences_count_repeats_and_lines(spark):
    df = spark.createDataFrame([(1, "b a b"), (2, "B 9"), (3, None)], "line_id long, text string")
    got = {tuple(r) for r in text.word_occurrence_counts(df).collect()}
    assert got == {("a", 1, 1), ("b", 3, 2)}


@pytest.mark.parametrize("count", [text.word_occurrence_counts, text.keywords])
def test_repeats_are_counted_inside_the_line(spark, count):
    """No aggregate holds a row for each line and word: their number grows with the corpus, that of words hardly does."""
    df = spark.createDataFrame([(1, "b a b"), (2, "B 9")], "line_id long, text string")
    assert "Aggregate(keys=[line_id" not in count(df)._jdf.queryExecution().executedPlan().toString()


def test_term_index_sorted(spark):
    df = spark.createDataFrame([(9, "x"), (2, "x y"), (5, "x")], "line_id long, text string")
    got = {r.term: (list(r.line_ids), r.doc_freq) for r in text.term_index(df).collect()}
    assert got == {"x": ([2, 5, 9], 3), "y": ([2], 1)}


def test_per_group_top_k_plans_partial_limit(spark):
    df = spark.createDataFrame([(1, "p", "a b"), (2, "p", "a"), (3, "q", "c")], "line_id long, path string, text string")
    result = text.top_k_terms_by(df, "path", 1)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert [tuple(r) for r in result.orderBy("path").collect()] == [("p", 1, "a", 2), ("q", 1, "c", 1)]


def test_top_k_is_take_ordered(spark, docs):
    plan = text.top_k_terms(docs, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_keywords_by_hand(spark):
    lines = [(1, "ant bee ant. the"), (2, "The bee, the bee"), (3, "the cow"), (4, "THE"), (5, " 12 $"), (6, None)]
    rows = text.keywords(spark.createDataFrame(lines, "line_id long, text string"), 2).collect()
    found = sorted((r.line_id, r["rank"], r.term, r.tf, r.doc_freq, r.weight) for r in rows)
    ln = lambda x: round(math.log(x), 9)
    # "the" is in all four lines with terms: it weighs nothing, but is kept where a line has few terms.
    assert found == [
        (1, 1, "ant", 2, 1, round(2 * math.log(4), 9)),
        (1, 2, "bee", 1, 2, ln(2)),
        (2, 1, "bee", 2, 2, round(2 * math.log(2), 9)),
        (2, 2, "the", 2, 4, 0.0),
        (3, 1, "cow", 1, 1, ln(4)),
        (3, 2, "the", 1, 4, 0.0),
        (4, 1, "the", 1, 4, 0.0),
    ]


def test_keywords_break_ties_by_term_and_need_a_positive_k(spark):
    lines = spark.createDataFrame([(1, "dog cat bat"), (2, "eel")], "line_id long, text string")
    assert [r.term for r in text.keywords(lines, 2).orderBy("line_id", "rank").collect()] == ["bat", "cat", "eel"]
    assert text.keywords(lines, 0).count() == 0
