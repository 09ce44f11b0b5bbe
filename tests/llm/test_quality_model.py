"""Quality scores: held-out accuracy on the labelled documents, measures by hand, trees and odd input."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.quality_model import MEASURES, AdditiveModel, document_quality, measures, quality_scores, shallow_tree, train

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_labels_are_predicted(spark):
    labels = spark.read.parquet(f"{ROOT}/labels.parquet")
    rows = document_quality(spark, ROOT).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 30 and len(bad) > 3
    assert np.mean([(r.predicted == r.quality) for r in rows]) > 0.95
    assert np.mean([g > b for g in good for b in bad]) > 0.98


def test_measures_by_hand():
    row = dict(zip(MEASURES, measures(pa.array(["Ab ab\nab ab ## 12.", None]))[0], strict=True))
    expected = {"words": np.log1p(6), "mean_word": 13 / 6, "longest_word": np.log1p(3), "words_per_line": np.log1p(3), "capitals": 1 / 13, "digits": 2 / 13}
    # The pairs are: Ab ab, ab ab, ab ab, ab ##, ## 12.
    expected |= {"stops": 1 / 13, "other_signs": 2 / 13, "not_ascii": 0, "distinct_words": 4 / 6, "repeated_words": 2 / 6, "repeated_pairs": 1 / 5, "distinct_lines": 1}
    assert {k: row[k] for k in expected} == pytest.approx(expected)


def test_measures_do_not_depend_on_the_other_texts():
    texts = ["a b a b", "", "É é!", "x" * 5000 + " y", None, "a b a b"]
    together = measures(pa.array(texts))
    assert all((together[i] == measures(pa.array([t], pa.string()))[0]).all() for i, t in enumerate(texts))


def test_tree_cuts_where_most_is_explained():
    gradient = np.array([[-9.0, -9, 9], [9, 9, -9]])
    tree = shallow_tree(gradient, np.full((2, 3), 4.0))
    assert (np.sign(tree) == np.sign(gradient)).all()


def test_pairs_learn_what_single_tables_cannot():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    good = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    model = AdditiveModel(rows[:3000], good[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == good[3000:]).mean() > 0.9


def test_odd_documents_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (None, "", 3.0), (1, "a b", 1.0), (4, "word " * 100_000, None)], "doc_id long, text string, quality_score double")
    same = train(docs, spark.createDataFrame([(1, 1), (None, 0), (4, None)], "doc_id long, quality int"))
    rows = quality_scores(docs, same).collect()
    assert len(rows) == 4 and len({r.quality_score for r in rows}) == 1
    none = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_scores(docs, none).where(F.col("quality_score") != 0.5).count() == 0
    assert quality_scores(docs.limit(0), none).count() == 0
