"""The pipeline's stages on a small table: columns stay, documents only leave, and all that stay are packed."""

from __future__ import annotations

import os

import corpus_pipeline
from tessera.llm.secret_formats import fixed_spans


def test_stages_pass_documents_on(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, kept, root).checkpoint()
        assert found.schema.names == docs.schema.names and found.dtypes == docs.dtypes
        assert {r.doc_id for r in found.select("doc_id").collect()} <= {r.doc_id for r in kept.select("doc_id").collect()}
        kept = found
    texts = {r.doc_id: r.text for r in kept.select("doc_id", "text").collect()}
    assert len(texts) > docs.count() // 2
    assert not any(kind == "assign" for text in texts.values() for _, _, kind, _ in fixed_spans(text or ""))
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)
