"""Queries over the shared ``documents`` table (``doc_id`` unique; one row is one document,
embedded newlines included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.sources import landing


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_table(spark, root, "documents").where(F.col("text").isNotNull()).select(
        "doc_id", "text"
    )


def documents_top_k_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` terms in the most documents: ``rank, term, doc_freq``."""
    return text.top_k_terms(_docs(spark, root), k)


def documents_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents containing each term: ``term, doc_freq``."""
    return text.document_frequency(_docs(spark, root), "doc_id")


def documents_avg_word_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean word length per initial letter over all documents: ``initial, avg_len``."""
    return text.avg_word_length(_docs(spark, root))


# Oracle SQL (DuckDB dialect) over the view ``documents``.
_DOCUMENT_TERMS_SQL = r"""
SELECT DISTINCT doc_id, piece AS term FROM (
  SELECT doc_id, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))),
         '[ \t\n\r\f\x0B*$&#/"'',.:;?!\[\](){}<>~_-]+')) AS piece FROM documents)
WHERE regexp_matches(piece, '^[a-z]')"""

DOCUMENTS_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS doc_freq FROM ({_DOCUMENT_TERMS_SQL}) GROUP BY term"""

DOCUMENTS_TOP_K_TERMS_SQL = f"""
SELECT row_number() OVER (ORDER BY doc_freq DESC, term) AS rank, term, doc_freq
FROM ({DOCUMENTS_DOCUMENT_FREQUENCY_SQL}) ORDER BY doc_freq DESC, term LIMIT 20"""

DOCUMENTS_AVG_WORD_LENGTH_SQL = r"""
SELECT left(piece, 1) AS initial, sum(length(piece))::DOUBLE / count(*) AS avg_len FROM (
  SELECT unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))),
         '[ \t\n\r\f*$&#/"''\\,.:;?!\[\](){}<>~_-]+')) AS piece FROM documents)
WHERE regexp_matches(piece, '^[a-z]') GROUP BY 1"""
