"""Corpus queries over the ``corpus_lines`` landing table stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import utc_day
from tessera.operators import text
from tessera.session import scratch_path
from tessera.sources import landing


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.corpus_text(landing.load_table(spark, root, landing.CORPUS))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed corpus line: ``line_id, path, line_no, text``."""
    return landing.read_lines(landing.load_table(spark, root, landing.CORPUS))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences of every corpus line: ``line_id, pos, token``."""
    return text.tokenize(_lines(spark, root))


def distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms of every corpus line: ``line_id, term``."""
    return text.distinct_terms(_lines(spark, root))


def avg_word_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean word length per initial letter: ``initial, avg_len``."""
    return text.avg_word_length(_lines(spark, root))


def avg_word_length_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Mean word length per landing file and initial: ``path, initial, avg_len, words``."""
    lines = landing.once_per_line(
        landing.load_table(spark, root, landing.CORPUS)
        .where(F.col("text").isNotNull())
        .select("line_id", "path", "text")
    )
    return text.avg_word_length_by(lines, "path")


def word_occurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word and the lines that hold it: ``token, occurrences, lines``."""
    return text.word_occurrence_counts(_lines(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines containing each term: ``term, doc_freq``."""
    return text.document_frequency(_lines(spark, root))


def top_k_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` terms in the most corpus lines: ``rank, term, doc_freq``."""
    return text.top_k_terms(_lines(spark, root), k)


def top_k_terms_per_file(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per landing file, its ``k`` terms in the most lines: ``path, rank, term, doc_freq``."""
    lines = landing.once_per_line(
        landing.load_table(spark, root, landing.CORPUS)
        .where(F.col("text").isNotNull())
        .select("line_id", "path", "text")
    )
    return text.top_k_terms_by(lines, "path", k)


def _dated_lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.once_per_line(
        landing.load_table(spark, root, landing.CORPUS)
        .where(F.col("text").isNotNull())
        .select("line_id", utc_day("written_at").alias("day"), "text")
    )


def windowed_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Lines per term for each day the lines were written (late files count in their own
    day): ``day, term, doc_freq``."""
    return text.document_frequency_by(_dated_lines(spark, root), "day")


def daily_top_k_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day written, the ``k`` terms in the most of that day's lines:
    ``day, rank, term, doc_freq``."""
    return text.top_k_terms_by(_dated_lines(spark, root), "day", k)


def term_line_index(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Inverted index from each term to the ascending ids of the lines containing it, written as
    a parquet table at ``table`` (a fresh folder by default): ``term, line_ids, doc_freq``."""
    out = table or scratch_path(spark, "term-line-index")
    text.term_index(_lines(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def line_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per corpus line, the ``k`` terms that set it apart most from the rest of the corpus:
    ``line_id, rank, term, tf, doc_freq, weight``."""
    return text.keywords(_lines(spark, root), k)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms, lines with at least one term, and pairs of both: ``terms, lines, occurrences``."""
    return text.vocabulary_size(_lines(spark, root))


def exact_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Groups of lines with identical term sets: ``first_line_id, n_lines, n_terms``."""
    return text.exact_duplicate_sets(_lines(spark, root))


# Oracle SQL (DuckDB dialect) stating what the corpus queries return, over the landing table
# registered as the view ``corpus_lines``. RE2's \s lacks vertical tab, so the term pattern
# names it (\x0B) explicitly.
CORPUS_LINES_SQL = "SELECT DISTINCT line_id, path, written_at, text FROM corpus_lines WHERE text IS NOT NULL"
WORD_SPLIT_SQL = r"""'[ \t\n\r\f*$&#/"''\\,.:;?!\[\](){}<>~_-]+'"""
TERM_SPLIT_SQL = r"""'[ \t\n\r\f\x0B*$&#/"'',.:;?!\[\](){}<>~_-]+'"""
CORPUS_TERMS_SQL = f"""
SELECT DISTINCT line_id, path, written_at, piece AS term FROM (
  SELECT line_id, path, written_at, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), {TERM_SPLIT_SQL})) AS piece
  FROM ({CORPUS_LINES_SQL}))
WHERE regexp_matches(piece, '^[a-z]')"""
CORPUS_WORDS_SQL = f"""
SELECT line_id, path, piece AS token FROM (
  SELECT line_id, path, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), {WORD_SPLIT_SQL})) AS piece
  FROM ({CORPUS_LINES_SQL}))
WHERE regexp_matches(piece, '^[a-z]')"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS doc_freq FROM ({CORPUS_TERMS_SQL}) GROUP BY term"""

TOP_K_TERMS_SQL = f"""
SELECT row_number() OVER (ORDER BY doc_freq DESC, term) AS rank, term, doc_freq
FROM ({DOCUMENT_FREQUENCY_SQL}) ORDER BY doc_freq DESC, term LIMIT 20"""

AVG_WORD_LENGTH_SQL = f"""
SELECT left(token, 1) AS initial, sum(length(token))::DOUBLE / count(*) AS avg_len
FROM ({CORPUS_WORDS_SQL}) GROUP BY 1"""

AVG_WORD_LENGTH_PER_FILE_SQL = f"""
SELECT path, left(token, 1) AS initial, sum(length(token))::DOUBLE / count(*) AS avg_len,
       count(*) AS words
FROM ({CORPUS_WORDS_SQL}) GROUP BY 1, 2"""

WORD_OCCURRENCE_COUNTS_SQL = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM ({CORPUS_WORDS_SQL}) GROUP BY 1"""

DISTINCT_TERMS_SQL = f"SELECT line_id, term FROM ({CORPUS_TERMS_SQL})"

TOP_K_TERMS_PER_FILE_SQL = f"""
SELECT path, rank, term, doc_freq FROM (
  SELECT path, term, count(*) AS doc_freq,
         row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, term) AS rank
  FROM ({CORPUS_TERMS_SQL}) GROUP BY path, term)
WHERE rank <= 10"""

WINDOWED_DOCUMENT_FREQUENCY_SQL = f"""
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, term, count(*) AS doc_freq
FROM ({CORPUS_TERMS_SQL}) GROUP BY 1, 2"""

DAILY_TOP_K_TERMS_SQL = f"""
SELECT day, rank, term, doc_freq FROM (
  SELECT day, term, doc_freq,
         row_number() OVER (PARTITION BY day ORDER BY doc_freq DESC, term) AS rank
  FROM ({WINDOWED_DOCUMENT_FREQUENCY_SQL}))
WHERE rank <= 10"""

TERM_LINE_INDEX_SQL = f"""
SELECT term, list(line_id ORDER BY line_id) AS line_ids, count(*) AS doc_freq
FROM ({CORPUS_TERMS_SQL}) GROUP BY term"""

LINE_KEYWORDS_SQL = f"""
WITH pieces AS (
  SELECT line_id, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), {TERM_SPLIT_SQL})) AS term
  FROM ({CORPUS_LINES_SQL})),
held AS (SELECT line_id, term, count(*) AS tf FROM pieces WHERE regexp_matches(term, '^[a-z]') GROUP BY ALL),
known AS (SELECT term, count(*) AS doc_freq FROM held GROUP BY term),
weighed AS (
  SELECT line_id, term, tf, doc_freq,
         round(tf * ln((SELECT count(DISTINCT line_id) FROM held) / doc_freq), 9) AS weight
  FROM held JOIN known USING (term))
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY weight DESC, term) AS rank, term, tf, doc_freq, weight
FROM weighed QUALIFY rank <= 5"""

VOCABULARY_SIZE_SQL = f"""
SELECT count(DISTINCT term) AS terms, count(DISTINCT line_id) AS lines, count(*) AS occurrences FROM ({CORPUS_TERMS_SQL})"""

EXACT_DUPLICATE_LINES_SQL = f"""
SELECT min(line_id) AS first_line_id, count(*) AS n_lines, any_value(n_terms) AS n_terms FROM (
  SELECT line_id, list(term ORDER BY term) AS terms, count(*)::INTEGER AS n_terms
  FROM ({CORPUS_TERMS_SQL}) GROUP BY line_id)
GROUP BY terms HAVING count(*) >= 2"""

READ_LINES_SQL = """
SELECT DISTINCT line_id, path, line_no, regexp_replace(text, '\\r$', '') AS text
FROM corpus_lines WHERE text IS NOT NULL"""

TOKENIZE_SQL = f"""
SELECT line_id, pos::INTEGER AS pos, token FROM (
  SELECT line_id, token, row_number() OVER (PARTITION BY line_id ORDER BY ord) AS pos FROM (
    SELECT line_id, piece AS token, ord FROM (
      SELECT line_id, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS ord FROM (
        SELECT line_id, regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), {WORD_SPLIT_SQL}) AS pieces
        FROM ({CORPUS_LINES_SQL})))
    WHERE regexp_matches(piece, '^[a-z]')))"""


def _line_terms(spark: SparkSession, root: str) -> DataFrame:
    return text.distinct_terms(_lines(spark, root))


def _error_budget(spark: SparkSession, root: str, eps: float) -> float:
    """``eps`` times the number of lines with at least one term."""
    lines = text.vocabulary_size(_lines(spark, root)).collect()[0]["lines"]
    return max(eps * lines, 1e-9)


def approx_document_frequency(spark: SparkSession, root: str, eps: float = 0.001) -> DataFrame:
    """Count-min estimate of the lines containing each term: ``term, est_doc_freq``; never below
    the true count, above it by at most ``eps`` times the number of lines with a term (99%)."""
    from tessera.operators import sketches

    budget = _error_budget(spark, root, eps)
    est = sketches.approx_frequency(_line_terms(spark, root), "term", budget, 0.01)
    return est.select("term", F.col("est").alias("est_doc_freq"))


def approx_top_k_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` terms in the most corpus lines, found in one pass with summaries of fixed size:
    ``rank, term, est_doc_freq``.

    Estimates are never too low. With up to 600 terms in the average line they are too high by less
    than one in a thousand lines.
    """
    from tessera.operators import sketches

    top = sketches.approx_top_k(_line_terms(spark, root), "term", k)
    return top.select("rank", "term", F.col("est").alias("est_doc_freq"))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct terms: ``approx_terms``."""
    from tessera.operators import sketches

    return sketches.approx_distinct(_line_terms(spark, root), "term").select(
        F.col("approx").alias("approx_terms")
    )

AVG_WORD_LENGTH_WORDS_SQL = f"""
SELECT left(token, 1) AS initial, sum(length(token))::DOUBLE / count(*) AS avg_len, count(*) AS words
FROM ({CORPUS_WORDS_SQL}) GROUP BY 1"""
