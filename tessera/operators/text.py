"""Corpus statistics over documents given as ``(id, text)`` rows.

The operators take any DataFrame with an id column and a text column; callers decide what a
document is (a landed corpus line, a row of a documents table). The id must already be unique:
landing readers remove repeated deliveries first.

Everything is built from ``split``/``filter``/``explode`` plus grouped aggregates, so the
tokenizing is pipelined inside whole-stage code and every aggregate is partial on the map side.
A term that is in a third of all lines costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as tok
from tessera.operators import skew
from tessera.operators.ranking import top_k, top_k_per_group


def tokenize(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """Word occurrences: ``id, pos, token``, ``pos`` 1-based among the document's kept words."""
    return docs.select(
        id_col, F.posexplode(tok.words(text_col)).alias("pos", "token")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def distinct_terms(docs: DataFrame, id_col: str = "line_id", text_col: str = "text", *keep: str) -> DataFrame:
    """One row per document and distinct term: ``id, [keep...], term``. No shuffle."""
    pieces = docs.select(id_col, *keep, F.explode(tok.term_pieces(text_col)).alias("term"))
    return pieces.where(tok.kept("term"))


def word_length_totals(docs: DataFrame, by: tuple[str, ...] = (), text_col: str = "text") -> DataFrame:
    """Per ``by`` and initial letter: total code-point length ``total`` and count ``words``."""
    occurrences = docs.select(*by, F.explode(tok.word_pieces(text_col)).alias("token")).where(tok.kept("token"))
    return occurrences.groupBy(*by, F.substring("token", 1, 1).alias("initial")).agg(
        F.sum(F.length("token")).alias("total"), F.count(F.lit(1)).alias("words")
    )


def avg_word_length(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Mean word length per initial letter over all occurrences: ``initial, avg_len``."""
    totals = word_length_totals(docs, text_col=text_col)
    return totals.select("initial", (F.col("total") / F.col("words")).alias("avg_len"))


def avg_word_length_by(docs: DataFrame, by: str, text_col: str = "text") -> DataFrame:
    """Mean word length per ``by`` value and initial: ``by, initial, avg_len, words``."""
    totals = word_length_totals(docs, (by,), text_col)
    return totals.select(
        by, "initial", (F.col("total") / F.col("words")).alias("avg_len"), "words"
    )


def word_occurrence_counts(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """Occurrences of each word (word tokenizer) and the documents that hold it: ``token, occurrences,
    lines``."""
    pieces = tok.word_pieces(text_col)
    # Each document gives its words, then its distinct words, so only totals by word are held and shuffled.
    listed = docs.select(F.posexplode(F.array(pieces, F.array_distinct(pieces))).alias("once", "pieces"))
    words = listed.select("once", F.explode("pieces").alias("token")).where(tok.kept("token"))
    return words.groupBy("token").agg(F.count_if(F.col("once") == 0).alias("occurrences"), F.count_if(F.col("once") == 1).alias("lines"))


def document_frequency(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """Documents containing each term: ``term, doc_freq``.

    Terms are made distinct inside each row, so counting rows per term counts documents.
    """
    per_doc = docs.select(F.explode(tok.term_pieces(text_col)).alias("term")).where(tok.kept("term"))
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def document_frequency_by(docs: DataFrame, by: str, text_col: str = "text") -> DataFrame:
    """Documents containing each term, per ``by`` value: ``by, term, doc_freq``."""
    per_doc = docs.select(by, F.explode(tok.term_pieces(text_col)).alias("term")).where(tok.kept("term"))
    return per_doc.groupBy(by, "term").agg(F.count(F.lit(1)).alias("doc_freq"))


def frequency_order() -> tuple:
    """Most documents first, then term ascending in byte order."""
    return (F.desc("doc_freq"), F.asc("term"))


def top_k_terms(docs: DataFrame, k: int = 20, text_col: str = "text") -> DataFrame:
    """The ``k`` terms in the most documents: ``rank, term, doc_freq``; ties go to the smaller term."""
    return top_k(document_frequency(docs, text_col=text_col), k, frequency_order())


def top_k_terms_by(docs: DataFrame, by: str, k: int = 10, text_col: str = "text") -> DataFrame:
    """Per ``by`` value, its ``k`` terms in the most documents: ``by, rank, term, doc_freq``."""
    return top_k_per_group(document_frequency_by(docs, by, text_col), k, (by,), frequency_order())


def term_counts(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """How often each document holds each of its terms: ``id, term, tf``.

    Terms are sorted and counted inside the row, so a task holds one document at a time.
    """
    ordered = docs.select(id_col, F.array_sort(tok.all_term_pieces(text_col)).alias("_terms"))
    new = lambda i: ~F.get("_terms", i).eqNullSafe(F.get("_terms", i - 1))
    starts = ordered.withColumn("_starts", F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), new))
    end = lambda i: F.coalesce(F.get("_starts", i + 1), F.size("_terms"))
    counted = F.transform("_starts", lambda at, i: F.struct(F.get("_terms", at).alias("term"), (end(i) - at).cast("long").alias("tf")))
    return starts.where(F.size("_terms") > 0).select(id_col, F.inline(counted)).where(tok.kept("term"))


def keywords(docs: DataFrame, k: int = 5, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """The ``k`` terms that set each document apart most: ``id, rank, term, tf, doc_freq, weight``.

    ``weight`` is the number of times the document holds the term, times the logarithm of how rare it is
    among documents with terms; ties go to the smaller term. A term in every document weighs 0 but may be
    kept. Documents without terms have no row. Frequent terms' rows are spread when they look up their counts.
    """
    occurring = term_counts(docs, id_col, text_col)
    frequency = document_frequency(docs, text_col=text_col).checkpoint()
    n = docs.where(F.exists(tok.all_term_pieces(text_col), tok.kept)).count()
    weight = F.round(F.col("tf") * F.log(F.lit(float(n)) / F.col("doc_freq")), 9)
    weighed = skew.lookup_join(occurring, frequency, "term", "doc_freq").withColumn("weight", weight)
    best = top_k_per_group(weighed, k, (id_col,), (F.desc("weight"), F.asc("term")))
    return best.select(id_col, "rank", "term", "tf", "doc_freq", "weight")


def term_index(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """Inverted index: ``term, <id>s`` (ascending), ``doc_freq``.

    The list of a term holds every document containing it, by definition; ids are 8 bytes each.
    """
    postings = distinct_terms(docs, id_col, text_col)
    return postings.groupBy("term").agg(
        F.sort_array(F.collect_list(id_col)).alias(f"{id_col}s"),
        F.count(F.lit(1)).alias("doc_freq"),
    )


def vocabulary_size(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct terms, documents with at least one term, and pairs of both, as one row: ``terms, lines,
    occurrences``. A document counts with its first term, so one pass gives all three."""
    terms = docs.select(F.posexplode(F.array_distinct(tok.terms(text_col))).alias("place", "term"))
    per_term = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("place") == 0).alias("first"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0).cast("long"))
    return per_term.agg(F.count(F.lit(1)).alias("terms"), total("first").alias("lines"), total("n").alias("occurrences"))


def term_sets(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """Each document's term set as a sorted array: ``id, terms, n_terms``; documents without
    terms are dropped."""
    sets = docs.select(id_col, F.array_sort(tok.distinct_terms(text_col)).alias("terms"))
    return sets.where(F.size("terms") > 0).withColumn("n_terms", F.size("terms"))


def exact_duplicate_sets(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """Groups of documents with identical term sets: ``first_<id>, n_lines, n_terms``.

    Grouping on the sorted set is a partial aggregate (min, count), so a set shared by millions
    of boilerplate lines costs one row per map task before the shuffle.
    """
    grouped = term_sets(docs, id_col, text_col).groupBy("terms").agg(
        F.min(id_col).alias(f"first_{id_col}"),
        F.count(F.lit(1)).alias("n_lines"),
        F.first("n_terms").alias("n_terms"),
    )
    return grouped.where(F.col("n_lines") >= 2).select(f"first_{id_col}", "n_lines", "n_terms")


def distinct_term_sets(docs: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """One row per distinct term set, represented by its smallest id: ``rid, tokens, n``."""
    grouped = term_sets(docs, id_col, text_col).groupBy("terms").agg(F.min(id_col).alias("rid"))
    return grouped.select("rid", F.col("terms").alias("tokens"), F.size("terms").alias("n"))
