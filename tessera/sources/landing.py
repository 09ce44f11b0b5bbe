"""Landing tables: one row per raw line of a landed text file, before any parsing.

Each landing table has ``line_id, path, line_no, written_at, landed_at`` and one content column
(``text`` for the corpus, ``line`` for the others). Delivery is at least once, so a line may
arrive more than once; copies are identical in every column and share a ``line_id``. Every
reader here counts each ``line_id`` once.

Parsing is narrow (no shuffle) and happens before duplicates are removed, so the one shuffle that
removes them carries only the parsed columns a caller keeps (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import is_blank, to_finite_double, to_long

CORPUS = "corpus_lines"
LINKS = "link_lines"
WEIGHTED_LINKS = "weighted_link_lines"
SETS = "set_lines"

LANDING_TABLES = (CORPUS, LINKS, WEIGHTED_LINKS, SETS)
CONTENT_COLUMN = {CORPUS: "text", LINKS: "line", WEIGHTED_LINKS: "line", SETS: "line"}


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id`` (copies of a line are identical in every column)."""
    return df.dropDuplicates(["line_id"])


def _reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# ---------------------------------------------------------------- corpus


def read_lines(corpus: DataFrame) -> DataFrame:
    """One row per corpus ``line_id`` with non-null text: ``line_id, path, line_no, text``.

    One trailing CR is removed; all other characters, white space and case are kept, and empty or
    blank lines stay.
    """
    return once_per_line(
        corpus.where(F.col("text").isNotNull()).select(
            "line_id",
            "path",
            "line_no",
            F.regexp_replace("text", "\r\\z", "").alias("text"),
        )
    )


def corpus_text(corpus: DataFrame) -> DataFrame:
    """``line_id, text`` once per line, for the tokenizing operators (CR handling is irrelevant
    to them because CR always splits)."""
    return once_per_line(corpus.where(F.col("text").isNotNull()).select("line_id", "text"))


# ---------------------------------------------------------------- edges: src<TAB>dst


def parse_link_lines(links: DataFrame) -> DataFrame:
    """All link lines, parsed: landing columns plus ``src, dst, reason``.

    A line is an edge if, split on TAB, it has at least two fields and the first two, with spaces
    and CR around them removed, are decimal 64-bit integers; later fields are ignored. Otherwise
    ``reason`` is the first of ``null``, ``blank``, ``fields``, ``number`` that applies.
    """
    fields = F.split(F.col("line"), "\t", -1)
    src_text = F.expr("trim(BOTH ' \r' FROM split(line, '\t', -1)[0])")
    dst_text = F.expr("trim(BOTH ' \r' FROM try_element_at(split(line, '\t', -1), 2))")
    parsed = links.select(
        "line_id",
        "path",
        "line_no",
        "written_at",
        "landed_at",
        to_long(src_text).alias("src"),
        to_long(dst_text).alias("dst"),
        F.size(fields).alias("_n_fields"),
        "line",
    )
    reason = _reason(
        (F.col("line").isNull(), "null"),
        (is_blank(F.col("line")), "blank"),
        (F.col("_n_fields") < 2, "fields"),
        (F.col("src").isNull() | F.col("dst").isNull(), "number"),
    )
    return parsed.withColumn("reason", reason).drop("_n_fields", "line")


def read_edges(links: DataFrame) -> DataFrame:
    """Valid edges, one row per line: ``line_id, src, dst``."""
    return once_per_line(
        parse_link_lines(links).where(F.col("reason").isNull()).select("line_id", "src", "dst")
    )


def link_line_rejects(links: DataFrame) -> DataFrame:
    """Quarantine of link lines that are not edges: ``line_id, path, line_no, reason``."""
    return once_per_line(
        parse_link_lines(links)
        .where(F.col("reason").isNotNull())
        .select("line_id", "path", "line_no", "reason")
    )


# ---------------------------------------------------------------- weighted edges


# A field of a weighted edge line: a run of characters other than Java's white space (\s).
FIELD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def parse_weighted_link_lines(links: DataFrame) -> DataFrame:
    """All weighted link lines, parsed: landing columns plus ``edge_id, src, dst, weight, reason``.

    Fields are runs of non-white-space; at least four are needed: edge id (text), src and dst
    (decimal 64-bit integers) and a finite decimal weight. Later fields are ignored. Otherwise
    ``reason`` is the first of ``null``, ``blank``, ``fields``, ``number`` that applies.
    """
    fields = F.regexp_extract_all(F.col("line"), F.lit(FIELD_PATTERN), 0)
    parsed = links.select(
        "line_id",
        "path",
        "line_no",
        "written_at",
        "landed_at",
        "line",
        fields.alias("_f"),
    ).select(
        "*",
        F.try_element_at("_f", F.lit(1)).alias("edge_id"),
        to_long(F.try_element_at("_f", F.lit(2))).alias("src"),
        to_long(F.try_element_at("_f", F.lit(3))).alias("dst"),
        to_finite_double(F.try_element_at("_f", F.lit(4))).alias("weight"),
    )
    reason = _reason(
        (F.col("line").isNull(), "null"),
        (is_blank(F.col("line")), "blank"),
        (F.size("_f") < 4, "fields"),
        (F.col("src").isNull() | F.col("dst").isNull() | F.col("weight").isNull(), "number"),
    )
    return parsed.withColumn("reason", reason).drop("_f", "line")


def read_weighted_edges(links: DataFrame) -> DataFrame:
    """Valid weighted edges, one row per line: ``line_id, edge_id, src, dst, weight``."""
    return once_per_line(
        parse_weighted_link_lines(links)
        .where(F.col("reason").isNull())
        .select("line_id", "edge_id", "src", "dst", "weight")
    )


def weighted_link_line_rejects(links: DataFrame) -> DataFrame:
    """Quarantine of weighted link lines that are not edges: ``line_id, path, line_no, reason``."""
    return once_per_line(
        parse_weighted_link_lines(links)
        .where(F.col("reason").isNotNull())
        .select("line_id", "path", "line_no", "reason")
    )


# ---------------------------------------------------------------- set records: rid tok tok ...


def parse_set_lines(sets: DataFrame) -> DataFrame:
    """All set lines, parsed: landing columns plus ``rid, tokens, n, reason``.

    Fields are split on runs of U+0020 (leading and trailing ignored). The first is the record id,
    a decimal 64-bit integer; the rest are tokens kept byte for byte, each once, in order of first
    appearance. A record id alone gives an empty set. Otherwise ``reason`` is the first of
    ``null``, ``blank``, ``number`` that applies.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"^ +| +\z", ""), " +", -1)
    parsed = sets.select(
        "line_id", "path", "line_no", "written_at", "landed_at", "line", fields.alias("_f")
    ).select(
        "*",
        to_long(F.col("_f")[0]).alias("rid"),
        F.array_distinct(F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0)))).alias(
            "tokens"
        ),
    )
    reason = _reason(
        (F.col("line").isNull(), "null"),
        (is_blank(F.col("line")), "blank"),
        (F.col("rid").isNull(), "number"),
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("n", F.size("tokens"))
        .drop("_f", "line")
    )


def read_set_records(sets: DataFrame) -> DataFrame:
    """Valid set records, one row per line: ``line_id, rid, tokens, n``."""
    return once_per_line(
        parse_set_lines(sets)
        .where(F.col("reason").isNull())
        .select("line_id", "rid", "tokens", "n")
    )


def set_record_lines(sets: DataFrame) -> DataFrame:
    """Valid set records with their delivery columns, one row per line:
    ``line_id, rid, tokens, n, path, line_no, landed_at``."""
    return once_per_line(
        parse_set_lines(sets)
        .where(F.col("reason").isNull())
        .select("line_id", "rid", "tokens", "n", "path", "line_no", "landed_at")
    )


def set_line_rejects(sets: DataFrame) -> DataFrame:
    """Quarantine of set lines that are not records: ``line_id, path, line_no, reason``."""
    return once_per_line(
        parse_set_lines(sets)
        .where(F.col("reason").isNotNull())
        .select("line_id", "path", "line_no", "reason")
    )
