"""Benchmark decontamination: passages that documents share with test items, found by winnowing.

Of every ``SPAN`` consecutive words, the ``GRAM``-word sequence with the least hash is kept as a
fingerprint. Documents and items keep the same one from the same words, so every shared span of
``SPAN`` words leads to a common fingerprint. Common fingerprints are joined, and each hit is
extended word by word to both sides to see whether a whole window is shared. Items too short for a
window are one fingerprint themselves, looked up at every place of a text.

Documents' fingerprints are shuffled only if a bit table of fixed size says that an item may have
them too. Equal texts are searched once for all of them after that. A passage that a third of the
documents hold meets few item rows, so Spark can split its side of the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import bit_filter
from tessera.llm.word_scan import Words, filled, gram_hashes, scan, slices

SPAN = 13
GRAM = 5
#: Parts of a hundred of a document's words that must be shared for it to count as contaminated.
PERCENT = 5

FOUND = pa.schema(
    [
        ("id", pa.int64()),
        ("key", pa.int64()),
        ("n_words", pa.int64()),
        ("print", pa.int64()),
        ("start", pa.int64()),
        ("before", pa.list_(pa.int64())),
        ("words", pa.list_(pa.int64())),
        ("after", pa.list_(pa.int64())),
    ]
)
FOUND_SQL = "id long, key long, n_words long, print long, start long, before array<long>, words array<long>, after array<long>"


def fingerprints(words: Words, hashes: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(word positions, hashes) of the grams that are the least of some span of a single text."""
    grams = gram_hashes(hashes, gram)
    width = span - gram + 1
    n = len(grams) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), grams[:0]
    least = grams[:n].copy()
    for j in range(1, width):
        np.minimum(least, grams[j : j + n], out=least)
    # Spans that run on into the next text don't count.
    whole = np.ones(n, bool)
    for last in words.first[1:-1].tolist():
        whole[max(0, last - span + 1) : last] = False
    kept = np.zeros(len(grams), bool)
    for j in range(width):
        kept[j : j + n] |= whole & (grams[j : j + n] == least)
    at = np.flatnonzero(kept)
    return at, grams[at]


def _fingerprint_rows(texts: DataFrame, span: int, gram: int, short: list[int] | None, wanted: np.ndarray | None) -> DataFrame:
    """Of ``id, key, text``: a row for each text (``n_words``) and a row for each fingerprint, with
    up to ``span`` words around it. ``short``: lengths of short items to look up at every place;
    None for the items themselves."""

    def places(words, hashes):
        yield gram, *fingerprints(words, hashes, span, gram)
        if short is None:
            counts = words.counts
            for size in np.unique(counts[(counts > 0) & (counts < span)]).tolist():
                at = words.first[:-1][counts == size]
                yield size, at, gram_hashes(hashes, size)[at] ^ np.uint64(size)
            return
        last = np.repeat(words.first[1:], words.counts)
        for size in short:
            found = gram_hashes(hashes, size)
            at = np.flatnonzero(np.arange(len(found)) + size <= last[: len(found)])
            yield size, at, found[at] ^ np.uint64(size)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part.column("text"))
                hashes = words.hashes()
                yield filled(FOUND, id=part.column("id"), key=part.column("key"), n_words=words.counts)
                keys = np.asarray(part.column("key").fill_null(0))
                signed = hashes.view(np.int64)
                for size, at, prints in places(words, hashes):
                    if wanted is not None:
                        may = bit_filter.may_hold(wanted, prints)
                        at, prints = at[may], prints[may]
                    if not len(at):
                        continue
                    row = np.searchsorted(words.first, at, "right") - 1
                    first, last = words.first[row], words.first[row + 1]
                    bounds = zip(at.tolist(), first.tolist(), last.tolist(), strict=True)
                    around = [(signed[max(f, a - span) : a][::-1], signed[a : a + size], signed[a + size : min(e, a + size + span)]) for a, f, e in bounds]
                    before, body, after = zip(*around, strict=True)
                    yield filled(
                        FOUND, id=part.column("id").take(pa.array(row)), key=keys[row], print=prints.view(np.int64),
                        start=at - first, before=before, words=body, after=after,
                    )

    return texts.mapInArrow(run, FOUND_SQL)


def _shared(a: list[int], b: list[int]) -> int:
    """Length of the common beginning."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _extend(span: int):
    """Turn rows of a document's and an item's fingerprint into the shared spans they lie in."""

    def run(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["words"] != r["item_words"]:
                    continue
                left, right = _shared(r["before"], r["item_before"]), _shared(r["after"], r["item_after"])
                if left + len(r["words"]) + right >= min(span, r["item_n_words"]):
                    out.append((r["key"], r["start"] - left, r["start"] + len(r["words"]) + right, r["item_id"]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["key", "start", "stop", "item_id"])

    return run


def shared_spans(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """``docs`` has ``id, key, text``; ``items`` has ``item_id, text``. Equal keys mean equal texts.

    Returns (``id, key, n_words`` of every document row; ``key, start, stop, item_id`` of runs of
    words that a text shares with an item). A run holds ``span`` words at least, or the whole item
    if that is shorter; runs reach at most ``span`` words beyond the fingerprint that found them, so
    a long shared passage is covered by several.
    """
    items = items.select(F.col("item_id").cast("long").alias("id"), F.xxhash64("item_id", "text").alias("key"), "text")
    item_rows = _fingerprint_rows(items, span, gram, None, None).checkpoint()
    sizes = item_rows.where("print IS NULL").select("key", "n_words").distinct()
    item_prints = (
        item_rows.where("print IS NOT NULL")
        .drop("n_words")
        .join(sizes, "key")
        .select(
            "print", F.col("id").alias("item_id"), F.col("n_words").alias("item_n_words"),
            *[F.col(c).alias(f"item_{c}") for c in ("before", "words", "after")],
        )
        .distinct()
    )
    short = [r.n_words for r in sizes.where(F.col("n_words").between(1, span - 1)).select("n_words").distinct().collect()]
    wanted = bit_filter.build(item_prints, "print")
    found = _fingerprint_rows(docs, span, gram, sorted(short), wanted).checkpoint()
    prints = found.where("print IS NOT NULL").drop("id", "n_words").dropDuplicates(["key", "print", "start"])
    spans = prints.join(item_prints, "print").mapInArrow(_extend(span), "key long, start long, stop long, item_id long").distinct()
    return found.where("print IS NULL").select("id", "key", "n_words"), spans


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, percent: int = PERCENT) -> DataFrame:
    """``doc_id, key, n_words, n_hit, item_ids, contaminated``: one row per row of ``docs``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; ``key`` is ``xxhash64(text)``.
    ``n_hit`` counts the document's words inside a window of ``span`` words that an item has too (the
    whole item if it is shorter). A document is contaminated if they are ``percent`` in a hundred of
    its words or more. Texts that are null or without words have no hits. Items that are null or
    without words match nothing; a null ``item_id`` is left out of ``item_ids``. Repeated rows of
    either table change nothing for the others.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    rows, spans = shared_spans(keyed, items, span)
    spans = spans.checkpoint()
    before = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        spans.select("key", "start", "stop")
        .distinct()
        .withColumn("covered", F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))))
        .groupBy("key")
        .agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.col("covered"))).alias("n_hit"))
    )
    named = spans.select("key", F.col("item_id").cast("string").alias("item_id")).distinct()
    named = named.groupBy("key").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return (
        rows.join(hits.join(named, "key"), "key", "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})
        .select(
            F.col("id").alias("doc_id"), "key", "n_words", "n_hit", "item_ids",
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, span: int = SPAN, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that :func:`contamination` finds contaminated."""
    found = contamination(docs, items, span, percent).where("contaminated").select("key").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["key"], "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark: ``doc_id, n_words, n_hit, n_items,
    items_sha256`` (of the comma-joined item ids) ``, contaminated``."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
