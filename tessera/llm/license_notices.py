"""Short licence notices in texts, with a few typing errors allowed.

A notice of which at most ``e`` characters are wrong still holds one of any ``e + 1`` pieces of it
unchanged. The pieces are searched exactly, over many texts at once. Only around a piece that is
found does the ``regex`` library's bounded-error matching check the whole notice.

Texts are compared as lower-case words joined by one space, so punctuation and line breaks inside a
notice don't matter. Everything happens in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_scan import scan, slices


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    errors: int


#: Notices whose exact places are counted.
BASE = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
#: Notices that only add a label.
MORE = (
    Notice("bsd", "bsd license", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc", "creative commons attribution", 2),
    Notice("spdx", "spdx license identifier", 2),
)


def pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """(offset, bytes) of the ``errors + 1`` parts of the phrase."""
    phrase = notice.phrase.encode()
    cuts = [len(phrase) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def _pattern(notice: Notice) -> regex.Pattern:
    return regex.compile(rb"(?b)(?<![^ \n])(?:%s){e<=%d}(?![^ \n])" % (regex.escape(notice.phrase.encode(), literal_spaces=True), notice.errors))


def find_notices(texts: pa.Array, notices: tuple[Notice, ...]) -> tuple[np.ndarray, list[tuple[int, str, int, int, int]]]:
    """Word count of every text, and ``(row, label, first word, word after the last, errors)`` found."""
    # A space after each text keeps the words of neighbours apart.
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    words = scan(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), empty, space))
    size = words.end - words.start + 1
    start = np.cumsum(size) - size
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end + 1] -= 1  # the byte after a word stays, as its space
    joined = words.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    joined[start + size - 1] = ord(" ")
    last = words.first[1:][words.counts > 0] - 1
    joined[start[last] + size[last] - 1] = ord("\n")
    text = joined.tobytes()

    found = set()
    for notice in notices:
        phrase, n = notice.phrase.encode(), len(notice.phrase)
        pattern, inexact = _pattern(notice), set()
        for offset, piece in pieces(notice):
            for at in _places(text, piece):
                a = at - offset
                if text[max(a, 0) : a + n] == phrase and text[a - 1 : a] in (b"", b" ", b"\n") and text[a + n : a + n + 1] in b" \n":
                    found.add((a, a + n, notice.label, 0))
                else:
                    inexact.add(a)
        exact = {a for a, _, label, errors in found if label == notice.label and not errors}
        for a in sorted(inexact):
            if any(b in exact for b in range(a - notice.errors - n, a + n + notice.errors)):
                continue  # a piece of a notice that is already known
            # The whole words that the notice may reach into.
            low = max(0, a - notice.errors)
            if hit := pattern.search(text, low, min(len(text), a + n + notice.errors + 1)):
                found.add((hit.start(), hit.end(), notice.label, sum(hit.fuzzy_counts)))
    out = set()
    for a, b, label, errors in found:
        first, stop = int(np.searchsorted(start, a, "right")) - 1, int(np.searchsorted(start, b - 1, "right"))
        row = int(np.searchsorted(words.first, first, "right")) - 1
        if stop <= words.first[row + 1]:
            base = int(words.first[row])
            out.add((row, label, first - base, stop - base, errors))
    return words.counts, sorted(out)


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = BASE + MORE) -> DataFrame:
    """``doc_id, n_words, notices``: one row per row of ``docs`` (``doc_id, text``).

    ``notices`` lists ``label, first_word, end_word, errors, similarity`` by place; words count from 0
    and ``end_word`` is the word after the notice. Null texts and texts without words have none.
    """
    length = {n.label: len(n.phrase) for n in notices}
    kind = pa.list_(
        pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("errors", pa.int64()), ("similarity", pa.float64())])
    )

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                counts, found = find_notices(part.column("text"), notices)
                lists: list[list] = [[] for _ in range(part.num_rows)]
                for row, label, first, stop, errors in found:
                    lists[row].append((first, stop, label, errors))
                values = [
                    [dict(label=x, first_word=a, end_word=b, errors=e, similarity=1 - e / length[x]) for a, b, x, e in sorted(r)] for r in lists
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(values, kind)], ["doc_id", "n_words", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, notices array<struct<label string, first_word long, end_word long, errors long, similarity double>>",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: word count, number and first and last place of the exact
    base notices, their labels, the labels with errors allowed, and the best similarity."""
    base = F.filter("notices", lambda n: (n.errors == 0) & n.label.isin([n.label for n in BASE]))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found.getField("label"))), ",")
    return (
        license_notices(spark.read.parquet(f"{root}/documents.parquet"))
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(F.col("base.first_word")).alias("first_word"),
            F.array_max(F.col("base.first_word")).alias("last_word"),
            labels(F.col("base")).alias("base_labels"),
            labels(F.col("notices")).alias("labels"),
            F.coalesce(F.array_max(F.col("notices.similarity")), F.lit(0.0)).alias("score"),
        )
    )
