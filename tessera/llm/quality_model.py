"""Quality of whole texts: a generalised additive model with pairwise interactions.

A text is described by the measures in ``MEASURES``, such as how many of its words are distinct or how much
of it is signs. The model gives every measure a lookup table over its range, and a few pairs of measures a
table over both; a text's score is the sum of its entries. So each table can be read, and shows what
counts for or against a text.

The tables are learned by boosting in turns: every measure gets a shallow tree fitted to what the model
still gets wrong, scaled down and added to its table, then the next, round after round. Pairs that explain
most of what is left then learn the same way. This runs in numpy on the driver, from the measures of a
bounded sample of labelled documents. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.toxicity import held_out
from tessera.llm.word_scan import SPACED, mix, scan, slices

#: Labelled documents to train on, at most; those with the least hashes are taken.
SAMPLE = 20_000
BINS, COARSE = 32, 8  # entries of a measure's table, and along each side of a pair's
ROUNDS, PAIR_ROUNDS = 120, 40
PAIRS = 10
RATE = 0.1
DEPTH = 2
CALM = 5.0  # weight of the assumption that a leaf says nothing

MEASURES = (
    "words", "mean_word", "longest_word", "word_spread", "words_per_line", "capitals", "digits", "stops",
    "other_signs", "not_ascii", "distinct_words", "repeated_words", "repeated_pairs", "distinct_lines",
)

# Kinds of bytes: 0 others, 1 capitals, 2 digits, 3 signs of ordinary prose, 4 other signs, 5 outside ASCII
_KIND = np.zeros(256, np.int64)
_KIND[0x21:0x7F] = 4
_KIND[[*b".,;:?!'\"()-"]] = 3
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[0x80:] = 5

_LINE = np.ones(256, bool)
_LINE[[0x0A, 0x0D]] = False


def _distinct(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct hashes in each text."""
    keys = np.sort(text.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=texts)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` for each text (at most a million); null and empty texts have zeros."""
    n = len(texts)
    words, lines = scan(texts, SPACED, fold=False), scan(texts, _LINE, fold=False)
    owner = np.repeat(np.arange(n), words.counts)
    size, hashes = (words.end - words.start).astype(float), words.hashes()
    per = lambda values, of: np.bincount(of, values, minlength=n)
    count, line_count = np.maximum(words.counts, 1), np.maximum(lines.counts, 1)
    total = np.maximum(per(size, owner), 1)
    mean = per(size, owner) / count
    longest = np.zeros(n)
    np.maximum.at(longest, owner, size)
    sizes = np.diff(words.offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * 6, sizes) + _KIND[words.data], minlength=6 * n).reshape(n, 6) / total[:, None]
    together = owner[1:] == owner[:-1]
    again = together & (hashes[1:] == hashes[:-1])
    pairs = mix(hashes[1:] + np.uint64(3) * mix(hashes[:-1]))[together]
    pair_owner = owner[1:][together]
    columns = {
        "words": np.log1p(words.counts),
        "mean_word": mean,
        "longest_word": np.log1p(longest),
        "word_spread": np.sqrt(np.maximum(0, per(size * size, owner) / count - mean**2)),
        "words_per_line": np.log1p(words.counts / line_count),
        "capitals": kinds[:, 1],
        "digits": kinds[:, 2],
        "stops": kinds[:, 3],
        "other_signs": kinds[:, 4],
        "not_ascii": kinds[:, 5],
        "distinct_words": _distinct(owner, hashes, n) / count,
        "repeated_words": per(again.astype(float), owner[1:]) / count,
        "repeated_pairs": 1 - _distinct(pair_owner, pairs, n) / np.maximum(np.bincount(pair_owner, minlength=n), 1),
        "distinct_lines": _distinct(np.repeat(np.arange(n), lines.counts), lines.hashes(), n) / line_count,
    }
    return np.where(words.counts[:, None] > 0, np.stack([columns[m] for m in MEASURES], axis=1), 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Leaf values over a table with an axis for each measure: each cut goes where it explains most."""
    best = 0.0
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = gradient.sum(others), weight.sum(others)
        if len(g) > 1:
            below, light = np.cumsum(g)[:-1], np.cumsum(w)[:-1]
            gain = below**2 / (light + CALM) + (g.sum() - below) ** 2 / (w.sum() - light + CALM)
            if gain.max() > best:
                best, at, along = gain.max(), int(gain.argmax()) + 1, axis
    if not best:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + CALM))
    halves = zip(np.split(gradient, [at], along), np.split(weight, [at], along), strict=True)
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in halves], along)


class AdditiveModel:
    """Lookup tables; a text's log-odds are the sum of its entries in all of them."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        """Learn from the measures and the 0/1 label of each training text."""
        share = (good.sum() + 0.5) / (len(good) + 1)
        self.base = float(np.log(share / (1 - share)))
        steps = np.arange(1, BINS) / BINS
        self.cuts = [np.unique(np.quantile(column, steps)) if len(rows) else np.zeros(0) for column in rows.T]
        self.tables: dict[tuple[int, ...], np.ndarray] = {}
        if len(rows) and good.min() < good.max():
            self._learn(self._bins(rows), good)

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column, "left") for cuts, column in zip(self.cuts, rows.T, strict=True)], axis=1)

    @staticmethod
    def _places(of: tuple[int, ...], bins: np.ndarray) -> tuple[np.ndarray, ...]:
        return (bins[:, of[0]],) if len(of) == 1 else tuple(bins[:, m] * COARSE // BINS for m in of)

    def _learn(self, bins: np.ndarray, good: np.ndarray) -> None:
        odds = np.full(len(good), self.base)

        def left_over(of: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            """Summed gradient and weight of the log-loss for each entry of a table."""
            chance = 1 / (1 + np.exp(-odds))
            shape = (BINS,) if len(of) == 1 else (COARSE, COARSE)
            place = np.ravel_multi_index(self._places(of, bins), shape)
            return tuple(np.bincount(place, v, int(np.prod(shape))).reshape(shape) for v in (good - chance, chance * (1 - chance)))

        def boost(tables: list[tuple[int, ...]], rounds: int) -> None:
            for _, of in itertools.product(range(rounds), tables):
                step = RATE * shallow_tree(*left_over(of))
                self.tables[of] = self.tables.get(of, 0) + step
                odds[:] += step[self._places(of, bins)]

        boost([(m,) for m in range(bins.shape[1])], ROUNDS)
        explained = {}
        for pair in itertools.combinations(range(bins.shape[1]), 2):
            gradient, weight = left_over(pair)
            explained[pair] = (gradient * shallow_tree(gradient, weight)).sum()
        boost(sorted(explained, key=explained.get, reverse=True)[:PAIRS], PAIR_ROUNDS)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of a good text for each row of measures."""
        bins, odds = self._bins(rows), np.full(len(rows), self.base)
        for of, table in self.tables.items():
            odds += table[self._places(of, bins)]
        return 1 / (1 + np.exp(-odds))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Train on ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality`` 0/1) covers, at most ``sample``.

    A document with several labels is good if most say so; null labels and ids are ignored. With labels of
    one kind or none, all texts get the same score.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(list(measures(part.column("text"))))], ["good", "row"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    # Rows come in any order; sorted, they give the same model again.
    rows = np.array(sorted((g, *r) for g, r in zip(*found.mapInArrow(run, "good int, row array<double>").toArrow().to_pydict().values(), strict=True)))
    rows = rows.reshape(-1, 1 + len(MEASURES))
    return AdditiveModel(rows[:, 1:], rows[:, 0])


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` (0 to 1) from its column ``text``, in place of any such column.
    A text that is null or has no words scores as one whose measures are all zero."""
    kept = docs.drop("quality_score")
    place = kept.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, some 20 kB

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                scores = sent.value.scores(measures(part.column(place)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "quality_score"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("quality_score", DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    scores = quality_scores(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
