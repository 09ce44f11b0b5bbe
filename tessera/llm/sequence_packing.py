"""Packing tokenized documents into as few training sequences of fixed length as possible.

Only the number of pieces of each length matters for that, at most ``CAPACITY`` numbers whatever the
corpus holds. On this histogram the driver solves the configuration linear program: a configuration
is a set of lengths that fit into one sequence, and as few as possible must hold all pieces.
Multiplicative weights price the lengths, and a knapsack dynamic program finds the best configurations
for the prices. The fractional solution is rounded; the few pieces that remain are packed best-fit.
The pieces then look up their places by length and rank, spread over the cluster.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_encoder import word_encoder
from tessera.llm.word_scan import filled, slices

CAPACITY = 2048
CHOICES = 32  # lengths for which one pricing looks for a configuration
SOLUTIONS = 2  # times that the linear program is solved
SEPARATOR = 0

Plan = list[tuple[tuple[int, ...], int]]


def _best_values(values: np.ndarray) -> np.ndarray:
    """Unbounded knapsack: the greatest value of lengths that fit into each room. ``values`` is by length."""
    capacity = len(values) - 1
    best, backwards = np.zeros(capacity + 1), values[::-1]
    for room in range(1, capacity + 1):
        best[room] = max(best[room - 1], (best[:room] + backwards[capacity - room : capacity]).max())
    return best


def _configuration(best: np.ndarray, values: np.ndarray, first: int) -> Counter:
    """The most valuable configuration that holds the length ``first``."""
    held, room = Counter([first]), len(values) - 1 - first
    while room > 0 and best[room] > 0:
        totals = best[:room] + values[room:0:-1]
        rest = int(totals.argmax())
        if totals[rest] >= best[room] - 1e-9:
            held[room - rest] += 1
            room = rest
        else:
            room -= 1
    return held


def _fractional(counts: np.ndarray) -> dict[tuple[tuple[int, int], ...], float]:
    """Configurations and how often each is used, together covering the ``counts`` of every length.

    A length is priced by its size, and more if no two such pieces fit into one sequence, times a weight that
    falls as more of it is covered. Each pricing gives
    the best configurations that have no length in common, and covers at least one length for good.
    """
    sizes, covered, used = np.arange(len(counts)), np.zeros(len(counts)), defaultdict(float)
    prices = sizes + np.where(2 * sizes >= len(counts), len(counts) / 4, 0)
    wanted = counts > 0
    while wanted.any():
        share = np.divide(covered, counts, out=np.zeros(len(counts)), where=counts > 0)
        values = np.where(wanted, prices * np.exp(-share), 0.0)
        best = _best_values(values)
        taken: set[int] = set()
        for first in np.argsort(-np.where(wanted, best[::-1] + values, 0.0))[: min(CHOICES, wanted.sum())].tolist():
            held = _configuration(best, values, first)
            if taken.isdisjoint(held):
                taken |= set(held)
                times = min(counts[length] / n for length, n in held.items())
                for length, n in held.items():
                    covered[length] += n * times
                used[tuple(sorted(held.items(), reverse=True))] += times
        wanted = covered < counts * (1 - 1e-9)
    return used


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """``(lengths of one sequence, number of such sequences)`` that hold every piece exactly once.

    Configurations that leave no room are rounded up, as long as there are pieces for them. The program is
    solved again for the pieces left over, and what then remains is packed best-fit.
    """
    plan: Plan = [((capacity,), histogram[capacity])] if histogram.get(capacity) else []
    left = np.array([histogram.get(x, 0) if x < capacity else 0 for x in range(capacity + 1)], np.int64)
    for _ in range(SOLUTIONS):
        used = _fractional(left.astype(float))
        for held, times in sorted(used.items(), key=lambda x: (-x[1], x[0])):
            times = min([math.ceil(times - 1e-6), *(int(left[length]) // n for length, n in held)])
            if times and sum(length * n for length, n in held) == capacity:
                plan.append((tuple(length for length, n in held for _ in range(n)), times))
                for length, n in held:
                    left[length] -= n * times
    return plan + _best_fit({x: int(n) for x, n in enumerate(left) if n}, capacity)


def _best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that has room. Equal pieces and equally
    filled sequences move together, so the work doesn't grow with their number."""
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    by_room[capacity] = {}
    for length in sorted((x for x, n in histogram.items() if n), reverse=True):
        n = histogram[length]
        while n:
            room = next((r for r in sorted(by_room) if r >= length and by_room[r]), None)
            if room is None:
                each = min(n, capacity // length)
                sequences = n // each
                made = by_room[capacity - each * length]
                made[(length,) * each] = made.get((length,) * each, 0) + sequences
                n -= each * sequences
                continue
            held, sequences = by_room[room].popitem()
            each = min(n, room // length)
            moved = min(sequences, n // each)
            if sequences > moved:
                by_room[room][held] = sequences - moved
            grown = by_room[room - each * length]
            key = held + (length,) * each
            grown[key] = grown.get(key, 0) + moved
            n -= each * moved
    return [(held, n) for made in by_room.values() for held, n in made.items()]


PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "piece", "start", "length", "ids_crc32")])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every row of ``docs`` (``doc_id, text``).

    A document is its token ids and a separator. It is cut only if longer than ``capacity``.
    """

    def run(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(part.column("text"))
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), offsets, offsets[1:], strict=False):
                    data = ids[a:b].astype("<u4").tobytes() + SEPARATOR.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        held = data[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, zlib.crc32(held)))
                yield filled(PIECES, **dict(zip(PIECES.names, zip(*rows, strict=True), strict=True)))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, ", ".join(f"{n} long" for n in PIECES.names))


def _ranked(pieces: DataFrame) -> DataFrame:
    """``rank`` of each piece among those of its length, from 0. The pieces of one length are dealt
    over buckets, ranked there, and shifted by the sizes of the buckets before."""
    buckets = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    shift = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (
        pieces.withColumn("own", F.row_number().over(own) - 1)
        .join(shift, ["length", "bucket"])
        .withColumn("rank", F.col("own") + F.col("shift"))
        .drop("own", "shift", "bucket")
    )


def _slots(plan: Plan) -> dict[int, np.ndarray]:
    """Of each length, rows ``(first rank, pieces a sequence, first sequence, first offset)``."""
    slots, ranks, sequence = defaultdict(list), Counter(), 0
    for held, n in plan:
        offset = 0
        for length, each in sorted(Counter(held).items(), reverse=True):
            slots[length].append((ranks[length], each, sequence, offset))
            ranks[length] += each * n
            offset += each * length
        sequence += n
    return {length: np.array(rows, np.int64).T for length, rows in slots.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (of :func:`token_pieces`) with ``sequence_id`` and ``offset``, their place there.

    Sequences are numbered from 0 and filled from offset 0 without gaps. No pieces give no rows.
    """
    pieces = pieces.checkpoint()
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = _slots(pack_lengths(histogram, capacity))

    def place(batches):
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for size in np.unique(length).tolist():
                own = length == size
                first, each, first_sequence, first_offset = slots[size]
                at = np.searchsorted(first, rank[own], "right") - 1
                turn, inner = np.divmod(rank[own] - first[at], each[at])
                sequence[own], offset[own] = first_sequence[at] + turn, first_offset[at] + inner * size
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in PIECES.names), pa.array(sequence), pa.array(offset)], [*PIECES.names, "sequence_id", "offset"])

    columns = [*PIECES.names, "sequence_id", "offset"]
    return _ranked(pieces).mapInArrow(place, ", ".join(f"{n} long" for n in columns)).withColumn("piece", F.col("piece").cast("int"))


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens. ``tokenizer`` defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(spark.read.parquet(f"{root}/documents.parquet"), tokenizer))
