"""A fixed-size bit table of hashed keys, built on the cluster and small enough to send to every task.

It only spares work: keys that are not in the table are surely absent, the others are checked
exactly later. However many keys go in, the table stays ``1 << log2_bits`` bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_scan import mix

LOG2_BITS = 23  # one megabyte


def build(keys: DataFrame, column: str, log2_bits: int = LOG2_BITS) -> np.ndarray:
    """Bit table of a long column; nulls count as 0. At most ``1 << log2_bits - 5`` rows are collected."""

    def words(batches):
        # Tasks merge their keys first, so few rows are left to shuffle.
        table = np.zeros(1 << log2_bits - 5, np.uint32)
        for batch in batches:
            place = _places(batch.column(0), log2_bits)
            np.bitwise_or.at(table, place >> 5, np.uint32(1) << (place & 31).astype(np.uint32))
        used = np.flatnonzero(table)
        for i in range(0, len(used), 1 << 16):
            part = used[i : i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(table[part].astype(np.int64))], ["word", "bits"])

    merged = (
        keys.select(F.col(column).cast("long"))
        .mapInArrow(words, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << log2_bits - 5, np.uint32)
    table[merged.column("word").to_numpy()] = merged.column("bits").to_numpy()
    return table


def _places(keys: pa.Array, log2_bits: int) -> np.ndarray:
    keys = np.asarray(keys.fill_null(0)) if isinstance(keys, pa.Array) else keys
    return (mix(keys.astype(np.uint64)) >> np.uint64(64 - log2_bits)).astype(np.int64)


def may_hold(table: np.ndarray, keys: pa.Array | np.ndarray) -> np.ndarray:
    """False where a key is surely not in the table."""
    place = _places(keys, int(len(table)).bit_length() + 4)
    return (table[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) > 0
