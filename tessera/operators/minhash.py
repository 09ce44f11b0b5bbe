"""Approximate Jaccard self-join by MinHash locality-sensitive hashing (Broder 1997; Indyk and
Motwani 1998), with every candidate pair verified exactly, so no false pair is returned.

Each record gets ``bands * rows`` MinHash values (the least hash of its tokens under each of that many
hash functions). Records sharing all ``rows`` values of some band become candidates. A pair with
similarity ``s`` is missed with probability ``(1 - s**rows) ** bands``; ``bands`` is chosen so that this is
at most ``miss`` at ``s = t``.

Short records that share frequent tokens often agree in a band without being similar. So candidates are
compared by size and signature where they meet, before they are shuffled and their tokens fetched.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.operators import similarity, skew


def lsh_shape(t: float, miss: float = 0.001) -> tuple[int, int]:
    """``(bands, rows)`` so that a pair at similarity ``t`` is missed with probability <= ``miss``."""
    rows = 5 if t >= 0.7 else 3 if t >= 0.5 else 2 if t >= 0.3 else 1
    hit = t**rows
    bands = math.ceil(math.log(miss) / math.log(1.0 - hit)) if hit < 1 else 1
    return bands, rows


def _mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers in which every bit depends on all others (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def with_buckets(records: DataFrame, bands: int, rows: int) -> DataFrame:
    """``records``, none of them without tokens, with ``buckets``: for each band a hash of its ``rows`` MinHash values."""
    hashed = records.withColumn("buckets", F.transform("tokens", lambda token: F.xxhash64(token)))
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = batch.column("buckets")
            hashes, sizes = tokens.flatten().to_numpy().view(np.uint64), tokens.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            buckets = np.empty((len(sizes), bands), np.uint64)
            for band in range(bands):
                bucket = np.full(len(sizes), band, np.uint64)
                for seed in seeds[band]:
                    bucket = _mixed(bucket ^ np.minimum.reduceat(_mixed(hashes ^ seed), starts))
                buckets[:, band] = bucket
            ends = np.arange(0, buckets.size + 1, bands, dtype=np.int32)
            found = pa.ListArray.from_arrays(ends, buckets.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=batch.schema.names)

    return hashed.mapInArrow(run, StructType([*records.schema, StructField("buckets", ArrayType(LongType()))]))


def minhash_candidates(records: DataFrame, t: float, miss: float = 0.001) -> DataFrame:
    """Pairs of records that agree in a band and may have Jaccard ``t`` by their sizes and signatures:
    ``rid1, rid2``, once for each such band."""
    t_dec = similarity.threshold(t)
    near = similarity.size_filter(F.col("n1"), F.col("n2"), t_dec) & similarity.signature_filter(t_dec)
    kept = ["rid", "n", *similarity.SIGNATURE]
    signed = similarity.signed(records).select("tokens", *kept)
    banded = with_buckets(signed, *lsh_shape(float(t_dec), miss)).select(*kept, "buckets").checkpoint()
    rows = banded.select(*kept, F.explode("buckets").alias("bucket"))
    return skew.self_pairs(rows, key="bucket", id_col="rid", keep=kept[1:], condition=near).select("rid1", "rid2")


def minhash_jaccard_join(records: DataFrame, t: float = 0.8, miss: float = 0.001) -> DataFrame:
    """Pairs with Jaccard at least ``t`` found through MinHash bands: ``rid1, rid2, sim``.

    Every returned pair is exact (scored on the full sets). ``t`` must be over 0.
    """
    t_dec = similarity.threshold(t)
    records = similarity.records_of(records).where(F.col("n") >= 1)
    if t_dec <= 0:
        raise ValueError("t must be over 0; pairs without a common token can't be found by MinHash")
    return similarity.verify_jaccard(minhash_candidates(records, t, miss).distinct(), records, t_dec)
