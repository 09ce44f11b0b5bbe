"""Exact Jaccard self-joins of set records, with the prefix and size filters.

Records are ``rid, tokens`` (tokens distinct). Two sets with Jaccard similarity at least ``t``
share at least one token among the first ``p = n - ceil(t * n) + 1`` of each, once all sets list
their tokens in one common order; so the theta join becomes an equi-join on prefix tokens
(Chaudhuri et al., ICDE 2006). Ordering tokens rarest first keeps the prefix groups small
(Vernica et al., SIGMOD 2010), and the size filter ``min(n1, n2) >= t * max(n1, n2)`` removes
pairs that cannot reach ``t`` (Bayardo et al., WWW 2007). Each surviving pair is scored once.

Thresholds are exact: ``t`` is taken as the fraction ``num / den`` it was written as, and
``ceil(t * n)`` and every ``>= t`` test are integer arithmetic on 64-bit longs, so ``t = 0.28``
with ``n = 25`` gives 7, pairs exactly at ``t`` are kept, and the tests stay in generated code
(no arbitrary-precision decimals per row pair). ``sim`` itself is the double ``o / (n1 + n2 - o)``.

Stages, each a plain DataFrame:
``token_frequency`` -> ``rank_tokens`` / ``order_by_frequency`` -> ``prefix_tokens`` ->
``candidate_pairs`` -> ``dedupe_pairs`` -> ``verify_jaccard``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import skew


def threshold(t: float | str | Decimal) -> Decimal:
    """Validate ``t`` (0 <= t <= 1) and return it as the exact decimal it was written as."""
    value = Decimal(str(t))
    if not (Decimal(0) <= value <= Decimal(1)):
        raise ValueError(f"Jaccard threshold must lie in [0, 1], got {t}")
    return value


def _ratio(t: Decimal) -> tuple[Column, Column]:
    """``t`` as an exact fraction ``(num, den)`` of long literals."""
    frac = Fraction(t)
    return F.lit(frac.numerator).cast("long"), F.lit(frac.denominator).cast("long")


def records_of(sets: DataFrame, rid: str = "rid", tokens: str = "tokens") -> DataFrame:
    """Normalize a set table to ``rid, tokens, n`` with tokens distinct (first appearance kept)."""
    return sets.select(
        F.col(rid).alias("rid"), F.array_distinct(tokens).alias("tokens")
    ).withColumn("n", F.size("tokens"))


# ---------------------------------------------------------------- token order


def token_frequency(records: DataFrame) -> DataFrame:
    """Records containing each token: ``token, freq`` (a partial aggregate per token)."""
    return (
        records.select(F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def rank_tokens(freqs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Zero-based global rank of each token by ``freq`` then ``token``: ``token, freq, rank``.

    A global row number without one task: range-partition on the order, number rows inside each
    sorted partition, and add the row count of all earlier partitions. The partitioned, numbered
    table is checkpointed so the counts and the numbers see the same partitions (range bounds
    come from a sample and would differ if recomputed). The offsets table has one row per
    partition.
    """
    spark = freqs.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        freqs.select("token", "freq")
        .repartitionByRange(n_parts, "freq", "token")
        .sortWithinPartitions("freq", "token")
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    local = numbered.select(
        "token",
        "freq",
        F.shiftright("_mid", 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
    )
    offsets = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.select("token", "freq", (F.col("_offset") + F.col("_row")).alias("rank"))


def order_by_frequency(records: DataFrame, freqs: DataFrame) -> DataFrame:
    """Rewrite each record rarest token first (``freq`` then ``token``): ``rid, tokens, n``.

    The token lookup splits the hottest tokens off into a broadcast of bounded size. Records with
    no tokens keep an empty list.
    """
    exploded = records.select("rid", F.explode(F.array_distinct("tokens")).alias("token"))
    with_freq = skew.lookup_join(exploded, freqs.select("token", "freq"), "token", "freq")
    ordered = with_freq.groupBy("rid").agg(
        F.sort_array(F.collect_list(F.struct("freq", "token"))).alias("_ft")
    )
    ordered = ordered.select("rid", F.col("_ft.token").alias("tokens"))
    empty = records.where(F.size("tokens") == 0).select(
        "rid", F.array().cast("array<string>").alias("tokens")
    )
    return ordered.unionByName(empty).withColumn("n", F.size("tokens"))


# ---------------------------------------------------------------- prefix filter


def prefix_length(n: str, t: Decimal) -> Column:
    """``min(n, n - ceil(t * n) + 1)`` for the integer column named ``n``, in exact integer
    arithmetic: ``ceil(num * n / den)`` is ``(num * n + den - 1) div den``."""
    frac = Fraction(t)
    num, den = frac.numerator, frac.denominator
    return F.expr(f"CAST(least({n}, {n} - ({num} * CAST({n} AS BIGINT) + {den} - 1) div {den} + 1) AS INT)")


def prefix_tokens(ordered: DataFrame, t: float | str | Decimal = 0.8, keep: Sequence[str] = (), whole: bool = False) -> DataFrame:
    """Inverted index of the leading tokens of each ordered record: ``rid, n, pos, token``, the columns
    ``keep`` and, with ``whole``, the record's leading tokens ``before`` and ``after`` this one."""
    t = threshold(t)
    nonempty = ordered.where(F.col("n") >= 1)
    prefix = F.slice("tokens", 1, prefix_length("n", t))
    rows = nonempty.select("rid", "n", *keep, prefix.alias("_prefix"), F.posexplode(prefix).alias("pos", "token"))
    around = [F.slice("_prefix", F.lit(1), F.col("pos")).alias("before"), F.slice("_prefix", F.col("pos") + 2, F.size("_prefix")).alias("after")]
    return rows.select(
        "rid", F.col("n").cast("int").alias("n"), (F.col("pos") + 1).cast("int").alias("pos"), "token", *keep, *(around if whole else [])
    )


def size_filter(n1: Column, n2: Column, t: Decimal) -> Column:
    """``min(n1, n2) / max(n1, n2) >= t`` without division, exactly."""
    num, den = _ratio(t)
    return den * F.least(n1, n2) >= num * F.greatest(n1, n2)


def positional_filter(pos1: Column, n1: Column, pos2: Column, n2: Column, t: Decimal, met: Column | int = 1) -> Column:
    """Overlap bound from the positions of a shared token (Xiao et al., WWW 2008).

    If the first common token of two ordered sets sits at ``pos1`` and ``pos2``, their overlap is
    at most ``1 + min(n1 - pos1, n2 - pos2)``, and Jaccard ``>= t`` needs an overlap of at least
    ``t / (1 + t) * (n1 + n2)``. The first common token is in both prefixes of any qualifying
    pair, so keeping a candidate row when its bound suffices never loses a pair. The same holds for
    the last of the first ``met`` common tokens.
    """
    num, den = _ratio(t)
    bound = met + F.least(n1 - pos1, n2 - pos2)
    return (den + num) * bound >= num * (n1 + n2)


def candidate_pairs(prefixes: DataFrame, t: float | str | Decimal = 0.8) -> DataFrame:
    """Pairs sharing a prefix token and passing the size filter: ``rid1, rid2, token``, one row
    per shared prefix token. Hot prefix tokens are split into blocks.

    If the prefixes carry signatures (:func:`signed`), pairs whose signatures differ too much for ``t`` are left
    out. If they carry the tokens around each one, a row also tells whether its token is the ``first`` that the
    prefixes share and how many they share from it on, ``shared``.
    """
    t = threshold(t)
    condition = size_filter(F.col("n1"), F.col("n2"), t)
    keep = [c for c in ("n", *SIGNATURE, "before", "after") if c in prefixes.columns]
    if SIGNATURE[0] in keep:
        condition = condition & signature_filter(t)
    pairs = skew.self_pairs(prefixes.select("token", "rid", *keep), key="token", id_col="rid", keep=keep, condition=condition)
    if "before" not in keep:
        return pairs.select("rid1", "rid2", "token")
    first = (F.size("before1") == 0) | (F.size("before2") == 0) | ~F.arrays_overlap("before1", "before2")
    shared = F.size(F.array_intersect("after1", "after2")).cast("long") + 1
    return pairs.select("rid1", "rid2", "token", first.alias("first"), shared.alias("shared"))


def dedupe_pairs(pairs: DataFrame) -> DataFrame:
    """One row per candidate pair: ``rid1, rid2, shared`` (number of shared prefix tokens).

    Candidates that know their ``first`` token are kept there and not shuffled: there can be far more of
    them than records.
    """
    if "first" in pairs.columns:
        return pairs.where("first").select("rid1", "rid2", "shared")
    return pairs.groupBy("rid1", "rid2").agg(F.count(F.lit(1)).alias("shared"))


def score_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Overlap and union sizes of each pair: ``rid1, rid2, o, u, sim``."""
    left = records.select(F.col("rid").alias("rid1"), F.col("tokens").alias("t1"), F.col("n").alias("n1"))
    right = records.select(F.col("rid").alias("rid2"), F.col("tokens").alias("t2"), F.col("n").alias("n2"))
    scored = (
        pairs.select("rid1", "rid2")
        .join(left, "rid1")
        .join(right, "rid2")
        .withColumn("o", F.size(F.array_intersect("t1", "t2")))
        .withColumn("u", F.col("n1") + F.col("n2") - F.col("o"))
    )
    return scored.select(
        "rid1", "rid2", "o", "u", (F.col("o").cast("double") / F.col("u")).alias("sim")
    )


def at_least(o: Column, u: Column, t: Decimal) -> Column:
    """``o / u >= t`` exactly (``u > 0``)."""
    num, den = _ratio(t)
    return den * o >= num * u


def verify_jaccard(pairs: DataFrame, records: DataFrame, t: float | str | Decimal = 0.8) -> DataFrame:
    """Score distinct candidate pairs and keep ``sim >= t``: ``rid1, rid2, sim``."""
    t = threshold(t)
    scored = score_pairs(pairs, records)
    return scored.where((F.col("o") > 0) & at_least(F.col("o"), F.col("u"), t)).select(
        "rid1", "rid2", "sim"
    )


SIGNATURE_WORDS = 4  # 64 bits each
SIGNATURE = tuple(f"s{i}" for i in range(SIGNATURE_WORDS))
LONG_SET = 200  # tokens; above, unlike sets can differ in too few of 256 bits to be told apart
LONG_SIGNATURE = tuple(f"l{i}" for i in range(16))  # 0 for shorter sets


def _signature(i: int, words: int = SIGNATURE_WORDS) -> Column:
    """Word ``i`` of a record's signature of ``words`` words: every token flips the bit that its hash names."""
    bit = lambda token: F.pmod(F.xxhash64(token), F.lit(64 * words))
    flip = lambda token: F.when(F.floor(bit(token) / 64) == i, F.expr("1L")).otherwise(F.expr("0L"))
    return F.aggregate(
        "tokens", F.lit(0).cast("long"), lambda word, token: word.bitwiseXOR(F.call_function("shiftleft", flip(token), F.pmod(bit(token), F.lit(64)).cast("int")))
    )


def signed(records: DataFrame) -> DataFrame:
    """``records`` with their signatures, one column for each word."""
    words = {word: _signature(i) for i, word in enumerate(SIGNATURE)}
    more = {word: F.when(F.col("n") > LONG_SET, _signature(i, len(LONG_SIGNATURE))).otherwise(F.lit(0).cast("long")) for i, word in enumerate(LONG_SIGNATURE)}
    return records.withColumns(words | more)


def signature_filter(t: Decimal, words: Sequence[str] = SIGNATURE) -> Column:
    """Whether two signatures are alike enough for Jaccard ``t``.

    Common tokens flip the same bits, so signatures differ in at most as many bits as the sets differ in
    tokens. That bounds the overlap from above; no qualifying pair is lost, whatever the sets' sizes.
    """
    return _few_differ(sum((F.bit_count(F.col(f"{word}1").bitwiseXOR(F.col(f"{word}2"))) for word in words), F.lit(0)), t)


def _few_differ(differ: Column, t: Decimal) -> Column:
    """Whether sets of ``n1`` and ``n2`` tokens that differ in at least ``differ`` tokens may have Jaccard ``t``."""
    num, den = _ratio(t)
    sizes = F.col("n1") + F.col("n2")
    return (den + num) * (sizes - differ) >= F.lit(2) * num * sizes


def copied_sets(records: DataFrame) -> DataFrame:
    """``rid, first_rid, n`` of the records whose set of tokens others hold too, listed in the same order;
    ``first_rid`` is the smallest of them. A set that very many records hold is looked up without gathering them."""
    keyed = records.where(F.col("n") >= 1).select("rid", "n", F.sha2(F.to_json("tokens"), 256).alias("key"))
    sets = keyed.groupBy("key").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("copies"))
    return skew.lookup_join(keyed, sets.where("copies > 1"), "key", "copies").select("rid", "first_rid", "n")


COUPLED_SET = 64  # tokens of the largest sets that meet on couples of tokens
COUPLED_PREFIX = 34  # tokens of the longest prefix whose couples are listed; at most 561


def _few_or_many(m: str, t: Decimal) -> tuple[str, str]:
    """Conditions on ``m``, the tokens of a pair's larger set: the pair may share only one token; its prefixes
    are too long to list their couples. The first holds up to some ``m``, the second from some ``m`` on.

    Single tokens are left to few records: how many meet on one grows with the square of the records."""
    frac = Fraction(t)
    shared = f"(({frac.numerator} * CAST({m} AS BIGINT) + {frac.denominator} - 1) div {frac.denominator})"
    return f"({shared} < 2)", f"({m} > {COUPLED_SET} OR {m} - {shared} + 2 > {COUPLED_PREFIX})"


def meeting_keys(ordered: DataFrame, t: Decimal, keep: Sequence[str] = ()) -> DataFrame:
    """Keys on which similar sets meet: ``rid, n, <keep>, key, pos, met``.

    Sets that share at least two tokens share two among the first ``n - ceil(t * n) + 2`` of each. With a couple of
    tokens as the key, far fewer other sets meet than on one token, also when records multiply and tokens do not.
    ``met`` is 2 for such keys and 1 for single tokens, which serve pairs that may share only one token or have long
    prefixes; the larger set of a pair decides. ``pos`` is the place of the key's last token.
    """
    frac = Fraction(t)
    largest = f"(CAST(n AS BIGINT) * {frac.denominator} div {frac.numerator})" if frac else "n"
    few, many = _few_or_many("n", t)[0], _few_or_many(largest, t)[1]
    single = F.expr(f"{few} OR {many}") if frac else F.lit(True)
    coupled = F.expr(f"NOT {_few_or_many(largest, t)[0]} AND NOT {_few_or_many('n', t)[1]}") if frac else F.lit(False)
    kept = ["rid", "n", *keep]
    hashed = lambda length: F.transform(F.slice("tokens", 1, length), lambda token: F.xxhash64(token))
    ones = ordered.where(single).select(*kept, hashed(prefix_length("n", t)).alias("_h"))
    ones = ones.select(*kept, F.posexplode("_h").alias("pos", "key")).select(*kept, "key", (F.col("pos") + 1).alias("pos"), F.lit(1).alias("met"))
    twos = ordered.where(coupled).select(*kept, hashed(prefix_length("n", t) + 1).alias("_h"))
    twos = twos.select(*kept, "_h", F.posexplode("_h").alias("pos", "_last"))
    twos = twos.select(*kept, (F.col("pos") + 1).alias("pos"), "_last", F.explode(F.slice("_h", F.lit(1), F.col("pos"))).alias("_first"))
    return ones.unionByName(twos.select(*kept, F.xxhash64("_first", "_last").alias("key"), "pos", F.lit(2).alias("met")))


def similar_sets(ordered: DataFrame, t: float | str | Decimal, changed: str | None = None) -> DataFrame:
    """Pairs of records with similarity at least ``t``: ``rid1, rid2, o, u, sim``.

    ``ordered`` lists the tokens of all records in one common order; the rarer the first ones, the fewer
    candidates. Rows that meet carry sizes, places and signatures, but no tokens; those are fetched once for
    each distinct candidate that passes all filters. Only pairs with a record for which the column ``changed``
    is true are returned, if one is named.
    """
    t = threshold(t)
    keep = [*SIGNATURE, "long", *([changed] if changed else [])]
    sets = signed(ordered.where(F.col("n") >= 1).withColumn("n", F.col("n").cast("int")))
    # One column, empty for most records: with one for each word, the join's code gets too large for the JVM to compile.
    sets = sets.withColumn("long", F.when(F.col("n") > LONG_SET, F.array(*LONG_SIGNATURE)))
    bits = F.zip_with("long1", "long2", lambda word1, word2: F.bit_count(word1.bitwiseXOR(word2)))
    few, many = _few_or_many("greatest(n1, n2)", t)
    near = size_filter(F.col("n1"), F.col("n2"), t) & signature_filter(t)
    near = near & ((F.least("n1", "n2") <= LONG_SET) | _few_differ(F.aggregate(bits, F.lit(0), lambda x, y: x + y), t))
    # No test that both rows have the same ``met``: it would become a join key, and all rows would be shuffled again.
    # Both sides use the same columns, so that one shuffle serves both.
    met = F.greatest("met1", "met2")
    near = near & positional_filter(F.col("pos1"), F.col("n1"), F.col("pos2"), F.col("n2"), t, met)
    near = near & ((met == 1) == F.expr(f"{few} OR {many}"))
    if changed:
        near = near & (F.col(f"{changed}1") | F.col(f"{changed}2"))
    pairs = skew.self_pairs(meeting_keys(sets, t, keep), key="key", id_col="rid", keep=("n", "pos", "met", *keep), condition=near)
    scored = score_pairs(pairs.select("rid1", "rid2").distinct(), ordered)
    return scored.where((F.col("o") > 0) & at_least(F.col("o"), F.col("u"), t))


def distinct_set_pairs(ordered: DataFrame, t: float | str | Decimal) -> tuple[DataFrame, DataFrame]:
    """(pairs between different sets as in :func:`similar_sets`, :func:`copied_sets`).

    Each set is compared once, by its record with the smallest id. Together the two tables connect all
    similar records without listing the pairs among copies.
    """
    copies = copied_sets(ordered).checkpoint()
    others = copies.where("rid <> first_rid").select("rid")
    return similar_sets(ordered.join(others, "rid", "left_anti"), t), copies


def join_ordered(ordered: DataFrame, t: float | str | Decimal = 0.8, with_sizes: bool = False) -> DataFrame:
    """Exact Jaccard self-join of records whose tokens are in one common order, best rarest first:
    ``rid1, rid2, sim`` with ``rid1 < rid2``, and with ``with_sizes`` also overlap ``o`` and union ``u``."""
    between, copies = distinct_set_pairs(ordered, t)
    for end in ("rid1", "rid2"):
        copy = copies.select(F.col("first_rid").alias(end), F.col("rid").alias("_copy"))
        between = between.join(copy, end, "left").withColumn(end, F.coalesce("_copy", end)).drop("_copy")
    among = skew.self_pairs(copies, key="first_rid", id_col="rid", keep=("n",))
    among = among.select("rid1", "rid2", F.col("n1").alias("o"), F.col("n1").alias("u"), F.lit(1.0).alias("sim"))
    columns = [F.least("rid1", "rid2").alias("rid1"), F.greatest("rid1", "rid2").alias("rid2"), "sim", *(["o", "u"] if with_sizes else [])]
    return between.select(*columns).unionByName(among.select(*columns))


def jaccard_join(records: DataFrame, t: float | str | Decimal = 0.8, with_sizes: bool = False) -> DataFrame:
    """Exact Jaccard self-join of records in any token order: ``rid1, rid2, sim``.

    Tokens are first ordered rarest first, which keeps prefix groups small. They are compared by 64-bit hashes.
    """
    threshold(t)
    return join_ordered(hashed_records(records), t, with_sizes)


ORDERED_TOKENS = 1 << 18  # most frequent tokens, whose counts are sent to every task to order records by (4 MB)


def hashed_records(records: DataFrame) -> DataFrame:
    """Records with hashes for tokens, rarest first: ``rid, tokens, n``.

    The records are read once and stored as hashes. Each is ordered where it lies, so no row stands for a token of a
    record. Tokens beyond the ``ORDERED_TOKENS`` most frequent come first, by hash. Rows that repeat a ``rid`` are one record.
    """
    tokens = F.array_distinct(F.transform(F.array_compact("tokens"), lambda token: F.xxhash64(token)))
    hashed = records.select("rid", tokens.alias("tokens")).where(F.size("tokens") > 0).checkpoint()
    if not hashed.groupBy("rid").count().where("count > 1").isEmpty():
        hashed = hashed.groupBy("rid").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens")).checkpoint()
    top = hottest_tokens(hashed)
    common, freq = (top.column(name).to_numpy() for name in ("token", "freq"))
    by_token = np.argsort(common)
    common, freq = common[by_token], freq[by_token]

    def run(batches):
        for batch in batches:
            sets = batch.column("tokens")
            found, sizes = sets.flatten().to_numpy(), sets.value_lengths().to_numpy()
            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
            held = np.where(common[at] == found, freq[at], 0)
            order = np.lexsort((found, held, np.repeat(np.arange(len(sizes)), sizes)))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("rid"), pa.ListArray.from_arrays(ends, found[order])], ["rid", "tokens"])

    return hashed.mapInArrow(run, hashed.schema).withColumn("n", F.size("tokens"))


def hottest_tokens(records: DataFrame) -> pa.Table:
    """``token, freq`` of the ``ORDERED_TOKENS`` tokens that most records hold."""
    return skew.hottest_keys(token_frequency(records), "token", "freq", ORDERED_TOKENS).toArrow()


def ordered_records(records: DataFrame) -> DataFrame:
    """Records with their tokens rarest first, stored: ``rid, tokens, n``."""
    records = records_of(records)
    return order_by_frequency(records, token_frequency(records)).checkpoint()


def jaccard_join_presorted(records: DataFrame, t: float | str | Decimal = 0.8, with_sizes: bool = False) -> DataFrame:
    """Exact Jaccard self-join of records whose tokens already follow one common order.

    Such an order would do for prefixes, but an alphabetical one puts frequent tokens into them, and
    meeting on these costs far more than counting tokens. So this join reorders them as well.
    """
    return jaccard_join(records, t, with_sizes)


# ---------------------------------------------------------------- reports over the pairs


def similarity_histogram(pairs_with_sizes: DataFrame, width_steps: int = 20) -> DataFrame:
    """Pairs per similarity band of width ``1 / width_steps``: ``band_low, pairs, cumulative``.

    The band of a pair is ``floor(width_steps * o / u)`` in integer arithmetic, so boundaries are
    exact; similarity 1 is the last band.
    """
    band = F.least(F.lit(width_steps).cast("long"), F.expr(f"({width_steps} * o) div u"))
    counts = pairs_with_sizes.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("pairs"))
    # At most width_steps + 1 rows reach this window.
    cumulative = F.sum("pairs").over(
        Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.select(
        (F.col("band") / F.lit(width_steps)).cast("double").alias("band_low"),
        "pairs",
        cumulative.alias("cumulative"),
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair from both ends: ``rid, other_rid, sim``."""
    forward = pairs.select(F.col("rid1").alias("rid"), F.col("rid2").alias("other_rid"), "sim")
    backward = pairs.select(F.col("rid2").alias("rid"), F.col("rid1").alias("other_rid"), "sim")
    return forward.unionByName(backward)


def top_similar(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Per record, its ``k`` most similar partners: ``rid, rank, other_rid, sim``."""
    from tessera.operators.ranking import top_k_per_group

    return top_k_per_group(
        both_directions(pairs), k, ("rid",), (F.desc("sim"), F.asc("other_rid"))
    ).select("rid", "rank", "other_rid", "sim")
