"""Exact Jaccard self-joins against all-pairs brute force."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import components, minhash, similarity, skew

SETS = [(1, ["1", "2"]), (2, ["2"]), (3, ["3", "4", "5", "6"]), (4, ["3", "4", "5", "7"]), (10, ["3", "4", "5", "6"]), (11, ["8", "9"])]
SCHEMA = "rid long, tokens array<string>"


def brute(sets, t):
    t = Fraction(Decimal(str(t)))
    out = {}
    for (a, x), (b, y) in combinations(sorted(sets), 2):
        x, y = set(x), set(y)
        o = len(x & y)
        if o and Fraction(o, len(x | y)) >= t:
            out[(min(a, b), max(a, b))] = o / len(x | y)
    return out


def as_dict(df):
    return {(r.rid1, r.rid2): r.sim for r in df.collect()}


@pytest.fixture()
def sets_df(spark):
    return spark.createDataFrame(SETS, SCHEMA)


@pytest.mark.parametrize("t, expected", [(0.5, {(1, 2): 0.5, (3, 4): 0.6, (3, 10): 1.0, (4, 10): 0.6}), (1.0, {(3, 10): 1.0})])
def test_both_joins_on_fixture(sets_df, t, expected):
    assert as_dict(similarity.jaccard_join(sets_df, t)) == expected
    assert as_dict(similarity.jaccard_join_presorted(sets_df, t)) == expected


def test_rank_tokens_fixture(sets_df):
    freqs = similarity.token_frequency(similarity.records_of(sets_df))
    ranked = [r.token for r in similarity.rank_tokens(freqs, partitions=3).orderBy("rank").collect()]
    assert ranked == ["1", "7", "8", "9", "2", "6", "3", "4", "5"]


def test_threshold_is_validated(sets_df):
    for bad in (-0.1, 1.5):
        with pytest.raises(ValueError):
            similarity.jaccard_join(sets_df, bad)


def test_zero_threshold_means_sharing_a_token(sets_df):
    got = set(as_dict(similarity.jaccard_join(sets_df, 0)))
    assert got == set(brute(SETS, 0))


def test_exact_prefix_arithmetic(spark):
    # 25 * 0.28 is 7.000000000000001 in doubles; exact arithmetic gives p = 19.
    df = spark.createDataFrame([(1, 25)], "rid long, n int")
    p = df.select(similarity.prefix_length("n", Decimal("0.28"))).collect()[0][0]
    assert p == 19


def test_empty_sets_match_nothing(spark):
    df = spark.createDataFrame([(1, []), (2, []), (3, ["a"])], SCHEMA)
    assert similarity.jaccard_join(df, 0).count() == 0


tokens = st.lists(st.sampled_from(["a", "b", "c", "d", "e", "f", "Acme", "ACME"]), min_size=0, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    sets=st.lists(tokens, min_size=2, max_size=14),
    t=st.sampled_from([0.0, 0.2, 0.34, 0.5, 0.6, 0.75, 0.8, 1.0]),
)
def test_join_equals_brute_force(spark, sets, t):
    rows = [(i * 3 + 1, toks) for i, toks in enumerate(sets)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert as_dict(similarity.jaccard_join(df, t)) == pytest.approx(brute(rows, t))
    sorted_rows = spark.createDataFrame([(r, sorted(set(x))) for r, x in rows], SCHEMA)
    assert as_dict(similarity.jaccard_join_presorted(sorted_rows, t)) == pytest.approx(brute(rows, t))


def test_hot_key_split_gives_the_same_pairs(spark):
    # 60 rows under one key, split into blocks of 10 rows.
    rows = [("k", i) for i in range(60)] + [("j", i) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, id long")
    split = skew.self_pairs(df, "key", "id", rows_per_block=10)
    got = sorted((r.key, r.id1, r.id2) for r in split.collect())
    want = sorted([("k", a, b) for a, b in combinations(range(60), 2)] + [("j", a, b) for a, b in combinations(range(5), 2)])
    assert got == want


def test_lookup_join_with_hot_keys(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 2 else f"t{i}") for i in range(40)], "rid long, token string")
    freqs = facts.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    joined = skew.lookup_join(facts, freqs, "token", "freq", hot_keys=2)
    assert sorted((r.rid, r.freq) for r in joined.collect()) == sorted((i, 20 if i % 2 else 1) for i in range(40))


def test_histogram_bands(spark):
    rows = [(1, ["a", "b"]), (2, ["b"]), (3, ["c", "d", "e"]), (4, ["c", "d", "e"]), (5, ["x", "y", "z"]), (6, ["x", "y", "w"])]
    pairs = similarity.jaccard_join(spark.createDataFrame(rows, SCHEMA), 0.5, with_sizes=True)
    got = sorted(tuple(r) for r in similarity.similarity_histogram(pairs).collect())
    assert got == [(0.5, 2, 3), (1.0, 1, 1)]


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 8), (9, 3), (8, 20)], "a long, b long")
    got = sorted(tuple(r) for r in components.component_groups(links).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (7, 7, 3), (8, 7, 3), (9, 1, 4), (20, 7, 3)]


def test_minhash_returns_only_true_pairs(spark):
    rows = [(i, [f"w{j}" for j in range(i % 7, i % 7 + 8)]) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = brute(rows, 0.8)
    got = as_dict(minhash.minhash_jaccard_join(df, 0.8))
    assert set(got) <= set(exact)
    assert len(got) >= 0.95 * len(exact)
    assert all(got[p] == pytest.approx(exact[p]) for p in got)


def test_unlike_records_of_one_bucket_are_no_candidates(spark):
    """Short records with the same two frequent tokens often agree in a band; their signatures tell them apart."""
    rows = [(i, ["ltd", "the", f"own{i}"]) for i in range(60)] + [(100, ["ltd", "the", "own5"])]
    candidates = minhash.minhash_candidates(similarity.records_of(spark.createDataFrame(rows, SCHEMA)), 0.8).distinct()
    found = {(r.rid1, r.rid2) for r in candidates.collect()}
    assert (5, 100) in found
    assert len(found) < 30


def test_copies_and_long_records(spark):
    """Copies in any token order, near copies of long sets, and sets of one token."""
    long = [f"w{j}" for j in range(700)]
    rows = [(i, ["b", "a", "c"] if i % 2 else ["c", "a", "b"]) for i in range(12)]
    rows += [(20, ["a", "b", "c", "d"]), (3000, long), (21, long[::-1]), (22, [*long[:650], "x"]), (23, long[300:]), (24, []), (25, []), (26, ["a"]), (27, ["a"])]
    for t in (0.75, 0.8, 1.0):
        assert as_dict(similarity.jaccard_join(spark.createDataFrame(rows, SCHEMA), t)) == pytest.approx(brute(rows, t))


def test_unlike_records_do_not_meet(spark):
    """Records that share one rare token each: many candidates, but none is scored, and few rows meet."""
    rows = [(i, sorted([f"a{i % 20}", f"b{i // 20}", *(f"c{i}-{j}" for j in range(8))])) for i in range(400)]
    rows += [(1000 + i, [*rows[i][1][:-1], "x"]) for i in range(0, 400, 40)]
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = similarity.ordered_records(df)
    keys = similarity.meeting_keys(ordered, Decimal("0.8"))
    assert keys.groupBy("key").count().agg(F.max("count")).first()[0] <= 2
    assert as_dict(similarity.jaccard_join(df, 0.8)) == pytest.approx(brute(rows, 0.8))


def test_larger_records_do_not_meet_on_one_token(spark):
    """Sets of 30 tokens at a low threshold: all share one token, and no two share another."""
    rows = [(i, ["a", *(f"c{i}-{j}" for j in range(29))]) for i in range(50)]
    ordered = similarity.ordered_records(spark.createDataFrame(rows, SCHEMA)).withColumn("tokens", F.reverse("tokens"))
    assert similarity.meeting_keys(ordered, Decimal("0.5")).groupBy("key").count().agg(F.max("count")).first()[0] == 1


@pytest.mark.parametrize("t", [0.3, 0.5, 0.8])
def test_sets_of_all_sizes_meet(spark, t):
    """Sizes on both sides of the limits between single tokens and couples as keys."""
    rng = random.Random(3)
    base = [f"w{j}" for j in range(90)]
    rows = [(i, rng.sample(base[: n + 2], n)) for i, n in enumerate([*range(1, 80), *range(1, 80)])]
    assert as_dict(similarity.jaccard_join(spark.createDataFrame(rows, SCHEMA), t)) == pytest.approx(brute(rows, t))


def test_distinct_candidates_are_not_shuffled(spark):
    rows = [(i, sorted({f"a{i % 3}", f"b{i % 5}", f"c{i % 7}", *(f"d{i % 2}{j}" for j in range(9))})) for i in range(60)]
    ordered = similarity.ordered_records(spark.createDataFrame(rows, SCHEMA))
    listed = similarity.dedupe_pairs(similarity.candidate_pairs(similarity.prefix_tokens(ordered, 0.8), 0.8))
    whole = similarity.candidate_pairs(similarity.prefix_tokens(ordered, 0.8, whole=True), 0.8)
    distinct = similarity.dedupe_pairs(whole)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (whole, distinct)]
    assert shuffles[0] == shuffles[1]
    assert sorted(map(tuple, distinct.collect())) == sorted(map(tuple, listed.collect()))


def test_unlike_candidates_are_not_verified(spark):
    """Records that share one rare token of ten: their signatures tell them apart before they are gathered."""
    rows = [(i, ["shared", *(f"c{i}-{j}" for j in range(9))]) for i in range(50)] + [(100, ["shared", *(f"c0-{j}" for j in range(8))])]
    ordered = similarity.ordered_records(spark.createDataFrame(rows, SCHEMA)).withColumn("tokens", F.reverse("tokens"))
    prefixes = similarity.prefix_tokens(similarity.signed(ordered), 0.8, keep=similarity.SIGNATURE)
    pairs = similarity.dedupe_pairs(similarity.candidate_pairs(prefixes, 0.8))
    assert pairs.count() < 20
    assert as_dict(similarity.verify_jaccard(pairs, ordered, 0.8)) == {(0, 100): 0.9}


def test_long_sets_are_told_apart_by_their_signatures(spark):
    """Unlike sets of 900 tokens pass the short signature, but not the long one; near copies pass both."""
    rows = [(i, [f"w{i}-{j}" for j in range(900)]) for i in range(12)] + [(20, [*(f"w0-{j}" for j in range(850)), "x"])]
    sets = similarity.signed(similarity.records_of(spark.createDataFrame(rows, SCHEMA)))
    ends = [sets.select(*[F.col(c).alias(f"{c}{end}") for c in ("rid", "n", *similarity.SIGNATURE, *similarity.LONG_SIGNATURE)]) for end in "12"]
    pairs = ends[0].join(ends[1], F.col("rid1") < F.col("rid2"))
    t = Decimal("0.8")
    assert pairs.where(similarity.signature_filter(t)).count() > 60
    assert [(r.rid1, r.rid2) for r in pairs.where(similarity.signature_filter(t, similarity.LONG_SIGNATURE)).collect()] == [(0, 20)]


def test_records_are_ordered_where_they_lie(spark):
    """Every record is listed rarest token first in the same order, without a shuffled row for each of its tokens."""
    rows = [(i, ["all", f"own{i}", "even" if i % 2 == 0 else "odd", f"third{i % 3}", None, "all"]) for i in range(30)] + [(99, []), (100, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = similarity.hashed_records(df)
    assert "Exchange" not in ordered._jdf.queryExecution().executedPlan().toString()
    named = {r.h: r.token for r in df.select(F.explode("tokens").alias("token")).distinct().select("token", F.xxhash64("token").alias("h")).collect() if r.token}
    got = {r.rid: [named[h] for h in r.tokens] for r in ordered.collect()}
    assert got == {i: [f"own{i}", f"third{i % 3}", "even" if i % 2 == 0 else "odd", "all"] for i in range(30)}


def test_rows_of_one_record_are_one_set(spark):
    rows = [(1, ["a", "b", "c"]), (1, ["a", "b", "c"]), (2, ["a", "b", "c", "d"]), (3, ["a"]), (3, ["b", "c"])]
    pairs = similarity.jaccard_join(spark.createDataFrame(rows, SCHEMA), 0.7)
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 0.75), (1, 3, 1.0), (2, 3, 0.75)]
