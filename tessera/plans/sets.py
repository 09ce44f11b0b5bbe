"""Set-record queries over the ``set_lines`` landing table stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import association, components, records, similarity
from tessera.session import scratch_path
from tessera.sources import landing


def _set_lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_table(spark, root, landing.SETS)


def read_set_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parsed set records, one row per line: ``line_id, rid, tokens, n``. Rejected lines are
    written, with their reason, to the parquet folder ``quarantine``."""
    raw = _set_lines(spark, root)
    landing.set_line_rejects(raw).write.parquet(quarantine or scratch_path(spark, "set-line-rejects"))
    return landing.read_set_records(raw)


def set_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Set lines that are not records: ``line_id, path, line_no, reason``."""
    return landing.set_line_rejects(_set_lines(spark, root))


def _versions(spark: SparkSession, root: str) -> DataFrame:
    parsed = landing.parse_set_lines(_set_lines(spark, root)).where(F.col("reason").isNull())
    return records.current_records(parsed)


def current_set_records(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Latest delivered version of every record, kept as a table merged by ``rid``:
    ``rid, tokens, n, line_id``.

    The landed lines are merged into the records table at ``table`` (a fresh folder by default):
    the newest version per ``rid`` wins, and merging the same lines again, or in other batches,
    leaves the same table. The latest-version choice is a max aggregate, so duplicate deliveries
    need no separate pass.
    """
    parsed = landing.parse_set_lines(_set_lines(spark, root)).where(F.col("reason").isNull())
    incoming = parsed.select("rid", "tokens", "n", "line_id", "landed_at", "path", "line_no")
    merged = records.merge_into(spark, table or scratch_path(spark, "set-records"), incoming)
    return merged.select("rid", "tokens", "n", "line_id")


def set_record_versions(spark: SparkSession, root: str) -> DataFrame:
    """Delivery audit per record id: ``rid, versions, first_landed, last_landed,
    current_line_id, changed``."""
    return records.record_versions(landing.set_record_lines(_set_lines(spark, root)))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return _versions(spark, root).select("rid", "tokens", "n")


def token_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Current records containing each token: ``token, freq``."""
    return similarity.token_frequency(_current(spark, root))


def rank_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Global token order, rarest first, written as a table: ``token, freq, rank``."""
    ranked = similarity.rank_tokens(token_frequency(spark, root))
    out = scratch_path(spark, "token-order")
    ranked.write.parquet(out)
    return spark.read.parquet(out)


def order_sets_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each current record with its tokens rarest first: ``rid, tokens, n``."""
    current = _current(spark, root)
    return similarity.order_by_frequency(current, similarity.token_frequency(current))


def prefix_tokens(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Prefix index of the frequency-ordered records at ``t``: ``rid, n, pos, token``."""
    return similarity.prefix_tokens(order_sets_by_frequency(spark, root), t)


def candidate_pairs(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Candidate pairs at ``t``: ``rid1, rid2, token``."""
    return similarity.candidate_pairs(prefix_tokens(spark, root, t), t)


def dedupe_pairs(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Distinct candidate pairs at ``t``: ``rid1, rid2, shared``."""
    prefixes = similarity.prefix_tokens(order_sets_by_frequency(spark, root), t, whole=True)
    return similarity.dedupe_pairs(similarity.candidate_pairs(prefixes, t))


def verify_jaccard(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Distinct candidate pairs at ``t`` scored and kept at ``sim >= t``: ``rid1, rid2, sim``."""
    current = _current(spark, root)
    ordered = similarity.order_by_frequency(current, similarity.token_frequency(current)).checkpoint()
    prefixes = similarity.prefix_tokens(similarity.signed(ordered), t, keep=similarity.SIGNATURE)
    pairs = similarity.dedupe_pairs(similarity.candidate_pairs(prefixes, t))
    return similarity.verify_jaccard(pairs, ordered, t)


def jaccard_join_presorted(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Exact Jaccard self-join of current records in their stored token order."""
    return similarity.jaccard_join_presorted(_current(spark, root), t)


def jaccard_join(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Exact Jaccard self-join of current records: ``rid1, rid2, sim``."""
    return similarity.jaccard_join(_current(spark, root), t)


def similarity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per similarity band of width 0.05 at or above 0.5: ``band_low, pairs, cumulative``."""
    pairs = similarity.jaccard_join(_current(spark, root), 0.5, with_sizes=True)
    return similarity.similarity_histogram(pairs)


def similar_record_groups(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Records clustered by similarity links at ``t``: ``rid, group_id, group_size``."""
    pairs = similarity.jaccard_join(_current(spark, root), t)
    groups = components.component_groups(pairs, "rid1", "rid2")
    return groups.select(F.col("vertex").alias("rid"), "group_id", "group_size")


def top_similar_per_record(spark: SparkSession, root: str, t: float = 0.5, k: int = 5) -> DataFrame:
    """Per record, its ``k`` most similar partners at ``t``: ``rid, rank, other_rid, sim``."""
    return similarity.top_similar(similarity.jaccard_join(_current(spark, root), t), k)


def associated_tokens(spark: SparkSession, root: str, m: int = 1000) -> DataFrame:
    """Pairs of tokens that at least one in ``m`` current records holds, with how much more often than
    chance: ``token1, token2, freq1, freq2, together, lift``."""
    return association.associated_tokens(_current(spark, root), m)


# Oracle SQL (DuckDB dialect) over the view ``set_lines``: parsing, versions, and brute-force
# joins that share no prefix logic with the operators.
SET_RECORD_LINES_SQL = r"""
SELECT line_id, path, line_no, landed_at, rid, tokens, len(tokens)::INTEGER AS n FROM (
  SELECT line_id, path, line_no, landed_at, f[1] AS rid_text, TRY_CAST(f[1] AS BIGINT) AS rid,
         list_filter(f[2:], lambda x, i: list_position(f[2:], x) = i) AS tokens
  FROM (SELECT DISTINCT line_id, path, line_no, landed_at,
               regexp_split_to_array(regexp_replace(line, '^ +| +$', '', 'g'), ' +') AS f
        FROM set_lines
        WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \t\n\x0B\f\r]*$')))
WHERE regexp_matches(rid_text, '^[+-]?[0-9]+$') AND rid IS NOT NULL"""

READ_SET_RECORDS_SQL = f"SELECT line_id, rid, tokens, n FROM ({SET_RECORD_LINES_SQL})"

SET_LINE_REJECTS_SQL = f"""
SELECT DISTINCT line_id, path, line_no,
  CASE WHEN line IS NULL THEN 'null'
       WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]*$') THEN 'blank'
       ELSE 'number' END AS reason
FROM set_lines WHERE line_id NOT IN (SELECT line_id FROM ({SET_RECORD_LINES_SQL}))"""

CURRENT_SET_RECORDS_SQL = f"""
SELECT rid, tokens, n, line_id FROM ({SET_RECORD_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY landed_at DESC, path DESC, line_no DESC) = 1"""

SET_RECORD_VERSIONS_SQL = f"""
SELECT rid, count(*) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       first(line_id ORDER BY landed_at DESC, path DESC, line_no DESC) AS current_line_id,
       count(DISTINCT list_sort(tokens)) > 1 AS changed
FROM ({SET_RECORD_LINES_SQL}) GROUP BY rid"""

_CURRENT_TOKENS_SQL = f"SELECT rid, unnest(tokens) AS token FROM ({CURRENT_SET_RECORDS_SQL})"

TOKEN_FREQUENCY_SQL = f"SELECT token, count(*) AS freq FROM ({_CURRENT_TOKENS_SQL}) GROUP BY token"

ASSOCIATED_TOKENS_SQL = f"""
WITH held AS ({_CURRENT_TOKENS_SQL}), freqs AS ({TOKEN_FREQUENCY_SQL}),
n AS (SELECT count(DISTINCT rid) AS records FROM held),
pairs AS (SELECT a.token AS token1, b.token AS token2, count(*) AS together
          FROM held a JOIN held b ON a.rid = b.rid AND a.token < b.token GROUP BY ALL)
SELECT token1, token2, x.freq AS freq1, y.freq AS freq2, together, together::DOUBLE * records / (x.freq::DOUBLE * y.freq) AS lift
FROM pairs JOIN freqs x ON x.token = token1 JOIN freqs y ON y.token = token2, n
WHERE together * 1000 >= records"""

RANK_TOKENS_SQL = f"""
SELECT token, freq, row_number() OVER (ORDER BY freq, token) - 1 AS rank FROM ({TOKEN_FREQUENCY_SQL})"""

ORDER_SETS_BY_FREQUENCY_SQL = f"""
SELECT c.rid, coalesce(o.tokens, []::VARCHAR[]) AS tokens, c.n
FROM ({CURRENT_SET_RECORDS_SQL}) c LEFT JOIN (
  SELECT rid, list(token ORDER BY freq, token) AS tokens
  FROM ({_CURRENT_TOKENS_SQL}) JOIN ({TOKEN_FREQUENCY_SQL}) USING (token) GROUP BY rid) o USING (rid)"""

PREFIX_TOKENS_SQL = f"""
SELECT rid, n, pos::INTEGER AS pos, tokens[pos] AS token FROM (
  SELECT rid, n, tokens, unnest(range(1, least(n, n - ceil(0.8 * n)::INTEGER + 1) + 1)) AS pos
  FROM ({ORDER_SETS_BY_FREQUENCY_SQL}) WHERE n >= 1)"""

CANDIDATE_PAIRS_SQL = f"""
WITH p AS ({PREFIX_TOKENS_SQL})
SELECT a.rid AS rid1, b.rid AS rid2, a.token
FROM p a JOIN p b ON a.token = b.token AND a.rid < b.rid
WHERE least(a.n, b.n) >= 0.8 * greatest(a.n, b.n)"""

DEDUPE_PAIRS_SQL = f"""
SELECT rid1, rid2, count(*) AS shared FROM ({CANDIDATE_PAIRS_SQL}) GROUP BY rid1, rid2"""


def brute_force_jaccard_sql(records_sql: str, t: str) -> str:
    """All pairs sharing a token, scored exactly; keeps ``o / u >= t`` (``t`` a decimal literal)."""
    return f"""
WITH cur AS ({records_sql}),
ex AS (SELECT rid, unnest(tokens) AS token FROM cur),
ov AS (SELECT a.rid AS rid1, b.rid AS rid2, count(*) AS o
       FROM ex a JOIN ex b ON a.token = b.token AND a.rid < b.rid GROUP BY 1, 2)
SELECT rid1, rid2, o::DOUBLE / (x.n + y.n - o) AS sim, o, x.n + y.n - o AS u
FROM ov JOIN cur x ON x.rid = rid1 JOIN cur y ON y.rid = rid2
WHERE o >= {t} * (x.n + y.n - o)"""


JACCARD_JOIN_SQL = f"SELECT rid1, rid2, sim FROM ({brute_force_jaccard_sql(CURRENT_SET_RECORDS_SQL, '0.8')})"
JACCARD_JOIN_PRESORTED_SQL = JACCARD_JOIN_SQL
VERIFY_JACCARD_SQL = JACCARD_JOIN_SQL

SIMILARITY_HISTOGRAM_SQL = f"""
SELECT band / 20 AS band_low, pairs,
       sum(pairs) OVER (ORDER BY band DESC ROWS UNBOUNDED PRECEDING) AS cumulative
FROM (SELECT least(20, (20 * o) // u) AS band, count(*) AS pairs
      FROM ({brute_force_jaccard_sql(CURRENT_SET_RECORDS_SQL, '0.5')}) GROUP BY 1)"""

TOP_SIMILAR_PER_RECORD_SQL = f"""
WITH p AS ({brute_force_jaccard_sql(CURRENT_SET_RECORDS_SQL, '0.5')}),
d AS (SELECT rid1 AS rid, rid2 AS other_rid, sim FROM p UNION ALL SELECT rid2, rid1, sim FROM p)
SELECT rid, rank, other_rid, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY sim DESC, other_rid) AS rank FROM d)
WHERE rank <= 5"""

SIMILAR_RECORD_GROUPS_SQL = f"""
WITH RECURSIVE p AS ({brute_force_jaccard_sql(CURRENT_SET_RECORDS_SQL, '0.8')}),
e AS (SELECT rid1 AS a, rid2 AS b FROM p UNION SELECT rid2, rid1 FROM p),
reach(v, r) AS (SELECT a, a FROM e UNION SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r),
g AS (SELECT v AS rid, min(r) AS group_id FROM reach GROUP BY v)
SELECT rid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""


def minhash_similarity_join(spark: SparkSession, root: str, t: float = 0.8) -> DataFrame:
    """Jaccard pairs at ``t`` found by MinHash banding and verified exactly: ``rid1, rid2, sim``."""
    from tessera.operators import minhash

    return minhash.minhash_jaccard_join(_current(spark, root), t)
