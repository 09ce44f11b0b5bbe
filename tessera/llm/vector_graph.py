"""Near-duplicate embeddings, found by searching a flat neighbour graph.

Vectors are dealt to shards by their nearest cluster centres, two each, so that shards overlap. Each
shard links its members to near and a few random others, and prunes robustly: a link goes if a kept
neighbour leads towards its end anyway. A vector's links from all its shards are united. Queries visit
the shards where vectors within range are at home; of two shards, the queries of one visit the other.
How far that reaches is measured first, by comparing some vectors with all others: ``RECALL`` of the links
found this way must lie within reach. There a greedy search runs from the medoid, and once it
reaches vectors within range, it spreads over all neighbours in range. Every pair is verified in
double precision.

Clustered vectors visit few shards; the less they cluster, the more are within reach. With ``recall=1`` queries
visit every shard where a vector in range can be at home, by a bound that holds for any vectors. For vectors
spread evenly over many dimensions that is most shards, and the work grows with the square of the table.

Sizes stay bounded: shards are split into blocks of about ``BLOCK`` members, queries into parts, and
equal vectors are searched once. The only thing fitted on a sample are the centres.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components, least_labels

COSINE = 0.95
#: Vectors for each centre, the most centres, and the vectors that each is fitted on (those with the
#: least hashes). 4096 centres of 1000 numbers are 16 MB.
PER_CENTRE, MOST_CENTRES, SAMPLED_PER_CENTRE = 1000, 4096, 16
BLOCK = 1500
QUERIES = 8192
#: Share of the links that must be within reach, and the vectors it is measured with.
RECALL, AUDITED = 0.999, 1000
SHARDS = 2
#: Queries and centres that are compared at once.
COMPARED = 1 << 16
NEAR, RANDOM, DEGREE, SLACK = 48, 24, 16, 1.2
BEAM = 12
#: The search spreads a little beyond the range, as links between near copies may have been pruned.
MARGIN = 0.02


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe for very large and very small numbers."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return unit(np.asarray(column.flatten()).reshape(len(column), -1)) if len(column) else np.zeros((0, 1))


def centres(sample: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """``n`` cluster centres on the unit sphere, by Lloyd's method from the first rows."""
    found = sample[:n].copy()
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(1)
        for i in range(len(found)):
            own = sample[nearest == i]
            if len(own) and np.linalg.norm(own.sum(0)) > 0:
                found[i] = own.sum(0) / np.linalg.norm(own.sum(0))
    return found


def _bound(cosine: float) -> float:
    """The reach at which no vector within range is missed.

    A vector at home elsewhere is at least as close to that centre as to the query's. It so lies beyond the
    plane midway between the two, and the query is no farther from that plane than the range.
    """
    return float(np.sqrt(1 - max(cosine, 0) ** 2)) + 1e-7


def reached(queries: np.ndarray, home: np.ndarray, around: np.ndarray, reach: float) -> np.ndarray:
    """Which shards (columns) each query visits, whose own is ``home``: those beyond whose midway plane
    it lies by no more than ``reach``."""
    near, own = queries @ around.T, around[home]
    apart = np.sqrt(np.maximum(0, 2 - 2 * own @ around.T))
    found = near[np.arange(len(home)), home][:, None] - near <= reach * apart
    found[np.arange(len(home)), home] = True
    return found


def _needed(a: np.ndarray, b: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The reach with which each row of ``a`` visits the home of the same row of ``b``."""
    near = a @ around.T
    rows, own, other = np.arange(len(a)), near.argmax(1), (b @ around.T).argmax(1)
    apart = np.sqrt(((around[own] - around[other]) ** 2).sum(1))
    return (near[rows, own] - near[rows, other]) / np.where(apart > 0, apart, 1)


def _measured_reach(classes: DataFrame, asked: np.ndarray, around: np.ndarray, cosine: float, recall: float) -> float:
    """The reach that holds ``recall`` of the links between the vectors ``asked`` and all ``classes``.

    It is never less than three standard deviations of a link in a random direction, so that a table with
    few links to measure isn't searched too narrowly.
    """
    bound, steps = _bound(cosine), 256

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch.column(0))
                near = vectors @ asked.T
                one, other = np.nonzero((near >= cosine) & (near < 1 - 1e-9))  # but not a vector with itself
                counts = np.zeros(steps, np.int64)
                for i in range(0, len(one), COMPARED):
                    a, b = vectors[one[i : i + COMPARED]], asked[other[i : i + COMPARED]]
                    need = np.maximum(_needed(a, b, around), _needed(b, a, around))
                    counts += np.bincount(np.clip(np.ceil(need / bound * (steps - 1)), 0, steps - 1).astype(np.int64), minlength=steps)
                kept = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(counts[kept])], ["step", "links"])

    found = classes.select("embedding").mapInArrow(run, "step long, links long").groupBy("step").agg(F.sum("links").alias("links")).toArrow()
    counts = np.zeros(steps)
    counts[found.column("step").to_numpy()] = found.column("links").to_numpy()
    step = int(np.searchsorted(np.cumsum(counts), recall * counts.sum()))
    return min(bound, max(3 * bound / np.sqrt(asked.shape[1]), bound * step / (steps - 1)))


def build_graph(vectors: np.ndarray, seed: int = 1) -> list[np.ndarray]:
    """Robustly pruned neighbours of each row, at most ``DEGREE``, nearest first."""
    n = len(vectors)
    if n < 2:
        return [np.zeros(0, np.int64)] * n
    near = vectors.astype(np.float32) @ vectors.astype(np.float32).T
    distance = np.sqrt(np.maximum(0, 2 - 2 * near))
    np.fill_diagonal(near, -2)
    k = min(NEAR, n - 1)
    candidates = np.argpartition(-near, k - 1, axis=1)[:, :k]
    candidates = np.concatenate([candidates, np.random.default_rng(seed).integers(0, n, (n, RANDOM))], axis=1)
    rows = np.arange(n)[:, None]
    own = distance[rows, candidates]
    order = own.argsort(1, kind="stable")
    candidates, own = candidates[rows, order], own[rows, order]
    alive, kept = candidates != rows, [[] for _ in range(n)]
    for _ in range(DEGREE):
        first = alive.argmax(1)
        has = np.flatnonzero(alive[np.arange(n), first])
        if not len(has):
            break
        chosen = candidates[has, first[has]]
        for i, c in zip(has.tolist(), chosen.tolist(), strict=True):
            kept[i].append(c)
        alive[has] &= (SLACK * distance[chosen[:, None], candidates[has]] > own[has]) & (candidates[has] != chosen[:, None])
    return [np.array(x, np.int64) for x in kept]


def search(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the pairs of at least ``cosine``, by greedy search from the medoid.

    ``neighbours`` has a line for each row, filled up with the row itself.
    """
    medoid = int((vectors @ vectors.mean(0)).argmax())
    n = len(queries)
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, medoid] = True
    beam = np.full((n, BEAM), medoid)
    value = np.full((n, BEAM), -np.inf)
    value[:, 0] = queries @ vectors[medoid]
    expanded = np.ones((n, BEAM), bool)
    expanded[:, 0] = False
    active = np.arange(n)
    # Greedy search: expand the best vector of each beam until all of the beam are expanded.
    while len(active):
        best = np.where(expanded[active], -np.inf, value[active]).argmax(1)
        more = ~expanded[active, best]
        active, best = active[more], best[more]
        expanded[active, best] = True
        found = neighbours[beam[active, best]]
        fresh = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        scores = np.where(fresh, np.einsum("nkd,nd->nk", vectors[found], queries[active]), -np.inf)
        scores = np.concatenate([value[active], scores], axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :BEAM]
        pick = lambda old, new, order=order: np.take_along_axis(np.concatenate([old, new], axis=1), order, axis=1)
        beam[active], expanded[active] = pick(beam[active], found), pick(expanded[active], ~fresh)
        value[active] = np.take_along_axis(scores, order, axis=1)
    # Range expansion: spread from what lies in range to all neighbours in range.
    query, place = np.nonzero(value >= cosine - MARGIN)
    row = beam[query, place]
    seen[:] = False
    seen[query, row] = True
    pairs = [(query, row)]
    while len(query):
        query, row = np.repeat(query, neighbours.shape[1]), neighbours[row].ravel()
        fresh = ~seen[query, row]
        query, row = query[fresh], row[fresh]
        one = np.unique(query * len(vectors) + row)
        query, row = one // len(vectors), one % len(vectors)
        near = np.einsum("nd,nd->n", queries[query], vectors[row]) >= cosine - MARGIN
        query, row = query[near], row[near]
        seen[query, row] = True
        pairs.append((query, row))
    query, row = (np.concatenate(x) for x in zip(*pairs, strict=True))
    exact = np.einsum("nd,nd->n", queries[query], vectors[row]) >= cosine
    return query[exact], row[exact]


def _adjacency(ids: np.ndarray, links: list[list[int]]) -> np.ndarray:
    """Row numbers of each member's linked ids that are members too, filled up with its own."""
    order, found = np.argsort(ids), []
    for own in links:
        own = np.array(own or [], np.int64)
        at = order[np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)]
        found.append(at[ids[at] == own])
    out = np.repeat(np.arange(len(ids))[:, None], max(1, *map(len, found)), axis=1)
    for i, at in enumerate(found):
        out[i, : len(at)] = at
    return out


BUILT = "src long, dst long"
FOUND = "cls long, links long, root long"


def _build(table: pa.Table) -> pa.Table:
    ids = np.asarray(table.column("cls"))
    graph = build_graph(_vectors(table.column("embedding")))
    src, dst = np.repeat(ids, [len(x) for x in graph]), ids[np.concatenate(graph)]
    return pa.table({"src": np.concatenate([src, dst]), "dst": np.concatenate([dst, src])})


def _search(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("query"))
        members, queries = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        if not len(members) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("cls", "links", "root")})
        ids, own = np.asarray(members.column("cls")), np.asarray(queries.column("cls"))
        vectors = _vectors(members.column("embedding"))
        neighbours = _adjacency(ids, members.column("near").to_pylist())
        asked = _vectors(queries.column("embedding"))
        step = max(1, min(512, 32768 // neighbours.shape[1]))
        pairs = [search(vectors, neighbours, asked[i : i + step], cosine) for i in range(0, len(own), step)]
        query = np.concatenate([q + step * i for i, (q, _) in enumerate(pairs)])
        row = np.concatenate([r for _, r in pairs])
        every, place = np.unique(np.concatenate([own, ids]), return_inverse=True)
        asker, other = place[query], place[len(own) + row]
        # A pair counts in the shard where the found vector is at home. If the asker is at home elsewhere, only
        # this search meets the pair, and it counts for both.
        counted = np.asarray(members.column("home"))[row] & (asker != other)
        both = counted & ~np.asarray(queries.column("home"))[query]
        links = np.bincount(asker, np.asarray(members.column("n"))[row] * counted, len(every))
        links += np.bincount(other, np.asarray(queries.column("n"))[query] * both, len(every))
        root = every[least_labels(len(every), asker, other)]
        told = (links > 0) | (root != every)
        return pa.table({"cls": every[told], "links": links[told].astype(np.int64), "root": root[told]})

    return run


def _near_links(classes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``cls, links, root``: for each of ``cls, n, embedding`` how many vectors lie in range (``n`` for each
    found), and another one that it is connected with. Several rows each; links add up."""
    total = classes.count()
    k = min(MOST_CENTRES, 1 + total // PER_CENTRE)
    sample = _vectors(classes.orderBy("cls").limit(k * SAMPLED_PER_CENTRE).select("embedding").toArrow().column(0))
    around = centres(sample, k)
    reach = _bound(cosine) if recall >= 1 else _measured_reach(classes, sample[:AUDITED], around, cosine, recall)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_vectors(batch.column("embedding")) @ around.T), axis=1)[:, :SHARDS]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist())], [*batch.schema.names, "shards"])

    placed = classes.mapInArrow(place, "cls long, n long, embedding array<double>, shards array<long>").checkpoint()

    def visits(*names: str) -> DataFrame:
        """``shard, home`` and the named columns for each shard that a vector visits."""

        def run(batches):
            for batch in batches:
                step, own = max(1, COMPARED // k), np.array([x[0] for x in batch.column("shards").to_pylist()], np.int64)
                vectors = _vectors(batch.column("embedding"))
                for i in range(0, len(own), step):
                    home = own[i : i + step]
                    query, shard = np.nonzero(reached(vectors[i : i + step], home, around, reach))
                    home = home[query]
                    # Of two shards, the lesser visits the other if their sum is odd, else the other way round.
                    asks = (home == shard) | (((home + shard) % 2 == 1) == (home < shard))
                    query, shard, home = query[asks], shard[asks], home[asks]
                    kept = [batch.column(name).take(pa.array(query + i)) for name in names]
                    yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(home == shard), *kept], ["shard", "home", *names])

        kinds = dict(placed.dtypes)
        return placed.mapInArrow(run, ", ".join(["shard long, home boolean", *(f"{name} {kinds[name]}" for name in names)]))

    members = placed.select("cls", "n", "embedding", F.posexplode("shards").alias("rank", "shard"))
    counted = members.select("shard", F.lit(1).alias("member")).unionByName(visits().select("shard", F.lit(0).alias("member")))
    shards = counted.groupBy("shard").agg(
        (1 + F.floor(F.sum("member") / BLOCK)).alias("blocks"), (1 + F.floor(F.sum(1 - F.col("member")) / QUERIES)).alias("parts")
    )
    shards = F.broadcast(shards.checkpoint())  # at most MOST_CENTRES rows
    members = members.join(shards, "shard").withColumn("block", F.pmod("cls", "blocks"))
    edges = members.select("shard", "block", "cls", "embedding").groupBy("shard", "block").applyInArrow(_build, BUILT)
    united = edges.groupBy("src").agg(F.collect_set("dst").alias("near")).withColumnRenamed("src", "cls")

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["shard", "block", "part", "query", "cls", "n", "home", "embedding", "near"]
    indexed = members.join(united, "cls", "left").withColumn("part", each("parts"))
    indexed = indexed.withColumns({"query": F.lit(False), "home": F.col("rank") == 0})
    asking = visits("cls", "n", "embedding").join(shards, "shard").withColumn("block", each("blocks"))
    asking = asking.withColumns({"part": F.pmod(F.xxhash64("cls"), "parts"), "query": F.lit(True), "near": F.lit(None).cast("array<long>")})
    return indexed.select(columns).unionByName(asking.select(columns)).groupBy("shard", "block", "part").applyInArrow(_search(cosine), FOUND)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows found with a cosine of at least ``cosine``, ``component_id`` is the
    least ``vec_id`` that links lead to, and a vector is kept if that is its own. Vectors that are null,
    empty or zero, or that hold a null, infinite or undefined number are linked with nothing, all others with
    those of their length. Equal vectors are always linked. At least ``recall`` of the links are searched for.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    rows = rows.withColumn("cls", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    classes = (
        rows.where("cls IS NOT NULL")
        .groupBy("cls")
        .agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    found = rows.sparkSession.createDataFrame([], FOUND)
    lengths = classes.groupBy(F.size("embedding").alias("length")).count().where("count > 1").orderBy("length")
    for length in [row.length for row in lengths.collect()]:
        alike = classes.where(F.size("embedding") == length).select("cls", "n", "embedding")
        found = found.unionByName(_near_links(alike, cosine, recall).checkpoint())
    groups = connected_components(found.where("cls <> root"), "cls", "root").withColumnRenamed("vertex", "cls")
    known = classes.select("cls", "n", "vec_id").join(groups, "cls", "left").withColumn("component", F.coalesce("component", "cls"))
    least = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    links = found.groupBy("cls").agg(F.sum("links").alias("links"))
    known = known.join(least, "component").join(links, "cls", "left").select("cls", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = rows.select("vec_id", "cls").join(known, "cls", "left")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def audit_recall(vectors: DataFrame, found: DataFrame, cosine: float = COSINE, queries: int = 1000) -> float:
    """Share of the true links that ``found`` (of :func:`near_duplicate_vectors`) has, measured by comparing
    up to ``queries`` vectors whose id is divisible by 50 with all others. ``vectors`` must be sound."""
    asked = vectors.where("vec_id % 50 = 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries).toArrow()
    ids, own = np.asarray(asked.column("vec_id")), _vectors(asked.column("embedding"))

    def count(batches):
        for batch in batches:
            near = _vectors(batch.column(0)) @ own.T >= cosine if batch.num_rows else np.zeros((0, len(ids)), bool)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(0).astype(np.int64))], ["vec_id", "links"])

    exact = vectors.select("embedding").mapInArrow(count, "vec_id long, links long").groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))
    total = exact.join(found, "vec_id").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return total[0] / total[1] if total[1] else 1.0


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
