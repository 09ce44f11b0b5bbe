"""Importance of the nodes of a directed graph, from the importance of the nodes that link to them.

A node passes the share ``d`` of its score on to the nodes it links to, in equal parts for each edge; the
rest, and what nodes without outgoing edges would pass on, is spread over all nodes. The scores are the
one solution of these equations. Passing scores on again and again leads there, but gains only the factor
``d`` a round. Here each round starts from the mix of the last few rounds' scores whose errors cancel out
best (Anderson acceleration), which takes about a third of the rounds. The mix follows from a few sums over
all nodes, the only numbers that reach the driver.

Nodes without outgoing edges pass nothing on but their even share, which follows from what reaches them.
So the rounds run over the other nodes and the edges between these only, and the rest gets its scores at the end.

The loop ends when the result is proven close enough: if one more round would change no score by more
than ``e * (1 - d) / N``, then every score is within ``e`` times its true value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import skew
from tessera.session import checkpoint_in_place

MEMORY = 5  # rounds that are mixed
EDGES_PER_PART = 20_000  # a node's edges beyond this are spread over several tasks


def _prepared(edges: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Edges as ``src, part, dst, share`` (of what ``src`` passes on) ``, inner`` (``dst`` has outgoing edges too);
    the nodes with outgoing edges as ``node, parts`` (of its edges) ``, lost`` (the share that goes to nodes without
    any); and the number of those others. Both tables are stored by their keys, so that rounds move only scores."""
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_node = counted.groupBy("src").agg(F.sum("n").alias("out"), F.count(F.lit(1)).alias("fan"))
    per_node = per_node.withColumn("parts", F.ceil(F.col("fan") / EDGES_PER_PART).cast("int")).checkpoint()
    targets = counted.groupBy("dst").agg(F.count(F.lit(1)).alias("fan"))
    senders = per_node.select(F.col("src").alias("dst"), F.lit(True).alias("_sends"))
    targets = targets.join(senders, "dst", "left").select("dst", "fan", F.col("_sends").isNotNull().alias("inner")).checkpoint()
    shares = skew.lookup_join(counted, per_node, "src", "fan").select(
        "src", F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part"), "dst", (F.col("n") / F.col("out")).alias("share")
    )
    shares = skew.lookup_join(shares, targets, "dst", "fan").select("src", "part", "dst", "share", "inner")
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = checkpoint_in_place(shares.repartition(tasks, "src", "part").sortWithinPartitions("src", "part"))
    lost = shares.groupBy(F.col("src").alias("node")).agg(F.sum(F.when(F.col("inner"), 0.0).otherwise(F.col("share"))).alias("lost"))
    nodes = per_node.select(F.col("src").alias("node"), "parts").join(lost, "node").repartition(tasks, "node")
    return shares, checkpoint_in_place(nodes.sortWithinPartitions("node")), targets.where(~F.col("inner")).count()


def _received(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """``node, got``: what the scores ``node, parts, start`` pass on along the edges ``shares``."""
    sent = scores.select(F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "start")
    return sent.join(shares, ["src", "part"]).groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("start") * F.col("share")).alias("got"))


def _mix(products: np.ndarray) -> np.ndarray:
    """Weights, 1 in sum, that make the weighted sum of the errors with these inner products smallest."""
    scaled = products / np.trace(products) + 1e-14 * np.eye(len(products))
    weights = np.linalg.lstsq(scaled, np.ones(len(products)), rcond=None)[0]
    return weights / weights.sum()


def page_rank(edges: DataFrame, d: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``node, score`` of every node in ``edges`` (``src, dst``); the scores sum to 1.

    Every row counts, so repeated edges weigh more; edges of a node to itself count too. No edges give
    no rows. Each score is within ``tolerance`` (relative) of the exact one.
    """
    if not 0 <= d < 1:
        raise ValueError(f"the share passed on must lie in [0, 1), got {d}")
    shares, nodes, ends = _prepared(edges.select("src", "dst"))
    inner = checkpoint_in_place(shares.where("inner").drop("inner"))
    senders, lost = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("lost"), F.lit(0.0))).first()
    n = senders + ends
    if not n:
        return nodes.select("node", F.lit(0.0).alias("score"))

    def held(lost: float) -> float:
        """What the nodes without outgoing edges hold, if ``lost`` reaches them from the others."""
        return (ends * (1 - d) / n + d * lost) / (1 - d * ends / n)

    # The scores are divided by their sum at the end; with this limit before, they stay within ``tolerance``.
    limit = tolerance / (2 + tolerance) * (1 - d) / n
    # Of the rounds in memory, newest last: the scores after each round and by how much it changed them.
    state = nodes.withColumn("scores", F.array(F.lit(1 / n))).withColumn("errors", F.array(F.lit(0.0)))
    weights, stuck = np.ones(1), [held(lost / n)]  # stuck: what nodes without outgoing edges hold, by round
    products, memory, least = np.zeros((0, 0)), MEMORY, np.inf
    while True:
        start = sum((F.col("scores")[i] * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))
        state = state.withColumn("start", start)
        spread = (1 - d) / n + d * float(weights @ stuck) / n
        score = F.lit(spread) + F.lit(d) * F.coalesce("got", F.lit(0.0))
        kept = min(memory - 1, len(products))
        last = lambda column, new: F.concat(F.slice(column, -kept, kept), F.array(new)) if kept else F.array(new)
        state = checkpoint_in_place(state.join(_received(state, inner), "node", "left").select(
            "node", "parts", "lost", last("scores", score).alias("scores"), last("errors", score - F.col("start")).alias("errors")
        ))
        newest = F.col("errors")[kept]
        totals = state.agg(
            F.max(F.abs(newest)), F.sum(F.abs(newest)), F.sum(F.col("scores")[kept] * F.col("lost")), F.sum(F.col("scores")[kept]),
            *[F.sum(newest * F.col("errors")[i]) for i in range(kept + 1)],
        ).first()
        largest, total = totals[:2]
        if largest <= limit:
            break
        stuck = [*stuck[len(stuck) - kept :], held(totals[2])]
        products = np.pad(products[len(products) - kept :, len(products) - kept :], (0, 1))
        products[-1, :] = products[:, -1] = totals[4:]
        if total > least:
            # The mix did harm. With a memory of one round only scores are passed on, which always converges.
            memory = max(1, memory - 1)
            products, stuck = products[-1:, -1:], stuck[-1:]
            state = state.withColumn("scores", F.slice("scores", -1, 1)).withColumn("errors", F.slice("errors", -1, 1))
        least = min(least, total)
        weights = _mix(products)
    rest = held(totals[2])
    whole = totals[3] + rest
    scored = state.select("node", "parts", F.element_at("scores", -1).alias("start"))
    others = _received(scored, shares.where(~F.col("inner"))).select("node", (F.lit((1 - d) / n + d * rest / n) + d * F.col("got")).alias("start"))
    return scored.select("node", "start").unionByName(others).select("node", (F.col("start") / F.lit(whole)).alias("score"))
