"""A manifest that proves what a dataset holds: hash trees over its rows, with a proof for every row.

Every row becomes a leaf, the digest of its fields. The leaves of each group (a language, say) form a
tree, and the groups' top digests form one more tree, whose top is the digest of the whole dataset. A
row's proof is the list of digests beside its way to the top: whoever holds the row, its proof and the
top digest can check the row without the dataset.

Trees are built by time-forward processing. Every node has a label, and labels ascend from the leaves to
the top. A node sends its digest to its parent through a priority queue ordered by the receiver's label,
so that a node finds the digests of all its children when its turn comes. A second sweep runs through
the labels backwards: a node sends each child the part of the proof that lies above it. The queue is
external: a bundle of neighbouring nodes is swept in one task with a short queue in memory, and what goes
beyond it is sorted and spilled by Spark's shuffle. A round climbs as many levels as a bundle has, so
a hundred billion rows take four rounds, and no task ever holds more than one bundle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUNDLE_LEVELS = 12  # levels of a tree that one task climbs at once; with two children a node, 4096 leaves

STEP = "array<struct<left: string, right: string>>"
Proof = tuple[tuple[str, str], ...]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- sweeps over one bundle


def _label(level: int, place: int, width: int) -> tuple[int, int, int]:
    """Labels ascend by the last leaf below a node, then by level: children come before their parent."""
    return (place + 1) * width**level, level, place


def climb(leaves: Sequence[str], levels: int, width: int) -> tuple[str, list[list[str]]]:
    """Sweep up ``levels`` levels. Returns the top digest and the digests that every node received, by label."""
    queue: list = []
    received: list[list[str]] = []
    top = leaves[0]
    for place in range(len(leaves) + 1):
        # After the last leaf, all nodes that still wait are due.
        while queue and (place == len(leaves) or queue[0][0][0] <= place):
            label, children = queue[0][0], []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[2])
            received.append(children)
            top = digest("".join(children))
            if label[1] < levels:
                heapq.heappush(queue, (_label(label[1] + 1, label[2] // width, width), label[2], top))
        if place < len(leaves) and levels:
            heapq.heappush(queue, (_label(1, place // width, width), place, leaves[place]))
    return top, received


def descend(received: list[list[str]], levels: int, width: int, above: Proof) -> Iterator[tuple[int, Proof]]:
    """Sweep down from the top, whose proof is ``above``: every leaf's place and proof, last leaf first."""
    backwards = lambda level, place: tuple(-x for x in _label(level, place, width))
    queue = [(backwards(levels, 0), above)]
    while queue:
        (_, level, place), proof = heapq.heappop(queue)
        if level == 0:
            yield -place, proof
            continue
        children = received.pop()
        for i in range(len(children)):
            step = ("".join(children[:i]), "".join(children[i + 1 :]))
            heapq.heappush(queue, (backwards(-level - 1, -place * width + i), (step, *proof)))


def height(nodes: int, width: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // width), levels + 1
    return levels


# ---------------------------------------------------------------- trees over many tasks


def _in_trees(rows: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``tree`` (a number that ascends with ``by``, nulls first), their ``place`` in it and
    its ``total`` of rows.

    Rows are sorted over all tasks, so a group that holds most rows is spread. Places follow from the
    number of rows in each part of each task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, by, *order).sortWithinPartitions(by, *order)
    # Stored, as the bounds between tasks come from a sample and would differ in a second run.
    at = ordered.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    at = at.withColumn("_task", F.shiftright("_at", 33)).withColumn("_row", F.col("_at").bitwiseAND((1 << 33) - 1))
    runs = at.groupBy("_task", by).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tasks = runs.groupBy("_task").agg(F.sum("_n").alias("_n"))  # a row for each task
    before = tasks.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    runs = runs.join(before, "_task").withColumn("_first", F.col("_first") + F.col("_before"))
    runs = runs.withColumnRenamed(by, "_by").withColumnRenamed("_task", "_run")
    trees = runs.groupBy(F.col("_by").alias("_of")).agg(F.min("_first").alias("tree"), F.sum("_n").alias("total"))
    runs = runs.join(trees, F.col("_by").eqNullSafe(F.col("_of"))).select("_run", "_by", "_before", "tree", "total")
    found = at.join(runs, (F.col("_task") == F.col("_run")) & F.col(by).eqNullSafe(F.col("_by")))
    return found.select(*rows.columns, "tree", "total", (F.col("_row") + F.col("_before") - F.col("tree")).alias("place"))


def _bundled(nodes: DataFrame, size: int) -> DataFrame:
    return nodes.withColumn("bundle", F.expr(f"place div {size}"))


def _climb_round(nodes: DataFrame, width: int, most: int) -> DataFrame:
    """Replace each bundle by its top node: ``tree, total, place, digest``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, total, bundle = (table.column(c)[0].as_py() for c in ("tree", "total", "bundle"))
        top, _ = climb(table.column("digest").to_pylist(), min(most, height(total, width)), width)
        rows = {"tree": [tree], "total": [-(-total // width**most)], "place": [bundle], "digest": [top]}
        return pa.table(rows, schema=pa.schema([("tree", pa.int64()), ("total", pa.int64()), ("place", pa.int64()), ("digest", pa.string())]))

    sent = _bundled(nodes.select("tree", "total", "place", "digest"), width**most)
    return sent.groupBy("tree", "bundle").applyInArrow(run, "tree long, total long, place long, digest string")


def _descend_round(nodes: DataFrame, above: DataFrame, width: int, most: int) -> DataFrame:
    """``nodes`` with the columns of ``above`` (``tree, place`` of their bundle's top node, its ``proof`` and the
    digests ``subroot, root``), the proof now reaching down to each node."""
    extra = [f for f in nodes.schema.fields if f.name not in ("tree", "total", "place", "digest")]
    names = [f.name for f in extra]

    def run(table: pa.Table) -> pa.Table:
        # The one row without a place is the message from above.
        message = table.filter(pc.is_null(table.column("place"))).to_pylist()[0]
        table = table.filter(pc.is_valid(table.column("place"))).sort_by("place")
        levels = min(most, height(table.column("total")[0].as_py(), width))
        _, received = climb(table.column("digest").to_pylist(), levels, width)
        steps = tuple((s["left"], s["right"]) for s in message["proof"])
        proofs = [proof for _, proof in descend(received, levels, width, steps)][::-1]
        flat = [step for proof in proofs for step in proof]
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], ["left", "right"])
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in proofs])]).astype(np.int32)
        same = lambda name: pa.array([message[name]] * len(proofs), pa.string())
        kept = table.select(["tree", "place", "digest", *names])
        return kept.append_column("proof", pa.ListArray.from_arrays(offsets, pairs)).append_column("subroot", same("subroot")).append_column("root", same("root"))

    sent = _bundled(nodes, width**most).unionByName(above.withColumnRenamed("place", "bundle"), allowMissingColumns=True)
    carried = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in extra)
    schema = f"tree long, place long, digest string{carried}, proof {STEP}, subroot string, root string"
    return sent.groupBy("tree", "bundle").applyInArrow(run, schema)


def _prove(nodes: DataFrame, width: int, levels: int, above) -> DataFrame:
    """Build the trees of ``nodes`` (``tree, total, place, digest`` and more), pass their top nodes to ``above``,
    which adds ``proof, subroot, root``, and send these down to every node."""
    largest = nodes.agg(F.max("total")).first()[0] or 0
    rounds = [nodes]
    while len(rounds) == 1 or largest > 1:
        rounds.append(_climb_round(rounds[-1], width, levels).checkpoint())
        largest = -(-largest // width**levels)
    found = above(rounds.pop())
    for nodes in reversed(rounds):
        found = _descend_round(nodes, found.select("tree", "place", "proof", "subroot", "root"), width, levels)
    return found


def prove_rows(leaves: DataFrame, by: str, order: str, width: int = 2, levels: int = BUNDLE_LEVELS) -> DataFrame:
    """``leaves`` with their ``proof`` and the digests ``subroot`` of their group and ``root`` of all rows.

    ``leaves`` has a column ``digest``, the group ``by`` and the ``order`` within it; other columns are kept.
    Every ``width`` neighbours share a parent, whose digest is that of theirs joined; the last parent of a
    level may have fewer, even one. A task climbs ``levels`` levels at once. Groups are in the order of ``by``, nulls first, and null is a group of its
    own. Rows equal in ``order``, nulls too, are ordered by digest, so repeated rows are neighbours and each
    has its own proof. No rows give no rows. The names ``tree, total, place, bundle, proof, subroot, root``
    may not occur in ``leaves``.
    """
    rows = _in_trees(leaves, by, (order, "digest"))

    def above_all(top: DataFrame) -> DataFrame:
        return top.select("tree", "place", F.array().cast(STEP).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def above_groups(tops: DataFrame) -> DataFrame:
        groups = _in_trees(tops.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "digest"), "all", ("group",))
        proven = _prove(groups.drop("all"), width, levels, above_all)
        return proven.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")

    return _prove(rows, width, levels, above_groups).select(*leaves.columns, "proof", "subroot", "root")


# ---------------------------------------------------------------- digests as column expressions


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row's fields: each is ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The top digest that ``leaf`` and its ``proof`` lead to. It is the dataset's only if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document of the table ``documents``, by language, and what an audit of changed rows finds.

    In about every seventh document the audit raises ``n_chars`` by one before it folds the proof. Columns:
    ``doc_id, leaf, subroot, root, proof_sha256`` (digest of the proof's digests), ``folded_root, verified``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    shown = row_digest([*fields[:3], F.col("n_chars") + F.lit(1), "text"])
    leaves = docs.select("doc_id", "lang", row_digest(fields).alias("digest"), F.when(changed, shown).alias("shown"))
    proven = prove_rows(leaves, "lang", "doc_id")
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(beside, 256).alias("proof_sha256"),
        folded(F.coalesce("shown", "digest")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
