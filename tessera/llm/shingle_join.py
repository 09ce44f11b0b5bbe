"""Near-duplicate documents: exact Jaccard join of word shingles through a token-group matrix.

Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct
``k``-word shingles. Similar documents are first gathered into groups: each joins the group that most of
its prefix shingles point to, whether it will be linked with the others or not. The matrix then holds,
for each group, the union of its members' prefix tokens. A document is compared with a group only if
it meets a token of that group at a place in the order that still allows enough overlap. Only such
groups are opened and their members compared, all within one task.

What keeps the work in proportion to the input:

* Shingles are ordered rarest first, so a passage shared by many documents stays out of the
  prefixes. Only the order depends on the counts; any order gives the same links.
* Exact copies are one set and take part once.
* Bit maps of half a byte a shingle rule out most links, with certainty, before the shingles are
  compared. Shingles are sent only for the documents that remain.
* A task finds the links of a group by counting shared shingles, and returns one for each member or
  visitor and each part of the group that is connected. No row stands for a pair.
* Hot tokens are split into blocks by set id, large groups into blocks of bounded size. Members of a large
  group that its first set is linked with need no more comparison with each other; only the rest visit
  the other blocks.

Sets, shingles and words are known by 64-bit hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import bit_filter
from tessera.llm.word_encoder import ranges
from tessera.llm.word_scan import SPACED, filled, gram_hashes, mix, scan, slices
from tessera.operators.components import connected_components, least_labels
from tessera.session import in_fewer_tasks

WORDS = 5
PERCENT = 75
#: Sets and shingles that a task compares at once; larger groups are split.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20
#: Shingles whose document counts are sent to every task to order the others by (2 MB).
ORDERED_SHINGLES = 1 << 18
#: Shingles a task counts at a time.
COUNTED_AT_ONCE = 1 << 21


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """(set id, sorted distinct shingle hashes) of each text; (None, empty) without words."""
    words = scan(texts, SPACED)
    hashes = words.hashes()
    grams = gram_hashes(hashes, k)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if first == last:
            yield None, grams[:0]
            continue
        found = np.unique(grams[first : last - k + 1]) if last - first >= k else gram_hashes(hashes[first:last], last - first)
        yield int(mix(found.sum(keepdims=True) * np.uint64(3) + np.uint64(len(found))).view(np.int64)[0]), found


FACTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_key", pa.int64()),
        ("set_id", pa.int64()),
        ("n", pa.int64()),
        ("token", pa.int64()),
        ("df", pa.int64()),
    ]
)


def _facts(docs: DataFrame, k: int) -> DataFrame:
    """Two kinds of rows from one pass over the texts: each document's set, and counts of shingles that a
    task met in more than one set."""

    def counted(sets):
        token, df = np.unique(np.concatenate(sets), return_counts=True)
        return filled(FACTS, token=token[df > 1].view(np.int64), df=df[df > 1])

    def run(batches):
        pending, held = {}, 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sizes = [], []
                for set_id, found in shingle_sets(part.column("text"), k):
                    ids.append(set_id)
                    sizes.append(len(found))
                    if set_id is not None and set_id not in pending:
                        pending[set_id] = found
                        held += len(found)
                yield filled(FACTS, doc_id=part.column("doc_id"), text_key=part.column("text_key"), set_id=ids, n=sizes)
                if held > COUNTED_AT_ONCE:
                    yield counted([*pending.values()])
                    pending, held = {}, 0
        if pending:
            yield counted([*pending.values()])

    return docs.mapInArrow(run, "doc_id long, text_key long, set_id long, n long, token long, df long")


PREFIXES = pa.schema([("token", pa.int64()), ("block", pa.int64()), ("set_id", pa.int64()), ("n", pa.int64()), ("reach", pa.int64())])


def _prefixes(docs: DataFrame, common: np.ndarray, df: np.ndarray, k: int, percent: int) -> DataFrame:
    """The rarest shingles of each set: enough that two linked sets share one.

    ``block`` is over 0 only for shingles in so many sets that their rows are dealt over blocks.
    ``reach`` says how large a partner may be if this shingle is the first that both share:
    ``reach >= percent * partner's n``. ``common`` holds the counted shingles in ascending order.
    """
    level = np.log2(np.maximum(df, 1)).astype(np.uint8)
    blocks = 1 + df // BLOCK

    def run(batches):
        seen = set()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for set_id, found in shingle_sets(part.column("text"), k):
                    if set_id is None or set_id in seen:
                        continue
                    seen.add(set_id)
                    n = len(found)
                    size = n - -(-percent * n // 100) + 1
                    block = np.zeros(n, np.int64)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                        known = common[at] == found
                        if known.any():
                            order = np.argsort(np.where(known, level[at], 0), kind="stable")
                            block = np.where(known & (blocks[at] > 1), 1 + set_id % blocks[at], 0)[order]
                            found = found[order]
                    reach = 100 * n - (100 + percent) * np.arange(size)
                    rows.append((found[:size], block[:size], np.full(size, set_id), np.full(size, n), reach))
                if rows:
                    token, *others = (np.concatenate(x) for x in zip(*rows, strict=True))
                    yield filled(PREFIXES, **dict(zip(PREFIXES.names, [token.view(np.int64), *others], strict=True)))
                if len(seen) > 1 << 18:
                    seen.clear()

    return docs.mapInArrow(run, "token long, block long, set_id long, n long, reach long")


def bit_map(shingles: np.ndarray) -> bytes:
    """Presence bits of a set, four or more for each shingle; the length is a power of two."""
    size = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class BitMaps:
    """Bit maps of a block's sets, to rule out most links with certainty before shingles are compared.

    Each bit set on one side only stands for a shingle, at least, that the other set lacks.
    """

    def __init__(self, maps: list[bytes], sizes: list[int], percent: int):
        self.percent, self.of_length = percent, {}
        lengths = np.array([len(m) for m in maps])
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            held = np.frombuffer(b"".join(maps[i] for i in rows), np.uint64).reshape(len(rows), -1)
            self.of_length[length] = rows, held, np.array(sizes)[rows]

    def may_link(self, data: bytes, n: int) -> np.ndarray:
        """Places of the sets that may be linked with this one, itself included if it is in the block."""
        out = [np.zeros(0, np.int64)]
        for length, (rows, held, sizes) in self.of_length.items():
            one = np.frombuffer(data, np.uint64)
            # Longer maps are folded; sets of which one is over twice as large can't be linked.
            if len(data) == 2 * length:
                one = one[: len(one) // 2] | one[len(one) // 2 :]
            elif length == 2 * len(data):
                held = held[:, : len(one)] | held[:, len(one) :]
            elif length != len(data):
                continue
            common = np.minimum(n - np.bitwise_count(one & ~held).sum(1, dtype=np.int64), sizes - np.bitwise_count(held & ~one).sum(1, dtype=np.int64))
            out.append(rows[(common > 0) & (100 * common >= self.percent * (sizes + n - common))])
        return np.concatenate(out)


class Block:
    """Sets of shingles, held so that one more is compared with all at once."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent, self.sizes = sets, percent, np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        self.shingles, self.owner = shingles[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def linked(self, found: np.ndarray) -> np.ndarray:
        """Places of the sets that ``found`` is linked with."""
        start, stop = (np.searchsorted(self.shingles, found, side) for side in ("left", "right"))
        common = np.bincount(self.owner[ranges(start, stop - start)], minlength=len(self.sizes))
        return np.flatnonzero((common > 0) & (100 * common >= self.percent * (self.sizes + len(found) - common)))

    def labels(self) -> np.ndarray:
        """For each set, the first of those that links within the block connect it with."""
        partners = [others[others < i] for i, others in enumerate(map(self.linked, self.sets))]
        return least_labels(len(partners), np.repeat(np.arange(len(partners)), [len(p) for p in partners]), np.concatenate(partners))


ROLES = ["group", "block", "visits", "set_id"]


def _meet(rows: DataFrame, held: DataFrame, start: Callable, visit: Callable, names: list[str]) -> DataFrame:
    """Let the visitors of each block meet its members.

    ``rows`` has the columns ``ROLES``, with 1 in ``visits`` for visitors; ``held`` gives ``n`` and ``data`` of each set.
    ``start(key, ids, sizes, data)`` compares the members with each other, ``visit(state, key, id, size, data)`` a
    visitor with them. Both return rows of ``names``, the former after the state for the latter. A task holds
    the members of one block at a time and lets the visitors pass by.
    """

    def run(batches):
        key, members, state, out = None, ([], [], []), None, []
        for batch in itertools.chain(batches, [None]):
            # The data are taken row by row, as they may be long.
            columns = [] if batch is None else [*(c.to_pylist() for c in batch.columns[:-1]), (value.as_py() for value in batch.columns[-1])]
            for group, block, visits, *one in itertools.chain(zip(*columns, strict=True), [(None, None, 0)] if batch is None else []):
                if key != (group, block):
                    if state is None and members[0]:
                        out += start(key, *members)[1]
                    key, members, state = (group, block), ([], [], []), None
                if not visits:
                    for column, value in zip(members, one, strict=False):
                        column.append(value)
                elif members[0]:
                    if state is None:
                        state, found = start(key, *members)
                        out += found
                    out += visit(state, key, *one)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)
            out = []

    sent = rows.join(held, "set_id").select(*ROLES, "n", "data").repartition("group", "block")
    return sent.sortWithinPartitions("group", "block", "visits").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _near(rows: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Those of ``rows`` whose set may be linked with another of its block, by their bit maps."""

    def start(key, ids, sizes, data):
        maps = BitMaps(data, sizes, percent)
        told = np.array([(maps.may_link(one, size) != i).any() for i, (size, one) in enumerate(zip(sizes, data, strict=True))])
        return (maps, ids, told), [(*key, 0, ids[i]) for i in np.flatnonzero(told).tolist()]

    def visit(state, key, set_id, size, data):
        maps, ids, told = state
        found = maps.may_link(data, size)
        new = found[~told[found]]  # each member is told once, however many visitors it has
        told[new] = True
        return [(*key, 1, set_id), *((*key, 0, ids[i]) for i in new.tolist())] if len(found) else []

    return _meet(rows, maps, start, visit, ROLES).distinct()


def _connected(rows: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the sets of each block as all their links would."""

    def start(key, ids, sizes, data):
        block = Block([np.frombuffer(d, np.uint64) for d in data], percent)
        labels = block.labels()
        return (block, ids, labels), [(ids[i], ids[j]) for i, j in enumerate(labels.tolist()) if i != j]

    def visit(state, key, set_id, size, data):
        block, ids, labels = state
        found = block.linked(np.frombuffer(data, np.uint64))
        # One link with each connected part of the block is enough.
        return [(set_id, ids[i]) for i in found[np.unique(labels[found], return_index=True)[1]].tolist()]

    return _meet(rows, shingles, start, visit, ["a", "b"])


def _read(docs: DataFrame, wanted: DataFrame, sets: DataFrame, k: int, data: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``set_id, n, data`` of the ``wanted`` sets, made from the shingles of one document that has each."""
    wanted = wanted.select("set_id").distinct().join(sets, "set_id").select("set_id", "doc_id").checkpoint()
    held = bit_filter.build(wanted, "doc_id")

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(bit_filter.may_hold(held, batch.column("doc_id"))))
            for part in slices(batch, "text"):
                found = {i: s for i, s in shingle_sets(part.column("text"), k) if i is not None}
                columns = [pa.array([*found], pa.int64()), pa.array(map(len, found.values()), pa.int64()), pa.array(map(data, found.values()), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "data"])

    read = docs.mapInArrow(run, "set_id long, n long, data binary").join(wanted.select("set_id"), "set_id", "left_semi")
    return read.dropDuplicates(["set_id"])


def _links(meeting: DataFrame, homes: DataFrame, sets: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all linked sets. ``meeting`` has the groups that each set is compared with, its own
    among them if others there may be linked with it; ``homes`` the group of each set."""
    opened = meeting.select("group").distinct()
    members = homes.join(opened, "group").join(sets, "set_id").select("group", "set_id", "n")
    sizes = members.groupBy("group").agg((1 + F.floor(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES))).cast("int").alias("blocks"))
    members = members.join(sizes, "group").select("group", F.pmod("set_id", "blocks").cast("int").alias("block"), F.lit(0).alias("visits"), "set_id", "blocks")
    members = in_fewer_tasks(members).checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    others = meeting.join(homes.withColumnRenamed("group", "home"), "set_id").where("group <> home")
    rows = members.select(ROLES).unionByName(others.join(sizes, "group").select("group", every.alias("block"), F.lit(1).alias("visits"), "set_id"))

    # The set that a large group is named after is compared with all its members. Those linked with it are connected
    # already; only the others visit the group's other blocks.
    large, starred = members.where("blocks > 1"), None
    if not large.isEmpty():
        first = large.select("group", "block", F.lit(0).alias("visits"), F.col("group").alias("set_id")).distinct()
        star = first.unionByName(large.select("group", "block", F.lit(1).alias("visits"), "set_id")).checkpoint()
        starred = in_fewer_tasks(_connected(star, _read(docs, star, sets, k, np.ndarray.tobytes), percent)).checkpoint()
        left = large.join(starred.select(F.col("a").alias("set_id")), "set_id", "left_anti")
        across = left.select("group", "set_id", F.col("block").alias("home"), every.alias("block")).where("block <> home")
        rows = rows.unionByName(across.select("group", "block", F.lit(1).alias("visits"), "set_id"))

    near = in_fewer_tasks(_near(rows, _read(docs, rows, sets, k, bit_map), percent)).checkpoint()
    links = _connected(near, _read(docs, near, sets, k, np.ndarray.tobytes), percent)
    return links if starred is None else links.unionByName(starred)


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id, text_key, group_id, n_shingles, component_id``: one row per row of ``docs``.

    ``text_key`` is ``xxhash64(text)``. Linked documents have the same ``group_id``; ``component_id`` is the least ``doc_id`` that links lead to, the document itself included.
    Words are set off by ASCII white space; ``A``-``Z`` count as lower case. A text of fewer than
    ``k`` words is one shingle. Texts that are null, empty or blank have no shingle and a null
    ``group_id``; they are linked with nothing. Rows that repeat a ``doc_id`` are documents of their
    own. ``docs`` is read four times, so pass a stored table. A null ``doc_id`` stays null and is never the least one unless the component has no other.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be over 0 and at most 100")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    # Tasks of several partitions each meet more of the shingles that documents share.
    tasks = max(3 * docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions() // 8)
    facts = _facts(docs.coalesce(tasks), k).checkpoint()
    rows = facts.where("n IS NOT NULL").select("doc_id", "text_key", "set_id", "n")
    sets = facts.where("set_id IS NOT NULL").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id"))

    counts = facts.where("token IS NOT NULL").groupBy("token").agg(F.sum("df").alias("df"))
    top = counts.orderBy(F.desc("df"), "token").limit(ORDERED_SHINGLES).toArrow()
    common, df = top.column("token").to_numpy().view(np.uint64), top.column("df").to_numpy()
    order = np.argsort(common)

    # Prefix shingles that several sets share, where sizes and places allow a link between some of them.
    key = Window.partitionBy("token", "block")
    shared = (
        _prefixes(docs, common[order], df[order], k, percent)
        .withColumns({"first": F.min("set_id").over(key), "last": F.max("set_id").over(key)})
        .where("first <> last OR block > 0")
        .drop("last", "block")
        .checkpoint()
    )
    votes = shared.groupBy("set_id", "first").agg((-F.count(F.lit(1))).alias("votes"))
    homes = votes.groupBy("set_id").agg(F.min(F.struct("votes", "first")).alias("best")).select("set_id", F.col("best.first").alias("group"))
    homes = in_fewer_tasks(homes).checkpoint()

    # The matrix of groups and their shingles.
    placed = shared.drop("first").join(homes, "set_id")
    matrix = placed.groupBy("token", "group").agg(F.max("reach").alias("group_reach"), F.min("n").alias("least_n"), F.count(F.lit(1)).alias("holders"))
    meeting = (
        placed.alias("q")
        .join(
            matrix.alias("m"),
            (F.col("q.token") == F.col("m.token"))
            & ((F.col("m.group") > F.col("q.group")) | (F.col("m.group") == F.col("q.group")) & (F.col("m.holders") > 1))
            & (F.col("m.group_reach") >= percent * F.col("q.n"))
            & (F.col("q.reach") >= percent * F.col("m.least_n")),
        )
        .select("q.set_id", "m.group")
        .distinct()
    )
    links = _links(in_fewer_tasks(meeting).checkpoint(), homes, sets, docs, k, percent)
    merged = connected_components(links).select(F.col("vertex").alias("set_id"), F.col("component").alias("group"))
    placed = sets.select("set_id", "doc_id").join(merged, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component = placed.select("set_id", "group").join(least, "group").select("set_id", F.col("group").alias("group_id"), "component_id")
    return rows.join(component, "set_id", "left").select(
        "doc_id", "text_key", "group_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the least ``doc_id``.

    Texts without words all stay. Of rows that are repeated exactly, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, percent=percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = groups.where("group_id IS NOT NULL").groupBy("group_id").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key")
    wordless = groups.where("group_id IS NULL").select("doc_id", "text_key").distinct()
    prefix = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    own, key, alone = (f"{prefix}{name}" for name in ("id", "key", "alone"))
    kept = first.withColumn(alone, F.lit(False)).unionByName(wordless.withColumn(alone, F.lit(True)))
    kept = kept.select(F.col("doc_id").alias(own), F.col("text_key").alias(key), alone)
    same = docs[doc_id].cast("long").eqNullSafe(kept[own]) & (F.xxhash64(docs[text]) == kept[key])
    rows = docs.join(kept, same).withColumn(alone, F.when(F.col(alone), F.monotonically_increasing_id()))
    return rows.dropDuplicates([own, key, alone]).select(docs.columns)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
