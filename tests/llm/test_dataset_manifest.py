"""Hash trees against a direct computation, and what their proofs reveal."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tessera.llm.dataset_manifest import climb, descend, document_manifest, folded, height, prove_rows, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, width):
    """Top digest and each leaf's siblings, level by level."""
    beside = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + width, len(nodes))) for i in range(0, len(nodes), width)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        nodes, below = [_digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("width, count", [(2, 1), (2, 2), (2, 7), (2, 64), (3, 10), (5, 26)])
def test_sweeps_give_every_leaf_its_siblings(width, count):
    leaves = [_digest(str(i)) for i in range(count)]
    top, received = climb(leaves, height(count, width), width)
    expected, beside = _tree(leaves, width)
    assert top == expected
    found = {place: [s for step in proof for s in step] for place, proof in descend(received, height(count, width), width, ())}
    assert {place: "".join(steps) for place, steps in found.items()} == {i: "".join(b) for i, b in enumerate(beside)}


def _documents():
    rows = [(i, f"text {i} é", "en", "web", i) for i in range(150)] + [(200 + i, None, None, None, None) for i in range(5)]
    return rows + [(300, "", "de", "", 0), (301, "a:b", "de", "-", -3), (302, "x" * 50000, "dé", "web", 50000), (-5, "z", "EN", "web", 1)]


def test_manifest_equals_direct_computation(spark, tmp_path):
    docs = _documents()
    spark.createDataFrame(docs, SCHEMA).withColumn("tree", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, extra=0: _digest(*map(field, (d[0], d[3], d[2], None if d[4] is None else d[4] + extra, d[1])))
    languages = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((d for d in docs if d[2] == lang), key=lambda d: d[0]) for lang in languages]
    trees = [_tree([leaf(d) for d in group], 2) for group in groups]
    root, above = _tree([t[0] for t in trees], 2)
    expected = {}
    for group, (subroot, beside), more in zip(groups, trees, above, strict=True):
        for doc, steps in zip(group, beside, strict=True):
            changed = crc32(str(doc[0]).encode()) % 7 == 0 and doc[4] is not None
            expected[doc[0]] = (leaf(doc), subroot, root, _digest(*steps, *more), not changed)
    rows = document_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows} == expected
    assert len(rows) == len(docs)
    assert all((r.folded_root == root) == r.verified for r in rows)
    assert 0 < sum(not r.verified for r in rows) < len(docs) / 3


def test_other_widths_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(i // 3 if i % 5 else None, "a" if i % 2 else None) for i in range(40)], "k int, g string")
    leaves = rows.select("k", "g", row_digest(["k", "g"]).alias("digest"))
    proven = prove_rows(leaves, "g", "k", width=3).select("*", folded("digest").alias("top")).collect()
    assert len(proven) == 40
    assert {r.top for r in proven} == {proven[0].root}
    assert len({r.subroot for r in proven}) == 2
    # The number of levels that a task climbs at once doesn't change the trees.
    others = prove_rows(leaves, "g", "k", width=3, levels=1).collect()
    assert sorted(map(repr, others)) == sorted(repr(r).replace(f", top='{r.top}'", "") for r in proven)
    assert prove_rows(leaves.limit(0), "g", "k").count() == 0
