"""Token alignment against encoding whole texts and comparing all ends. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.token_alignment import TokenPairs, document_token_alignment, shared_ends

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [
    None, "", " ", "   ", "a", " a  b   c ", "it's the\n\n end.\t x\r\n", "a\u00a0 b \u00a0c\u3000 d \u2003e \x85 f", "x▁y", "▁",
    "café café naïve ﬁn", "<|endoftext|> <s>a</s> <unk>", "日本語 の text \U0001f600\U0001f468\u200d\U0001f469", "\x00\x01 \x1c\x1d \x7f",
    "12 345  6789 $$%%% ((a))", "“quoted” — and… so", "internationalisation " * 3000, "x" * 9000, "İ ß \u00a0", "a \u2009 b\u2028 c",
]


@pytest.fixture(scope="module")
def pairs():
    return TokenPairs(*PATHS)


def _whole(pairs, text):
    """Groups of one text, encoded as a whole, from the set of ends of both."""
    if not text:
        return []
    a, b = pairs.a.encode(" " + text, add_special_tokens=False).ids, pairs.b.encode(text)
    joined = [b"".join(table[i] for i in ids) for table, ids in ((pairs.a_bytes, a), (pairs.b_bytes, b))]
    if set(joined) != {(" " + text).encode()}:
        return []
    ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((pairs.a_bytes, a), (pairs.b_bytes, b))]
    groups, x, y = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[x:i], b[y:j]))
        x, y = i, j
    return groups


def _texts():
    rng = random.Random(3)
    parts = ["\u00a0", "\u2003", "\u3000", "the", " ", "  ", "\n", "\u00a0", "tion", "é", "Zu", "'s", ".", "9", "\u3000", "-", "日"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]


def test_groups_equal_those_of_whole_texts(pairs):
    texts = _texts()
    for _ in range(2):  # the second time from memory
        found = pairs.align(pa.array(["before", *texts], pa.string()).slice(1))
        for i, text in enumerate(texts):
            groups = _whole(pairs, text)
            written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            assert found["groups"][i].as_py() == written, text
            assert found["n_groups"][i] == len(groups)
            assert found["links"][i].as_py() == [a[-1] * len(pairs.b_bytes) + b[-1] for a, b in groups]


def test_shared_ends_of_random_cuts():
    rng = np.random.default_rng(5)
    for _ in range(200):
        texts = rng.integers(0, 5, rng.integers(1, 8)) * 7
        stops = np.cumsum(texts)
        a, b = (np.unique(np.concatenate([rng.choice(stops[-1] + 1, rng.integers(0, stops[-1] + 1), replace=False), stops])) for _ in range(2))
        a, b = a[a > 0], b[b > 0]
        in_a, in_b = shared_ends(a, b, np.concatenate([[0], np.searchsorted(a, stops, "right")]))
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_documents(spark, tmp_path, pairs):
    texts = _texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    groups = [_whole(pairs, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = {r.doc_id: r for r in document_token_alignment(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        digest = sha256(written.encode()).hexdigest() if g else ""
        expected = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
        assert tuple(found[i])[1:] == expected


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_token_alignment(spark, str(tmp_path)).count() == 0
