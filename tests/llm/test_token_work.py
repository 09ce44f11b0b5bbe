"""Token ids, token counts and packing against direct computation. All texts are made up."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import sequence_packing
from tessera.llm.sequence_packing import pack_lengths, pack_pieces, token_pieces
from tessera.llm.token_counts import PieceModel, token_counts
from tessera.llm.toxicity import word_inputs
from tessera.llm.word_encoder import WordEncoder
from tessera.llm.word_scan import slices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["á ́b", "x y \x85z\tq\n\n'S it's,'s 'she", "<|endoftext|>a b<|startoftext|>", "ΣΑΣ ΑΣ.", "가 ᆨ", "", None, "\x1cab  ", "don't 12,5 $$ ~~é,—, İ K"]


def test_remembered_words_give_the_tokenizers_ids():
    encoder = WordEncoder(TOKENIZER)
    for texts in (ODD, ODD[::-1], [ODD[1]] * 3):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, a, b in zip(texts, offsets, offsets[1:]):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_piece_has_a_place_without_gaps(spark):
    rng = random.Random(2)
    docs = [(i, t, 0, 0) for i, t in enumerate(ODD)] + [(3, "same id", 0, 0), (None, "no id", 0, 0)]
    docs += [(100 + i, " ".join(rng.choice(["the", "of", "x,"]) for _ in range(rng.choice([0, 10, 10, 300, 5000]))), 0, 0) for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, offset int, length int")
    rows = pack_pieces(token_pieces(frame, TOKENIZER)).collect()
    encoder = WordEncoder(TOKENIZER).tokenizer
    expected = []
    for doc_id, text, *_ in docs:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected.append((doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=repr) == sorted(expected, key=repr)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= 1.02 * sum(filled.values()) / 2048 + 1
    assert pack_pieces(token_pieces(frame.limit(0), TOKENIZER)).count() == 0


def test_packing_is_close_to_the_lower_bound():
    rng = random.Random(1)
    for lengths in ([700] * 90, [1100, 900, 48] * 50, [rng.randrange(1, 2049) for _ in range(5000)], [2048, 1], []):
        counts = {x: lengths.count(x) for x in set(lengths)}
        plan = pack_lengths(counts)
        assert sorted(x for held, n in plan for x in held * n) == sorted(lengths) and all(sum(held) <= 2048 for held, _ in plan)
        bound = max(-(-sum(lengths) // 2048), sum(x > 1024 for x in lengths), -(-lengths.count(700) // 2))
        assert sum(n for _, n in plan) <= 1.02 * bound + 1


def best_segmentation(model, word):
    states = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(states[end - 1][0] + size * model.byte, -end, states[end - 1][1] + size)]
        options += [(states[i][0] + model.scores[word[i:end]], -i, states[i][1] + 1) for i in range(end) if word[i:end] in model.scores]
        best = max(options)
        states.append((best[0], best[2]))
    return states[-1]


def test_counts_equal_a_segmentation_of_each_word(spark):
    model = PieceModel.from_file(VOCABULARY)
    texts = [*ODD, "thinking things thin 日本語 The the\n" * 3]
    rows = token_counts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string"), VOCABULARY).collect()
    for r in rows:
        words = (texts[r.doc_id] or "").replace("\x1c", "\0").encode().split()
        found = [best_segmentation(model, "▁" + w.decode().replace("\0", "\x1c")) for w in words]
        assert (r.n_words, r.n_tokens) == (len(found), sum(n for _, n in found))
        assert abs(r.log_probability - sum(s for s, _ in found)) < 1e-6


def test_most_pieces_are_packed_by_the_linear_program(monkeypatch):
    rng = random.Random(3)
    counts = Counter(min(2047, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20000))
    left = []
    monkeypatch.setattr(sequence_packing, "_best_fit", lambda histogram, _: left.append(sum(histogram.values())) or [])
    pack_lengths(counts)
    assert left[0] < 0.2 * 20000


def test_work_arrays_stay_small():
    """A worker may keep the memory that its largest slice of texts took."""
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 500] * 400})
    tracemalloc.start()
    for part in slices(batch, "text"):
        word_inputs(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 << 20
