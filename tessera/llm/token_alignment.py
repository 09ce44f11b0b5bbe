"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes in their own places. Where both have a token end, the text can be cut
without breaking a token of either, so these shared cuts part it into the smallest groups of tokens that
mean the same bytes. The last tokens of a group end together and are linked; how often a pair of ids is
linked in the whole corpus shows which tokens correspond, for instance to carry embeddings over.

Shared cuts are found by divide and conquer. In an interval of tokens, a shared end is sought from the
middle on: each side looks up by bisection the first end not before the other's, until they agree. The
interval is parted there and its halves are treated alike; one without a shared end stays a group. All
intervals of a slice of texts are halved at once, so numpy does the work.

Texts are encoded by pieces that begin at a space, and each distinct piece once.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.word_encoder import ranges
from tessera.llm.word_scan import WordMemo, scan, slices
from tessera.session import scratch_path

REMEMBERED = 1_500_000  # pieces of text kept between batches, about 70 bytes each

_ALL = np.ones(256, bool)
_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True


def _piece_begins(data: np.ndarray) -> np.ndarray:
    """Between bytes, before a space that follows no white space. No token crosses such a place.

    White space outside ASCII is told by the first byte of its character, which also spares a few others.
    """
    spaced = _SPACE[data[:-1]]
    spaced[1:] |= data[:-2] == 0xC2
    spaced[2:] |= (data[2:-1] >= 0x80) & (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    return (data[1:] == 0x20) & ~spaced


def byte_level_bytes(token: str) -> bytes:
    """Bytes of an entry of a byte-level vocabulary, which writes every byte as a visible character: those
    visible in Latin-1 as they are, the others as the characters from U+0100 on, in order."""
    return bytes(_byte_characters()[c] for c in token)


@functools.cache
def _byte_characters() -> dict[str, int]:
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the ends in ``a`` and ``b`` (ascending) that are in both.

    ``first`` parts ``a`` into texts; the last end of each text is shared.
    """
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last = first[1:][np.diff(first) > 0] - 1
    in_a[last], in_b[np.searchsorted(b, a[last])] = True, True
    low, high = first[:-1], first[1:] - 1  # ends low to high - 1 are still open
    while len(low):
        open_ = low < high
        low, high = low[open_], high[open_]
        middle = (low + high) // 2
        at, found = middle.copy(), np.full(len(low), -1)
        seeking = np.arange(len(low))
        while len(seeking):
            there = np.searchsorted(b, a[at[seeking]])
            same = b[there] == a[at[seeking]]
            found[seeking[same]] = there[same]
            seeking, there = seeking[~same], there[~same]
            at[seeking] = np.searchsorted(a, b[there])
            seeking = seeking[at[seeking] < high[seeking]]
        cut = found >= 0
        in_a[at[cut]], in_b[found[cut]] = True, True
        # Ends between the middle and the cut are known not to be shared.
        low, high = np.stack([low, np.where(cut, at + 1, high)], 1).ravel(), np.stack([middle, high], 1).ravel()
    return in_a, in_b


class TokenPairs:
    """Encodes texts with a byte-level tokenizer (A) and a sentence-piece model (B) and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        entries = sorted((i, t) for t, i in self.a.get_vocab().items())
        special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
        a_bytes = dict((i, t.encode() if i in special else byte_level_bytes(t)) for i, t in entries)
        self.a_bytes = [a_bytes.get(i, b"") for i in range(entries[-1][0] + 1)]
        whole = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in whole]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)]
        # Text of every id with the sign that follows it: within its group, or after its last token.
        written = [f"{i}{sign}".encode() for tokens, signs in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(tokens)) for sign in signs]
        self.text_length = np.array([len(w) for w in written])
        width = self.text_length.max()
        self.text = np.frombuffer(b"".join(w.ljust(width) for w in written), np.uint8).reshape(-1, width)
        self._forget()

    def _forget(self) -> None:
        self.ids, self.memo = [np.zeros(0, np.int32)] * 2, WordMemo(self._learn)

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, ...]:
        """First place in ``ids`` and number of ids of each piece for A, the same for B, and whether both give its bytes back."""
        a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        # B adds a space of its own, except to nothing.
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode([p[1:] for p in pieces], num_threads=1)]
        out: list[np.ndarray] = []
        for side, found in enumerate((a, b)):
            size = np.fromiter(map(len, found), np.int32, len(found))
            out += [(len(self.ids[side]) + np.cumsum(size) - size).astype(np.int32), size]
            self.ids[side] = np.concatenate([self.ids[side], np.fromiter(itertools.chain.from_iterable(found), np.int32)])
        back = lambda tokens, ids: b"".join([tokens[i] for i in ids])
        right = [back(self.a_bytes, x) == back(self.b_bytes, y) == p.encode() for x, y, p in zip(a, b, pieces, strict=True)]
        return *out, np.array(right, bool)

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """``n_a, n_b, n_groups``, ``groups`` and ``links`` of each text; see :func:`align_tokens`."""
        if len(self.memo.known) > REMEMBERED:
            self._forget()
        pieces = scan(pc.binary_join_element_wise("", texts, " "), _ALL, _piece_begins, fold=False)
        at = self.memo.places(pieces)
        a_start, a_size, b_start, b_size, right = (values[at] for values in self.memo.values)
        # An empty text, now a space, has no tokens, nor has one with a piece that isn't given back.
        wrong = np.concatenate([[0], np.cumsum(~right)])
        kept = np.repeat((np.diff(wrong[pieces.first]) == 0) & (np.diff(pieces.offsets) > 1), pieces.counts)
        a_size, b_size = a_size * kept, b_size * kept
        a, b = self.ids[0][ranges(a_start, a_size)], self.ids[1][ranges(b_start, b_size)]
        a_first, b_first = (np.concatenate([[0], np.cumsum(size)])[pieces.first] for size in (a_size, b_size))
        in_a, in_b = shared_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]), a_first)
        a_cut, b_cut = np.flatnonzero(in_a), np.flatnonzero(in_b)
        group_first = np.searchsorted(a_cut, a_first)
        # Written, a group's tokens of A come before those of B.
        code = np.empty(len(a) + len(b), np.int32)
        b_before, a_until = np.concatenate([[0], b_cut + 1]), np.concatenate([a_cut + 1, [0]])
        code[np.arange(len(a)) + b_before[np.cumsum(in_a) - in_a]] = 2 * a + in_a
        code[np.arange(len(b)) + a_until[np.cumsum(in_b) - in_b]] = 2 * (b + len(self.a_bytes)) + in_b
        size = self.text_length[code]
        written = self.text[code][np.arange(self.text.shape[1]) < size[:, None]]
        end = np.concatenate([[0], np.cumsum(size)])[a_first + b_first]
        # The last group of a text is not followed by a sign.
        last = end[1:][np.diff(end) > 0] - 1
        written = np.delete(written, last)
        end -= np.searchsorted(last, end)
        groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(end.astype(np.int32)), pa.py_buffer(written))
        links = pa.ListArray.from_arrays(group_first.astype(np.int32), pa.array(a[a_cut].astype(np.int64) * len(self.b_bytes) + b[b_cut]))
        return {"n_a": np.diff(a_first), "n_b": np.diff(b_first), "n_groups": np.diff(group_first), "groups": groups, "links": links}


@functools.lru_cache(maxsize=1)
def token_pairs(byte_level: str, pieces: str) -> TokenPairs:
    """The worker's encoders for these vocabulary files."""
    return TokenPairs(byte_level, pieces)


COUNTS = ("n_a", "n_b", "n_groups")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``docs`` with the alignment of the tokens of its column ``text``.

    Adds ``n_a, n_b`` (tokens of the byte-level tokenizer and of the sentence-piece model, whose files are
    given), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of both in each group) and ``links``, which
    holds for each group its last ids as ``a * size of the second vocabulary + b``. Columns of these names
    are replaced. The text is encoded with a space before it. Null and empty texts have no tokens, nor has a text
    whose bytes one of the two doesn't give back, as with U+2581, which the model takes for a space.
    """
    kept = docs.drop(*COUNTS, "groups", "links")
    place = kept.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = token_pairs(byte_level, pieces).align(part.column(place))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.values())], [*part.schema.names, *found])

    added = [*(StructField(c, LongType()) for c in COUNTS), StructField("groups", StringType()), StructField("links", ArrayType(LongType()))]
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many of all links in ``aligned`` are between each pair of ids: ``link, count``.

    Linked tokens end together, so the shorter one is the end of the longer. A token has no more ends than
    bytes; the rows are thus bounded by the bytes of both vocabularies, however large the corpus.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def with_link_counts(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """``aligned`` with ``n_best`` in place of ``links``: how many of them no other link to the same id of the second
    vocabulary (of that size) outnumbers in the corpus; and ``count_sum``, the sum of their counts."""
    found = link_counts(aligned).toArrow()
    link, count = (found.column(c).to_numpy() for c in ("link", "count"))
    order = np.argsort(link)
    link, count = link[order], count[order]
    most = np.zeros(vocabulary, np.int64)
    np.maximum.at(most, link % vocabulary, count)
    sent = aligned.sparkSession.sparkContext.broadcast((link, count, count == most[link % vocabulary]))
    names = [c for c in aligned.columns if c != "links"]

    def run(batches):
        for batch in batches:
            lists = batch.column(batch.schema.names.index("links"))
            link, count, best = sent.value
            at = np.searchsorted(link, lists.flatten().to_numpy())
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[at])])[first]) for v in (best.astype(np.int64), count)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    schema = StructType([*(aligned.schema[n] for n in names), StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return aligned.mapInArrow(run, schema)


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's tokens between ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    ``tokenizers`` (by default that in ``TOKENIZER_DIR``): ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.

    The aligned documents are written to a table in the shared folder, so that no text is encoded twice.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    path = scratch_path(spark, "token-alignment")
    align_tokens(docs, *paths).select("doc_id", *COUNTS, digest, "links").write.parquet(path)
    counted = with_link_counts(spark.read.parquet(path), len(token_pairs(*paths).b_bytes))
    return counted.select("doc_id", *COUNTS, F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
