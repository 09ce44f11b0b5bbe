"""Token counts of whole texts under a unigram model of subword pieces.

The best segmentation of a word's beginning doesn't depend on how the word goes on. Distinct words
are therefore laid out as a trie, and the forward scores are computed once for each shared
beginning; where a word ends, the score and the number of pieces are kept. Texts then add up what is
kept for their words, in one pass without a shuffle.

Pieces come from a public ``sentencepiece`` vocabulary, which lists them by how early they were
joined, that is by frequency. Their probabilities follow from the rank by Zipf's law.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_scan import SPACED, WordMemo, scan, slices

SPACE = "▁"  # stands before each word in the vocabulary
REMEMBERED = 3_000_000


class PieceModel:
    """Pieces with log-probabilities; characters outside the vocabulary cost a piece for each byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 1

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_file=path)
        own = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        total = math.log(sum(1 / (rank + 3) for rank in range(len(own))))
        # Single characters are listed last, whatever their frequency.
        return cls({vocabulary.id_to_piece(i): -math.log(rank + 3) - total for rank, i in enumerate(own)})

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(pieces, log-probability) of the most likely segmentation of each word after a space; of
        equally likely ones, that with the longest last piece.

        Words are visited in sorted order, which is a depth-first walk through their trie: ``best`` and
        ``pieces`` hold the states from the root to the current node.
        """
        counts, totals = np.zeros(len(words), np.int64), np.zeros(len(words))
        best, pieces, path = [0.0], [0], ""
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = SPACE + words[i]
            shared = 0
            for a, b in zip(word, path, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                top, n = best[end - 1] + size * self.byte, pieces[end - 1] + size
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    score = self.scores.get(word[start:end])
                    if score is not None and best[start] + score >= top:
                        top, n = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(n)
            path = word
            counts[i], totals[i] = pieces[-1], best[-1]
        return counts, totals


@functools.lru_cache(maxsize=1)
def _memo(path: str) -> WordMemo:
    return WordMemo(PieceModel.from_file(path).count)


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_words, n_tokens, log_probability`` of every row of ``docs`` (``doc_id, text``).

    Words are set off by ASCII white space. A text that is null, empty or blank has no tokens.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                memo = _memo(vocabulary)
                words = scan(part.column("text"), SPACED, fold=False)
                at = memo.places(words)
                sums = [np.concatenate([[0], np.cumsum(values[at])])[words.first] for values in memo.values]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts, pa.int64()), *(pa.array(np.diff(s)) for s in sums)],
                    ["doc_id", "n_words", "n_tokens", "log_probability"],
                )
                if len(memo.known) > REMEMBERED:
                    _memo.cache_clear()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, n_words long, n_tokens long, log_probability double")


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document. ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
