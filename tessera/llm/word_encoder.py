"""Token ids of whole texts, encoding each distinct word of a task once."""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.word_scan import WordMemo, scan

REMEMBERED = 3_000_000  # words kept between batches, about 50 bytes each


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[0], start[0] + 1, ...`` of ``size[0]`` numbers, then the next, in one array."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


#: Texts are parted at ASCII spaces and line feeds; the tokenizer sees to all other white space.
_PARTS = np.ones(256, bool)
_PARTS[[0x20, 0x0A]] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
_SIGN = ~_LETTER
_SIGN[0x80:] = False


def _between_letters_and_signs(data: np.ndarray) -> np.ndarray:
    """Between ASCII letters and signs, but not after an apostrophe, which may begin a suffix."""
    before, after = data[:-1], data[1:]
    return _LETTER[before] & _SIGN[after] | _SIGN[before] & (before != ord("'")) & _LETTER[after]


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file that ignores case and splits words before encoding.

    Such a tokenizer treats words, and runs of signs between them, on their own, so that their ids can
    be remembered by the hash of the word. Texts that may hold a special token are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.ids, self.memo = np.zeros(0, np.uint32), WordMemo(self._learn)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text)"""
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(first place in ``ids``, number of ids) of each word."""
        ids, size = self._encode(words)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        return start, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, one after the other; n + 1 offsets). Null texts are empty."""
        special = np.flatnonzero(np.asarray(pc.match_substring(texts, "<|").fill_null(False)))
        if len(special):
            return self._with_special(texts, special)
        if len(self.memo.known) > REMEMBERED:
            self._forget()
        words = scan(texts, _PARTS, _between_letters_and_signs)
        at = self.memo.places(words)
        start, size = (values[at] for values in self.memo.values)
        total = np.concatenate([[0], np.cumsum(size)])
        return self.ids[ranges(start, size)], total[words.first]

    def _with_special(self, texts: pa.Array, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the rows ``special`` one by one and the others as usual."""
        rows = set(special.tolist())
        ids, offsets = self.encode(pa.array([None if i in rows else t for i, t in enumerate(texts.to_pylist())], texts.type))
        parts = [ids[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        for row in rows:
            parts[row] = self._encode([texts[row].as_py()])[0]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file ``path``."""
    return WordEncoder(path)
