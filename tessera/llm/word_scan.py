"""Words of Arrow text columns as numpy arrays, without a Python object per word.

Texts are taken straight from the Arrow buffer. Every character outside ASCII is part of a word, so
word edges can be found on UTF-8 bytes. ``A``-``Z`` are lower-cased; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # texts are scanned in slices of about this size; one longer text is one slice

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes that belong to a word: digits, a-z and everything outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[ord("0") : ord("9") + 1] = ALNUM[ord("a") : ord("z") + 1] = ALNUM[0x80:] = True

# Bytes that belong to a word set off by ASCII white space only.
SPACED = np.ones(256, bool)
SPACED[0x20] = SPACED[0x09:0x0E] = False

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (splitmix64's output function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_INVERSE, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n <= 8 * SLICE_BYTES:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    if n > len(_tables["up"]):
        return _powers(_BASE, n), _powers(_INVERSE, n)
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """Words of a run of texts.

    ``first[d]:first[d + 1]`` are text ``d``'s words; ``start`` and ``end`` are byte positions in
    ``data`` (lower-cased), ``offsets`` the byte positions where the texts begin.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal in every process."""
        up, down = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last - 1``, joined by one space."""
        return b" ".join(
            self.data[s:e].tobytes() for s, e in zip(self.start[first:last], self.end[first:last], strict=True)
        )


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, n + 1 offsets into them) of a string array; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``max_bytes`` of text each, so that work arrays stay small."""
    _, offsets = text_buffer(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def scan(
    texts: pa.Array,
    word_bytes: np.ndarray = ALNUM,
    parted: Callable[[np.ndarray], np.ndarray] | None = None,
    fold: bool = True,
) -> Words:
    """Find the words of every text; ``word_bytes`` says which bytes belong to one.

    ``parted`` may name further places between bytes of a word where the next word begins. Without
    ``fold``, letters keep their case.
    """
    data, offsets = text_buffer(texts)
    data = LOWER[data] if fold else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    # A word may not run on from one text into the next, though their bytes are adjacent.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if parted and len(data):
        cut[1:-1] |= parted(data)
    here, before = inside[1:], inside[:-1]
    start = np.flatnonzero(here & (~before | cut))
    end = np.flatnonzero(before & (~here | cut))
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def gram_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words; runs across texts are included and are the caller's to skip."""
    n = len(word_hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + word_hashes[j : j + n]
    return mix(total + np.uint64(k))


def filled(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of ``schema`` whose columns that are not given hold nulls."""
    arrays = {name: pa.array(values, schema.field(name).type) if not isinstance(values, pa.Array) else values for name, values in columns.items()}
    n = len(next(iter(arrays.values())))
    return pa.RecordBatch.from_arrays([arrays.get(f.name, None) if f.name in arrays else pa.nulls(n, f.type) for f in schema], schema=schema)


class WordMemo:
    """What has been worked out for words, found again by their hashes.

    ``values`` are arrays with an entry for each known word. A word takes 8 bytes and its values.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, ...]]):
        self.learn, self.known, self.values = learn, np.zeros(0, np.uint64), ()

    def places(self, words: Words) -> np.ndarray:
        """Each word's place in ``values``; ``learn`` is called once with the words not known yet."""
        distinct, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        within = place < len(self.known)
        new[within] = self.known[place[within]] != distinct[within]
        if new.any() or not self.values:
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            data = words.data.tobytes()
            found = self.learn([data[a:b].decode() for a, b in spans])
            self.values = tuple(np.insert(old, place[new], f) for old, f in zip(self.values or [f[:0] for f in found], found, strict=True))
            self.known = np.insert(self.known, place[new], distinct[new])
            place = np.searchsorted(self.known, distinct)
        return place[inverse]
