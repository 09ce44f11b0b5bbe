"""Secrets in texts: fixed patterns, and formats learned from labelled credentials.

Credentials that the patterns find are the labelled examples. Each is read as a sequence of character
classes, and a prefix tree of all of them is turned into a probabilistic automaton: states whose
continuations are statistically compatible are merged. The automaton then scores every long
token that holds a digit, and those as likely as the examples are reported as well.
"""

from __future__ import annotations

import math
import re
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_scan import scan, slices

#: Kinds of secrets, their patterns, the group that must be long enough, and how long.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
LEARNED = "format"
KINDS = [*PATTERNS, LEARNED]

#: Most credentials to learn from; with more, those with the least hashes are taken.
EXAMPLES = 1000
#: Shortest token that the automaton scores.
SHORTEST = 16

#: Characters of tokens, lower-cased.
TOKEN_BYTES = np.zeros(256, bool)
TOKEN_BYTES[[*b"+/_.=-"]] = True
for a, b in ("09", "az"):
    TOKEN_BYTES[ord(a) : ord(b) + 1] = True
HEX_BYTES = np.zeros(256, bool)
HEX_BYTES[[*b"0123456789abcdef"]] = True
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
HINTS = re.compile(rb"passw|secret|token|api_?key|akia")


def classes(token: str) -> str:
    """Character classes: 0 for digits, f for letters of hexadecimal numbers, z for others; signs stay."""
    return re.sub("[g-zG-Z]", "z", re.sub("[a-fA-F]", "f", re.sub("[0-9]", "0", token)))


class Automaton:
    """Probabilistic automaton from example strings, by state merging.

    A state is ``(strings that reach it, strings that end in it, {symbol: [state, count]})``.
    Two states are compatible if the shares of strings that end, and that go on with each symbol,
    differ by less than the Hoeffding bound at confidence ``alpha``, here and in all that follows.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.reach, self.stop, self.next = [0], [0], [{}]
        self.spread = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            state = 0
            self.reach[0] += 1
            for symbol in example:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = [len(self.next), 0]
                    self.reach.append(0)
                    self.stop.append(0)
                    self.next.append({})
                step = self.next[state][symbol]
                step[1] += 1
                state = step[0]
                self.reach[state] += 1
            self.stop[state] += 1
        self._merge()
        scores = sorted(self.score(x) for x in set(examples))
        # As likely as all but the oddest hundredth of the examples.
        self.threshold = scores[len(scores) // 100] - 1e-9 if scores else math.inf

    def _differ(self, x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) > self.spread * (n**-0.5 + m**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.reach[a], self.reach[b]
            if self._differ(self.stop[a], n, self.stop[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                one, two = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(one[1] if one else 0, n, two[1] if two else 0, m):
                    return False
                if one and two:
                    pairs.append((one[0], two[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree that is still a tree to ``into`` and what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.reach[a] += self.reach[b]
            self.stop[a] += self.stop[b]
            for symbol, (child, count) in self.next[b].items():
                if symbol in self.next[a]:
                    self.next[a][symbol][1] += count
                    pairs.append((self.next[a][symbol][0], child))
                else:
                    self.next[a][symbol] = [child, count]

    def _merge(self) -> None:
        kept, open_steps = [0], deque((0, s) for s in sorted(self.next[0]))
        while open_steps:
            state, symbol = open_steps.popleft()
            child = self.next[state][symbol][0]
            if child in kept:
                continue
            for other in kept:
                if self._compatible(other, child):
                    self.next[state][symbol][0] = other
                    self._fold(other, child)
                    open_steps.extend((s, x) for s in kept for x in sorted(self.next[s]) if self.next[s][x][0] not in kept and (s, x) not in open_steps)
                    break
            else:
                kept.append(child)
                open_steps.extend((child, s) for s in sorted(self.next[child]))

    def score(self, example: str) -> float:
        """Mean log-likelihood of a symbol; minus infinity if the automaton can't read the string."""
        state, total = 0, 0.0
        for symbol in example:
            step = self.next[state].get(symbol)
            if step is None:
                return -math.inf
            total += math.log(step[1] / self.reach[state])
            state = step[0]
        if not self.stop[state]:
            return -math.inf
        return (total + math.log(self.stop[state] / self.reach[state])) / (len(example) + 1)

    def accepts(self, token: str) -> bool:
        return self.score(classes(token)) >= self.threshold


def fixed_spans(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, credential)`` of the fixed patterns' matches, by place."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(*m.span(), rank, kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(a, b, kind, value) for a, b, _, kind, value in sorted(found, key=lambda x: (x[0], x[2]))]


def _candidates(texts: pa.Array) -> np.ndarray:
    """Rows that may hold a match: a long run of token characters with a digit in it, or a name that
    stands before secrets."""
    tokens = scan(texts, TOKEN_BYTES)
    long = tokens.end - tokens.start >= SHORTEST
    start, stop = tokens.start[long], tokens.end[long]
    digits = np.concatenate([[0], np.cumsum((tokens.data >= ord("0")) & (tokens.data <= ord("9")))])
    hexes = np.concatenate([[0], np.cumsum(HEX_BYTES[tokens.data])])
    some = (digits[stop] > digits[start]) | (hexes[stop] - hexes[start] >= SHORTEST)
    at = [*start[some].tolist(), *(m.start() for m in HINTS.finditer(tokens.data.tobytes()))]
    return np.unique(np.searchsorted(tokens.offsets, at, "right") - 1).astype(np.int64)


def learn(docs: DataFrame, examples: int = EXAMPLES) -> Automaton:
    """An automaton of the credentials that the fixed patterns find in ``text``; of more than
    ``examples`` different ones, those with the least hashes are used."""

    def values(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                found = {v for row in _candidates(column).tolist() for *_, v in fixed_spans(column[row].as_py() or "") if len(v) >= SHORTEST}
                yield pa.RecordBatch.from_arrays([pa.array([*found], pa.string())], ["value"])

    found = docs.select("text").mapInArrow(values, "value string").distinct()
    chosen = found.orderBy(F.xxhash64("value"), "value").limit(examples).collect()
    return Automaton([classes(r.value) for r in chosen])


def find_secrets(text: str, automaton: Automaton) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in characters, by start and kind. Learned formats are reported where no
    fixed pattern matches."""
    fixed = [(a, b, kind) for a, b, kind, _ in fixed_spans(text)]
    for m in TOKEN.finditer(text):
        if automaton.accepts(m[0]) and any(c.isdigit() for c in m[0]) and not any(a < m.end() and m.start() < b for a, b, _ in fixed):
            fixed.append((*m.span(), LEARNED))
    return sorted(fixed, key=lambda x: (x[0], KINDS.index(x[2])))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(docs: DataFrame, automaton: Automaton | None = None) -> DataFrame:
    """``doc_id, secrets`` of every row of ``docs`` (``doc_id, text``).

    ``secrets`` lists ``kind, start, end`` by place, in characters. Null and empty texts have none.
    Without an automaton, one is learned from the same documents first.
    """
    automaton = automaton or learn(docs)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                column, found = part.column("text"), [[] for _ in range(part.num_rows)]
                for row in _candidates(column).tolist():
                    spans = find_secrets(column[row].as_py() or "", automaton)
                    found[row] = [{"kind": kind, "start": a, "end": b} for a, b, kind in spans]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, SPANS)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind string, start long, end long>>"
    )


def redact(docs: DataFrame, automaton: Automaton | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets. All rows and
    columns stay; overlapping secrets are replaced as one, named after the first."""
    automaton = automaton or learn(docs.select(F.col(text).alias("text")))
    place = docs.columns.index(text)

    def clean(value: str) -> str:
        out, done = [], 0
        for a, b, kind in find_secrets(value, automaton):
            if a >= done:
                out += [value[done:a], f"<{kind}>"]
            done = max(done, b)
        return "".join([*out, value[done:]])

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                column = part.column(place)
                rows = _candidates(column).tolist()
                if rows:
                    texts = column.to_pylist()
                    for row in rows:
                        texts[row] = clean(texts[row] or "")
                    column = pa.array(texts, column.type)
                columns = [column if i == place else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by fixed kind, a digest of their places, and all places as
    ``kind:start:end``."""
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    fixed = F.filter("secrets", lambda s: s.kind != LEARNED)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", *[count(kind) for kind in PATTERNS], F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )
