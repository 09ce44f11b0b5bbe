"""Tokenizers as Spark column expressions.

Two delimiter sets are in use, and they differ on purpose:

* ``WORD_DELIMITERS`` drives the word-length statistics. Backslash splits; vertical tab does not.
* ``TERM_DELIMITERS`` drives term and document frequency. Vertical tab splits (it is part of
  Java's ``\\s``); backslash does not.

Both lowercase first (Unicode, no locale, so ``İ`` becomes ``i`` plus U+0307) and keep only pieces
whose first character is ``a`` to ``z``: ``b2b`` and ``a+b`` stay, ``9lives`` and ``élan`` go,
``can't`` gives ``can`` and ``t``. Digits and ``+ = @ % ^`` never split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokenizer delimiters (Java regex): space, TAB, LF, CR, FF and * $ & # / " ' \ , . : ; ? ! [ ] ( ) { } < > ~ _ -
WORD_DELIMITERS = r"""[ \t\n\r\f*$&#/"'\\,.:;?!\[\](){}<>~_-]+"""

# Term tokenizer delimiters (Java regex): \s (space, TAB, LF, VT, FF, CR) and * $ & # / " ' , . : ; ? ! [ ] ( ) { } < > ~ _ -
TERM_DELIMITERS = r"""[\s*$&#/"',.:;?!\[\](){}<>~_-]+"""

# A kept piece starts with an ASCII lowercase letter.
KEEP_PATTERN = "^[a-z]"


def _pieces(text: Column, delimiters: str) -> Column:
    return F.filter(
        F.split(F.lower(text), delimiters, -1), lambda piece: piece.rlike(KEEP_PATTERN)
    )


def words(text: Column | str) -> Column:
    """All word occurrences of ``text`` in order (array); null text gives null."""
    return _pieces(F.col(text) if isinstance(text, str) else text, WORD_DELIMITERS)


def terms(text: Column | str) -> Column:
    """Term occurrences of ``text`` in order (array); null text gives null."""
    return _pieces(F.col(text) if isinstance(text, str) else text, TERM_DELIMITERS)


def distinct_terms(text: Column | str) -> Column:
    """Distinct terms of ``text``, first appearance order. Removing repeats inside the row
    avoids a distinct shuffle later."""
    return F.array_distinct(terms(text))


# Unfiltered pieces, for callers that explode first and keep pieces with an ordinary filter:
# that filter stays in generated code, where an array filter with a lambda is interpreted.


def word_pieces(text: Column | str) -> Column:
    """All pieces of ``text`` split by the word delimiters (kept and not kept)."""
    return F.split(F.lower(F.col(text) if isinstance(text, str) else text), WORD_DELIMITERS, -1)


def all_term_pieces(text: Column | str) -> Column:
    """All pieces of ``text`` split by the term delimiters, repeats included (kept and not kept)."""
    return F.split(F.lower(F.col(text) if isinstance(text, str) else text), TERM_DELIMITERS, -1)


def term_pieces(text: Column | str) -> Column:
    """Distinct pieces of ``text`` split by the term delimiters (kept and not kept)."""
    return F.array_distinct(all_term_pieces(text))


def kept(piece: Column | str) -> Column:
    """Whether an exploded piece is a word or term (starts with ``a`` to ``z``)."""
    return (F.col(piece) if isinstance(piece, str) else piece).rlike(KEEP_PATTERN)
