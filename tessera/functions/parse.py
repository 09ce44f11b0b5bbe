"""Strict parsing of text fields into typed values, as column expressions.

A value that does not parse gives null instead of an error, so callers can keep the row's
reason for rejection rather than failing a whole job on one bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal integer: optional sign, digits only (leading zeros allowed). \z is the absolute end:
# Java's $ would also accept a trailing line terminator such as CR.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Finite decimal number, plain or with an exponent: 12, 12.0, .5, 3., 1.200000e+01.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_long(text: Column) -> Column:
    """A decimal integer within 64-bit range, else null. ``007`` is 7."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def to_finite_double(text: Column) -> Column:
    """A finite decimal number as a double, else null. NaN, Infinity and overflow give null."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_blank(text: Column) -> Column:
    """Empty or white space only (Java ``\\s``)."""
    return text.rlike(r"^[ \t\n\x0B\f\r]*\z")


def utc_day(moment: str) -> Column:
    """Calendar day of a timestamp column in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
