"""Strict text-to-value parsers for raw CSV fields, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# yyyy-M-d H:m:s with 1- or 2-digit parts after the year.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Decimal or exponent notation with an optional sign, or the literal NaN.
NUMBER_PATTERN = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text) -> Column:
    """A calendar time written ``yyyy-M-d H:m:s``; anything else, or an impossible time, is NULL."""
    t = _col(text)
    # The cast alone would also take dates, fractions and zones. It reads the text once, however often plans repeat it.
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_double(text) -> Column:
    """A number in decimal or exponent notation, or NaN; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_count(text) -> Column:
    """A finite number truncated toward zero as int; NaN, infinities and junk give NULL."""
    d = parse_double(text)
    finite = ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(finite, d.try_cast("int"))


def parse_as(text, kind: T.DataType) -> Column:
    """Field text as a value of a column's type; text that does not convert is NULL."""
    if isinstance(kind, T.TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(kind, T.IntegerType):
        return parse_count(text)
    if isinstance(kind, T.DoubleType):
        return parse_double(text)
    if isinstance(kind, T.StringType):
        return _col(text)
    raise ValueError(f"no parser for fields of type {kind.simpleString()}")


def clean_header_line(line) -> Column:
    """Header line with a trailing carriage return and a leading byte-order mark removed."""
    return F.regexp_replace(F.regexp_replace(_col(line), "\r$", ""), "^\ufeff", "")


def clean_data_line(line) -> Column:
    """Data line with trailing carriage returns and blanks removed."""
    return F.regexp_replace(_col(line), "[\r \t]+$", "")
