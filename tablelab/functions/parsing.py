"""Strict parsing helpers for hand-written delimited lines.

Every check is a regular expression evaluated by Spark itself, so parsing
stays inside generated code and a bad value yields ``NULL`` instead of an
exception (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACE_CLASS = r"[\t\n\x0B\f\r ]"

# Optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Decimal number without exponent: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (unlike ``trim``, which only removes spaces)."""
    return F.regexp_replace(col, rf"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+\z", "")


def is_integer(col: Column) -> Column:
    """True when the text is a signed decimal integer that fits a 64-bit ``bigint``."""
    return col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull()


def is_decimal_number(col: Column) -> Column:
    """True when the text is a finite decimal number written without an exponent."""
    as_double = col.try_cast("double")
    return (col.rlike(DECIMAL_PATTERN) & as_double.isNotNull()
            & (F.abs(as_double) < F.lit(float("inf"))))
