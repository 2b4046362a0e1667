"""Text predicates and conversions for chart values.

Chart exports carry every value as text. A measure counts only when its whole
text is "numeric text": digits, optionally a dot and more digits. `1`, `1.5`
pass; `-1`, `.5`, `5.`, `1e3`, ` 5` and the empty string fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value match; \A and \z so that a trailing newline cannot slip through.
NUMERIC_TEXT = r"\A[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER = r"\A[0-9]+\z"
# Signed decimal or exponent number, after trimming white space.
SIGNED_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: str | Column) -> Column:
    """True when the whole text is digits with an optional decimal part; null stays null."""
    return _col(c).rlike(NUMERIC_TEXT)


def is_whole_number(c: str | Column) -> Column:
    """True when the whole text is digits only."""
    return _col(c).rlike(WHOLE_NUMBER)


def streams_as_long(c: str | Column) -> Column:
    """Numeric text truncated to a whole number, exactly (no trip through double).

    Only meaningful on rows that passed `is_numeric_text`; anything else, and a
    value beyond 64 bits, gives null.
    """
    return F.substring_index(_col(c), ".", 1).try_cast("bigint")


def lenient_long(c: str | Column) -> Column:
    """Signed decimal or exponent text, white space ignored, truncated to a long.

    NaN, infinity, other text and values beyond 64 bits give null.
    """
    trimmed = F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")
    # Plain decimals never pass through a double, which is exact up to 2^53 only.
    as_double = F.when(trimmed.rlike(SIGNED_NUMBER), trimmed.try_cast("double"))
    return F.when(trimmed.rlike(r"\A[+-]?\d+(\.\d*)?\z"), F.substring_index(trimmed, ".", 1).try_cast("bigint")).otherwise(
        F.when(F.abs(as_double) < float(2**63), as_double.try_cast("bigint")))


def thousands(c: str | Column) -> Column:
    """A whole number written with a comma between every three digits: 1234567 -> 1,234,567."""
    return F.format_number(_col(c), 0)


def two_decimals(c: str | Column) -> Column:
    """A double written with exactly two decimals, rounding its binary value half to even."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")
