"""Row filters and casts applied before any aggregation.

Each chart job cleans its input with its own rules; they are kept separate on
purpose, since one shared cleaning step would change the answers.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import is_numeric_text


def all_not_null(cols: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    return df.where(all_not_null(cols))


def keep_numeric_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are all numeric text."""
    return df.where(reduce(lambda a, b: a & b, [is_numeric_text(c) for c in cols], F.lit(True)))


def reject_numeric_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows whose label looks like a number; a null label drops too."""
    return df.where(reduce(lambda a, b: a & b, [~is_numeric_text(c) for c in cols], F.lit(True)))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Case-sensitive prefix test on the text; a null value fails."""
    return df.where(F.col(col).cast("string").startswith(prefix))


def coerce_columns(df: DataFrame, spec: dict[str, Column]) -> DataFrame:
    """One select of named expressions (casts and renames)."""
    return df.select([expr.alias(name) for name, expr in spec.items()])
