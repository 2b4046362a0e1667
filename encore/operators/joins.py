"""Joins against a dimension whose size is checked before it is broadcast.

A dimension is broadcast only after counting it: below the bound every
executor gets a copy and the large side never shuffles; above it the join
falls back to a shuffle join, where adaptive execution splits a hot key
(`spark.sql.adaptive.skewJoin.enabled`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small dimension that may be copied to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The dimension with a broadcast hint when it has at most `max_rows` rows."""
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a dimension that has at most one row per key; facts never multiply."""
    return facts.join(broadcast_if_small(dim, max_rows), on=on, how=how)
