"""Aggregates and per-group top-k.

`top_n_per_group` filters a `row_number` against a literal, which Spark plans
as a `WindowGroupLimit` on both sides of the shuffle: each task keeps at most
n rows per group before anything moves, so a hot group costs no more to
shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_streams_by(df: DataFrame, keys: Sequence[str], measure: str = "streams",
                     name: str = "total_streams") -> DataFrame:
    """Sum a measure per group; a null key is a group and an all-null group sums to null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def average_features_by(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Arithmetic means of several features, named `avg_<feature>`."""
    return df.groupBy(*keys).agg(*[F.avg(f).alias(f"avg_{f}") for f in features])


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int = 1,
                    rank_col: str | None = None) -> DataFrame:
    """Rows numbered 1.. within each group by `order`; keep numbers up to n.

    Ties never give more than n rows: `order` should end with enough keys to
    make the numbering deterministic. The number is kept as `rank_col` when given.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= F.lit(n))
    if rank_col:
        return ranked.withColumnRenamed("__rn", rank_col)
    return ranked.drop("__rn")
