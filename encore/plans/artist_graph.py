"""Artist collaboration graph jobs: communities and influence over co-credits on charting tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.graph import co_membership_edges, connected_components, pagerank
from encore.plans.charts import chart_rows
from encore.sources.workspace import ensure_checkpoint_dir


def credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(artist_id, uri) for artist ids starting with 'spotify:artist' credited on a known track."""
    return (chart_rows(spark, tables_dir)
            .where(F.col("artist_id").startswith("spotify:artist") & F.col("uri").isNotNull())
            .select("artist_id", "uri").distinct())


def artist_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of artists linked by shared credits on a charting track: each artist's
    component (its smallest artist id) and size.
    """
    ensure_checkpoint_dir(spark)
    return connected_components(credits(spark, tables_dir), "artist_id", "uri")


def artist_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of artists over co-credit links (damping 0.85), with each linked artist's number
    of collaborators.
    """
    ensure_checkpoint_dir(spark)
    edges = co_membership_edges(credits(spark, tables_dir), "artist_id", "uri")
    return pagerank(edges).select(F.col("node").alias("artist_id"), "degree", "score")
