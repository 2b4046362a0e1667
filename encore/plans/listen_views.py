"""The dashboard's stored listening views, and how cities' tastes differ from everyone's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.json import place
from encore.operators.events import track_genre_dimension
from encore.operators.joins import broadcast_if_small
from encore.plans.listen_trends import city_genre_ranks, daily_genre_shares, weekly_artist_growth
from encore.plans.listens import listen_events
from encore.plans.listens_sql import EVENTS_CTE
from encore.sources.store import ResultStore
from encore.sources.tables import track_catalog
from encore.sources.workspace import default_store_root, discard, materialize

#: How much more a city listens to a genre than everyone does.
SIGNATURE_GENRES_SQL = f"""
WITH {EVENTS_CTE},
genres AS (SELECT track_id, min(track_genre) AS genre FROM track_catalog GROUP BY track_id),
c AS (SELECT country_code, city, genre, count(*) AS listens FROM events JOIN genres USING (track_id)
      WHERE city IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL)
SELECT *, listens / sum(listens) OVER (PARTITION BY country_code, city) AS city_share,
       sum(listens) OVER (PARTITION BY genre) / sum(listens) OVER () AS overall_share,
       (listens / sum(listens) OVER (PARTITION BY country_code, city))
         / (sum(listens) OVER (PARTITION BY genre) / sum(listens) OVER ()) AS lift
FROM c
"""


def refresh_listen_views(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Replace the tables city_heatmap, local_artists and genre_battle; returns each table's name and row count.

    The messages are decoded and deduplicated once, and only the columns that the
    views need are kept for all three. A view without rows leaves an empty table.
    """
    store = store or ResultStore(default_store_root(spark))
    located = listen_events(spark, tables_dir, ["track_id", "artist_id", "created_at", "place_geojson"]).select(
        "track_id", "artist_id", "event_ts", "city", place("place_geojson")["country_code"].alias("country_code"))
    events = materialize(located, "view_events")
    genres = broadcast_if_small(track_genre_dimension(track_catalog(spark, tables_dir)))
    views = {"city_heatmap": city_genre_ranks(events, genres), "local_artists": weekly_artist_growth(events),
             "genre_battle": daily_genre_shares(events, genres)}
    for name, view in views.items():
        store.write(view, name)
    discard(events)
    counts = [(name, store.read(spark, name).count()) for name in views]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def signature_genres(events: DataFrame, genres: DataFrame) -> DataFrame:
    """Per city and genre: listens, the genre's share there and everywhere, and their ratio (`lift`).

    `events` has track_id, city and country_code, and those without one of them
    are left out; `genres` has one row per track. A city is known by its country
    too. A null genre is a genre of its own.
    """
    counts = materialize(events.where(F.col("city").isNotNull() & F.col("country_code").isNotNull()).join(genres, "track_id")
                         .groupBy("country_code", "city", "genre").agg(F.count(F.lit(1)).alias("listens")), "city_genres")
    everywhere = counts.groupBy(F.col("genre").alias("_genre")).agg(F.sum("listens").alias("_of_genre"))
    total = counts.agg(F.sum("listens")).first()[0]
    city = F.sum("listens").over(Window.partitionBy("country_code", "city"))
    return (counts.withColumn("city_share", F.col("listens") / city)
            .join(broadcast_if_small(everywhere), F.col("genre").eqNullSafe(F.col("_genre")))
            .withColumn("overall_share", F.col("_of_genre") / F.lit(total))
            .select("country_code", "city", "genre", "listens", "city_share", "overall_share",
                    (F.col("city_share") / F.col("overall_share")).alias("lift")))


def signature_genres_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each city listens to each genre than listeners everywhere do."""
    events = listen_events(spark, tables_dir, ["track_id", "place_geojson"])
    return signature_genres(events.withColumn("country_code", place("place_geojson")["country_code"]),
                            broadcast_if_small(track_genre_dimension(track_catalog(spark, tables_dir))))
