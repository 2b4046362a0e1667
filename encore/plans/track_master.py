"""One table of all tracks, from the catalog, the charts and the listens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.chart_documents import first_entries
from encore.plans.chart_listens import TRACK_PREFIX
from encore.plans.listens import listen_events
from encore.plans.listens_sql import EVENTS_CTE
from encore.sources.store import ResultStore
from encore.sources.tables import chart_history, chart_payloads, track_catalog
from encore.sources.workspace import default_store_root

TRACK_MASTER_TABLE = "track_master"

#: Every track of any source, with the first source's name, release date and genre.
TRACK_MASTER_SQL = f"""
WITH {EVENTS_CTE},
fetched AS (SELECT unnest(payload.chartEntryViewResponses[1].entries).trackMetadata AS t FROM chart_payloads),
found AS (
  SELECT track_id, 1 AS source, track_name AS name, NULL AS released, track_genre AS genre, 0 AS listens FROM track_catalog
  UNION ALL SELECT uri[15:], 2, track_name, release_date, artist_genre, 0 FROM chart_history WHERE uri[1:14] = '{TRACK_PREFIX}'
  UNION ALL SELECT t.trackUri[15:], 3, t.trackName, t.releaseDate, NULL, 0 FROM fetched WHERE t.trackUri[1:14] = '{TRACK_PREFIX}'
  UNION ALL SELECT track_id, 4, NULL, NULL, NULL, 1 FROM events),
clean AS (SELECT * REPLACE (nullif(lower(trim(genre, ' ')), '') AS genre) FROM found WHERE track_id <> '')
SELECT track_id,
       coalesce(min(name) FILTER (WHERE source = 1), min(name) FILTER (WHERE source = 2), min(name) FILTER (WHERE source = 3)) AS track_name,
       coalesce(min(released) FILTER (WHERE source = 2), min(released) FILTER (WHERE source = 3)) AS release_date,
       coalesce(min(genre) FILTER (WHERE source = 1), min(genre) FILTER (WHERE source = 2)) AS genre,
       bool_or(source = 1) AS in_catalog, bool_or(source IN (2, 3)) AS in_charts, CAST(sum(listens) AS BIGINT) AS listens
FROM clean GROUP BY track_id
"""


def _uri_track(uri: str) -> Column:
    """The track id in a track URI; null for any other URI."""
    return F.when(F.col(uri).startswith(TRACK_PREFIX), F.substring(uri, len(TRACK_PREFIX) + 1, 2**31 - 1))


def track_master(catalog: DataFrame, charts: DataFrame, documents: DataFrame, events: DataFrame) -> DataFrame:
    """One row per track that any source names: name, release date, genre, where it was found and its listens.

    Names, dates and genres come from the first source that has one, in the order
    of the arguments; within a source the smallest counts. `events` has one row
    per listen. The four sources are stacked and grouped once: each task first
    reduces its rows to one per track and source, however viral the track is.
    """
    entries = documents.select(F.explode(first_entries("payload")).alias("e")).select("e.trackMetadata.*")
    none = F.lit(None).cast("string")
    sources = [
        catalog.select("track_id", F.lit(1).alias("source"), F.col("track_name").alias("name"), none.alias("released"),
                       F.col("track_genre").alias("genre")),
        charts.select(_uri_track("uri"), F.lit(2), "track_name", "release_date", "artist_genre"),
        entries.select(_uri_track("trackUri"), F.lit(3), "trackName", "releaseDate", none),
        events.select("track_id", F.lit(4), none, none, none)]
    found = reduce(DataFrame.union, sources).where(F.col("track_id") != "")
    genre = F.nullif(F.lower(F.trim("genre")), F.lit(""))
    smallest = lambda value, *order: F.coalesce(*[F.min(F.when(F.col("source") == s, value)) for s in order])
    return found.groupBy("track_id").agg(
        smallest(F.col("name"), 1, 2, 3).alias("track_name"), smallest(F.col("released"), 2, 3).alias("release_date"),
        smallest(genre, 1, 2).alias("genre"), F.bool_or(F.col("source") == 1).alias("in_catalog"),
        F.bool_or(F.col("source").isin(2, 3)).alias("in_charts"), F.count_if(F.col("source") == 4).alias("listens"))


def build_track_master(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Replace the table of all tracks and return it."""
    store = store or ResultStore(default_store_root(spark))
    tracks = track_master(track_catalog(spark, tables_dir), chart_history(spark, tables_dir), chart_payloads(spark, tables_dir),
                          listen_events(spark, tables_dir, ["track_id"]))
    store.write(tracks, TRACK_MASTER_TABLE)
    return store.read(spark, TRACK_MASTER_TABLE)
