"""Fetched daily-chart documents: pick the latest good fetch and flatten its entries.

A document is "good" when its first view response holds at least one entry;
later responses (such as an album chart) are ignored. A broken document
(null payload, no responses, no entries) never replaces a good fetch and
never stops a run: it simply yields no entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["chart_id", "chart_date"]


def first_entries(payload: str | Column = "payload") -> Column:
    """Entries of the first view response; null when there is none."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.get(p["chartEntryViewResponses"], 0)["entries"]


def is_good(payload: str | Column = "payload") -> Column:
    return F.coalesce(F.size(first_entries(payload)) > 0, F.lit(False))


def document_problem(payload: str | Column = "payload") -> Column:
    """Why a document yields no entries: null_payload, no_responses or no_entries; null if good."""
    p = F.col(payload) if isinstance(payload, str) else payload
    responses = p["chartEntryViewResponses"]
    return (F.when(p.isNull(), F.lit("null_payload"))
            .when(F.coalesce(F.size(responses) == 0, F.lit(True)), F.lit("no_responses"))
            .when(~is_good(p), F.lit("no_entries")))


def latest_good_fetch(docs: DataFrame) -> DataFrame:
    """Per (chart_id, chart_date), the good document with the latest fetched_at.

    Only the first response's entries travel through the shuffle.
    """
    return (docs.where(is_good("payload"))
            .select(*KEY, "fetched_at", first_entries("payload").alias("entries"))
            .groupBy(*KEY)
            .agg(F.max_by(F.struct("fetched_at", "entries"), "fetched_at").alias("d"))
            .select(*KEY, "d.fetched_at", "d.entries"))


def flatten_entries(chosen: DataFrame, extra: bool = False) -> DataFrame:
    """One row per entry: Rank, Artist (names joined by ', ', '' when none), TrackName.

    With `extra`, also previousRank, trackUri and the artists list.
    """
    e = chosen.select(*KEY, "fetched_at", F.explode("entries").alias("e"))
    names = F.transform(F.col("e.trackMetadata.artists"), lambda a: a["name"])
    cols = [*KEY, "fetched_at",
            F.col("e.chartEntryData.currentRank").alias("Rank"),
            F.coalesce(F.array_join(names, ", "), F.lit("")).alias("Artist"),
            F.col("e.trackMetadata.trackName").alias("TrackName")]
    if extra:
        cols += [F.col("e.chartEntryData.previousRank").alias("previousRank"),
                 F.col("e.trackMetadata.trackUri").alias("trackUri"),
                 F.col("e.trackMetadata.artists").alias("artists")]
    return e.select(*cols)


def chart_entries(docs: DataFrame, extra: bool = False) -> DataFrame:
    """Flattened entries of the latest good fetch of every chart and day."""
    return flatten_entries(latest_good_fetch(docs), extra)


def entry_artists(entries: DataFrame) -> DataFrame:
    """One row per credited artist of each entry, numbered from 1 in listed order."""
    return (entries.select(*KEY, "Rank", F.posexplode("artists").alias("i", "a"))
            .select(*KEY, "Rank", (F.col("i") + 1).cast("int").alias("artist_no"),
                    F.col("a.name").alias("artist_name"), F.col("a.spotifyUri").alias("artist_uri")))


def biggest_climbers(entries: DataFrame, places: int = 5) -> DataFrame:
    """Per chart and day, the entries that climbed most by the reported previous rank."""
    climbed = (entries.where(F.col("previousRank").isNotNull() & (F.col("previousRank") > F.col("Rank")))
               .withColumn("climb", F.col("previousRank") - F.col("Rank")))
    w = Window.partitionBy(*KEY).orderBy(F.col("climb").desc(), F.col("Rank"))
    return (climbed.withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= places)
            .select(*KEY, F.col("place").cast("int").alias("place"), "Rank", "TrackName", "climb"))


def by_rank(entries: DataFrame) -> DataFrame:
    """Entries numbered 1.. by ascending Rank, for display."""
    return entries.select(
        F.row_number().over(Window.orderBy("Rank")).cast("bigint").alias("row_no"),
        "Rank", "Artist", "TrackName")
