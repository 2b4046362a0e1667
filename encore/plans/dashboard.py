"""Dashboard views over the stored chart results.

Each view is a small query over one result table: a country picker, a
per-country card with formatted numbers, and the genre/artist rollup behind
the sunburst chart. The functions take the result rows as a DataFrame, so the
same view works over a freshly computed result or a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import thousands, two_decimals
from encore.operators import chart_rankings as cr
from encore.operators.ids import ordered_ids
from encore.plans.charts import chart_rows
from encore.schemas import ALL_COUNTRIES, AUDIO_PROFILE_TABLE, TOP_GENRE_TABLE, TOP_SONGS_TABLE
from encore.sources.store import ResultStore


def country_options_of(top_genres: DataFrame) -> DataFrame:
    """`All Countries` as option 1, then each distinct country in binary order."""
    countries = top_genres.where(F.col("country").isNotNull()).select("country")
    numbered = ordered_ids(countries, "country", "i").select(
        (F.col("i") + F.lit(2)).cast("bigint").alias("option_no"), F.col("country").alias("option"))
    first = top_genres.sparkSession.createDataFrame([(1, ALL_COUNTRIES)], "option_no bigint, option string")
    return first.unionByName(numbered)


def genre_artist_rollup_of(top_artists: DataFrame) -> DataFrame:
    """Artist-level rows plus one total per genre; no grand total."""
    rolled = (top_artists.rollup("genre", "artist")
              .agg(F.sum("total_streams").alias("total_streams"), F.grouping_id().alias("gid")))
    return (rolled.where(F.col("gid") < 3)
            .select(F.when(F.col("gid") == 0, F.lit("artist")).otherwise(F.lit("genre")).alias("level"),
                    "genre", F.when(F.col("gid") == 0, F.col("artist")).alias("artist"),
                    F.col("total_streams").cast("bigint").alias("total_streams")))


def _pick(result: DataFrame, country: str) -> DataFrame:
    return result if country == ALL_COUNTRIES else result.where(F.col("country") == F.lit(country))


def country_top_song_view_of(top_songs: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    return _pick(top_songs, country).select(
        "country", "track_name", "total_streams", thousands("total_streams").alias("streams_text"))


def country_genre_view_of(top_genres: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    return _pick(top_genres, country).select(
        "country", "genre", "total_streams", thousands("total_streams").alias("streams_text"))


def country_energy_view_of(profile: DataFrame, country: str = ALL_COUNTRIES,
                           metric: str | None = None) -> DataFrame:
    """Mean danceability and energy with two-decimal labels; `metric` keeps just one of them."""
    metrics = [metric] if metric else ["danceability", "energy"]
    unknown = set(metrics) - {"danceability", "energy"}
    if unknown:
        raise ValueError(f"unknown metric {sorted(unknown)}")
    return _pick(profile, country).select(
        "country", *[f"avg_{m}" for m in metrics],
        *[two_decimals(f"avg_{m}").alias(f"{m}_text") for m in metrics])


def country_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country picker entries: 'All Countries' first, then the countries of the top-genre result in binary order."""
    return country_options_of(cr.top_genre_per_country(chart_rows(spark, tables_dir)))


def genre_artist_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-artist totals at artist level and summed per genre, for the sunburst view."""
    return genre_artist_rollup_of(cr.top_artist_per_genre(chart_rows(spark, tables_dir)))


def country_top_song_view(spark: SparkSession, tables_dir: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """Dashboard card: a country's (or every country's) all-time top song with a thousands-separated total."""
    return country_top_song_view_of(cr.top_song_per_country(chart_rows(spark, tables_dir)), country)


def country_genre_view(spark: SparkSession, tables_dir: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """Dashboard card: a country's (or every country's) top genre with a thousands-separated stream total."""
    return country_genre_view_of(cr.top_genre_per_country(chart_rows(spark, tables_dir)), country)


def country_energy_view(spark: SparkSession, tables_dir: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """Dashboard card: a country's (or every country's) mean danceability and energy with two-decimal labels."""
    return country_energy_view_of(cr.audio_profile_per_country(chart_rows(spark, tables_dir)), country)


def country_pages(spark: SparkSession, store: ResultStore) -> DataFrame:
    """What the dashboard shows for each country, from the stored result tables alone.

    One row per country of the top-genre table, without 'All Countries'; what the
    other tables lack is null.
    """
    card = lambda name: F.concat(F.col(name), F.lit(" with "), thousands("total_streams"), F.lit(" streams"))
    genres = store.read(spark, TOP_GENRE_TABLE).where(F.col("country") != ALL_COUNTRIES).select("country", card("genre").alias("genre_card"))
    songs = store.read(spark, TOP_SONGS_TABLE).select("country", card("track_name").alias("song_card"))
    sound = store.read(spark, AUDIO_PROFILE_TABLE).select("country", "avg_energy", "avg_danceability")
    return (genres.join(songs, "country", "left").join(sound, "country", "left")
            .select("country", "song_card", "genre_card", "avg_energy", "avg_danceability"))
