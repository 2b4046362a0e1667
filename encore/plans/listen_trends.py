"""Listening trends over deduplicated events: windows, shares, sessions, pairs and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.json import hashtags, place, point_cells
from encore.functions.time import hour_start, utc_date, utc_hour, week_start
from encore.operators import events as ev
from encore.operators.cooccurrence import co_listen_pairs
from encore.operators.joins import broadcast_if_small
from encore.operators.ranking import top_n_per_group
from encore.operators.sessions import sessionize, transitions
from encore.plans.listens import decoded_messages, listen_events
from encore.sources.tables import track_catalog
from encore.sources.workspace import ensure_checkpoint_dir, materialize


def _not_nan_avg(c: str) -> F.Column:
    return F.avg(F.when(~F.isnan(c), F.col(c)))


def hourly_track_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens per track in tumbling UTC hours, each event counted once."""
    e = listen_events(spark, tables_dir, ["track_id", "created_at"])
    return (e.where(F.col("track_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy(hour_start("event_ts").alias("window_start"), "track_id")
            .agg(F.count(F.lit(1)).alias("listens")))


def _genre_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(ev.track_genre_dimension(track_catalog(spark, tables_dir)))


def city_genre_ranks(events: DataFrame, genres: DataFrame) -> DataFrame:
    """Listens per (hour, city, genre), ranked within each city and hour; `genres` has one row per track."""
    counts = (events.where(F.col("city").isNotNull() & F.col("track_id").isNotNull()
                           & F.col("event_ts").isNotNull())
              .join(genres, "track_id")
              .groupBy(hour_start("event_ts").alias("window_start"), "city", "genre")
              .agg(F.count(F.lit(1)).alias("listens")))
    w = Window.partitionBy("window_start", "city").orderBy(F.col("listens").desc(), F.col("genre"))
    return counts.withColumn("rank", F.row_number().over(w))


def trending_genres_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens per city and catalog genre in UTC hours, ranked within each city and hour."""
    return city_genre_ranks(listen_events(spark, tables_dir, ["track_id", "created_at", "place_geojson"]),
                            _genre_dimension(spark, tables_dir))


def weekly_artist_growth(events: DataFrame) -> DataFrame:
    """Listens per (country_code, artist, week) next to the week before, with the growth ratio."""
    weekly = (events.where(F.col("artist_id").isNotNull() & F.col("event_ts").isNotNull()
                     & F.col("country_code").isNotNull())
              .groupBy("country_code", "artist_id", week_start("event_ts").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("listens")))
    w = Window.partitionBy("country_code", "artist_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(F.date_diff("week_start", prev_week) == 7, F.lag("listens").over(w)).otherwise(F.lit(0))
    return (weekly.withColumn("prev_listens", prev.cast("bigint"))
            .withColumn("growth", F.when(F.col("prev_listens") > 0,
                                         F.col("listens") / F.col("prev_listens"))))


def rising_local_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly listens per country and artist next to the week before, with the growth ratio."""
    e = listen_events(spark, tables_dir, ["artist_id", "created_at", "place_geojson"])
    return weekly_artist_growth(e.withColumn("country_code", place("place_geojson")["country_code"]))


def daily_genre_shares(events: DataFrame, genres: DataFrame) -> DataFrame:
    """Each genre's share of a day's listens; `genres` has one row per track."""
    counts = (events.where(F.col("event_ts").isNotNull() & F.col("track_id").isNotNull())
              .join(genres, "track_id")
              .groupBy(utc_date("event_ts").alias("day"), "genre")
              .agg(F.count(F.lit(1)).alias("listens")))
    return counts.withColumn("share", F.col("listens") / F.sum("listens").over(Window.partitionBy("day")))


def genre_battle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog genre's daily share of listens."""
    return daily_genre_shares(listen_events(spark, tables_dir, ["track_id", "created_at"]), _genre_dimension(spark, tables_dir))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions split by more than 30 minutes of silence: span, events and distinct tracks."""
    e = listen_events(spark, tables_dir, ["user_id", "track_id", "created_at"])
    return sessionize(e.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
                      .select("user_id", "event_ts", "track_id"))


def track_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often listeners go from one track to the next within 30 minutes, and how many listeners do."""
    e = listen_events(spark, tables_dir, ["user_id", "track_id", "created_at"])
    return transitions(e.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
                               & F.col("event_ts").isNotNull())
                       .select("user_id", "event_id", "event_ts", "track_id"))


def user_taste_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: events and the mean danceability, energy, valence and tempo of what they played."""
    feats = ["music_danceability", "music_energy", "music_valence", "music_tempo"]
    e = listen_events(spark, tables_dir, ["user_id", *feats])
    return (e.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 *[_not_nan_avg(f).alias("avg_" + f.removeprefix("music_")) for f in feats]))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag (case-insensitive): events naming it and total mentions."""
    e = listen_events(spark, tables_dir, ["tweet_text_entities"])
    per_event = (e.select("event_id", F.explode(hashtags("tweet_text_entities")).alias("tag"))
                 .where(F.col("tag").isNotNull())
                 .groupBy("event_id", F.lower("tag").alias("hashtag"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return per_event.groupBy("hashtag").agg(F.count(F.lit(1)).alias("events"),
                                            F.sum("n").alias("mentions"))


def language_mix_per_time_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each tweet language among events per time zone."""
    e = listen_events(spark, tables_dir, ["time_zone", "tweet_language"])
    counts = (e.where(F.col("time_zone").isNotNull())
              .groupBy("time_zone", "tweet_language").agg(F.count(F.lit(1)).alias("events")))
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("time_zone")))


def daily_audio_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: events and the mean energy, danceability and valence of what was played."""
    e = listen_events(spark, tables_dir, ["created_at", "music_energy", "music_danceability", "music_valence"])
    return (e.where(F.col("event_ts").isNotNull())
            .groupBy(utc_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 _not_nan_avg("music_energy").alias("avg_energy"),
                 _not_nan_avg("music_danceability").alias("avg_danceability"),
                 _not_nan_avg("music_valence").alias("avg_valence")))


def top_tracks_per_city(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five most-played tracks per city, with catalog names."""
    e = listen_events(spark, tables_dir, ["track_id", "place_geojson"])
    counts = (e.where(F.col("city").isNotNull() & F.col("track_id").isNotNull())
              .groupBy("city", "track_id").agg(F.count(F.lit(1)).alias("listens")))
    top = top_n_per_group(counts, ["city"], [F.col("listens").desc(), F.col("track_id")], n=n,
                          rank_col="rank")
    names = broadcast_if_small(ev.track_name_dimension(track_catalog(spark, tables_dir))
                               .select("track_id", "track_name"))
    return (top.join(names, "track_id", "left")
            .select("city", F.col("rank").cast("int").alias("rank"), "track_id", "track_name", "listens"))


def peak_listening_hour_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place country code: the UTC hour with the most events, its count and the total."""
    e = listen_events(spark, tables_dir, ["created_at", "place_geojson"])
    hourly = (e.withColumn("country_code", place("place_geojson")["country_code"])
              .where(F.col("event_ts").isNotNull() & F.col("country_code").isNotNull())
              .groupBy("country_code", utc_hour("event_ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour")))
    return (hourly.groupBy("country_code")
            .agg(best.alias("b"), F.sum("n").alias("events"))
            .select("country_code", F.col("b.hour").alias("peak_hour"),
                    (-F.col("b.neg_n")).alias("peak_events"), "events"))


def weekly_listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts: of the listeners first seen in a week, how many are active in each later week."""
    e = listen_events(spark, tables_dir, ["user_id", "created_at"])
    active = (e.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
              .select("user_id", week_start("event_ts").alias("week")).distinct())
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    grid = (cohorts.groupBy("cohort_week",
                            (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
            .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week"))
    return (grid.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_users") / F.col("cohort_size")))


def listen_geo_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct listeners per one-degree cell of the event's point coordinates."""
    e = listen_events(spark, tables_dir, ["user_id", "coordinates_geojson"])
    return (e.withColumn("cell", point_cells("coordinates_geojson"))
            .where(F.col("cell").isNotNull())
            .groupBy(F.col("cell.lat_cell").alias("lat_cell"), F.col("cell.lon_cell").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("listeners")))


def approx_listeners_per_track(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per track; a few KB of state per track."""
    d = decoded_messages(spark, tables_dir, ["track_id", "user_id"])
    return (d.where(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("track_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("listeners_est")))


def heavy_hitter_tracks(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Tracks holding at least `support` of all messages that name a track.

    One pass over the messages: per-track counts are aggregated map-side and
    written to the shared folder; the total is the sum of those counts.
    Counts are exact, so they satisfy any over-estimate bound.
    """
    ensure_checkpoint_dir(spark)
    counts = (decoded_messages(spark, tables_dir, ["track_id"])
              .where(F.col("track_id").isNotNull())
              .groupBy("track_id").agg(F.count(F.lit(1)).alias("listens_est"))
              .transform(materialize))
    total = counts.agg(F.sum("listens_est")).first()[0] or 0
    return counts.where(F.col("listens_est") >= F.lit(support * total))


def listened_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user_id, track_id) of the events, written once to the shared folder."""
    ensure_checkpoint_dir(spark)
    e = listen_events(spark, tables_dir, ["user_id", "track_id"])
    return (e.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
            .select("user_id", "track_id").distinct().transform(materialize))


def co_listened_track_pairs(spark: SparkSession, tables_dir: str, min_users: int = 3) -> DataFrame:
    """Track pairs with at least `min_users` common listeners, with their Jaccard index."""
    return co_listen_pairs(listened_pairs(spark, tables_dir), min_users)


def charts_joined_with_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track present in both: chart days, countries and best position next to listens and listeners."""
    from encore.plans.charts import chart_rows
    from encore.functions.text import is_whole_number

    rows = chart_rows(spark, tables_dir).where(F.col("uri").startswith("spotify:track:"))
    charts = (rows.withColumn("track_id", F.expr("substring(uri, 15)"))
              .groupBy("track_id")
              .agg(F.count_distinct("chart_date").alias("chart_days"),
                   F.count_distinct("country").alias("chart_countries"),
                   F.min(F.when(is_whole_number("position"), F.col("position").try_cast("int")))
                   .alias("best_position")))
    e = listen_events(spark, tables_dir, ["user_id", "track_id"])
    listens = (e.where(F.col("track_id").isNotNull()).groupBy("track_id")
               .agg(F.count(F.lit(1)).alias("listens"), F.count_distinct("user_id").alias("listeners")))
    return charts.join(listens, "track_id").select(
        "track_id", "chart_days", "chart_countries", "best_position", "listens", "listeners")


SIMILARITY_FEATURES = ["music_danceability", "music_energy", "music_valence", "music_acousticness",
                       "music_speechiness", "music_instrumentalness", "music_liveness"]


def track_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track, the seven audio features of its smallest event_id with all seven present."""
    e = listen_events(spark, tables_dir, ["track_id", *SIMILARITY_FEATURES])
    complete = e.where(F.col("track_id").isNotNull())
    for f in SIMILARITY_FEATURES:
        complete = complete.where(F.col(f).isNotNull() & ~F.isnan(f))
    chosen = complete.groupBy("track_id").agg(
        F.min_by(F.struct(*SIMILARITY_FEATURES), "event_id").alias("v"))
    return chosen.select("track_id", *[F.col(f"v.{f}").alias(f) for f in SIMILARITY_FEATURES])


def similar_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each track, the ten tracks nearest in seven audio features (exact Euclidean order)."""
    from encore.operators.neighbours import k_nearest

    ensure_checkpoint_dir(spark)
    return k_nearest(track_vectors(spark, tables_dir), "track_id", SIMILARITY_FEATURES, k)


def listener_city_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: the share of events from each listener language (a null language is its own group)."""
    e = listen_events(spark, tables_dir, ["user_language", "place_geojson"])
    counts = (e.where(F.col("city").isNotNull())
              .groupBy("city", "user_language").agg(F.count(F.lit(1)).alias("events")))
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("city")))
