"""Schemas, field names and result-table names shared by every job.

The listening-event schema is fixed: 14 text fields and 9 doubles, all
nullable, in message order. Chart rows are read as text and typed only after
validation, so a bad value can never shift or drop a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Chart-history columns, in export order; every one is read as nullable text.
CHART_COLUMNS = [
    "chart_date",
    "country",
    "position",
    "track_name",
    "uri",
    "artist_individual",
    "artist_id",
    "artist_genre",
    "release_date",
    "streams",
    "danceability",
    "energy",
]

CHART_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CHART_COLUMNS])

# The nine audio features carried as doubles by a listening event.
MUSIC_DOUBLE_FIELDS = [
    "music_instrumentalness",
    "music_liveness",
    "music_speechiness",
    "music_danceability",
    "music_valence",
    "music_loudness",
    "music_tempo",
    "music_acousticness",
    "music_energy",
]

# The 23 listening-event fields in message order, with their types.
EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("user_id", T.StringType()),
    ("track_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("created_at", T.StringType()),
    ("tweet_text_entities", T.StringType()),
    ("tweet_language", T.StringType()),
    ("user_language", T.StringType()),
    ("time_zone", T.StringType()),
    ("coordinates_geojson", T.StringType()),
    ("place_geojson", T.StringType()),
    ("geo_geojson", T.StringType()),
    *[(name, T.DoubleType()) for name in MUSIC_DOUBLE_FIELDS],
    ("music_mode", T.StringType()),
    ("music_key", T.StringType()),
]

EVENT_FIELD_NAMES = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Same field names, every one read as raw text; used to tell a mistyped value
# from an absent one.
EVENT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EVENT_FIELD_NAMES])

# Column names of a listen-export CSV file, mapped to event field names.
# Columns not listed here (such as source_app) are dropped.
EXPORT_TO_EVENT = {
    "id": "event_id",
    "user_id": "user_id",
    "track_id": "track_id",
    "artist_id": "artist_id",
    "created_at": "created_at",
    "entities": "tweet_text_entities",
    "tweet_language": "tweet_language",
    "user_lang": "user_language",
    "time_zone": "time_zone",
    "coordinates": "coordinates_geojson",
    "place": "place_geojson",
    "geo": "geo_geojson",
    "instrumentalness": "music_instrumentalness",
    "liveness": "music_liveness",
    "speechiness": "music_speechiness",
    "danceability": "music_danceability",
    "valence": "music_valence",
    "loudness": "music_loudness",
    "tempo": "music_tempo",
    "acousticness": "music_acousticness",
    "energy": "music_energy",
    "mode": "music_mode",
    "key": "music_key",
}

# Columns of a listen-export file, in their usual order.
EXPORT_COLUMNS = [*EXPORT_TO_EVENT, "source_app"]

# Whole-field tokens that a listen export uses for a missing value.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Fixed nested schema of one fetched daily-chart document.
_ARTIST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("spotifyUri", T.StringType()),
])
_ENTRY = T.StructType([
    T.StructField("chartEntryData", T.StructType([
        T.StructField("currentRank", T.LongType()),
        T.StructField("previousRank", T.LongType()),
        T.StructField("peakRank", T.LongType()),
        T.StructField("appearancesOnChart", T.LongType()),
    ])),
    T.StructField("trackMetadata", T.StructType([
        T.StructField("trackName", T.StringType()),
        T.StructField("trackUri", T.StringType()),
        T.StructField("releaseDate", T.StringType()),
        T.StructField("artists", T.ArrayType(_ARTIST)),
    ])),
])
_VIEW_RESPONSE = T.StructType([
    T.StructField("displayChart", T.StructType([
        T.StructField("chartMetadata", T.StructType([
            T.StructField("uri", T.StringType()),
            T.StructField("alias", T.StringType()),
        ])),
        T.StructField("date", T.StringType()),
    ])),
    T.StructField("entries", T.ArrayType(_ENTRY)),
])
CHART_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("chartEntryViewResponses", T.ArrayType(_VIEW_RESPONSE)),
])

# Names of the stored result tables that the dashboard reads.
TOP_SONGS_TABLE = "top_songs_all_time"
TOP_SONG_YEAR_TABLE = "top_song_2020"
TOP_GENRE_TABLE = "top_genre_all_time"
TOP_ARTIST_TABLE = "top_artist_per_genre"
AUDIO_PROFILE_TABLE = "energy_per_country"
DAILY_CHART_TABLE = "daily_charts"

ALL_COUNTRIES = "All Countries"
