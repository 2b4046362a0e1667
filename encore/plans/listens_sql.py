"""Expected results of the listen-message jobs, stated in SQL for DuckDB over the landed tables.

DuckDB decodes the messages with its own JSON functions. Its reader rejects
bare NaN, so NaN number tokens are first rewritten into a marker string and
turned back into NaN for the double fields. Tests compare each statement with
the Spark job row for row.
"""

from encore.schemas import EVENT_FIELDS, MUSIC_DOUBLE_FIELDS
from pyspark.sql import types as T

_NAN_MARK = "~NaN~"


def _field(name: str, dtype: T.DataType) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(j, {path})"
    if isinstance(dtype, T.DoubleType):
        return (f"CASE WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
                f"THEN CAST(json_extract(j, {path}) AS DOUBLE) "
                f"WHEN json_extract_string(j, {path}) = '{_NAN_MARK}' THEN CAST('NaN' AS DOUBLE) END AS {name}")
    return (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN {kind} = 'NULL' OR {kind} IS NULL THEN NULL "
            f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}")


_FIELDS_SQL = ",\n  ".join(_field(n, t) for n, t in EVENT_FIELDS)

# decoded: one row per message with position and all 23 fields.
DECODED_CTE = f"""
m0 AS (
  SELECT log_partition, log_offset, ingest_ts, value,
         regexp_replace(value, ':\\s*NaN(\\s*[,}}])', ': "{_NAN_MARK}"\\1', 'g') AS v2
  FROM listen_messages),
m1 AS (
  SELECT *, CASE WHEN json_valid(v2) AND json_type(v2) = 'OBJECT' THEN v2 END AS j FROM m0),
decoded AS (
  SELECT log_partition, log_offset, ingest_ts,
  {_FIELDS_SQL},
  j
  FROM m1)
"""

_EVENT_TS = ("CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
             "THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END")

# events: the earliest-landed copy of each event_id, with event_ts, city, country_code, copies.
EVENTS_CTE = DECODED_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, log_partition, log_offset) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM decoded WHERE event_id IS NOT NULL),
events AS (
  SELECT *, {_EVENT_TS} AS event_ts,
         CASE WHEN json_type(place_geojson) = 'OBJECT' AND json_type(place_geojson, '$.name') = 'VARCHAR'
              THEN json_extract_string(place_geojson, '$.name') END AS city,
         CASE WHEN json_type(place_geojson) = 'OBJECT' AND json_type(place_geojson, '$.country_code') = 'VARCHAR'
              THEN json_extract_string(place_geojson, '$.country_code') END AS country_code
  FROM ranked WHERE rn = 1)
"""

DECODE_LISTEN_MESSAGES_SQL = f"""
WITH {DECODED_CTE}
SELECT log_partition, log_offset, ingest_ts, event_id, user_id, track_id, created_at, place_geojson,
       music_danceability, music_energy, music_mode
FROM decoded
"""

DEDUPE_LISTEN_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, log_partition, log_offset, user_id, track_id, artist_id, event_ts, city, copies FROM events
"""

TRACK_NAME_DIMENSION_SQL = """
SELECT track_id, min(track_name) AS track_name, count(DISTINCT track_name) AS name_count
FROM track_catalog WHERE track_name IS NOT NULL GROUP BY track_id
"""

ATTACH_TRACK_NAMES_SQL = f"""
WITH {DECODED_CTE},
dim AS (SELECT track_id, min(track_name) AS track_name FROM track_catalog
        WHERE track_name IS NOT NULL GROUP BY track_id)
SELECT d.log_partition, d.log_offset, d.track_id, dim.track_name
FROM decoded d LEFT JOIN dim ON d.track_id = dim.track_id
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {DECODED_CTE},
t AS (SELECT *, {_EVENT_TS} AS event_ts FROM decoded)
SELECT log_partition, log_offset, event_id, event_ts, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM t
WHERE event_ts IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(event_ts) > CAST(3600 AS BIGINT) * 1000000
"""

LOCATED_LISTENS_SQL = f"""
WITH {DECODED_CTE}
SELECT log_partition, log_offset, event_id, track_id,
       json_extract_string(place_geojson, '$.name') AS city,
       CASE WHEN json_type(place_geojson, '$.country_code') = 'VARCHAR'
            THEN json_extract_string(place_geojson, '$.country_code') END AS country_code,
       {_EVENT_TS} AS event_ts
FROM decoded
WHERE json_type(place_geojson) = 'OBJECT' AND json_type(place_geojson, '$.name') = 'VARCHAR'
  AND length(json_extract_string(place_geojson, '$.name')) > 0
"""

_KNOWN = ", ".join(f"'{n}'" for n, _ in EVENT_FIELDS)
_BAD_DOUBLE = " OR ".join(
    f"(json_type(j, '$.\"{f}\"') IS NOT NULL AND json_type(j, '$.\"{f}\"') NOT IN "
    f"('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL') "
    f"AND coalesce(json_extract_string(j, '$.\"{f}\"'), '') <> '{_NAN_MARK}')"
    for f in MUSIC_DOUBLE_FIELDS)

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
WITH {DECODED_CTE},
r AS (
  SELECT log_partition, log_offset, value,
         CASE WHEN j IS NULL THEN 'not_object'
              WHEN len(list_intersect(json_keys(j), [{_KNOWN}])) = 0 THEN 'no_known_fields'
              WHEN {_BAD_DOUBLE} THEN 'bad_type' END AS reason
  FROM (SELECT m1.*, m1.value FROM m1))
SELECT * FROM r WHERE reason IS NOT NULL
"""

UNKNOWN_TRACK_REPORT_SQL = f"""
WITH {DECODED_CTE}
SELECT track_id, count(*) AS messages, count(DISTINCT event_id) AS events, min(ingest_ts) AS first_seen
FROM decoded
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_catalog WHERE track_id IS NOT NULL)
GROUP BY track_id
"""

CATALOG_CONFLICTS_SQL = """
WITH w AS (SELECT track_id, track_name, artists, album_name, track_genre, popularity, duration_ms, explicit,
                  count(*) AS n
           FROM track_catalog GROUP BY ALL)
SELECT track_id, CAST(sum(n) AS BIGINT) AS listings, count(DISTINCT track_name) AS names,
       count(DISTINCT track_genre) AS genres, CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM w GROUP BY track_id HAVING sum(n) > 1
"""

HOURLY_TRACK_LISTENS_SQL = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('hour', event_ts) AS window_start, track_id, count(*) AS listens
FROM events WHERE track_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

_GENRE_DIM = "genre_dim AS (SELECT track_id, min(track_genre) AS genre FROM track_catalog GROUP BY track_id)"

TRENDING_GENRES_PER_CITY_SQL = f"""
WITH {EVENTS_CTE}, {_GENRE_DIM},
c AS (SELECT date_trunc('hour', event_ts) AS window_start, city, genre, count(*) AS listens
      FROM events JOIN genre_dim USING (track_id)
      WHERE city IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY window_start, city ORDER BY listens DESC, genre) AS INTEGER) AS rank
FROM c
"""

RISING_LOCAL_ARTISTS_SQL = f"""
WITH {EVENTS_CTE},
w AS (SELECT country_code, artist_id, CAST(date_trunc('week', event_ts) AS DATE) AS week_start,
             count(*) AS listens
      FROM events WHERE artist_id IS NOT NULL AND event_ts IS NOT NULL AND country_code IS NOT NULL
      GROUP BY ALL)
SELECT a.country_code, a.artist_id, a.week_start, a.listens, coalesce(b.listens, 0) AS prev_listens,
       CASE WHEN b.listens > 0 THEN a.listens / b.listens END AS growth
FROM w a LEFT JOIN w b ON a.country_code = b.country_code AND a.artist_id = b.artist_id
  AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

GENRE_BATTLE_SQL = f"""
WITH {EVENTS_CTE}, {_GENRE_DIM},
c AS (SELECT CAST(event_ts AS DATE) AS day, genre, count(*) AS listens
      FROM events JOIN genre_dim USING (track_id) WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT day, genre, listens, listens / sum(listens) OVER (PARTITION BY day) AS share FROM c
"""

LISTENING_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
e AS (SELECT user_id, event_ts, track_id FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                          > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s FROM e),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY event_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT track_id) AS tracks
FROM s GROUP BY user_id, sid
"""

TRACK_TRANSITIONS_SQL = f"""
WITH {EVENTS_CTE},
e AS (SELECT user_id, event_id, event_ts, track_id FROM events
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND event_ts IS NOT NULL),
p AS (SELECT user_id, track_id AS to_track,
             lag(track_id) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS from_track,
             lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev_ts, event_ts
      FROM e)
SELECT from_track, to_track, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM p WHERE prev_ts IS NOT NULL AND event_ts - prev_ts <= INTERVAL 30 MINUTE GROUP BY ALL
"""

_NN = "CASE WHEN isnan({0}) THEN NULL ELSE {0} END"

USER_TASTE_PROFILE_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, count(*) AS events,
       avg({_NN.format('music_danceability')}) AS avg_danceability,
       avg({_NN.format('music_energy')}) AS avg_energy,
       avg({_NN.format('music_valence')}) AS avg_valence,
       avg({_NN.format('music_tempo')}) AS avg_tempo
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
"""

LANGUAGE_MIX_PER_TIME_ZONE_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT time_zone, tweet_language, count(*) AS events FROM events WHERE time_zone IS NOT NULL GROUP BY ALL)
SELECT time_zone, tweet_language, events, events / sum(events) OVER (PARTITION BY time_zone) AS share FROM c
"""

DAILY_AUDIO_DRIFT_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(event_ts AS DATE) AS day, count(*) AS events,
       avg({_NN.format('music_energy')}) AS avg_energy,
       avg({_NN.format('music_danceability')}) AS avg_danceability,
       avg({_NN.format('music_valence')}) AS avg_valence
FROM events WHERE event_ts IS NOT NULL GROUP BY ALL
"""

TOP_TRACKS_PER_CITY_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT city, track_id, count(*) AS listens FROM events
      WHERE city IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY listens DESC, track_id) AS rn FROM c),
dim AS (SELECT track_id, min(track_name) AS track_name FROM track_catalog
        WHERE track_name IS NOT NULL GROUP BY track_id)
SELECT city, CAST(rn AS INTEGER) AS rank, r.track_id, dim.track_name, listens
FROM r LEFT JOIN dim ON r.track_id = dim.track_id WHERE rn <= 5
"""

PEAK_LISTENING_HOUR_PER_COUNTRY_SQL = f"""
WITH {EVENTS_CTE},
h AS (SELECT country_code, CAST(hour(event_ts) AS INTEGER) AS hr, count(*) AS n FROM events
      WHERE event_ts IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n DESC, hr) AS rn,
             sum(n) OVER (PARTITION BY country_code) AS total FROM h)
SELECT country_code, hr AS peak_hour, n AS peak_events, CAST(total AS BIGINT) AS events FROM r WHERE rn = 1
"""

WEEKLY_LISTENER_RETENTION_SQL = f"""
WITH {EVENTS_CTE},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM events
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
g AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM a JOIN c USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_week, week_offset, active_users, cohort_size, active_users / cohort_size AS retention
FROM g JOIN s USING (cohort_week)
"""

LISTEN_GEO_HEATMAP_SQL = f"""
WITH {EVENTS_CTE},
p AS (SELECT user_id, coordinates_geojson AS c FROM events
      WHERE json_type(coordinates_geojson) = 'OBJECT'
        AND json_extract_string(coordinates_geojson, '$.type') = 'Point'
        AND json_type(coordinates_geojson, '$.coordinates') = 'ARRAY'
        AND json_array_length(coordinates_geojson, '$.coordinates') = 2
        AND json_type(coordinates_geojson, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(coordinates_geojson, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT CAST(floor(CAST(json_extract(c, '$.coordinates[1]') AS DOUBLE)) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(json_extract(c, '$.coordinates[0]') AS DOUBLE)) AS INTEGER) AS lon_cell,
       count(*) AS events, count(DISTINCT user_id) AS listeners
FROM p GROUP BY ALL
"""

CO_LISTENED_TRACK_PAIRS_SQL = f"""
WITH {EVENTS_CTE},
l AS (SELECT DISTINCT user_id, track_id FROM events WHERE user_id IS NOT NULL AND track_id IS NOT NULL),
n AS (SELECT track_id, count(*) AS users FROM l GROUP BY track_id),
p AS (SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS common_users
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.track_id < b.track_id GROUP BY ALL HAVING count(*) >= 3)
SELECT track_a, track_b, common_users, common_users / (na.users + nb.users - common_users) AS jaccard
FROM p JOIN n na ON na.track_id = track_a JOIN n nb ON nb.track_id = track_b
"""

CHARTS_JOINED_WITH_LISTENS_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT substr(uri, 15) AS track_id, count(DISTINCT chart_date) AS chart_days,
             count(DISTINCT country) AS chart_countries,
             min(CASE WHEN regexp_full_match(position, '[0-9]+') THEN TRY_CAST(position AS INTEGER) END)
               AS best_position
      FROM chart_history WHERE starts_with(uri, 'spotify:track:') GROUP BY ALL),
l AS (SELECT track_id, count(*) AS listens, count(DISTINCT user_id) AS listeners FROM events
      WHERE track_id IS NOT NULL GROUP BY ALL)
SELECT track_id, chart_days, chart_countries, best_position, listens, listeners FROM c JOIN l USING (track_id)
"""

# Export lines: fields split on commas outside quotes, by each file's header.
_EXPORT_CTE = r"""
hdr AS (SELECT file_name, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS header
        FROM listen_lines WHERE line_no = 1),
dat AS (SELECT file_name, line_no, line,
               list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                              lambda f: CASE WHEN regexp_full_match(f, '".*"')
                                             THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM listen_lines WHERE line_no > 1 AND line <> ''),
p AS (SELECT d.*, list_transform(h.header, lambda f: CASE WHEN regexp_full_match(f, '".*"')
                                             THEN replace(f[2:-2], '""', '"') ELSE f END) AS header,
             CASE WHEN len(d.fields) < len(h.header) THEN 'short'
                  WHEN len(d.fields) > len(h.header) THEN 'too_many' ELSE 'ok' END AS status
      FROM dat d JOIN hdr h USING (file_name))
"""


def _export_field(name: str) -> str:
    v = f"CASE WHEN status <> 'too_many' AND list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END"
    return f"nullif({v}, '')"


PARSE_LISTEN_EXPORT_LINES_SQL = f"""
WITH {_EXPORT_CTE}
SELECT file_name, line_no, status, {_export_field('id')} AS id, {_export_field('track_id')} AS track_id,
       {_export_field('created_at')} AS created_at, {_export_field('energy')} AS energy
FROM p
"""

LISTEN_EVENT_ARCHIVE_SQL = f"""
WITH {DECODED_CTE}
SELECT log_partition, log_offset, event_id, user_id, track_id, {_EVENT_TS} AS event_ts,
       CAST({_EVENT_TS} AS DATE) AS event_date, ingest_ts
FROM decoded WHERE event_id IS NOT NULL
"""


_SIM = ["music_danceability", "music_energy", "music_valence", "music_acousticness",
        "music_speechiness", "music_instrumentalness", "music_liveness"]
_SIM_OK = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in _SIM)
_SIM_DIST = " + ".join(f"pow(a.{f} - b.{f}, 2)" for f in _SIM)

SIMILAR_TRACKS_SQL = f"""
WITH {EVENTS_CTE},
v AS (SELECT * FROM (SELECT track_id, {", ".join(_SIM)},
                            row_number() OVER (PARTITION BY track_id ORDER BY event_id) AS vr
                     FROM events WHERE track_id IS NOT NULL AND {_SIM_OK}) WHERE vr = 1),
p AS (SELECT a.track_id, b.track_id AS neighbour_id, sqrt({_SIM_DIST}) AS distance
      FROM v a JOIN v b ON a.track_id <> b.track_id),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY distance, neighbour_id) AS neighbour_no FROM p)
SELECT track_id, CAST(neighbour_no AS INTEGER) AS neighbour_no, neighbour_id, distance FROM r
WHERE neighbour_no <= 10
"""

LISTENER_CITY_MIX_SQL = f"""
WITH {EVENTS_CTE},
c AS (SELECT city, user_language, count(*) AS events FROM events WHERE city IS NOT NULL GROUP BY ALL)
SELECT city, user_language, events, events / sum(events) OVER (PARTITION BY city) AS share FROM c
"""
