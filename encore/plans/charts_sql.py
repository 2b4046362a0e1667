"""Expected results of the chart-history jobs, stated in SQL for DuckDB over the landed tables.

Tests run each statement and compare it with the Spark job row for row.
"""

_NUMERIC = r"'[0-9]+(\.[0-9]+)?'"

_Q1_KEPT = f"""
  SELECT country, track_name, uri, CAST(split_part(streams, '.', 1) AS BIGINT) AS s
  FROM chart_history
  WHERE streams IS NOT NULL AND country IS NOT NULL AND track_name IS NOT NULL AND uri IS NOT NULL
    AND regexp_full_match(streams, {_NUMERIC}) AND NOT regexp_full_match(country, {_NUMERIC})
"""

TOP_SONG_PER_COUNTRY_SQL = f"""
WITH kept AS ({_Q1_KEPT}),
g AS (SELECT country, track_name, uri, CAST(sum(s) AS BIGINT) AS total_streams
      FROM kept GROUP BY country, track_name, uri)
SELECT country, track_name, uri, total_streams FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY total_streams DESC, track_name, uri) AS rn FROM g)
WHERE rn = 1
"""

TOP_SONGS_PER_COUNTRY_TOP10_SQL = f"""
WITH kept AS ({_Q1_KEPT}),
g AS (SELECT country, track_name, uri, CAST(sum(s) AS BIGINT) AS total_streams
      FROM kept GROUP BY country, track_name, uri)
SELECT country, CAST(rn AS INTEGER) AS rank, track_name, uri, total_streams FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY total_streams DESC, track_name, uri) AS rn FROM g)
WHERE rn <= 10
"""

TOP_SONG_BY_RELEASE_YEAR_SQL = r"""
WITH kept AS (
  SELECT country, track_name,
         CASE WHEN regexp_full_match(trim(streams, ' ' || chr(9) || chr(10) || chr(13)),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trunc(TRY_CAST(trim(streams, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS BIGINT)
         END AS s
  FROM chart_history
  WHERE streams IS NOT NULL AND starts_with(release_date, '2020')
),
g AS (SELECT country, track_name, CAST(sum(s) AS BIGINT) AS total_streams
      FROM kept GROUP BY country, track_name)
SELECT country, track_name, total_streams FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY total_streams DESC NULLS LAST, track_name NULLS LAST) AS rn FROM g)
WHERE rn = 1
"""

TOP_GENRE_PER_COUNTRY_SQL = f"""
WITH kept AS (
  SELECT country, artist_genre AS genre, CAST(split_part(streams, '.', 1) AS BIGINT) AS s
  FROM chart_history
  WHERE streams IS NOT NULL AND country IS NOT NULL AND artist_genre IS NOT NULL
    AND regexp_full_match(streams, {_NUMERIC}) AND NOT regexp_full_match(country, {_NUMERIC})
),
g AS (SELECT country, genre, CAST(sum(s) AS BIGINT) AS total_streams FROM kept GROUP BY country, genre)
SELECT country, genre, total_streams FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_streams DESC, genre) AS rn FROM g)
WHERE rn = 1
"""

TOP_ARTIST_PER_GENRE_SQL = f"""
WITH kept AS (
  SELECT artist_genre AS genre, artist_individual AS artist, artist_id,
         CAST(split_part(streams, '.', 1) AS BIGINT) AS s
  FROM chart_history
  WHERE streams IS NOT NULL AND artist_genre IS NOT NULL AND artist_individual IS NOT NULL
    AND artist_id IS NOT NULL AND regexp_full_match(streams, {_NUMERIC})
    AND starts_with(artist_id, 'spotify:artist')
),
g AS (SELECT genre, artist, artist_id, CAST(sum(s) AS BIGINT) AS total_streams
      FROM kept GROUP BY genre, artist, artist_id)
SELECT genre, artist, artist_id, total_streams FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY total_streams DESC, artist, artist_id) AS rn
  FROM g)
WHERE rn = 1
"""

AUDIO_PROFILE_PER_COUNTRY_SQL = f"""
SELECT country, avg(CAST(danceability AS DOUBLE)) AS avg_danceability,
       avg(CAST(energy AS DOUBLE)) AS avg_energy
FROM chart_history
WHERE country IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL
  AND regexp_full_match(danceability, {_NUMERIC}) AND regexp_full_match(energy, {_NUMERIC})
GROUP BY country
"""

CHART_ROW_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
      WHEN streams IS NULL OR country IS NULL OR track_name IS NULL OR uri IS NULL THEN 'missing_field'
      WHEN NOT regexp_full_match(streams, {_NUMERIC}) THEN 'bad_streams'
      WHEN regexp_full_match(country, {_NUMERIC}) THEN 'numeric_country'
    END AS reason
  FROM chart_history)
WHERE reason IS NOT NULL
"""

_POSITIONED = """
  SELECT *, TRY_CAST(position AS INTEGER) AS pos, CAST(chart_date AS DATE) AS d FROM chart_history
  WHERE country IS NOT NULL AND uri IS NOT NULL AND regexp_full_match(position, '[0-9]+')
"""

_STREAMED = f"""
  SELECT *, CAST(split_part(streams, '.', 1) AS BIGINT) AS s FROM chart_history
  WHERE country IS NOT NULL AND NOT regexp_full_match(country, {_NUMERIC})
    AND regexp_full_match(streams, {_NUMERIC})
"""

CHART_LONGEVITY_SQL = f"""
WITH p AS ({_POSITIONED})
SELECT country, uri, count(DISTINCT chart_date) AS days_on_chart, min(pos) AS best_position,
       min(chart_date) AS first_date, max(chart_date) AS last_date
FROM p GROUP BY country, uri
"""

CHART_POSITION_MOVES_SQL = f"""
WITH p AS ({_POSITIONED}),
daily AS (SELECT country, chart_date, d, uri, min(pos) AS position FROM p GROUP BY ALL),
cd AS (SELECT DISTINCT country, d FROM daily)
SELECT a.country, a.chart_date, a.uri, a.position, b.position AS prev_position,
       b.position - a.position AS move,
       EXISTS (SELECT 1 FROM cd WHERE cd.country = a.country AND cd.d = a.d - 1) AS chart_existed_before
FROM daily a LEFT JOIN daily b ON a.country = b.country AND a.uri = b.uri AND b.d = a.d - 1
"""

NEW_CHART_ENTRIES_SQL = f"""
WITH p AS ({_POSITIONED}),
daily AS (SELECT country, chart_date, d, uri, min(pos) AS position, min(track_name) AS track_name
          FROM p GROUP BY country, chart_date, d, uri),
cd AS (SELECT DISTINCT country, d FROM daily)
SELECT a.country, a.chart_date, a.uri, a.position, a.track_name FROM daily a
WHERE EXISTS (SELECT 1 FROM cd WHERE cd.country = a.country AND cd.d = a.d - 1)
  AND NOT EXISTS (SELECT 1 FROM daily b WHERE b.country = a.country AND b.uri = a.uri AND b.d = a.d - 1)
"""

_DAILY = f"""
  SELECT country, chart_date, CAST(chart_date AS DATE) AS d, CAST(sum(s) AS BIGINT) AS streams
  FROM ({_STREAMED}) GROUP BY country, chart_date
"""

DAILY_STREAMS_PER_COUNTRY_SQL = f"""
WITH daily AS ({_DAILY})
SELECT a.country, a.chart_date, a.streams,
       (SELECT CAST(sum(b.streams) AS BIGINT) FROM daily b
        WHERE b.country = a.country AND b.d BETWEEN a.d - 6 AND a.d) AS streams_7d
FROM daily a
"""

WEEKDAY_STREAM_PATTERN_SQL = f"""
WITH daily AS ({_DAILY})
SELECT country, CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS days, avg(streams) AS avg_daily_streams
FROM daily GROUP BY ALL
"""

COUNTRY_GENRE_MATRIX_SQL = f"""
WITH k AS (
  SELECT country, artist_genre AS g, CAST(split_part(streams, '.', 1) AS BIGINT) AS s FROM chart_history
  WHERE streams IS NOT NULL AND country IS NOT NULL AND artist_genre IS NOT NULL
    AND regexp_full_match(streams, {_NUMERIC}) AND NOT regexp_full_match(country, {_NUMERIC}))
SELECT country,
  CAST(coalesce(sum(s) FILTER (WHERE g = 'pop'), 0) AS BIGINT) AS pop,
  CAST(coalesce(sum(s) FILTER (WHERE g = 'rap'), 0) AS BIGINT) AS rap,
  CAST(coalesce(sum(s) FILTER (WHERE g = 'latin'), 0) AS BIGINT) AS latin,
  CAST(coalesce(sum(s) FILTER (WHERE g = 'rock'), 0) AS BIGINT) AS rock,
  CAST(coalesce(sum(s) FILTER (WHERE g = 'edm'), 0) AS BIGINT) AS edm,
  CAST(coalesce(sum(s) FILTER (WHERE g NOT IN ('pop', 'rap', 'latin', 'rock', 'edm')), 0) AS BIGINT)
    AS other_streams
FROM k GROUP BY country
"""

RELEASE_YEAR_STREAMS_SQL = f"""
SELECT country, CAST(substr(release_date, 1, 4) AS INTEGER) AS release_year, CAST(sum(s) AS BIGINT) AS streams,
       count(DISTINCT uri) AS tracks
FROM ({_STREAMED}) WHERE regexp_matches(release_date, '^[0-9]{{4}}') GROUP BY ALL
"""

ARTIST_COUNTRY_REACH_SQL = f"""
SELECT artist_id, min(artist_individual) AS artist, count(DISTINCT country) AS countries,
       count(DISTINCT (country, chart_date)) AS chart_days,
       min(CASE WHEN regexp_full_match(position, '[0-9]+') THEN TRY_CAST(position AS INTEGER) END)
         AS best_position
FROM chart_history
WHERE starts_with(artist_id, 'spotify:artist') AND country IS NOT NULL
  AND NOT regexp_full_match(country, {_NUMERIC}) AND country <> 'Global'
GROUP BY artist_id
"""

COUNTRY_CHART_OVERLAP_SQL = f"""
WITH s AS (SELECT DISTINCT country, uri FROM chart_history
           WHERE country IS NOT NULL AND NOT regexp_full_match(country, {_NUMERIC}) AND uri IS NOT NULL),
n AS (SELECT country, count(*) AS n FROM s GROUP BY country),
p AS (SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared
      FROM s a JOIN s b ON a.uri = b.uri AND a.country < b.country GROUP BY ALL)
SELECT country_a, country_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM p JOIN n na ON na.country = country_a JOIN n nb ON nb.country = country_b
"""

CHART_HISTORY_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM chart_history GROUP BY ALL HAVING count(*) > 1
"""

COUNTRY_STREAM_TOTALS_SQL = f"""
SELECT country, CAST(sum(s) AS BIGINT) AS total_streams, count(*) AS chart_rows,
       count(DISTINCT chart_date) AS chart_days
FROM ({_STREAMED}) GROUP BY country
"""

COUNTRY_OPTIONS_SQL = f"""
WITH g AS ({TOP_GENRE_PER_COUNTRY_SQL})
SELECT CAST(1 AS BIGINT) AS option_no, 'All Countries' AS option
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY country) AS BIGINT), country
FROM (SELECT DISTINCT country FROM g WHERE country IS NOT NULL)
"""

GENRE_ARTIST_ROLLUP_SQL = f"""
WITH a AS ({TOP_ARTIST_PER_GENRE_SQL})
SELECT 'artist' AS level, genre, artist, total_streams FROM a
UNION ALL
SELECT 'genre', genre, NULL, CAST(sum(total_streams) AS BIGINT) FROM a GROUP BY genre
"""

COUNTRY_TOP_SONG_VIEW_SQL = f"""
SELECT country, track_name, total_streams, format('{{:,d}}', total_streams) AS streams_text
FROM ({TOP_SONG_PER_COUNTRY_SQL})
"""

COUNTRY_GENRE_VIEW_SQL = f"""
SELECT country, genre, total_streams, format('{{:,d}}', total_streams) AS streams_text
FROM ({TOP_GENRE_PER_COUNTRY_SQL})
"""

# Flattened entries of the latest good fetch per (chart_id, chart_date), first view response only.
_CHART_ENTRIES = """
good AS (
  SELECT chart_id, chart_date, fetched_at, payload.chartEntryViewResponses[1].entries AS entries
  FROM chart_payloads
  WHERE len(payload.chartEntryViewResponses[1].entries) > 0),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chart_id, chart_date ORDER BY fetched_at DESC) AS rn
                 FROM good) WHERE rn = 1),
entries AS (
  SELECT chart_id, chart_date, fetched_at, unnest(entries) AS e FROM latest),
flat AS (
  SELECT chart_id, chart_date, fetched_at, e.chartEntryData.currentRank AS Rank,
         coalesce(array_to_string([a.name FOR a IN e.trackMetadata.artists IF a.name IS NOT NULL], ', '), '')
           AS Artist,
         e.trackMetadata.trackName AS TrackName, e.chartEntryData.previousRank AS previousRank,
         e.trackMetadata.artists AS artists
  FROM entries)
"""

BACKFILL_DAILY_CHARTS_SQL = f"""
WITH {_CHART_ENTRIES}
SELECT chart_id, chart_date, Rank, Artist, TrackName FROM flat
"""

MERGE_DAILY_CHART_HISTORY_SQL = f"""
WITH {_CHART_ENTRIES}
SELECT chart_id, chart_date, Rank, Artist, TrackName, fetched_at FROM flat
"""

CHART_ENTRY_ARTISTS_SQL = f"""
WITH {_CHART_ENTRIES},
a AS (SELECT chart_id, chart_date, Rank, unnest(artists) AS a, generate_subscripts(artists, 1) AS i FROM flat)
SELECT chart_id, chart_date, Rank, CAST(i AS INTEGER) AS artist_no, a.name AS artist_name,
       a.spotifyUri AS artist_uri
FROM a
"""

CHART_MOVERS_FROM_PAYLOADS_SQL = f"""
WITH {_CHART_ENTRIES},
c AS (SELECT *, previousRank - Rank AS climb FROM flat WHERE previousRank IS NOT NULL AND previousRank > Rank),
r AS (SELECT *, row_number() OVER (PARTITION BY chart_id, chart_date ORDER BY climb DESC, Rank) AS place FROM c)
SELECT chart_id, chart_date, CAST(place AS INTEGER) AS place, Rank, TrackName, climb FROM r WHERE place <= 5
"""

CHART_PAYLOAD_QUARANTINE_SQL = """
SELECT chart_id, chart_date, fetched_at, CASE
    WHEN payload IS NULL THEN 'null_payload'
    WHEN coalesce(len(payload.chartEntryViewResponses), 0) = 0 THEN 'no_responses'
    WHEN coalesce(len(payload.chartEntryViewResponses[1].entries), 0) = 0 THEN 'no_entries' END AS reason
FROM chart_payloads
WHERE payload IS NULL OR coalesce(len(payload.chartEntryViewResponses[1].entries), 0) = 0
"""

ARTIST_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT artist_id, uri FROM chart_history
  WHERE starts_with(artist_id, 'spotify:artist') AND uri IS NOT NULL),
e AS (SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst FROM m a JOIN m b USING (uri)),
r(src, lbl) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON r.lbl = e.src),
c AS (SELECT src AS artist_id, min(lbl) AS component_id FROM r GROUP BY src)
SELECT artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""

CHART_FETCH_FRESHNESS_SQL = """
WITH d AS (
  SELECT chart_id, chart_date, count(*) AS fetches,
         count(*) FILTER (WHERE len(payload.chartEntryViewResponses[1].entries) > 0) AS good_fetches,
         min(fetched_at) FILTER (WHERE len(payload.chartEntryViewResponses[1].entries) > 0) AS first_good_fetch
  FROM chart_payloads GROUP BY chart_id, chart_date)
SELECT *, (epoch(first_good_fetch) - epoch(CAST(chart_date + 1 AS TIMESTAMPTZ))) / 3600.0 AS hours_after_day_end,
       CASE WHEN first_good_fetch IS NULL THEN 'missing'
            WHEN (epoch(first_good_fetch) - epoch(CAST(chart_date + 1 AS TIMESTAMPTZ))) / 3600.0 > 24 THEN 'late'
            ELSE 'on_time' END AS status
FROM d
"""
