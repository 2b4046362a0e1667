"""Chart entries next to the listens of the days around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.json import place
from encore.functions.time import unix_day, utc_date
from encore.operators.chart_documents import chart_entries
from encore.operators.joins import broadcast_if_small
from encore.plans.chart_trends import new_chart_entries
from encore.plans.charts_sql import NEW_CHART_ENTRIES_SQL
from encore.plans.listens import listen_events
from encore.plans.listens_sql import EVENTS_CTE
from encore.sources.tables import chart_payloads
from encore.sources.workspace import materialize

TRACK_PREFIX = "spotify:track:"

#: Listens of the week before and the week after each chart entry.
LISTENS_AROUND_CHART_ENTRY_SQL = f"""
WITH {EVENTS_CTE},
entries AS (SELECT country, chart_date, uri, CAST(chart_date AS DATE) AS d, uri[15:] AS track_id
            FROM ({NEW_CHART_ENTRIES_SQL}) WHERE uri[1:14] = '{TRACK_PREFIX}'),
daily AS (SELECT track_id, CAST(event_ts AS DATE) AS day, count(*) AS n FROM events
          WHERE track_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
SELECT country, chart_date, uri,
       CAST(coalesce(sum(n) FILTER (WHERE day < d), 0) AS BIGINT) AS listens_before,
       CAST(coalesce(sum(n) FILTER (WHERE day >= d), 0) AS BIGINT) AS listens_after
FROM entries LEFT JOIN daily ON daily.track_id = entries.track_id AND day BETWEEN d - 7 AND d + 6
GROUP BY country, chart_date, uri
"""

#: Each located listen with the latest earlier chart of its country and the track's rank there.
LISTENS_WITH_CHART_RANK_SQL = f"""
WITH {EVENTS_CTE},
good AS (SELECT chart_id, chart_date, payload.chartEntryViewResponses[1].entries AS entries FROM chart_payloads
         WHERE len(payload.chartEntryViewResponses[1].entries) > 0
         QUALIFY row_number() OVER (PARTITION BY chart_id, chart_date ORDER BY fetched_at DESC) = 1),
ranks AS (SELECT chart_id, chart_date, e.trackMetadata.trackUri AS uri, min(e.chartEntryData.currentRank) AS rank
          FROM (SELECT chart_id, chart_date, unnest(entries) AS e FROM good) GROUP BY ALL),
located AS (SELECT *, 'regional-' || lower(country_code) || '-daily' AS chart FROM events
            WHERE country_code IS NOT NULL AND track_id IS NOT NULL AND event_ts IS NOT NULL),
dated AS (SELECT located.*, good.chart_date FROM located ASOF LEFT JOIN good
          ON located.chart = good.chart_id AND CAST(located.event_ts AS DATE) >= good.chart_date)
SELECT event_id, country_code, track_id, event_ts, dated.chart_date, rank
FROM dated LEFT JOIN ranks ON chart = chart_id AND dated.chart_date = ranks.chart_date AND uri = '{TRACK_PREFIX}' || track_id
"""


def listens_around(entries: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """`entries` (country, chart_date, uri) with the listens of the `days` days before and from the entry on.

    Listens are first counted per track and day, so a viral track brings one row
    a day however often it is played. Both sides then meet in spans of `days`
    days: an entry's window touches at most three spans, so the range condition
    is checked within equal (track, span) keys only. An entry without listens
    stays, with zeros; one that is listed twice has one row.
    """
    span = lambda day: F.floor(day / F.lit(days)).cast("long")
    daily = (events.where(F.col("track_id").isNotNull() & F.col("event_ts").isNotNull())
             .groupBy("track_id", unix_day("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("span", span(F.col("day"))))
    own = ["country", "chart_date", "uri"]
    entered = F.unix_date(F.try_to_date("chart_date", "yyyy-MM-dd")).cast("long")
    windows = (entries.where(F.col("uri").startswith(TRACK_PREFIX)).select(*own, entered.alias("entered"))
               .withColumn("track_id", F.substring("uri", len(TRACK_PREFIX) + 1, 2**31 - 1))
               .withColumn("span", F.explode_outer(F.sequence(span(F.col("entered") - days), span(F.col("entered") + days - 1)))))
    met = windows.join(daily, ["track_id", "span"], "left")
    within = lambda first, last: F.coalesce(F.sum(F.when(
        F.col("day").between(F.col("entered") + first, F.col("entered") + last), F.col("n"))), F.lit(0))
    return met.groupBy(*own).agg(within(-days, -1).alias("listens_before"), within(0, days - 1).alias("listens_after"))


def listens_around_chart_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens to a track in the week before and the week after it enters a country's chart."""
    events = listen_events(spark, tables_dir, ["track_id", "created_at"])
    return listens_around(new_chart_entries(spark, tables_dir), events)


def with_chart_rank(events: DataFrame, entries: DataFrame) -> DataFrame:
    """`events` (event_id, country_code, track_id, event_ts) with the chart day that then was the latest, and the track's rank on it.

    `entries` has chart_id, chart_date, Rank and trackUri. There is exactly one
    row per row of `events`: without an earlier chart of the country both are
    null, and without the track on that chart the rank is. The latest chart is
    looked up once per country and day of listening, not per listen, so a
    country with most of the listens stays spread over all tasks.
    """
    events = materialize(events.withColumns({"chart_id": F.concat(F.lit("regional-"), F.lower("country_code"), F.lit("-daily")),
                                             "day": utc_date("event_ts")}), "located_events")
    entries = materialize(entries.groupBy("chart_id", "chart_date", "trackUri").agg(F.min("Rank").alias("rank")), "chart_ranks")
    charts = entries.select("chart_id", F.col("chart_date").alias("day"), "chart_date").distinct()
    asked = events.select("chart_id", "day", F.lit(None).cast("date").alias("chart_date")).distinct()
    so_far = Window.partitionBy("chart_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (charts.unionByName(asked).withColumn("chart_date", F.max("chart_date").over(so_far)).distinct())
    return (events.join(broadcast_if_small(latest), ["chart_id", "day"], "left")
            .withColumn("trackUri", F.concat(F.lit(TRACK_PREFIX), "track_id"))
            .join(broadcast_if_small(entries), ["chart_id", "chart_date", "trackUri"], "left")
            .select("event_id", "country_code", "track_id", "event_ts", "chart_date", "rank"))


def listens_with_chart_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each located listen with the rank its track then held on the chart of the listener's country."""
    events = (listen_events(spark, tables_dir, ["track_id", "created_at", "place_geojson"])
              .withColumn("country_code", place("place_geojson")["country_code"])
              .where(F.col("country_code").isNotNull() & F.col("track_id").isNotNull() & F.col("event_ts").isNotNull()))
    return with_chart_rank(events.select("event_id", "country_code", "track_id", "event_ts"),
                           chart_entries(chart_payloads(spark, tables_dir), extra=True))
