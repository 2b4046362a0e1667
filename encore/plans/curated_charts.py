"""The chart export as a typed table with one row per charting track, and what it shows about countries.

The raw export repeats a track for every credited artist and holds repeated and
unreadable rows. Here each track of a day's chart is one row, so its streams
count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import is_numeric_text, is_whole_number, streams_as_long
from encore.operators.joins import broadcast_if_small, lookup_join
from encore.plans.charts import chart_rows
from encore.sources.store import ResultStore
from encore.sources.workspace import default_store_root, materialize

CURATED_TABLE = "curated_chart_history"
REJECTED_TABLE = "curated_chart_rejects"
KEY = ["chart_date", "country", "uri"]

#: One row per chart day, country and track, from the usable rows of the export.
CURATED_CHART_HISTORY_SQL = r"""
WITH usable AS (
  SELECT *, TRY_CAST(chart_date AS DATE) AS day, trim(country, ' ') AS spelling, lower(trim(country, ' ')) AS place
  FROM chart_history
  WHERE regexp_full_match(chart_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(chart_date AS DATE) IS NOT NULL
    AND uri IS NOT NULL AND regexp_full_match(position, '\d+') AND trim(country, ' ') <> ''
    AND NOT regexp_full_match(trim(country, ' '), '\d+(\.\d+)?')),
names AS (SELECT place, spelling FROM usable GROUP BY place, spelling
          QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, spelling) = 1)
SELECT day AS chart_date, names.spelling AS country, uri, min(TRY_CAST(position AS BIGINT)) AS position,
       min(track_name) AS track_name, coalesce(string_agg(DISTINCT artist_individual, ', ' ORDER BY artist_individual), '') AS artists,
       min(CASE WHEN regexp_full_match(streams, '\d+(\.\d+)?') THEN TRY_CAST(split_part(streams, '.', 1) AS BIGINT) END) AS streams,
       min(CASE WHEN regexp_full_match(danceability, '\d+(\.\d+)?') THEN TRY_CAST(danceability AS DOUBLE) END) AS danceability,
       min(CASE WHEN regexp_full_match(energy, '\d+(\.\d+)?') THEN TRY_CAST(energy AS DOUBLE) END) AS energy
FROM usable JOIN names USING (place) GROUP BY day, names.spelling, uri
"""

#: Tracks that entered one country's chart before another's, and the median lead in days.
CHART_SPREAD_SQL = f"""
WITH c AS (SELECT * FROM ({CURATED_CHART_HISTORY_SQL}) WHERE lower(country) <> 'global'),
firsts AS (SELECT country, uri, min(chart_date) AS entered FROM c GROUP BY ALL),
known AS (SELECT * FROM firsts SEMI JOIN (SELECT DISTINCT country, chart_date + 1 AS entered FROM c) d USING (country, entered))
SELECT a.country AS from_country, b.country AS to_country, count(*) AS tracks,
       CAST(median(date_diff('day', a.entered, b.entered)) AS DOUBLE) AS median_days
FROM known a JOIN known b ON a.uri = b.uri AND a.entered < b.entered GROUP BY ALL
"""


def _day(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def _decimal(text: Column) -> Column:
    number = F.when(is_numeric_text(text), text.try_cast("double"))
    return F.when(number < float("inf"), number)


def is_usable(rows: DataFrame) -> Column:
    """True for rows with a real day, a track, a position in digits and a country that is a name."""
    country = F.trim(rows["country"])
    usable = (_day(rows["chart_date"]).isNotNull() & rows["uri"].isNotNull() & is_whole_number(rows["position"])
              & (country != "") & ~is_numeric_text(country))
    return F.coalesce(usable, F.lit(False))


def curated_rows(rows: DataFrame) -> DataFrame:
    """One typed row per (chart_date, country, uri) of the usable rows.

    Country names that differ only in case or surrounding spaces are one
    country, written as most of its rows write it. Where a track's rows differ,
    the smallest readable value counts; an unreadable number is null. Repeated
    rows change nothing but that spelling, and an empty table gives an empty one.
    """
    usable = rows.where(is_usable(rows)).withColumn("_name", F.trim("country")).withColumn("_place", F.lower("_name"))
    names = (usable.groupBy("_place", "_name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("_place").agg(F.min_by("_name", F.struct(-F.col("n"), "_name")).alias("country")))
    tracks = usable.groupBy(_day(F.col("chart_date")).alias("chart_date"), "_place", "uri").agg(
        F.min(F.col("position").try_cast("bigint")).alias("position"), F.min("track_name").alias("track_name"),
        F.array_join(F.sort_array(F.collect_set("artist_individual")), ", ").alias("artists"),
        F.min(F.when(is_numeric_text("streams"), streams_as_long("streams"))).alias("streams"),
        F.min(_decimal(F.col("danceability"))).alias("danceability"), F.min(_decimal(F.col("energy"))).alias("energy"))
    return lookup_join(tracks, names, "_place", "inner").select(
        *KEY, "position", "track_name", "artists", "streams", "danceability", "energy")


def curate_chart_history(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Replace the curated chart table, keep unusable rows as they are in a table of their own, and return the former."""
    store = store or ResultStore(default_store_root(spark))
    rows = chart_rows(spark, tables_dir)
    store.write(rows.where(~is_usable(rows)), REJECTED_TABLE)
    store.write(curated_rows(rows), CURATED_TABLE)
    return store.read(spark, CURATED_TABLE)


def chart_spread(curated: DataFrame) -> DataFrame:
    """Per ordered pair of countries: tracks that entered the first one's chart earlier, and their median lead in days.

    A track enters a country on its first day there. If the country has no chart
    for the day before, that day may not be the first, and the track is left out
    for this country. A track has at most one entry a country, so the pairs of
    its entries are bounded by the number of countries; they are counted by lead
    before anything is shuffled, and the median is exact.
    """
    charts = curated.where(F.lower("country") != "global").select(*KEY)
    days = charts.select("country", F.date_add("chart_date", 1).alias("entered")).distinct()
    entries = materialize(charts.groupBy("country", "uri").agg(F.min("chart_date").alias("entered"))
                          .join(broadcast_if_small(days), ["country", "entered"], "left_semi"), "chart_entries")
    first = entries.select("uri", F.col("country").alias("from_country"), F.col("entered").alias("_from"))
    later = entries.select("uri", F.col("country").alias("to_country"), F.col("entered").alias("_to"))
    leads = (first.join(later, "uri").where(F.col("_from") < F.col("_to"))
             .groupBy("from_country", "to_country", F.date_diff("_to", "_from").alias("days")).agg(F.count(F.lit(1)).alias("n")))
    return leads.groupBy("from_country", "to_country").agg(
        F.sum("n").alias("tracks"), F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days"))


def chart_spread_between_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which countries chart a track before others do, and by how many days."""
    return chart_spread(curated_rows(chart_rows(spark, tables_dir)))
