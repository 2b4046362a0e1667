"""Chart-history trends: longevity, daily moves, new entries, time series and overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import is_numeric_text, is_whole_number, streams_as_long
from encore.operators.chart_rankings import audio_profile_job, top_genre_job
from encore.operators.joins import broadcast_if_small
from encore.plans.charts import chart_rows
from encore.sources.workspace import ensure_checkpoint_dir, materialize

DEFAULT_GENRES = ("pop", "rap", "latin", "rock", "edm")


def _positioned(rows: DataFrame) -> DataFrame:
    """Rows with a country, a uri and a whole-number position (as int)."""
    return (rows.where(F.col("country").isNotNull() & F.col("uri").isNotNull() & is_whole_number("position"))
            .withColumn("pos", F.col("position").try_cast("int")))


def _streamed(rows: DataFrame) -> DataFrame:
    """Rows of a real country (not numeric text) with numeric-text streams, truncated to `s`."""
    return (rows.where(F.col("country").isNotNull() & ~is_numeric_text("country") & is_numeric_text("streams"))
            .withColumn("s", streams_as_long("streams")))


def _day(c: str) -> Column:
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


def chart_longevity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and track: days on the chart, best position, first and last chart day."""
    return (_positioned(chart_rows(spark, tables_dir))
            .groupBy("country", "uri")
            .agg(F.count_distinct("chart_date").alias("days_on_chart"),
                 F.min("pos").alias("best_position"),
                 F.min("chart_date").alias("first_date"),
                 F.max("chart_date").alias("last_date")))


def _daily_positions(rows: DataFrame) -> DataFrame:
    """One row per (country, chart_date, uri) with its smallest position."""
    return _positioned(rows).groupBy("country", "chart_date", "uri").agg(F.min("pos").alias("position"))


def _country_days(daily: DataFrame) -> DataFrame:
    """(country, day after a charted day): the days whose previous day had a chart."""
    return (daily.select("country", "chart_date").distinct()
            .select("country", F.date_add(_day("chart_date"), 1).alias("d"),
                    F.lit(True).alias("chart_existed_before")))


def chart_position_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day position change of each track in each country's chart, and whether the chart
    existed the day before.
    """
    ensure_checkpoint_dir(spark)
    daily = _daily_positions(chart_rows(spark, tables_dir)).transform(materialize)
    w = Window.partitionBy("country", "uri").orderBy("d")
    moves = (daily.withColumn("d", _day("chart_date"))
             .withColumn("prev_d", F.lag("d").over(w))
             .withColumn("prev_position",
                         F.when(F.date_diff("d", "prev_d") == 1, F.lag("position").over(w))))
    existed = broadcast_if_small(_country_days(daily))
    return (moves.join(existed, ["country", "d"], "left")
            .select("country", "chart_date", "uri", "position", "prev_position",
                    (F.col("prev_position") - F.col("position")).alias("move"),
                    F.coalesce("chart_existed_before", F.lit(False)).alias("chart_existed_before")))


def new_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks on a country's chart on a day when they were absent the day before (the chart existing then)."""
    rows = _positioned(chart_rows(spark, tables_dir))
    ensure_checkpoint_dir(spark)
    daily = rows.groupBy("country", "chart_date", "uri").agg(
        F.min("pos").alias("position"), F.min("track_name").alias("track_name")).transform(materialize)
    w = Window.partitionBy("country", "uri").orderBy("d")
    flagged = (daily.withColumn("d", _day("chart_date"))
               .withColumn("on_chart_before", F.date_diff("d", F.lag("d").over(w)) == 1))
    existed = broadcast_if_small(_country_days(daily))
    return (flagged.join(existed, ["country", "d"])
            .where(~F.coalesce("on_chart_before", F.lit(False)))
            .select("country", "chart_date", "uri", "position", "track_name"))


def _daily_streams(rows: DataFrame) -> DataFrame:
    return _streamed(rows).groupBy("country", "chart_date").agg(F.sum("s").alias("streams"))


def daily_streams_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stream totals per country with a trailing seven-calendar-day sum."""
    daily = _daily_streams(chart_rows(spark, tables_dir))
    w = (Window.partitionBy("country").orderBy(F.unix_date(_day("chart_date")))
         .rangeBetween(-6, Window.currentRow))
    return daily.withColumn("streams_7d", F.sum("streams").over(w))


def weekday_stream_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily streams per country by ISO weekday."""
    daily = _daily_streams(chart_rows(spark, tables_dir))
    iso_weekday = (F.pmod(F.dayofweek(_day("chart_date")) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
    return (daily.groupBy("country", iso_weekday.alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("streams").alias("avg_daily_streams")))


def country_genre_matrix(spark: SparkSession, tables_dir: str,
                         genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Streams per country split into columns for chosen genres (pop, rap, latin, rock, edm) and the rest."""
    kept = chart_rows(spark, tables_dir).where(top_genre_job().keep()).withColumn(
        "s", streams_as_long("streams"))
    listed = F.col("artist_genre").isin(*genres)
    return kept.groupBy("country").agg(
        *[F.coalesce(F.sum(F.when(F.col("artist_genre") == F.lit(g), F.col("s"))), F.lit(0)).alias(g)
          for g in genres],
        F.coalesce(F.sum(F.when(~listed, F.col("s"))), F.lit(0)).alias("other_streams"))


def release_year_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams and distinct tracks per country by the release year of the tracks."""
    rows = _streamed(chart_rows(spark, tables_dir)).where(F.col("release_date").rlike(r"\A[0-9]{4}"))
    return (rows.groupBy("country", F.substring("release_date", 1, 4).cast("int").alias("release_year"))
            .agg(F.sum("s").alias("streams"), F.count_distinct("uri").alias("tracks")))


def artist_country_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: the countries and chart days it charted in (outside the worldwide chart) and
    its best position.
    """
    rows = chart_rows(spark, tables_dir).where(
        F.col("artist_id").startswith("spotify:artist") & F.col("country").isNotNull()
        & ~is_numeric_text("country") & (F.col("country") != F.lit("Global")))
    return (rows.groupBy("artist_id")
            .agg(F.min("artist_individual").alias("artist"),
                 F.count_distinct("country").alias("countries"),
                 F.count_distinct("country", "chart_date").alias("chart_days"),
                 F.min(F.when(is_whole_number("position"), F.col("position").try_cast("int")))
                 .alias("best_position")))


def country_chart_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared tracks for every pair of countries; the pair join is keyed by track."""
    sets = (chart_rows(spark, tables_dir)
            .where(F.col("country").isNotNull() & ~is_numeric_text("country") & F.col("uri").isNotNull())
            .select("country", "uri").distinct())
    ensure_checkpoint_dir(spark)
    sets = sets.transform(materialize)
    sizes = sets.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    a = sets.select(F.col("country").alias("country_a"), "uri")
    b = sets.select(F.col("country").alias("country_b"), "uri")
    shared = (a.join(b, "uri").where(F.col("country_a") < F.col("country_b"))
              .groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("shared")))
    sa = broadcast_if_small(sizes.select(F.col("country").alias("country_a"), F.col("n").alias("na")))
    sb = broadcast_if_small(sizes.select(F.col("country").alias("country_b"), F.col("n").alias("nb")))
    return (shared.join(sa, "country_a").join(sb, "country_b")
            .select("country_a", "country_b", "shared",
                    (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard")))


def chart_history_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows exported more than once (all columns equal), with their number of copies."""
    rows = chart_rows(spark, tables_dir)
    return (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def country_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total streams, chart rows and chart days per country over the whole history."""
    return (_streamed(chart_rows(spark, tables_dir)).groupBy("country")
            .agg(F.sum("s").alias("total_streams"), F.count(F.lit(1)).alias("chart_rows"),
                 F.count_distinct("chart_date").alias("chart_days")))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p50 and p90 of danceability and energy per country, from mergeable quantile sketches."""
    kept = chart_rows(spark, tables_dir).where(audio_profile_job().keep())
    d = F.percentile_approx(F.col("danceability").cast("double"), [0.5, 0.9], accuracy)
    e = F.percentile_approx(F.col("energy").cast("double"), [0.5, 0.9], accuracy)
    return (kept.groupBy("country").agg(d.alias("d"), e.alias("e"))
            .select("country", F.col("d")[0].alias("p50_danceability"), F.col("d")[1].alias("p90_danceability"),
                    F.col("e")[0].alias("p50_energy"), F.col("e")[1].alias("p90_energy")))
