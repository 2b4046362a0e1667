"""Chart-history jobs over a tables folder: the five result tables and their refresh.

Each function takes the session and the folder holding the landed tables and
returns a DataFrame. The jobs behind a result table replace it in the store and
return what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import chart_rankings as cr
from encore.schemas import AUDIO_PROFILE_TABLE, CHART_COLUMNS, TOP_ARTIST_TABLE, TOP_GENRE_TABLE, TOP_SONGS_TABLE
from encore.sources.store import ResultStore
from encore.sources.tables import chart_history
from encore.sources.workspace import default_store_root, ensure_checkpoint_dir, materialize


def chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart history as nullable text columns, selected by name."""
    return chart_history(spark, tables_dir).select(*CHART_COLUMNS)


def _stored(spark: SparkSession, result: DataFrame, table: str, store: ResultStore | None) -> DataFrame:
    """Replace the named result table (in the default store, unless another is given) and read it back."""
    store = store or ResultStore(default_store_root(spark))
    store.write(result, table)
    return store.read(spark, table)


def top_song_per_country(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Most-streamed (track, uri) per country over the whole history; the all-time top-songs result."""
    return _stored(spark, cr.top_song_per_country(chart_rows(spark, tables_dir)), TOP_SONGS_TABLE, store)


def top_song_by_release_year(spark: SparkSession, tables_dir: str, year: int = 2020,
                             store: ResultStore | None = None) -> DataFrame:
    """Most-streamed track name per country among tracks released in the given year (default 2020)."""
    return _stored(spark, cr.top_song_by_release_year(chart_rows(spark, tables_dir), year), cr.top_song_by_release_year_job(year).table, store)


def top_genre_per_country(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Most-streamed genre per country over the whole history; the all-time top-genre result."""
    return _stored(spark, cr.top_genre_per_country(chart_rows(spark, tables_dir)), TOP_GENRE_TABLE, store)


def top_artist_per_genre(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Most-streamed artist per genre over all countries; the result the dashboard's artist view reads."""
    return _stored(spark, cr.top_artist_per_genre(chart_rows(spark, tables_dir)), TOP_ARTIST_TABLE, store)


def audio_profile_per_country(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Mean danceability and energy per country, one vote per chart row; the energy-per-country result."""
    return _stored(spark, cr.audio_profile_per_country(chart_rows(spark, tables_dir)), AUDIO_PROFILE_TABLE, store)


def top_songs_per_country_top10(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n (default ten) most-streamed tracks per country, ranked."""
    return cr.top_songs_per_country(chart_rows(spark, tables_dir), n)


def chart_row_quarantine(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Chart rows the all-time top-song job rejects, unchanged, with the first reason that applies; kept in their own table."""
    return write_chart_row_quarantine(spark, chart_rows(spark, tables_dir), store or ResultStore(default_store_root(spark)))


def write_chart_row_quarantine(spark: SparkSession, rows: DataFrame, store: ResultStore,
                               name: str = "chart_row_quarantine") -> DataFrame:
    """Store the rows the top-song job rejects in their own table and return that table."""
    store.write(cr.quarantine_top_song_rows(rows), name)
    return store.read(spark, name)


def refresh_chart_results(spark: SparkSession, rows: DataFrame, store: ResultStore,
                          year: int = 2020) -> DataFrame:
    """Rebuild all five chart result tables from one scan of the chart rows.

    The rows are tagged per job, aggregated and ranked once; the small ranked
    result is written once to the shared folder so the five writes do not
    rescan the history. Returns (table_name, row_count) read back from the store.
    """
    jobs = cr.all_chart_jobs(year)
    winners = cr.rank_chart_jobs(rows, jobs).transform(materialize)
    for job in jobs:
        store.write(cr.job_result(winners, job), job.table)
    counts = [store.read(spark, job.table).groupBy().count()
              .select(F.lit(job.table).alias("table_name"), F.col("count").alias("row_count"))
              for job in jobs]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def chart_results_refresh(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Refresh the five result tables from the landed chart history into the default store."""
    ensure_checkpoint_dir(spark)
    store = store or ResultStore(default_store_root(spark))
    return refresh_chart_results(spark, chart_rows(spark, tables_dir), store)


def refresh_chart_results_from_export(spark: SparkSession, export_path: str, store: ResultStore,
                                      year: int = 2020) -> DataFrame:
    """Rebuild the five result tables from chart-history CSV files, read once as text by header name."""
    from encore.sources.files import read_chart_csv

    ensure_checkpoint_dir(spark)
    return refresh_chart_results(spark, read_chart_csv(spark, export_path), store, year)
