"""Daily chart jobs: ingest one day, backfill every day, merge arrivals, and report bad documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import chart_documents as cd
from encore.schemas import DAILY_CHART_TABLE
from encore.sources.store import ResultStore, stored_rows, write_dated_snapshot
from encore.sources.tables import chart_payloads
from encore.sources.workspace import default_store_root, ensure_checkpoint_dir, materialize

GLOBAL_CHART = "regional-global-daily"
CHART_COLUMNS = ["chart_id", "chart_date", "Rank", "Artist", "TrackName"]


class EmptyChartError(RuntimeError):
    """Raised before anything is written when the requested day yields no chart entries."""


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def latest_good_date(docs: DataFrame, chart_id: str | None = None) -> dt.date | None:
    """The most recent chart day that has a good document (optionally for one chart)."""
    good = docs.where(cd.is_good("payload"))
    if chart_id is not None:
        good = good.where(F.col("chart_id") == F.lit(chart_id))
    return good.agg(F.max("chart_date")).first()[0]


def day_entries(docs: DataFrame, chart_date: str | dt.date) -> DataFrame:
    """Entries of the latest good fetch of each chart on one day."""
    day = docs.where(F.col("chart_date") == F.lit(_as_date(chart_date)))
    return cd.chart_entries(day).select(*CHART_COLUMNS)


def ingest_day(spark: SparkSession, docs: DataFrame, chart_date: str | dt.date, store: ResultStore,
               snapshot_path: str) -> DataFrame:
    """Replace the current daily chart table with one day's entries and write that day's snapshot.

    The day's entries are written to the shared folder first; when there are none the job
    fails before writing anything, so the previous chart stays in place.
    """
    ensure_checkpoint_dir(spark)
    rows = day_entries(docs, chart_date).transform(materialize)
    if rows.isEmpty():
        raise EmptyChartError(f"no chart entries for {chart_date}")
    store.write(rows, DAILY_CHART_TABLE)
    write_dated_snapshot(rows, snapshot_path)
    return store.read(spark, DAILY_CHART_TABLE)


def backfill(spark: SparkSession, docs: DataFrame, snapshot_path: str) -> DataFrame:
    """Write a dated snapshot for every chart day from its latest good fetch; returns the entries."""
    ensure_checkpoint_dir(spark)
    rows = cd.chart_entries(docs).select(*CHART_COLUMNS).transform(materialize)
    write_dated_snapshot(rows, snapshot_path)
    return rows


def merge_documents(spark: SparkSession, docs: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of documents into the flattened chart table at `table_path`.

    Each (chart_id, chart_date) lives in its own partition folder. A batch's
    latest good fetch replaces the stored one only when it is at least as
    recent, so batches may be split any way and replayed without changing the
    result. Only the touched chart-days are rewritten (dynamic overwrite).
    """
    ensure_checkpoint_dir(spark)
    incoming = cd.chart_entries(docs).select(*CHART_COLUMNS, "fetched_at")
    stored = stored_rows(spark, table_path)
    if stored is not None:
        touched = incoming.select(*cd.KEY).distinct()
        current = stored.join(touched, cd.KEY, "left_semi").select(*CHART_COLUMNS, "fetched_at")
        both = incoming.unionByName(current)
        newest = both.groupBy(*cd.KEY).agg(F.max("fetched_at").alias("fetched_at"))
        incoming = both.join(newest, [*cd.KEY, "fetched_at"], "left_semi").dropDuplicates(
            [*cd.KEY, "Rank", "fetched_at"])
    merged = incoming.transform(materialize)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("chart_date", "chart_id").parquet(table_path))
    return spark.read.parquet(table_path).select(*CHART_COLUMNS, "fetched_at")


def _store(spark: SparkSession) -> ResultStore:
    return ResultStore(default_store_root(spark))


def ingest_daily_chart(spark: SparkSession, tables_dir: str, chart_date: str | dt.date | None = None) -> DataFrame:
    """Ingest one day (by default the latest day with a good document) into the default store."""
    docs = chart_payloads(spark, tables_dir)
    day = chart_date or latest_good_date(docs)
    if day is None:
        raise EmptyChartError("no chart document yields entries")
    store = _store(spark)
    return ingest_day(spark, docs, day, store, store.path("daily_chart_snapshots"))


def backfill_daily_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated snapshots of every chart and day from its latest usable fetch, written as CSV per date."""
    store = _store(spark)
    return backfill(spark, chart_payloads(spark, tables_dir), store.path("daily_chart_snapshots"))


def daily_chart_by_rank(spark: SparkSession, tables_dir: str, chart_date: str | dt.date | None = None,
                        chart_id: str = GLOBAL_CHART) -> DataFrame:
    """One chart of one day (default: the global chart, latest usable day), numbered by ascending rank."""
    docs = chart_payloads(spark, tables_dir).where(F.col("chart_id") == F.lit(chart_id))
    day = chart_date or latest_good_date(docs)
    if day is None:
        return spark.createDataFrame([], "row_no bigint, Rank bigint, Artist string, TrackName string")
    return cd.by_rank(day_entries(docs, day))


def chart_entry_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per credited artist of every chart entry, numbered in listed order."""
    return cd.entry_artists(cd.chart_entries(chart_payloads(spark, tables_dir), extra=True))


def chart_movers_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five biggest climbers of each fetched chart, by the previous rank the chart reports."""
    return cd.biggest_climbers(cd.chart_entries(chart_payloads(spark, tables_dir), extra=True))


def chart_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched chart documents that yield no entries, with the reason (null payload, no responses, no entries)."""
    docs = chart_payloads(spark, tables_dir)
    return (docs.select("chart_id", "chart_date", "fetched_at", cd.document_problem("payload").alias("reason"))
            .where(F.col("reason").isNotNull()))


def merge_daily_chart_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge every landed document into the persistent chart table at `path` (a new one by default) and return the table."""
    from encore.sources.workspace import fresh_dir

    return merge_documents(spark, chart_payloads(spark, tables_dir), path or fresh_dir(spark, "chart_history_table"))


def fetch_freshness(docs: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per chart and day: fetch counts, the first good fetch, and on_time / late / missing.

    Lateness counts from the end of the chart day (midnight UTC after it).
    """
    day_end = F.timestamp_seconds((F.unix_date("chart_date") + F.lit(1)) * F.lit(86400))
    good = cd.is_good("payload")
    per_day = (docs.groupBy("chart_id", "chart_date")
               .agg(F.count(F.lit(1)).alias("fetches"),
                    F.count(F.when(good, 1)).alias("good_fetches"),
                    F.min(F.when(good, F.col("fetched_at"))).alias("first_good_fetch")))
    hours = (F.unix_micros("first_good_fetch") - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)
    return (per_day.withColumn("hours_after_day_end", hours)
            .withColumn("status", F.when(F.col("first_good_fetch").isNull(), F.lit("missing"))
                        .when(F.col("hours_after_day_end") > F.lit(late_after_hours), F.lit("late"))
                        .otherwise(F.lit("on_time"))))


def chart_fetch_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart and day: fetches landed, the first usable one, and whether it was on time, late or missing."""
    return fetch_freshness(chart_payloads(spark, tables_dir))
