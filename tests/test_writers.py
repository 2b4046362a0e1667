"""Steps that store rows: quarantine tables and replaying an export to a topic."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.plans import charts, listens, streams
from encore.sources.files import read_track_catalog_csv
from encore.sources.store import ResultStore
from encore.sources.tables import  listen_messages


def test_refresh_replaces_all_five_tables(spark, sf001, scratch_dir):
    from encore.operators import chart_rankings as cr
    from encore.schemas import CHART_COLUMNS

    store = ResultStore(os.path.join(scratch_dir, "refresh"))
    rows = charts.chart_rows(spark, sf001)
    counts = {r["table_name"]: r["row_count"] for r in charts.refresh_chart_results(spark, rows, store).collect()}
    assert set(counts) == {"top_songs_all_time", "top_song_2020", "top_genre_all_time",
                           "top_artist_per_genre", "energy_per_country"}
    for job in cr.all_chart_jobs():
        stored = store.read(spark, job.table)
        expected = cr.run_chart_job(rows, job)
        assert stored.columns == expected.columns
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
        assert counts[job.table] == expected.count()
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in CHART_COLUMNS))
    counts = {r["table_name"]: r["row_count"] for r in charts.refresh_chart_results(spark, empty, store).collect()}
    assert set(counts.values()) == {0}
    assert store.read(spark, "top_songs_all_time").columns == ["country", "track_name", "uri", "total_streams"]


def test_event_table_serves_the_event_jobs(spark, sf001, scratch_dir):
    from encore.plans import listen_trends

    path = os.path.join(scratch_dir, "events_table")
    listens.build_event_table(spark, sf001, path)
    jobs = [listens.dedupe_listen_events, listen_trends.hourly_track_listens, listen_trends.listening_sessions,
            listen_trends.top_tracks_per_city, listen_trends.hashtag_counts, listen_trends.user_taste_profile]
    def rows(df):
        return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)

    direct = {job.__name__: rows(job(spark, sf001)) for job in jobs}
    spark.conf.set(listens.EVENTS_TABLE_CONF, path)
    try:
        for job in jobs:
            assert rows(job(spark, sf001)) == direct[job.__name__]
    finally:
        spark.conf.unset(listens.EVENTS_TABLE_CONF)


def test_refresh_from_csv_export(spark, sf001, scratch_dir):
    from encore.sources.files import write_chart_csv

    export = os.path.join(scratch_dir, "export_for_refresh")
    write_chart_csv(charts.chart_rows(spark, sf001), export, files=3)
    store = ResultStore(os.path.join(scratch_dir, "refresh_csv"))
    got = {r["table_name"]: r["row_count"] for r in
           charts.refresh_chart_results_from_export(spark, export, store).collect()}
    # The export reads empty strings back as null, so compare with the table read that way.
    rows = charts.chart_rows(spark, sf001)
    as_read = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])
    expected = {r["table_name"]: r["row_count"] for r in
                charts.refresh_chart_results(spark, as_read,
                                             ResultStore(os.path.join(scratch_dir, "refresh_parquet"))).collect()}
    assert got == expected


def test_streams_go_on_where_they_stopped(spark, sf0001, scratch_dir):
    first, again = (streams.process_listen_stream(spark, sf0001, f"{scratch_dir}/going_on").count() for _ in range(2))
    assert first == again == listens.listen_messages(spark, sf0001).count()


def test_track_catalog_reads_back_from_csv(spark, scratch_dir):
    path = f"{scratch_dir}/catalog_csv"
    rows = [("t1", 'An "odd", name'), ("t1", 'An "odd", name'), ("t2", None), ("t3", "x")]
    spark.createDataFrame(rows, "track_id string, track_name string").write.option("header", "true").option("escape", '"').csv(path)
    assert sorted(map(tuple, read_track_catalog_csv(spark, path).collect())) == [rows[0], rows[1], rows[3]]
