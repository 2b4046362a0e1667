"""Stored listening views and signature genres."""

from __future__ import annotations

from encore.plans import listen_trends, listen_views
from encore.sources.store import ResultStore
from tests.conftest import assert_same_rows


def test_views_hold_their_jobs_rows(spark, sf0001, scratch_dir):
    store = ResultStore(f"{scratch_dir}/views")
    jobs = {"city_heatmap": listen_trends.trending_genres_per_city, "local_artists": listen_trends.rising_local_artists,
            "genre_battle": listen_trends.genre_battle}
    expected = {name: job(spark, sf0001) for name, job in jobs.items()}
    for _ in range(2):
        counts = listen_views.refresh_listen_views(spark, sf0001, store).collect()
        assert [tuple(r) for r in counts] == [(name, df.count()) for name, df in expected.items()]
    for name, df in expected.items():
        stored = store.read(spark, name)
        assert stored.columns == df.columns
        assert_same_rows(stored.collect(), df.collect())


def test_signature_genres(spark, sf001, duck001):
    got = listen_views.signature_genres_per_city(spark, sf001)
    expected = duck001.execute(listen_views.SIGNATURE_GENRES_SQL)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows(got.collect(), expected.fetchall())


def test_no_located_listens_give_no_genres(spark):
    events = spark.createDataFrame([("t", None, "PE")], "track_id string, city string, country_code string")
    genres = spark.createDataFrame([("t", "pop")], "track_id string, genre string")
    assert listen_views.signature_genres(events, genres).isEmpty()
