"""Hand-written chart rows that pin each job's own cleaning rules, ties and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators import chart_rankings as cr
from encore.schemas import CHART_COLUMNS

# Invented rows: ties, nulls, numeric countries, exponent and decimal streams, bad features.
ROWS = [
    ("France", "Alpha", "t:1", "Ann", "spotify:artist:1", "pop", "2020-03-01", "100.9", "0.5", "0.25"),
    ("France", "Alpha", "t:2", "Ann", "spotify:artist:1", "pop", "2020", "100", "0.75", "0.75"),
    ("France", "Beta", "t:3", "Bo", "spotify:artist:2", "rap", "2020-07-01", "150", None, "0.5"),
    ("Japan", "Gamma", "t:4", "Cy", "spotify:artist:3", "rock", "2019-01-01", "70", "0.25", "1"),
    ("Japan", "Delta", "t:5", "Di", "spotify:artist:4", "rock", "2019-01-01", "70", "0.75", "-0.5"),
    ("Japan", "Eps", "t:6", "Bo", "spotify:artist:2", "rap", "2020-01-01", "1e3", ".5", "0.5"),
    ("0.5", "Zeta", "t:7", "Ed", "spotify:artist:5", "pop", "2020-01-01", "500", "0.5", "0.5"),
    (None, "Eta", "t:8", "Flo", "12345", "pop", "2020-01-01", "900", "0.5", "0.5"),
    ("Peru", "Theta", "t:9", "Gus", "spotify:artist:6", "jazz", "2020-01-01", "n/a", "n/a", "0.5"),
    ("Chile", "Iota", None, "Hal", "spotify:artist:7", "folk", "2021-01-01", "40", "0", "0"),
]
COLUMNS = ["country", "track_name", "uri", "artist_individual", "artist_id", "artist_genre",
           "release_date", "streams", "danceability", "energy"]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    return df.select(*[F.col(c) if c in COLUMNS else F.lit("1").alias(c) for c in CHART_COLUMNS])


def collect(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_top_song_splits_by_uri_and_breaks_ties_by_name(rows):
    assert collect(cr.top_song_per_country(rows)) == [
        ("France", "Beta", "t:3", 150), ("Japan", "Delta", "t:5", 70)]


def test_release_year_merges_names_and_reads_streams_leniently(rows):
    got = sorted(cr.top_song_by_release_year(rows).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    assert [tuple(r) for r in got] == [
        ("0.5", "Zeta", 500), ("France", "Alpha", 200), ("Japan", "Eps", 1000),
        ("Peru", "Theta", None), (None, "Eta", 900)]


def test_top_genre_ignores_missing_uri(rows):
    assert collect(cr.top_genre_per_country(rows)) == [
        ("Chile", "folk", 40), ("France", "pop", 200), ("Japan", "rock", 140)]


def test_top_artist_needs_artist_prefix(rows):
    assert collect(cr.top_artist_per_genre(rows)) == [
        ("folk", "Hal", "spotify:artist:7", 40), ("pop", "Ed", "spotify:artist:5", 500),
        ("rap", "Bo", "spotify:artist:2", 150), ("rock", "Cy", "spotify:artist:3", 70)]


def test_audio_profile_drops_row_with_one_bad_feature(rows):
    assert collect(cr.audio_profile_per_country(rows)) == [
        ("0.5", 0.5, 0.5), ("Chile", 0.0, 0.0), ("France", 0.625, 0.5), ("Japan", 0.25, 1.0)]


def test_top_ten_keeps_all_groups_of_small_countries(rows):
    got = collect(cr.top_songs_per_country(rows, n=10))
    assert got == [("France", 1, "Beta", "t:3", 150), ("France", 2, "Alpha", "t:1", 100),
                   ("France", 3, "Alpha", "t:2", 100), ("Japan", 1, "Delta", "t:5", 70),
                   ("Japan", 2, "Gamma", "t:4", 70)]


def test_quarantine_gives_first_reason(rows):
    got = sorted((r["track_name"], r["reason"]) for r in cr.quarantine_top_song_rows(rows).collect())
    assert got == [("Eps", "bad_streams"), ("Eta", "missing_field"), ("Iota", "missing_field"),
                   ("Theta", "bad_streams"), ("Zeta", "numeric_country")]


def test_all_jobs_from_one_scan_equal_separate_runs(rows):
    jobs = cr.all_chart_jobs()
    together = cr.rank_chart_jobs(rows, jobs)
    for job in jobs:
        assert collect(cr.job_result(together, job)) == collect(cr.run_chart_job(rows, job))


def test_ranking_plan_limits_before_the_shuffle_and_stays_in_the_jvm(rows):
    plan = cr.top_song_per_country(rows)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_empty_input_gives_empty_result(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in CHART_COLUMNS))
    for job in cr.all_chart_jobs():
        assert cr.run_chart_job(empty, job).count() == 0


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    from encore.plans.charts import chart_rows

    rows = chart_rows(spark, sf001)
    shuffled = rows.repartition(7).orderBy(F.rand(seed=3)).repartition(3)
    def rounded(df):
        return [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in collect(df)]
    for job in cr.all_chart_jobs():
        assert rounded(cr.run_chart_job(rows, job)) == rounded(cr.run_chart_job(shuffled, job))


def test_dashboard_views(rows):
    from encore.plans import dashboard as d

    profile = cr.audio_profile_per_country(rows)
    one = d.country_energy_view_of(profile, "France").collect()
    assert [tuple(r) for r in one] == [("France", 0.625, 0.5, "0.62", "0.50")]
    assert d.country_energy_view_of(profile, "Nowhere").count() == 0
    assert d.country_energy_view_of(profile, metric="energy").columns == ["country", "avg_energy", "energy_text"]
    songs = d.country_top_song_view_of(cr.top_song_per_country(rows), "Japan").collect()
    assert [tuple(r) for r in songs] == [("Japan", "Delta", 70, "70")]
    options = [tuple(r) for r in d.country_options_of(cr.top_genre_per_country(rows)).orderBy("option_no").collect()]
    assert options == [(1, "All Countries"), (2, "Chile"), (3, "France"), (4, "Japan")]
    rollup = sorted((r["level"], r["genre"], r["artist"] or "", r["total_streams"])
                    for r in d.genre_artist_rollup_of(cr.top_artist_per_genre(rows)).collect())
    assert ("genre", "pop", "", 500) in rollup and ("artist", "pop", "Ed", 500) in rollup
