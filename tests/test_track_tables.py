"""Curated charts, the table of all tracks and chart ranks of listens, against SQL and on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.plans import chart_listens, curated_charts, track_master
from encore.schemas import CHART_COLUMNS
from tests.conftest import assert_same_rows

CASES = [
    (curated_charts.curate_chart_history, curated_charts.CURATED_CHART_HISTORY_SQL),
    (curated_charts.chart_spread_between_countries, curated_charts.CHART_SPREAD_SQL),
    (track_master.build_track_master, track_master.TRACK_MASTER_SQL),
    (chart_listens.listens_with_chart_rank, chart_listens.LISTENS_WITH_CHART_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf001, duck001, job, sql):
    df = job(spark, sf001)
    expected = duck001.execute(sql)
    assert df.columns == [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert rows
    assert_same_rows(df.collect(), rows)


def _charts(spark, rows):
    blank = dict.fromkeys(CHART_COLUMNS)
    schema = ", ".join(f"{c} string" for c in CHART_COLUMNS)
    return spark.createDataFrame([tuple((blank | r)[c] for c in CHART_COLUMNS) for r in rows], schema)


def test_odd_chart_rows(spark):
    one = {"chart_date": "2024-02-29", "country": "Peru", "uri": "u", "position": "3", "streams": "10.9"}
    bad = [{"chart_date": "2023-02-29"}, {"chart_date": "2024-2-9"}, {"chart_date": None}, {"country": "  "}, {"country": " 12 "},
           {"country": None}, {"uri": None}, {"position": "3.0"}, {"position": None}]
    rows = _charts(spark, [one, one, one | {"country": " PERU", "artist_individual": "b", "streams": "9" * 30},
                           one | {"artist_individual": "a", "energy": ".5"}, *[one | b for b in bad]])
    assert [tuple(r) for r in curated_charts.curated_rows(rows).collect()] == [
        (dt.date(2024, 2, 29), "Peru", "u", 3, None, "a, b", 10, None, None)]
    assert rows.where(~curated_charts.is_usable(rows)).count() == len(bad)
    assert curated_charts.curated_rows(rows.limit(0)).isEmpty()


def test_entries_without_the_day_before_are_unknown(spark):
    days = [("A", "2024-01-01", "old"), ("A", "2024-01-02", "hit"), ("B", "2024-01-04", "old"), ("B", "2024-01-05", "hit"),
            ("C", "2024-01-09", "hit"), ("GLOBAL", "2024-01-01", "old"), ("GLOBAL", "2024-01-02", "hit")]
    curated = spark.createDataFrame(days, "country string, chart_date string, uri string").selectExpr(
        "country", "date(chart_date) AS chart_date", "uri")
    assert [tuple(r) for r in curated_charts.chart_spread(curated).collect()] == [("A", "B", 1, 3.0)]


def test_a_track_that_left_the_chart_has_no_rank(spark):
    entries = spark.createDataFrame([("regional-pe-daily", "2024-01-02", 4, "spotify:track:t"), ("regional-pe-daily", "2024-01-05", 1, "spotify:track:x"),
                                     ("regional-pe-daily", "2024-01-02", 2, "spotify:track:t")],
                                    "chart_id string, day string, Rank bigint, trackUri string").selectExpr("*", "date(day) AS chart_date")
    times = ["2024-01-01 23:59:59", "2024-01-02 00:00:00", "2024-01-04 23:59:59", "2024-01-05 00:00:00"]
    events = spark.createDataFrame([(str(i), "PE", "t", t) for i, t in enumerate(times)],
                                   "event_id string, country_code string, track_id string, at string").selectExpr(
        "event_id", "country_code", "track_id", "timestamp(at) AS event_ts")
    got = {r["event_id"]: (r["chart_date"] and r["chart_date"].day, r["rank"])
           for r in chart_listens.with_chart_rank(events, entries.drop("day")).collect()}
    assert got == {"0": (None, None), "1": (2, 2), "2": (2, 2), "3": (5, None)}
