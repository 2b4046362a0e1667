"""Totals kept over deliveries equal one computation over the whole history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore.plans import chart_totals as ct
from encore.plans.charts import chart_rows
from tests.conftest import assert_same_rows

COLUMNS = "chart_date string, country string, track_name string, uri string, streams string"


def test_totals_equal_expected_sql(spark, sf001, duck001):
    expected = duck001.execute(ct.CHART_TOTALS_SQL).fetchall()
    assert_same_rows(ct.incremental_chart_totals(spark, sf001).collect(), expected)


def test_splits_and_repeats_do_not_matter(spark, sf0001, scratch_dir):
    rows = chart_rows(spark, sf0001)
    days = sorted(r[0] for r in rows.select("chart_date").distinct().collect())
    once, often = os.path.join(scratch_dir, "totals_once"), os.path.join(scratch_dir, "totals_often")
    ct.add_chart_days(spark, rows, once)
    for part in (days[2:], days[:3], days[1:2]):
        ct.add_chart_days(spark, rows.where(F.col("chart_date").isin(part)), often)
    assert_same_rows(ct.chart_totals(spark, often).collect(), ct.chart_totals(spark, once).collect())


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), COLUMNS)


def test_a_day_that_comes_again_replaces_its_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "totals_again")
    ct.add_chart_days(spark, _rows(spark, ("d1", "X", "a", "u", "5"), ("d1", "X", "b", "v", "7")), root)
    ct.add_chart_days(spark, _rows(spark, ("d2", "X", "a", "u", "1"), ("d2", "X", "a", "u", "1"), ("d2", "X", "c", "w", "2"),
                                   (None, "X", "a", "u", "100")), root)
    got = {r["uri"]: tuple(r)[3:] for r in ct.chart_totals(spark, root).collect()}
    assert got == {"u": (107, 2, "d2"), "v": (7, 1, "d1"), "w": (2, 1, "d2")}
    # The second day comes again with no row that counts.
    ct.add_chart_days(spark, _rows(spark, ("d2", "X", "a", "u", "n/a")), root)
    got = {r["uri"]: tuple(r)[3:] for r in ct.chart_totals(spark, root).collect()}
    assert got == {"u": (105, 1, "d1"), "v": (7, 1, "d1")}


def test_a_failed_delivery_can_be_repeated(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "totals_failed")
    first, second = _rows(spark, ("d1", "X", "a", "u", "5")), _rows(spark, ("d1", "X", "a", "u", "6"), ("d2", "X", "a", "u", "1"))
    ct.add_chart_days(spark, first, root)

    def fail(*_):
        raise OSError("made-up failure before the totals are written")

    with monkeypatch.context() as broken:
        broken.setattr(ct, "materialize", fail)
        with pytest.raises(OSError):
            ct.add_chart_days(spark, second, root)
    assert [tuple(r)[3:] for r in ct.chart_totals(spark, root).collect()] == [(5, 1, "d1")]
    for _ in range(2):
        ct.add_chart_days(spark, second, root)
    assert [tuple(r)[3:] for r in ct.chart_totals(spark, root).collect()] == [(7, 2, "d2")]
    ct.add_chart_days(spark, spark.createDataFrame([], COLUMNS), root)
    assert ct.chart_totals(spark, root).count() == 1
