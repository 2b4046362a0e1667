"""Chart documents: first view response only, latest good fetch, failures that write nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import chart_documents as cd
from encore.plans import daily_chart as dc
from encore.schemas import CHART_PAYLOAD_SCHEMA
from encore.sources.store import ResultStore

DOC_SCHEMA = T.StructType([
    T.StructField("chart_id", T.StringType()), T.StructField("chart_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("payload", CHART_PAYLOAD_SCHEMA)])


def entry(rank, name, artists, prev=None):
    return {"chartEntryData": {"currentRank": rank, "previousRank": prev, "peakRank": rank,
                               "appearancesOnChart": 1},
            "trackMetadata": {"trackName": name, "trackUri": f"spotify:track:{name}", "releaseDate": "2024",
                              "artists": None if artists is None else [
                                  {"name": a, "spotifyUri": f"spotify:artist:{a}"} for a in artists]}}


def doc(entries, decoy=True):
    responses = [{"displayChart": None, "entries": entries}]
    if decoy:
        responses.append({"displayChart": None, "entries": [entry(1, "album decoy", ["X"])]})
    return {"chartEntryViewResponses": responses}


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 2, 3, 0)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [  # invented fetches of two charts over two days
        ("c1", D1, T0, doc([entry(1, "A", ["Ann", None, "Bo"]), entry(2, "B", [], prev=5)])),
        ("c1", D1, T0 + dt.timedelta(hours=5), {"chartEntryViewResponses": []}),
        ("c1", D2, T0 + dt.timedelta(days=1), doc([entry(1, None, None, prev=3)])),
        ("c1", D2, T0 + dt.timedelta(days=1, hours=2), doc([entry(1, "C", ["Cy"], prev=4), entry(2, "D", ["Di"])])),
        ("c2", D1, T0, None),
        ("c2", D2, T0, {"chartEntryViewResponses": [{"displayChart": None, "entries": []}]}),
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_flatten_uses_latest_good_fetch_and_first_response(docs):
    got = sorted(tuple(r) for r in cd.chart_entries(docs).select(*dc.CHART_COLUMNS).collect())
    assert got == [("c1", D1, 1, "Ann, Bo", "A"), ("c1", D1, 2, "", "B"),
                   ("c1", D2, 1, "Cy", "C"), ("c1", D2, 2, "Di", "D")]


def test_quarantine_reasons(docs):
    got = sorted((r["chart_id"], str(r["chart_date"]), r["reason"]) for r in
                 docs.select("chart_id", "chart_date", cd.document_problem("payload").alias("reason"))
                 .where(F.col("reason").isNotNull()).collect())
    assert got == [("c1", "2024-01-01", "no_responses"), ("c2", "2024-01-01", "null_payload"),
                   ("c2", "2024-01-02", "no_entries")]


def test_ingest_fails_before_writing_when_day_has_no_entries(spark, docs, scratch_dir):
    store = ResultStore(os.path.join(scratch_dir, "store_ingest"))
    snaps = os.path.join(scratch_dir, "snaps_ingest")
    first = dc.ingest_day(spark, docs, D1, store, snaps)
    assert first.count() == 2
    with pytest.raises(dc.EmptyChartError):
        dc.ingest_day(spark, docs.where(F.col("chart_id") == "c2"), D2, store, snaps)
    assert store.read(spark, "daily_charts").count() == 2
    dc.ingest_day(spark, docs, D2, store, snaps)
    dated = sorted(d for d in os.listdir(snaps) if d.startswith("chart_date="))
    assert dated == ["chart_date=2024-01-01", "chart_date=2024-01-02"]
    again = spark.read.option("header", True).csv(snaps)
    assert again.count() == 4


def test_rewriting_one_date_leaves_the_others(spark, docs, scratch_dir):
    snaps = os.path.join(scratch_dir, "snaps_backfill")
    dc.backfill(spark, docs, snaps)
    before = spark.read.option("header", True).csv(snaps).where("chart_date = '2024-01-01'").collect()
    dc.ingest_day(spark, docs, D2, ResultStore(os.path.join(scratch_dir, "s2")), snaps)
    after = spark.read.option("header", True).csv(snaps)
    assert sorted(map(tuple, after.where("chart_date = '2024-01-01'").collect())) == sorted(map(tuple, before))
    assert after.count() == 4


def test_merge_is_order_free_and_idempotent(spark, docs, scratch_dir):
    whole = os.path.join(scratch_dir, "merge_whole")
    split = os.path.join(scratch_dir, "merge_split")
    expected = sorted(map(tuple, dc.merge_documents(spark, docs, whole).collect()))
    late = docs.where(F.col("fetched_at") > T0 + dt.timedelta(hours=1))
    early = docs.where(F.col("fetched_at") <= T0 + dt.timedelta(hours=1))
    dc.merge_documents(spark, late, split)
    dc.merge_documents(spark, early, split)
    dc.merge_documents(spark, early, split)
    assert sorted(map(tuple, spark.read.parquet(split).select(*dc.CHART_COLUMNS, "fetched_at").collect())) == expected


def test_movers_and_artists(docs):
    entries = cd.chart_entries(docs, extra=True)
    movers = sorted(tuple(r) for r in cd.biggest_climbers(entries).collect())
    assert movers == [("c1", D1, 1, 2, "B", 3), ("c1", D2, 1, 1, "C", 3)]
    artists = sorted(tuple(r) for r in cd.entry_artists(entries).collect())
    assert artists[:3] == [("c1", D1, 1, 1, "Ann", "spotify:artist:Ann"),
                           ("c1", D1, 1, 2, None, "spotify:artist:None"),
                           ("c1", D1, 1, 3, "Bo", "spotify:artist:Bo")]


def test_landed_documents_read_with_fixed_schema(spark, docs, scratch_dir):
    import json

    from encore.sources.files import read_chart_payload_files

    root = os.path.join(scratch_dir, "landed_docs")
    good = [r for r in docs.collect() if r["payload"] is not None]
    for i, r in enumerate(good):
        folder = os.path.join(root, f"chart_id={r['chart_id']}", f"chart_date={r['chart_date']}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"fetch-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(r["payload"].asDict(recursive=True), fh, indent=2)
    landed = read_chart_payload_files(spark, root)
    assert landed.count() == len(good)
    got = sorted(tuple(x) for x in cd.flatten_entries(
        cd.latest_good_fetch(landed.where(F.col("chart_id") == "c2"))).select(*dc.CHART_COLUMNS).collect())
    assert got == []
    c1 = landed.where((F.col("chart_id") == "c1") & (F.col("chart_date") == D1))
    assert sorted(r["Artist"] for r in cd.chart_entries(c1).collect()) == ["", "Ann, Bo"]


def test_chart_by_rank_and_default_ingest_day(spark, sf001):
    rows = dc.daily_chart_by_rank(spark, sf001, chart_id="regional-ch-daily").collect()
    assert rows and [r["row_no"] for r in rows] == list(range(1, len(rows) + 1))
    ranks = [r["Rank"] for r in sorted(rows, key=lambda r: r["row_no"])]
    assert ranks == sorted(ranks)
    assert dc.daily_chart_by_rank(spark, sf001, chart_id="no-such-chart").count() == 0
    ingested = dc.ingest_daily_chart(spark, sf001)
    days = {r["chart_date"] for r in ingested.select("chart_date").distinct().collect()}
    assert len(days) == 1 and ingested.count() > 0
