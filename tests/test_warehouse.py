"""The event warehouse and listens around chart entries, against plain Python and SQL."""

from __future__ import annotations

import ast
import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from encore.functions.json import hashtags, python_dict_as_json
from encore.plans import chart_listens
from encore.schemas import MISSING_TOKENS
from tests.conftest import assert_same_rows, duck


def test_listens_around_chart_entries(spark, sf001, duck001):
    got = chart_listens.listens_around_chart_entry(spark, sf001)
    expected = duck001.execute(chart_listens.LISTENS_AROUND_CHART_ENTRY_SQL)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows(got.collect(), expected.fetchall())


def test_window_edges(spark):
    uri = "spotify:track:t"
    entries = spark.createDataFrame([("X", "2024-03-10", uri), ("Y", "2024-03-12", uri), ("X", "2024-03-10", "spotify:track:none"),
                                     ("X", "2024-03-10", "local:t")], "country string, chart_date string, uri string")
    times = ["2024-03-02 23:59:59", "2024-03-03 00:00:00", "2024-03-09 23:59:59", "2024-03-10 00:00:00", "2024-03-16 23:59:59",
             "2024-03-17 00:00:00", None]
    events = spark.createDataFrame([("t", t) for t in times] + [(None, times[2])], "track_id string, event_ts string").select(
        "track_id", F.to_timestamp("event_ts").alias("event_ts"))
    joined = chart_listens.listens_around(entries, events)
    assert sorted(map(tuple, joined.collect())) == [
        ("X", "2024-03-10", "spotify:track:none", 0, 0), ("X", "2024-03-10", uri, 2, 2), ("Y", "2024-03-12", uri, 2, 2)]
    plan = joined._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


LITERALS = [
    {"hashtags": [{"text": 'a"b', "indices": (0, 9)}, {"text": "it's"}], "x": None, "y": True, "z": (1,)},
    {"a": "back\\slash \\' end\\", "b": "tab\té\x9f\n", "c": "q'\"\\'"}, {}, {"n": -1.5e-7, "t": ((), [], False)},
    {"None": "True (x,) None"}, {"long": "x" * 20000 + "'" * 3000}]
BROKEN = ["{'a': null}", "{'a': 1", "[1]", "{'a': foo}", "{'a': 'b}", None, "", "{'a': 1} x", "{'a': 'b' 'c'"]


def test_python_dictionaries_read_as_json(spark):
    texts = [*map(repr, LITERALS), *BROKEN]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    got = rows.select(python_dict_as_json("t").alias("j"), hashtags("t").alias("h")).collect()
    assert [r["j"] and json.loads(r["j"]) for r in got] == [json.loads(json.dumps(v)) for v in LITERALS] + [None] * len(BROKEN)
    assert got[0]["h"] == ['a"b', "it's"]


@pytest.fixture(scope="module")
def expected_warehouse(sf0001):
    """The warehouse in plain Python."""
    con = duck(sf0001)
    names, genres = {}, {}
    for track, name, genre in con.execute("SELECT track_id, track_name, track_genre FROM track_catalog").fetchall():
        for found, value in ((names, name), (genres, genre)):
            if value is not None:
                found[track] = min(found.get(track, value), value)
    rows, headers = {}, {}
    for file, no, line in con.execute("SELECT file_name, line_no, line FROM listen_lines ORDER BY file_name, line_no").fetchall():
        fields = next(csv.reader([line]), [])
        if no == 1:
            headers[file] = fields
        elif line and len(fields) <= len(headers[file]):
            e = {k: v for k, v in zip(headers[file], fields, strict=False) if v and v not in MISSING_TOKENS}
            try:
                place = ast.literal_eval(e.get("place", "None"))
            except (ValueError, SyntaxError):
                place = None
            if "id" in e:
                rows.setdefault(e["id"], ("export", e.get("created_at"), e.get("user_id"), e.get("track_id"), place))
    topic = {}
    for (value,) in con.execute("SELECT value FROM listen_messages ORDER BY ingest_ts, log_partition, log_offset").fetchall():
        try:
            e = json.loads(value)
        except ValueError:
            continue
        if isinstance(e, dict) and e.get("event_id") is not None:
            text = {k: None if e.get(k) is None else str(e[k]) for k in ("event_id", "created_at", "user_id", "track_id")}
            topic.setdefault(text["event_id"], ("topic", text["created_at"], text["user_id"], text["track_id"], e.get("place_geojson")))
    rows |= topic
    return {i: (source, at, user, track, names.get(track), genres.get(track), *((place or {}).get(k) for k in ("name", "country_code")))
            for i, (source, at, user, track, place) in rows.items()}
