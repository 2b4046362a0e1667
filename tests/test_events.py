"""Decoding, quarantine, encoding and deduplication of listen-event messages."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators import events as ev
from encore.plans.listens import quarantine_messages
from encore.schemas import EVENT_FIELD_NAMES, EVENT_SCHEMA


def decode_one(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    return ev.decode_events(df).first().asDict()


def test_numbers_become_text_and_doubles(spark):
    row = decode_one(spark, '{"event_id":7,"music_energy":1}')
    assert row["event_id"] == "7" and row["music_energy"] == 1.0


def test_quoted_number_in_double_field_is_null_alone(spark):
    row = decode_one(spark, '{"music_mode":1.0,"music_energy":"0.5","event_id":"e"}')
    assert row["music_mode"] == "1.0" and row["music_energy"] is None and row["event_id"] == "e"


def test_objects_stay_as_compact_json_and_escapes_decode(spark):
    row = decode_one(spark, '{"place_geojson":{"k": [1, 2], "n": "\\u00e9"}}')
    assert json.loads(row["place_geojson"]) == {"k": [1, 2], "n": "é"}


def test_keys_are_case_sensitive(spark):
    assert all(v is None for v in decode_one(spark, '{"EVENT_ID":"z"}').values())


def test_non_objects_give_all_null_rows_and_are_kept(spark):
    values = ["oops", "", '[{"event_id":"z"}]', '{"event_id": 12, "place_geojson": {"name": "M", "full_']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = ev.decode_events(df).collect()
    assert len(rows) == len(values)
    assert all(all(v is None for v in r) for r in rows)


def test_nan_literal_is_kept(spark):
    row = decode_one(spark, '{"event_id":"n","music_valence": NaN}')
    assert row["event_id"] == "n" and row["music_valence"] != row["music_valence"]


def test_quarantine_reasons(spark):
    values = [("oops", "not_object"), ("", "not_object"), ("[1]", "not_object"),
              ('{"a": 1, "b', "not_object"), ('{"EVENT_ID": "x"}', "no_known_fields"),
              ('{"event_id": "x", "music_energy": "0.5"}', "bad_type"),
              ('{"event_id": "x", "music_energy": NaN}', None), ('{"event_id": "x"}', None)]
    df = spark.createDataFrame([(0, i, v) for i, (v, _) in enumerate(values)],
                               "log_partition int, log_offset bigint, value string")
    got = {r["log_offset"]: r["reason"] for r in quarantine_messages(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(values) if reason}


_doubles = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
_texts = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[(_doubles if t.typeName() == "double" else _texts) for t in
                            [f.dataType for f in EVENT_SCHEMA.fields]]), min_size=1, max_size=5))
def test_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = ev.decode_events(ev.encode_events(df))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_all_null_row_encodes_to_empty_object(spark):
    df = spark.createDataFrame([tuple([None] * len(EVENT_FIELD_NAMES))], EVENT_SCHEMA)
    assert ev.encode_events(df).first()["value"] == "{}"


def test_dedupe_keeps_earliest_landed_copy(spark):
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    msgs = [  # invented messages: one event sent three times, one once, one without id
        (1, 5, t + dt.timedelta(hours=1), '{"event_id": "a", "track_id": "late"}'),
        (0, 9, t, '{"event_id": "a", "track_id": "first", "created_at": "2024-01-01 11:00:00"}'),
        (2, 1, t, '{"event_id": "a", "track_id": "same-time-higher-partition"}'),
        (0, 1, t, '{"event_id": "b", "place_geojson": {"name": "Lyon", "country_code": "FR"}}'),
        (0, 2, t, '{"track_id": "no id"}'),
    ]
    df = spark.createDataFrame(msgs, "log_partition int, log_offset bigint, ingest_ts timestamp, value string")
    decoded = ev.decode_events(df, keep=["log_partition", "log_offset", "ingest_ts"])
    out = {r["event_id"]: r for r in ev.dedupe_events(
        decoded, ["event_id", "track_id", "created_at", "place_geojson"]).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["track_id"] == "first" and out["a"]["copies"] == 3
    assert out["a"]["event_ts"] == dt.datetime(2024, 1, 1, 11, 0, 0)
    assert out["b"]["city"] == "Lyon" and out["b"]["event_ts"] is None


def test_track_names_never_multiply_events(spark):
    events = spark.createDataFrame([("t1",), ("t2",), (None,), ("t1",)], "track_id string")
    catalog = spark.createDataFrame(
        [("t1", "B"), ("t1", "A"), ("t1", None), ("t3", "C")], "track_id string, track_name string")
    got = sorted((r["track_id"] or "", r["track_name"] or "") for r in ev.attach_track_names(events, catalog).collect())
    assert got == [("", ""), ("t1", "A"), ("t1", "A"), ("t2", "")]


def test_event_time_is_strict_and_utc(spark):
    from encore.functions.time import event_time

    df = spark.createDataFrame([("2024-03-01 10:00:00",), ("2024-3-1 10:00:00",), ("2024-03-01T10:00:00",),
                                (None,)], "c string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(event_time("c"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()), None, None, None]
