"""Large counts, strict message objects and tables that cannot be read."""

from __future__ import annotations

import math
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.functions.text import lenient_long
from encore.operators.events import decode_events, is_json_object, message_problem
from encore.sources.files import read_chart_csv
from encore.sources.messages import Topic, publish_messages, read_messages
from encore.sources.store import stored_rows


def test_whole_numbers_are_exact_up_to_64_bits(spark):
    texts = ["9007199254740993", "9223372036854775807", "9223372036854775808", " -12.9 ", ".5", "1e3", "1e19", "n/a", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_long("t")).collect()]
    assert got == [9007199254740993, 9223372036854775807, None, -12, 0, 1000, None, None, None]


def test_single_quotes_are_not_json(spark):
    # Made-up messages.
    rows = spark.createDataFrame([("{'event_id':'a'}",), ('{"event_id":"a"}',)], "value string")
    assert [r[0] for r in rows.select(F.coalesce(is_json_object("value"), F.lit(False))).collect()] == [False, True]


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert stored_rows(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        stored_rows(spark, str(tmp_path / "broken"))


def test_text_around_one_object_is_not_an_event(spark):
    good = ['{"event_id":"a"}', ' {"event_id":"a","x":{"y":[1]}} ', '{"event_id":"a","_end":5}']
    bad = ['{"event_id":"a"} x', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}]',
           '{"event_id":"a"}}', '[{"event_id":"a"}]', '{"event_id":"a"', "null", "5", "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, value string")
    decoded = decode_events(rows, keep=["i"], fields=["event_id"]).orderBy("i")
    assert [r["event_id"] for r in decoded.collect()] == ["a"] * len(good) + [None] * len(bad)


def test_quoted_numbers_are_no_numbers(spark):
    texts = ['"NaN"', '"Infinity"', '"0.5"', "0.5", "NaN"]
    rows = spark.createDataFrame([(i, f'{{"music_energy": {v}}}') for i, v in enumerate(texts)], "i int, value string")
    found = [r["music_energy"] for r in decode_events(rows, keep=["i"], fields=["music_energy"]).orderBy("i").collect()]
    assert found[:4] == [None, None, None, 0.5] and math.isnan(found[4])
    assert [r[0] for r in rows.orderBy("i").select(message_problem("value")).collect()] == ["bad_type"] * 3 + [None] * 2


def test_published_text_topic_reads_back(spark, scratch_dir):
    topic = Topic("processed", fmt="text", path=f"{scratch_dir}/text_topic")
    publish_messages(spark.createDataFrame([('{"event_id":"a"}',)], "value string"), topic)
    [row] = read_messages(spark, topic).collect()
    assert row["value"] == '{"event_id":"a"}' and row["log_offset"] is None and row["ingest_ts"] is not None


def test_chart_files_of_two_layouts_under_a_folder_with_a_space(spark, scratch_dir):
    folder = Path(scratch_dir) / "my export+1"
    folder.mkdir()
    (folder / "a.csv").write_text("country,streams\nCL,5\n")
    (folder / "b.csv").write_text("streams,country\n7,PE\n")
    rows = read_chart_csv(spark, str(folder), ["country", "streams"]).collect()
    assert {tuple(r) for r in rows} == {("CL", "5"), ("PE", "7")}
