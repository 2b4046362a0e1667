"""Streams equal their batch counterparts, survive restarts, and report batch counts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from encore.operators import events as ev
from encore.plans import streams
from encore.plans.dashboard import country_pages
from encore.sources.messages import LANDED_MESSAGE_SCHEMA, Topic, read_message_stream
from encore.sources.store import ResultStore
from encore.sources.tables import listen_messages
from encore.streaming import listen_stream as ls

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def land(spark, folder, rows):
    spark.createDataFrame(rows, LANDED_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def msg(i, track, minutes, user="u1"):
    created = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    return (0, i, T0 + dt.timedelta(minutes=minutes, seconds=5),
            f'{{"event_id": "{i}", "user_id": "{user}", "track_id": "{track}", "created_at": "{created}"}}')


def run(spark, base, landed, name):
    topic = Topic(name="out", fmt="text", path=os.path.join(base, f"{name}_out"))
    run_ = ls.StreamRun(checkpoint=os.path.join(base, f"{name}_ckpt"), trigger={"availableNow": True})
    stream = ls.count_batches(ls.process_listen_stream(
        read_message_stream(spark, Topic(name="in", fmt="parquet", path=landed))))
    with ls.BatchCounter(spark) as counter:
        ls.run_to_end(lambda: ls.publish_processed(stream, topic, run_))
    return counter.counts(), topic


def test_stream_equals_batch_and_restart_loses_nothing(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream1")
    landed = os.path.join(base, "landed")
    first = [msg(i, f"t{i % 3}", i) for i in range(5)] + [(0, 5, T0, "oops")]
    land(spark, landed, first)
    q1, topic = run(spark, base, landed, "p")
    assert sum(r for _, r in q1) == 6
    second = [msg(i, "t9", i) for i in range(6, 9)]
    land(spark, landed, second)
    q2, _ = run(spark, base, landed, "p")
    assert sum(r for _, r in q2) == 3
    published = ls.decode_processed(spark.read.text(topic.path))
    assert published.count() == 9
    assert published.where(F.col("processing_timestamp_utc").isNull()).count() == 0
    batch = ev.decode_events(spark.read.parquet(landed))
    cols = [c for c in published.columns if c != "processing_timestamp_utc"]
    assert sorted(map(tuple, published.select(cols).collect()), key=repr) == sorted(
        map(tuple, batch.select(cols).collect()), key=repr)


def test_empty_batch_publishes_nothing(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream2")
    landed = os.path.join(base, "landed")
    land(spark, landed, [msg(1, "t1", 1)])
    run(spark, base, landed, "p")
    q, topic = run(spark, base, landed, "p")
    assert q == []
    assert spark.read.text(topic.path).count() == 1


def test_feed_latest_and_archive(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream3")
    landed = os.path.join(base, "landed")
    land(spark, landed, [msg(1, "t1", 1), msg(2, "t2", 2), msg(3, "zz", 3), (0, 4, T0, "[]")])
    catalog = spark.createDataFrame([("t1", "One"), ("t1", "Uno"), ("t2", None)], "track_id string, track_name string")
    source = Topic(name="in", fmt="parquet", path=landed)

    def processed():
        return ls.process_listen_stream(read_message_stream(spark, source))

    drain = {"availableNow": True}
    feed = os.path.join(base, "feed")
    ls.run_to_end(lambda: ls.append_feed(processed(), catalog, feed,
                                         ls.StreamRun(os.path.join(base, "c1"), drain)))
    rows = sorted((r["track_id"], r["track_name"]) for r in spark.read.parquet(feed).collect())
    assert rows == [("Unknown Track", None), ("t1", "One"), ("t2", None), ("zz", None)]
    latest = os.path.join(base, "latest")
    ls.run_to_end(lambda: ls.keep_latest(processed(), latest, ls.StreamRun(os.path.join(base, "c2"), drain)))
    assert spark.read.parquet(latest).first()["track_id"] == "zz"  # latest ingest time wins
    archive = os.path.join(base, "archive")
    ls.run_to_end(lambda: ls.archive_events(processed(), archive, ls.StreamRun(os.path.join(base, "c3"), drain)))
    ls.run_to_end(lambda: ls.archive_events(processed(), archive, ls.StreamRun(os.path.join(base, "c3"), drain)))
    assert spark.read.parquet(archive).count() == 3


def test_finalised_window_takes_no_later_arrivals(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream4")
    landed = os.path.join(base, "landed")
    land(spark, landed, [msg(1, "t1", 0), msg(2, "t1", 10), msg(3, "t2", 300)])
    time.sleep(1.1)
    land(spark, landed, [msg(4, "t1", 20), msg(5, "t3", 600), msg(2, "t1", 10)])
    time.sleep(1.1)
    land(spark, landed, [msg(6, "t1", 30), msg(7, "t3", 610)])
    source = Topic(name="in", fmt="parquet", path=landed)
    decoded = ls.process_listen_stream(read_message_stream(spark, source, max_files_per_trigger=1))
    out = os.path.join(base, "hourly")
    run_ = ls.StreamRun(os.path.join(base, "ck"), {"availableNow": True})
    ls.run_to_end(lambda: ls.start_query(ls.watermarked_hourly(decoded).writeStream.outputMode("append")
                                    .format("parquet"), run_, out))
    rows = [r for r in spark.read.parquet(out).collect() if r["window_start"] == T0 and r["track_id"] == "t1"]
    # Emitted once, when event time passed 15:00; the resent event 2 counts once and
    # event 6, arriving after the window was final, is dropped.
    assert len(rows) == 1 and rows[0]["listens"] == 3


def test_dedupe_and_hourly_streams_equal_batch_across_restart(spark, scratch_dir):
    from encore.operators import events as ev
    from encore.functions.time import hour_start

    base = os.path.join(scratch_dir, "stream5")
    landed = os.path.join(base, "landed")
    source = Topic(name="in", fmt="parquet", path=landed)
    fields = ["event_id", "track_id", "created_at"]
    dd, hh = os.path.join(base, "dedupe"), os.path.join(base, "hourly")

    def drain():
        decoded = ls.process_listen_stream(read_message_stream(spark, source))
        ls.run_to_end(lambda: ls.upsert_stream(ls.dedupe_stream(decoded, fields), dd, ["event_id"],
                                               ls.StreamRun(os.path.join(base, "c1"), {"availableNow": True})))
        decoded = ls.process_listen_stream(read_message_stream(spark, source))
        ls.run_to_end(lambda: ls.upsert_stream(ls.hourly_listens_stream(decoded), hh, ["window_start", "track_id"],
                                               ls.StreamRun(os.path.join(base, "c2"), {"availableNow": True})))

    land(spark, landed, [msg(1, "t1", 0), msg(2, "t1", 70), msg(3, "t2", 5)])
    drain()
    time.sleep(1.1)
    resent = msg(1, "t1", 0)
    land(spark, landed, [(0, 10, resent[2] + dt.timedelta(hours=1), resent[3]), msg(4, "t1", 1), msg(5, "t2", 200)])
    drain()
    batch = ev.decode_events(spark.read.parquet(landed), keep=["log_partition", "log_offset", "ingest_ts"])
    expected = ev.dedupe_events(batch, fields).drop("event_ts")
    got = spark.read.parquet(dd).select(*expected.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    hourly = (expected.withColumn("ts", ev.event_time("created_at")).groupBy(hour_start("ts").alias("w"), "track_id")
              .count().collect())
    stored = spark.read.parquet(hh).select("window_start", "track_id", "listens").collect()
    assert sorted(map(tuple, stored), key=repr) == sorted(map(tuple, hourly), key=repr)


def test_feed_restart_neither_loses_nor_repeats(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream6")
    landed = os.path.join(base, "landed")
    catalog = spark.createDataFrame([("t1", "One")], "track_id string, track_name string")
    source = Topic(name="in", fmt="parquet", path=landed)
    feed, ckpt = os.path.join(base, "feed"), os.path.join(base, "ckpt")

    def drain():
        processed = ls.process_listen_stream(read_message_stream(spark, source))
        ls.run_to_end(lambda: ls.append_feed(processed, catalog, feed, ls.StreamRun(ckpt, {"availableNow": True})))

    land(spark, landed, [msg(1, "t1", 1), msg(2, "t2", 2)])
    drain()
    time.sleep(1.1)
    land(spark, landed, [msg(3, "t1", 3)])
    drain()
    drain()
    rows = sorted((r["track_id"], r["track_name"]) for r in spark.read.parquet(feed).collect())
    assert rows == [("t1", "One"), ("t1", "One"), ("t2", None)]


def test_sink_error_fails_the_query(spark, scratch_dir):
    import pytest

    base = os.path.join(scratch_dir, "stream7")
    landed = os.path.join(base, "landed")
    land(spark, landed, [msg(1, "t1", 1)])
    blocker = os.path.join(base, "not_a_folder")
    with open(blocker, "w") as fh:
        fh.write("a file where the sink folder should be")
    processed = ls.process_listen_stream(read_message_stream(spark, Topic(name="in", fmt="parquet", path=landed)))
    topic = Topic(name="out", fmt="text", path=os.path.join(blocker, "out"))
    with pytest.raises(Exception):
        ls.run_to_end(lambda: ls.publish_processed(processed, topic,
                                                   ls.StreamRun(os.path.join(base, "ck"), {"availableNow": True})))


def test_trending_genres_stream_equals_batch(spark, sf001, scratch_dir):
    from encore.plans.listen_trends import trending_genres_per_city
    from encore.sources.tables import track_catalog

    base = os.path.join(scratch_dir, "stream8")
    out = os.path.join(base, "trending")
    decoded = ls.process_listen_stream(ls.message_stream(spark, sf001))
    counts = ls.trending_genres_stream(decoded, track_catalog(spark, sf001))
    ls.run_to_end(lambda: ls.upsert_stream(counts, out, ["window_start", "city", "genre"],
                                           ls.StreamRun(os.path.join(base, "ck"), {"availableNow": True})))
    got = ls.rank_trending_genres(spark.read.parquet(out)).collect()
    expected = trending_genres_per_city(spark, sf001).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def test_batch_log_survives_restarts_and_repeated_batches(spark, scratch_dir):
    base = os.path.join(scratch_dir, "batch_log")
    source = Topic(name="in", fmt="parquet", path=os.path.join(base, "landed"))
    os.makedirs(source.path)
    land(spark, source.path, [msg(i, "t1", i) for i in range(5)] + [(0, 5, T0, "oops"), (0, 6, T0, None)])
    assert [tuple(r) for r in streams.log_batches(spark, source, f"{base}/run").collect()] == [(0, 7, 2)]
    for i in range(7, 10):
        land(spark, source.path, [msg(i, "t2", i), (1, i, T0, '{"x": 1}')])
    log = streams.log_batches(spark, source, f"{base}/run", files_per_batch=1)
    assert sorted(map(tuple, log.collect())) == [(0, 7, 2), (1, 2, 1), (2, 2, 1), (3, 2, 1)]
    # A batch whose end was not recorded in the checkpoint runs again.
    for name in (f"{base}/run/checkpoint/commits/3", f"{base}/run/checkpoint/commits/.3.crc"):
        os.remove(name)
    log = streams.log_batches(spark, source, f"{base}/run", files_per_batch=1)
    assert sorted(map(tuple, log.collect())) == [(0, 7, 2), (1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert spark.read.text(f"{base}/run/published").count() == 13


def test_more_batches_than_the_progress_report_keeps(spark, scratch_dir):
    base = os.path.join(scratch_dir, "many_batches")
    landed = os.path.join(base, "landed")
    spark.range(12).selectExpr("0 log_partition", "id log_offset", "current_timestamp() ingest_ts", "'{}' value").repartition(12).write.parquet(landed)
    files = len([f for f in os.listdir(landed) if f.endswith(".parquet")])
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        stream = ls.count_batches(ls.process_listen_stream(
            read_message_stream(spark, Topic(name="in", fmt="parquet", path=landed), max_files_per_trigger=1)))
        with ls.BatchCounter(spark) as counter:
            ls.run_to_end(lambda: ls.publish_processed(stream, Topic("out", "text", f"{base}/out"),
                                                       ls.StreamRun(f"{base}/ck", {"availableNow": True})))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    counts = counter.counts()
    assert sum(n for _, n in counts) == 12 and files - 1 <= len(counts) <= files and len(counts) > 2


def test_distinct_events_over_restarts(spark, scratch_dir):
    base = os.path.join(scratch_dir, "distinct_events")
    source = Topic(name="in", fmt="parquet", path=os.path.join(base, "landed"))
    land(spark, source.path, [msg(1, "late copy", 9), msg(2, "t2", 2)])
    streams.keep_distinct_events(spark, source, f"{base}/run")
    land(spark, source.path, [msg(1, "t1", 1), msg(3, "t3", 3), (0, 9, T0, "oops")])
    kept = streams.check_distinct_events(streams.keep_distinct_events(spark, source, f"{base}/run"), source)
    assert sorted((r["event_id"], r["track_id"], r["copies"]) for r in kept.collect()) == [("1", "t1", 2), ("2", "t2", 1), ("3", "t3", 1)]
    with pytest.raises(RuntimeError, match="differ"):
        streams.check_distinct_events(kept.where("event_id != 2"), source)


def test_processed_events_are_appended_once(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "processed_events")
    for _ in range(2):
        stored = streams.store_processed_events(spark, sf0001, root)
        assert stored.count() == listen_messages(spark, sf0001).count()
    assert stored.where("processing_timestamp_utc IS NULL").isEmpty()
    columns = [c for c in stored.columns if not c.endswith("timestamp_utc")]
    direct = ev.nan_to_null(ev.decode_events(listen_messages(spark, sf0001))).select(columns)
    assert direct.exceptAll(stored.select(columns)).isEmpty()


def test_country_pages_read_stored_tables_only(spark, scratch_dir):
    store = ResultStore(os.path.join(scratch_dir, "pages"))
    store.write(spark.createDataFrame([("X", "pop", 1234567), ("Y", "rock", 5), (None, "pop", 1), ("All Countries", "pop", 9)],
                                      "country string, genre string, total_streams long"), "top_genre_all_time")
    store.write(spark.createDataFrame([("X", "Echo", "u", 1000), ("Z", "Z", "u", 1)],
                                      "country string, track_name string, uri string, total_streams long"), "top_songs_all_time")
    store.write(spark.createDataFrame([("Y", 0.5, 0.25)], "country string, avg_danceability double, avg_energy double"), "energy_per_country")
    pages = country_pages(spark, store)
    assert sorted(map(tuple, pages.collect())) == [("X", "Echo with 1,000 streams", "pop with 1,234,567 streams", None, None),
                                                   ("Y", None, "rock with 5 streams", 0.25, 0.5)]
    assert all(store.root in f for f in pages.inputFiles())


def test_messages_of_one_file_are_published_by_several_tasks(spark, scratch_dir):
    base = os.path.join(scratch_dir, "one_file")
    land(spark, f"{base}/in", [msg(i, "t", i) for i in range(40)])
    log = streams.log_batches(spark, Topic("in", fmt="parquet", path=f"{base}/in"), f"{base}/run", files_per_batch=1)
    published = spark.read.text(f"{base}/run/published").groupBy(F.input_file_name()).count().collect()
    assert [tuple(r) for r in log.collect()] == [(0, 40, 0)] and len(published) > 1 and sum(r["count"] for r in published) == 40
