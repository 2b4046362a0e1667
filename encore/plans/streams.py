"""Streaming jobs run over the landed listen messages until they are drained.

Each function starts the stream with an `availableNow` trigger over the
landed topic files, lets it finish, and returns what its sink holds. Checkpoint
and sink lie under `root`: with the same `root`, a later run takes only what has
landed since. Without one, each run has a new folder under the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import events as ev
from encore.plans.listens import MESSAGE_POSITION
from encore.sources.messages import Topic, read_message_stream, read_messages
from encore.sources.tables import track_catalog
from encore.sources.workspace import fresh_dir, materialize
from encore.streaming import listen_stream as ls

DRAIN = {"availableNow": True}
DISTINCT_EVENT_FIELDS = ["event_id", "user_id", "track_id", "created_at"]


def _run(spark: SparkSession, label: str, root: str | None) -> tuple[str, ls.StreamRun]:
    base = root or fresh_dir(spark, label)
    return base, ls.StreamRun(checkpoint=f"{base}/checkpoint", trigger=DRAIN)


def _processed_with_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[DataFrame, Topic, ls.StreamRun]:
    base, run = _run(spark, "listen_stream", root)
    processed = ls.count_batches(ls.process_listen_stream(ls.message_stream(spark, tables_dir)))
    return processed, Topic(name="processed_listens", fmt="text", path=f"{base}/published"), run


def process_listen_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the processing stream and return the messages it published, decoded."""
    processed, topic, run = _processed_with_counts(spark, tables_dir, root)
    ls.run_to_end(lambda: ls.publish_processed(processed, topic, run))
    return ls.decode_processed(spark.read.text(topic.path))


def micro_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the processing stream and return the record count of each of its micro-batches."""
    processed, topic, run = _processed_with_counts(spark, tables_dir)
    with ls.BatchCounter(spark) as counter:
        ls.run_to_end(lambda: ls.publish_processed(processed, topic, run))
    return spark.createDataFrame(counter.counts(), "batch_id bigint, records bigint")


def log_batches(spark: SparkSession, source: Topic, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Publish what has landed in `source` since the last call, and return the log of all micro-batches so far.

    Checkpoint, published messages and log are kept under `root`. The messages of
    a batch are spread over all task slots, even if they landed in one file.
    """
    run = ls.StreamRun(checkpoint=f"{root}/checkpoint", trigger=DRAIN)
    published = Topic(name="processed_listens", fmt="text", path=f"{root}/published")
    messages = read_message_stream(spark, source, files_per_batch, spread=spark.sparkContext.defaultParallelism)
    ls.run_to_end(lambda: ls.publish_and_log(messages, published, f"{root}/batches", run))
    return ls.batch_log(spark, f"{root}/batches")


def keep_distinct_events(spark: SparkSession, source: Topic, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Take what has landed in `source` since the last call into the table of distinct events under `root`.

    The earliest copy of each event and its number of copies are kept in the
    checkpoint, so nothing is dropped for being late.
    """
    run = ls.StreamRun(checkpoint=f"{root}/checkpoint", trigger=DRAIN)
    decoded = ev.decode_events(read_message_stream(spark, source, files_per_batch), keep=MESSAGE_POSITION, fields=DISTINCT_EVENT_FIELDS)
    rows = ls.dedupe_stream(decoded, DISTINCT_EVENT_FIELDS)
    ls.run_to_end(lambda: ls.upsert_stream(rows, f"{root}/events", ["event_id"], run))
    return spark.read.parquet(f"{root}/events").select("event_id", *MESSAGE_POSITION, *DISTINCT_EVENT_FIELDS[1:], "copies")


def check_distinct_events(kept: DataFrame, source: Topic) -> DataFrame:
    """`kept`, after comparing it with the events of one batch run over the whole topic; raises if they differ."""
    decoded = ev.decode_events(read_messages(kept.sparkSession, source), keep=MESSAGE_POSITION, fields=DISTINCT_EVENT_FIELDS)
    batch = materialize(ev.dedupe_events(decoded, DISTINCT_EVENT_FIELDS).select(kept.columns), "batch_events")
    if not (kept.exceptAll(batch).isEmpty() and batch.exceptAll(kept).isEmpty()):
        raise RuntimeError("the stream's distinct events differ from those of the batch run")
    return kept


def store_processed_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the processed messages to the topic `result`, subscribe to it and append them to the table processed_tweets.

    Both streams keep their checkpoints under `root`, so a later run with the
    same `root` takes only what is new.
    """
    root = root or fresh_dir(spark, "processed_events")
    topic = Topic(name="result", fmt="text", path=f"{root}/result")
    processed = ev.nan_to_null(ls.process_listen_stream(ls.message_stream(spark, tables_dir)))
    ls.run_to_end(lambda: ls.publish_processed(processed, topic, ls.StreamRun(f"{root}/publisher", DRAIN)))
    path = f"{root}/processed_tweets"
    ls.run_to_end(lambda: ls.append_processed(read_message_stream(spark, topic), path, ls.StreamRun(f"{root}/subscriber", DRAIN)))
    return spark.read.parquet(path)


def now_playing_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the live feed stream: track id (or 'Unknown Track'), catalog name and UTC time of day."""
    base, run = _run(spark, "now_playing_feed", root)
    processed = ls.process_listen_stream(ls.message_stream(spark, tables_dir))
    path = f"{base}/feed"
    ls.run_to_end(lambda: ls.append_feed(processed, track_catalog(spark, tables_dir), path, run))
    return spark.read.parquet(path)


def latest_now_playing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the processing stream and keep the single most recently received track, with its catalog name."""
    base, run = _run(spark, "latest_now_playing", root)
    processed = ls.process_listen_stream(ls.message_stream(spark, tables_dir))
    path = f"{base}/latest"
    ls.run_to_end(lambda: ls.keep_latest(processed, path, run))
    names = ev.track_name_dimension(track_catalog(spark, tables_dir)).select("track_id", "track_name")
    return spark.read.parquet(path).join(names, "track_id", "left")


def listen_event_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the archive stream: decoded events appended to a table partitioned by event date."""
    base, run = _run(spark, "listen_event_archive", root)
    decoded = ls.process_listen_stream(ls.message_stream(spark, tables_dir, spread=False))
    path = f"{base}/archive"
    ls.run_to_end(lambda: ls.archive_events(decoded, path, run))
    return spark.read.parquet(path).select(
        "log_partition", "log_offset", "event_id", "user_id", "track_id", "event_ts", "event_date", "ingest_ts")


def watermarked_hourly_listens(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the watermarked stream: hourly listens per track, final two hours after each window ends."""
    base, run = _run(spark, "watermarked_hourly_listens", root)
    decoded = ls.process_listen_stream(ls.message_stream(spark, tables_dir))
    path = f"{base}/hourly"
    ls.run_to_end(lambda: ls.start_query(ls.watermarked_hourly(decoded).writeStream.outputMode("append")
                                    .format("parquet"), run, path))
    return spark.read.parquet(path)
