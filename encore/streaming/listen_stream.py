"""Structured Streaming jobs over the listen topic.

The processing stream decodes every message with the fixed event schema,
stamps it with the micro-batch's processing time and republishes it as JSON,
one message out per message in. Every query runs with a checkpoint in the
shared folder, so a restart resumes from the last committed offsets; sink
errors fail the query instead of being swallowed. Batch record counts come
from an observed metric of the publishing query itself, with no extra pass.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from encore.functions.time import event_time, hour_start, utc_date
from encore.operators import events as ev
from encore.operators.joins import broadcast_if_small
from encore.schemas import EVENT_FIELD_NAMES, EVENT_SCHEMA
from encore.sources.messages import Topic, kafka_write_options, publish_messages
from encore.sources.store import stored_rows
from encore.sources.workspace import materialize

PROCESSED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields,
                                 T.StructField("processing_timestamp_utc", T.TimestampType())])
BATCH_METRIC = "listen_batch"
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


@dataclass(frozen=True)
class StreamRun:
    """How a streaming query runs: its checkpoint folder and trigger.

    The default trigger fires every 30 seconds; `{"availableNow": True}`
    drains what has landed and stops, for backfills and tests.
    """

    checkpoint: str
    trigger: dict = field(default_factory=lambda: dict(DEFAULT_TRIGGER))
    query_name: str | None = None


def start_query(writer, run: StreamRun, path: str | None = None) -> StreamingQuery:
    """Start a stream writer with the run's checkpoint folder, trigger and name."""
    writer = writer.option("checkpointLocation", run.checkpoint).trigger(**run.trigger)
    if run.query_name:
        writer = writer.queryName(run.query_name)
    return writer.start(path) if path else writer.start()


def process_listen_stream(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Decoded event fields of every message plus `processing_timestamp_utc`; nothing dropped."""
    decoded = ev.decode_events(messages, keep=["log_partition", "log_offset", "ingest_ts"])
    return ev.stamp_processing_time(decoded, clock)


def count_batches(stream: DataFrame, name: str = BATCH_METRIC) -> DataFrame:
    """Attach a per-micro-batch record count, reported in the query progress."""
    return stream.observe(name, F.count(F.lit(1)).alias("records"))


def publish_processed(processed: DataFrame, topic: Topic, run: StreamRun) -> StreamingQuery:
    """Publish each processed row as one JSON message (null fields left out), in append mode."""
    values = ev.encode_events(processed, [*EVENT_FIELD_NAMES, "processing_timestamp_utc"])
    writer = values.writeStream.outputMode("append")
    if topic.fmt == "kafka":
        return start_query(writer.format("kafka").options(**kafka_write_options(topic)), run)
    return start_query(writer.format(topic.fmt), run, topic.path)


class BatchCounter(StreamingQueryListener):
    """Collects the record count of every micro-batch from query progress, over any number of batches.

    Use it as a context around the query's whole run; `counts` is complete once
    the context has ended. Batches without messages are left out.
    """

    def __init__(self, spark: SparkSession, name: str = BATCH_METRIC):
        self._spark, self._name = spark, name
        self._running, self._ended = set(), threading.Condition()
        self._counts: dict[int, int] = {}

    def onQueryStarted(self, event) -> None:
        with self._ended:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self._name)
        if metrics is not None and metrics["records"]:
            self._counts[int(event.progress.batchId)] = int(metrics["records"])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._ended:
            self._running.discard(str(event.runId))
            self._ended.notify_all()

    def __enter__(self) -> BatchCounter:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        # Reports arrive in order, so the one of the query's end comes last.
        with self._ended:
            told = self._ended.wait_for(lambda: not self._running, timeout=60)
        self._spark.streams.removeListener(self)
        if not told:
            raise TimeoutError("the query's end was not reported, so batch counts may be missing")

    def counts(self) -> list[tuple[int, int]]:
        """(batch_id, records) of every micro-batch that held at least one message."""
        return sorted(self._counts.items())


def publish_and_log(messages: DataFrame, topic: Topic, log: str, run: StreamRun) -> StreamingQuery:
    """Process and publish messages, and log every micro-batch's message and malformed-message counts.

    The counts come from the publishing job itself. A batch's log row is stored
    under its number, so a batch that runs again after a failure counts once; in
    a file topic its messages replace those of the first attempt, too. A batch is
    done only when its row is stored, so none is missing after a restart.
    """
    marked = messages.withColumn("malformed", ev.message_problem("value").isNotNull())
    decoded = ev.decode_events(marked, keep=["malformed"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"batch {batch_id}")
        counted = batch.observe(seen, F.count(F.lit(1)).alias("records"), F.count_if("malformed").alias("malformed"))
        # Stamped here, because a new time in the stream's own plan would have all of it compiled again for every batch.
        published = ev.encode_events(ev.stamp_processing_time(counted), [*EVENT_FIELD_NAMES, "processing_timestamp_utc"])
        if topic.fmt == "kafka":
            publish_messages(published, topic)
        else:
            published.write.mode("overwrite").format(topic.fmt).save(f"{topic.path}/batch={batch_id}")
        found = seen.get
        if found["records"]:
            row = batch.sparkSession.range(0, 1, 1, 1).select(F.lit(found["records"]).alias("records"), F.lit(found["malformed"]).alias("malformed"))
            row.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return start_query(decoded.writeStream.foreachBatch(publish), run)


def batch_log(spark: SparkSession, log: str) -> DataFrame:
    """(batch_id, records, malformed) of every micro-batch that `publish_and_log` has finished."""
    columns = "batch_id long, records long, malformed long"
    stored = stored_rows(spark, log)
    if stored is None:
        return spark.createDataFrame([], columns)
    return stored.select(F.col("batch_id").cast("long").alias("batch_id"), "records", "malformed")


def append_processed(published: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append every message of the processed topic, read as a stream, to a table of typed columns, exactly once."""
    return start_query(decode_processed(published).writeStream.outputMode("append").format("parquet"), run, path)


def decode_processed(published: DataFrame) -> DataFrame:
    """Read published messages back into the 23 fields and the processing timestamp."""
    parsed = F.from_json(F.col("value"), PROCESSED_SCHEMA)
    return published.select(parsed.alias("m")).select("m.*")


def feed_rows(processed: DataFrame, names: DataFrame) -> DataFrame:
    """Live feed rows: track id (or 'Unknown Track'), catalog name and time of day in UTC."""
    utc_wall = F.to_utc_timestamp(F.col("processing_timestamp_utc"), F.current_timezone())
    return (processed.join(names, "track_id", "left")
            .select(F.coalesce("track_id", F.lit("Unknown Track")).alias("track_id"),
                    "track_name",
                    F.date_format(utc_wall, "HH:mm:ss").alias("seen_at")))


def append_feed(processed: DataFrame, catalog: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append the live feed to a table; the catalog lookup is a stream-static join."""
    names = broadcast_if_small(ev.track_name_dimension(catalog).select("track_id", "track_name"))
    rows = feed_rows(processed, names)
    return start_query(rows.writeStream.outputMode("append").format("parquet"), run, path)


def latest_track(processed: DataFrame) -> DataFrame:
    """One row: the most recently received event's track, by processing time then topic position."""
    order = F.struct("processing_timestamp_utc", "ingest_ts", "log_partition", "log_offset")
    chosen = F.max_by(F.struct("track_id", "event_id", "created_at", "processing_timestamp_utc",
                               "log_partition", "log_offset"), order)
    return processed.groupBy().agg(chosen.alias("t"), F.count(F.lit(1)).alias("received")).select("t.*", "received")


def keep_latest(processed: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Maintain the one-row 'now playing' table; its state is one row in the checkpoint."""
    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return start_query(latest_track(processed).writeStream.outputMode("complete").foreachBatch(replace), run)


def archive_rows(processed_or_decoded: DataFrame) -> DataFrame:
    """Decoded rows with an event_id, with event time and its UTC date for partitioning."""
    return (processed_or_decoded.where(F.col("event_id").isNotNull())
            .select("log_partition", "log_offset", "event_id", "user_id", "track_id",
                    event_time("created_at").alias("event_ts"), "ingest_ts")
            .withColumn("event_date", utc_date("event_ts"))
            .select("log_partition", "log_offset", "event_id", "user_id", "track_id", "event_ts",
                    "event_date", "ingest_ts"))


def archive_events(decoded: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append decoded events to a table partitioned by event_date, exactly once per message."""
    rows = archive_rows(decoded)
    return start_query(rows.writeStream.outputMode("append").format("parquet").partitionBy("event_date"), run, path)


def watermarked_hourly(decoded: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly listens per track, final once event time passes the window end by `delay`.

    Resent copies of an event inside the delay are counted once; events later
    than the watermark are dropped.
    """
    events = (decoded.where(F.col("event_id").isNotNull() & F.col("track_id").isNotNull())
              .withColumn("event_ts", event_time("created_at"))
              .where(F.col("event_ts").isNotNull())
              .withWatermark("event_ts", delay)
              .dropDuplicatesWithinWatermark(["event_id"]))
    return (events.groupBy(F.window("event_ts", "1 hour"), "track_id")
            .agg(F.count(F.lit(1)).alias("listens"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "track_id", "listens"))


def run_to_end(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query and wait for it; re-raises the query's failure."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def landed_topic(tables_dir: str, name: str = "listen_messages") -> Topic:
    """Landed message files standing in for the topic (a glob, so one file or a folder both work)."""
    return Topic(name=name, fmt="parquet", path=f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                   spread: bool = True) -> DataFrame:
    """The landed topic as a stream; `spread` hash-spreads decoding over all task slots.

    Jobs whose cost is writing many date partitions rather than decoding read
    it unspread, so each batch writes fewer, larger files.
    """
    from encore.sources.messages import read_message_stream

    return read_message_stream(spark, landed_topic(tables_dir), max_files_per_trigger,
                               spread=spark.sparkContext.defaultParallelism if spread else None)


def _upsert_by_key(batch: DataFrame, path: str, key: list[str], buckets: int) -> None:
    """Replace the rows of `batch`'s keys in a bucketed Parquet table at `path`.

    Rows live in `bucket=<hash of key mod buckets>` folders; only the buckets
    this batch touches are read and rewritten (dynamic partition overwrite).
    Replaying a batch writes the same rows again, so the sink is idempotent.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn("bucket", F.pmod(F.hash(*key), F.lit(buckets)))
    stored = stored_rows(spark, path)
    if stored is not None:
        touched = incoming.select("bucket").distinct()
        kept = (stored.join(touched, "bucket", "left_semi")
                .join(incoming.select(*key), key, "left_anti"))
        incoming = incoming.unionByName(kept.select(*incoming.columns))
    incoming = incoming.transform(materialize)
    (incoming.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def dedupe_stream(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Streaming form of event deduplication: the earliest-landed copy and the copy count per event.

    The aggregate state lives in the query's checkpoint, so a restart keeps
    every event seen so far; in update mode each batch emits the events it changed.
    """
    carried = [f for f in dict.fromkeys(["log_partition", "log_offset", "ingest_ts", *fields]) if f != "event_id"]
    chosen = (decoded.where(F.col("event_id").isNotNull()).groupBy("event_id")
              .agg(F.min_by(F.struct(*carried), F.struct("ingest_ts", "log_partition", "log_offset")).alias("c"),
                   F.count(F.lit(1)).alias("copies")))
    return chosen.select("event_id", *[F.col("c")[f].alias(f) for f in carried], "copies")


def upsert_stream(rows: DataFrame, path: str, key: list[str], run: StreamRun, buckets: int = 16) -> StreamingQuery:
    """Keep a table at `path` equal to the latest value of each key of an update-mode stream."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        _upsert_by_key(batch, path, key, buckets)

    return start_query(rows.writeStream.outputMode("update").foreachBatch(write), run)


def hourly_listens_stream(decoded: DataFrame) -> DataFrame:
    """Listens per (hour, track), each event counted once, updated as windows change.

    Resent copies carry the same text, so keeping the first copy seen is exact.
    """
    events = (decoded.where(F.col("event_id").isNotNull())
              .dropDuplicates(["event_id"])
              .withColumn("event_ts", event_time("created_at"))
              .where(F.col("track_id").isNotNull() & F.col("event_ts").isNotNull()))
    return (events.groupBy(hour_start("event_ts").alias("window_start"), "track_id")
            .agg(F.count(F.lit(1)).alias("listens")))


def trending_genres_stream(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listens per (hour, city, catalog genre), each event counted once, updated as they arrive.

    The genre of a track is its smallest catalog genre; the catalog is a
    static dimension, broadcast after its size is checked. Rank the stored
    counts with `rank_trending_genres`.
    """
    from encore.functions.json import place

    genres = broadcast_if_small(ev.track_genre_dimension(catalog))
    events = (decoded.where(F.col("event_id").isNotNull())
              .dropDuplicates(["event_id"])
              .withColumn("event_ts", event_time("created_at"))
              .withColumn("city", place("place_geojson")["name"])
              .where(F.col("city").isNotNull() & F.col("track_id").isNotNull() & F.col("event_ts").isNotNull()))
    return (events.join(genres, "track_id")
            .groupBy(hour_start("event_ts").alias("window_start"), "city", "genre")
            .agg(F.count(F.lit(1)).alias("listens")))


def rank_trending_genres(counts: DataFrame) -> DataFrame:
    """Number the genres of each (hour, city) by listens, most first, ties by genre."""
    from pyspark.sql import Window

    w = Window.partitionBy("window_start", "city").orderBy(F.col("listens").desc(), F.col("genre"))
    return counts.select("window_start", "city", "genre", "listens").withColumn("rank", F.row_number().over(w))
