"""Jobs over landed listen messages and the track catalog.

Every job decodes the messages with the fixed event schema; the jobs over
"events" first keep one row per event_id, the earliest-landed copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.json import place
from encore.functions.time import event_time
from encore.operators import events as ev
from encore.operators.joins import broadcast_if_small
from encore.sources.store import ResultStore
from encore.sources.tables import listen_messages, spread_thin_scan, track_catalog
from encore.sources.workspace import default_store_root

MESSAGE_POSITION = ["log_partition", "log_offset", "ingest_ts"]


def decoded_messages(spark: SparkSession, tables_dir: str,
                     fields: Sequence[str] = tuple(ev.EVENT_FIELD_NAMES)) -> DataFrame:
    """Every landed message with its topic position and the wanted decoded fields."""
    messages = spread_thin_scan(listen_messages(spark, tables_dir), ["log_partition", "log_offset"])
    return ev.decode_events(messages, keep=MESSAGE_POSITION, fields=fields)


EVENTS_TABLE_CONF = "spark.encore.eventsTable"


def listen_events(spark: SparkSession, tables_dir: str, fields: Sequence[str]) -> DataFrame:
    """One row per distinct event: the earliest-landed copy's wanted fields, plus copies.

    When `spark.encore.eventsTable` names a table written by `build_event_table`,
    the events are read from it (only the wanted columns); otherwise the
    messages are decoded and deduplicated here.
    """
    wanted = list(dict.fromkeys(["event_id", *fields]))
    table = spark.conf.get(EVENTS_TABLE_CONF, None)
    if table:
        derived = (["event_ts"] if "created_at" in wanted else []) + (["city"] if "place_geojson" in wanted else [])
        base = ["event_id", "log_partition", "log_offset", "ingest_ts"]
        cols = list(dict.fromkeys([*base, *[f for f in wanted if f != "event_id"], "copies", *derived]))
        return spark.read.parquet(table).select(*cols)
    return ev.dedupe_events(decoded_messages(spark, tables_dir, wanted), wanted)


def build_event_table(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Decode and deduplicate every message once into a table partitioned by event date.

    Every event job can then read it (set `spark.encore.eventsTable` to `path`)
    and scan only the columns it needs, instead of parsing the JSON again.
    Events without a readable time go to the `event_date=null` partition.
    """
    from encore.functions.time import utc_date

    fields = list(ev.EVENT_FIELD_NAMES)
    events = ev.dedupe_events(decoded_messages(spark, tables_dir, fields), fields)
    events.withColumn("event_date", utc_date("event_ts")).write.mode("overwrite").partitionBy(
        "event_date").parquet(path)
    return spark.read.parquet(path)


def decode_listen_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message decoded with the fixed event schema, with its topic position."""
    return decoded_messages(spark, tables_dir, [
        "event_id", "user_id", "track_id", "created_at", "place_geojson",
        "music_danceability", "music_energy", "music_mode"])


def dedupe_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest-landed copy's fields, its event time and city, and its
    copy count.
    """
    events = listen_events(spark, tables_dir,
                           ["user_id", "track_id", "artist_id", "created_at", "place_geojson"])
    return events.select("event_id", "log_partition", "log_offset", "user_id", "track_id",
                         "artist_id", "event_ts", "city", "copies")


def track_name_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog name per track id (the smallest) and how many distinct names it has."""
    return ev.track_name_dimension(track_catalog(spark, tables_dir))


def attach_track_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message's track id with its catalog name; duplicate catalog rows never
    multiply messages.
    """
    decoded = decoded_messages(spark, tables_dir, ["track_id"]).drop("ingest_ts")
    named = ev.attach_track_names(decoded, track_catalog(spark, tables_dir))
    return named.select("log_partition", "log_offset", "track_id", "track_name")


def late_events(decoded: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages that landed more than `threshold_seconds` after their event time."""
    ts = event_time("created_at")
    lateness_us = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    return (decoded.withColumn("event_ts", ts)
            .where(F.col("event_ts").isNotNull())
            .withColumn("lateness_us", lateness_us)
            .where(F.col("lateness_us") > F.lit(threshold_seconds * 1_000_000))
            .select("log_partition", "log_offset", "event_id", "event_ts", "ingest_ts",
                    F.floor(F.col("lateness_us") / F.lit(1_000_000)).cast("bigint")
                    .alias("lateness_seconds")))


def late_event_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Messages that landed more than an hour after their event time, with the lateness in seconds."""
    return late_events(decoded_messages(spark, tables_dir, ["event_id", "created_at"]), threshold_seconds)


def located_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose place has a name: city, country code and event time."""
    decoded = decoded_messages(spark, tables_dir, ["event_id", "track_id", "created_at", "place_geojson"])
    p = place("place_geojson")
    return (decoded.withColumn("p", p)
            .where(F.col("p.name").isNotNull() & (F.length("p.name") > 0))
            .select("log_partition", "log_offset", "event_id", "track_id",
                    F.col("p.name").alias("city"), F.col("p.country_code").alias("country_code"),
                    event_time("created_at").alias("event_ts")))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded into an event, with the reason."""
    return (messages.select("log_partition", "log_offset", "value",
                            ev.message_problem("value").alias("reason"))
            .where(F.col("reason").isNotNull()))


def malformed_message_quarantine(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Messages that cannot be decoded into an event, with the reason; kept in their own table."""
    messages = spread_thin_scan(listen_messages(spark, tables_dir), ["log_partition", "log_offset"])
    return write_message_quarantine(spark, messages, store or ResultStore(default_store_root(spark)))


def unknown_tracks(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Track ids that messages name but the catalog lacks: counts and first sighting."""
    known = broadcast_if_small(catalog.select("track_id").distinct())
    return (decoded.where(F.col("track_id").isNotNull())
            .join(known, "track_id", "left_anti")
            .groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("event_id").alias("events"),
                 F.min("ingest_ts").alias("first_seen")))


def unknown_track_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids that messages name but the catalog lacks: messages, events and first sighting."""
    return unknown_tracks(decoded_messages(spark, tables_dir, ["event_id", "track_id"]),
                          track_catalog(spark, tables_dir))


def catalog_conflicts_of(catalog: DataFrame) -> DataFrame:
    """Track ids listed more than once, with counts of rows, names, genres and exact repeats."""
    cols = catalog.columns
    whole_rows = catalog.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (whole_rows.groupBy("track_id")
            .agg(F.sum("n").alias("listings"),
                 F.count_distinct("track_name").alias("names"),
                 F.count_distinct("track_genre").alias("genres"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("listings") > 1)
            .select("track_id", "listings", "names", "genres",
                    (F.col("listings") - F.col("distinct_rows")).alias("exact_repeats")))


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids listed more than once in the catalog: how many listings, names, genres and exact repeats."""
    return catalog_conflicts_of(track_catalog(spark, tables_dir))


def write_message_quarantine(spark: SparkSession, messages: DataFrame, store: ResultStore,
                             name: str = "message_quarantine") -> DataFrame:
    """Store the messages that cannot be decoded in their own table and return that table."""
    store.write(quarantine_messages(messages), name)
    return store.read(spark, name)
