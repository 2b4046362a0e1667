"""Per-user listening sessions and track-to-track transitions, safe against hot users.

A bot user may send a large share of all events, so no step orders all of one
user's events in one task. Events are first cut into (user, time bucket)
slices; sessions and transitions are found inside each slice in parallel,
and only the few slice boundaries are stitched together per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.workspace import ensure_checkpoint_dir, materialize

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 24 * 3600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds))


def _gap_exceeds(later: Column, earlier: Column, gap_seconds: int) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) > F.lit(gap_seconds * 1_000_000)


def sessionize(events: DataFrame, gap_seconds: int = GAP_SECONDS,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sessions per user: a gap above `gap_seconds` starts a new one.

    Input columns: user_id, event_ts, track_id. Output: user_id, session_start,
    session_end, events, tracks (distinct non-null track_id).
    """
    ensure_checkpoint_dir(events.sparkSession)
    e = events.withColumn("bucket", _bucket(F.col("event_ts"), bucket_seconds))
    in_slice = Window.partitionBy("user_id", "bucket").orderBy("event_ts")
    # Segments: runs of events inside one slice with no gap above the limit. The
    # narrow result is written to the shared folder: both the stitching and the final count read
    # it, and recomputing would decode every event twice.
    e = (e.withColumn("prev_ts", F.lag("event_ts").over(in_slice))
         .withColumn("seg_no", F.sum(F.when(F.col("prev_ts").isNull()
                                            | _gap_exceeds(F.col("event_ts"), F.col("prev_ts"), gap_seconds),
                                            1).otherwise(0)).over(
             in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .select("user_id", "bucket", "seg_no", "event_ts", "track_id")
         .transform(materialize))
    segments = e.groupBy("user_id", "bucket", "seg_no").agg(
        F.min("event_ts").alias("seg_start"), F.max("event_ts").alias("seg_end"))
    # Stitch segments across slices; one row per segment, so a user's rows here are few.
    per_user = Window.partitionBy("user_id").orderBy("seg_start")
    segments = (segments.withColumn("prev_end", F.lag("seg_end").over(per_user))
                .withColumn("new_session", F.col("prev_end").isNull()
                            | _gap_exceeds(F.col("seg_start"), F.col("prev_end"), gap_seconds))
                .withColumn("session_no", F.sum(F.col("new_session").cast("int")).over(
                    per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("session_start", F.min("seg_start").over(
                    Window.partitionBy("user_id", "session_no")))
                .select("user_id", "bucket", "seg_no", "session_start"))
    tagged = e.join(segments, ["user_id", "bucket", "seg_no"])
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("track_id").alias("tracks"))


def transitions(events: DataFrame, gap_seconds: int = GAP_SECONDS,
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Consecutive event pairs per user at most `gap_seconds` apart, as (from_track, to_track).

    Events order by (event_ts, event_id). Input: user_id, event_id, event_ts,
    track_id. Output: from_track, to_track, transitions, users.
    """
    ensure_checkpoint_dir(events.sparkSession)
    e = (events.withColumn("bucket", _bucket(F.col("event_ts"), bucket_seconds))
         .select("user_id", "bucket", "event_id", "event_ts", "track_id").transform(materialize))
    in_slice = Window.partitionBy("user_id", "bucket").orderBy("event_ts", "event_id")
    inner = (e.withColumn("prev_ts", F.lag("event_ts").over(in_slice))
             .withColumn("prev_track", F.lag("track_id").over(in_slice))
             .where(F.col("prev_ts").isNotNull()
                    & ~_gap_exceeds(F.col("event_ts"), F.col("prev_ts"), gap_seconds))
             .select("user_id", F.col("prev_track").alias("from_track"),
                     F.col("track_id").alias("to_track")))
    order = F.struct("event_ts", "event_id")
    ends = e.groupBy("user_id", "bucket").agg(
        F.min_by(F.struct("event_ts", "track_id"), order).alias("first"),
        F.max_by(F.struct("event_ts", "track_id"), order).alias("last"))
    per_user = Window.partitionBy("user_id").orderBy("bucket")
    boundary = (ends.withColumn("prev_last", F.lag("last").over(per_user))
                .where(F.col("prev_last").isNotNull()
                       & ~_gap_exceeds(F.col("first.event_ts"), F.col("prev_last.event_ts"), gap_seconds))
                .select("user_id", F.col("prev_last.track_id").alias("from_track"),
                        F.col("first.track_id").alias("to_track")))
    return (inner.unionByName(boundary)
            .groupBy("from_track", "to_track")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("user_id").alias("users")))
