"""Listening events: decode, quarantine, encode, deduplicate and name them.

Messages are JSON objects with up to 23 known keys. Decoding uses the fixed
event schema with `from_json`, so it runs in the JVM on every executor:

- keys are exact and case-sensitive, unknown keys are ignored;
- a text field takes a JSON string as is, a number or boolean as its JSON
  text, and an object or array as compact JSON text;
- a double field takes a JSON number (NaN kept); anything else is null on its own;
- a value that is not one JSON object gives a row of nulls, and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.json import is_json_object, place
from encore.functions.time import event_time
from encore.operators.joins import lookup_join
from encore.schemas import (
    EVENT_FIELD_NAMES,
    EVENT_SCHEMA,
    EVENT_TEXT_SCHEMA,
    MUSIC_DOUBLE_FIELDS,
)

_CORRUPT = "_unreadable"
_CORRUPT_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
_TYPED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(_CORRUPT, T.StringType())])
_TEXT_SCHEMA = T.StructType([*EVENT_TEXT_SCHEMA.fields, T.StructField(_CORRUPT, T.StringType())])


def _text(value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _field(typed: Column, text: Column, name: str) -> Column:
    """One decoded field. The parser also takes quoted NaN and infinities for numbers; here they are null."""
    if name not in MUSIC_DOUBLE_FIELDS:
        return typed[name]
    odd = F.isnan(typed[name]) | (F.abs(typed[name]) == F.lit(float("inf")))
    quoted = text.rlike(rf'(?<!\\)"{name}"\s*:\s*"')
    return F.when(odd, F.when(~quoted, typed[name])).otherwise(typed[name])


def _typed_schema(fields: Sequence[str] | None) -> T.StructType:
    if fields is None:
        return _TYPED_SCHEMA
    wanted = set(fields)
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in wanted]
                        + [T.StructField(_CORRUPT, T.StringType())])


def decoded_struct(value: str | Column = "value", fields: Sequence[str] | None = None) -> Column:
    """The typed event fields of a JSON message, as one struct; null unless it is an object.

    Only the listed fields are converted (all 23 by default); the parser skips
    the others, such as nested place objects a job never reads. A mistyped
    field is null by itself; a truncated document may give the fields before
    the cut, which the check for one whole object turns into null.
    """
    names = list(fields) if fields is not None else EVENT_FIELD_NAMES
    typed = F.from_json(_text(value), _typed_schema(fields), _CORRUPT_OPTIONS)
    checked = F.transform(F.array(typed), lambda t: F.struct(*[_field(t, _text(value), f).alias(f) for f in names]))
    return F.when(is_json_object(value), F.get(checked, F.lit(0)))


def decode_events(messages: DataFrame, value: str = "value", keep: Sequence[str] = (),
                  fields: Sequence[str] = tuple(EVENT_FIELD_NAMES)) -> DataFrame:
    """One row per message: the `keep` columns, then the wanted event fields.

    The JSON is parsed once into a column, and the fields are expanded by a
    generator. The generator keeps later filters on decoded fields (such as
    "event_id is not null") above it, so the optimizer never copies the parse
    into the filter and runs it twice.
    """
    parsed = messages.select(*keep, F.col(value).cast("string").alias("__value"),
                             is_json_object(value).alias("__whole"),
                             F.from_json(F.col(value).cast("string"), _typed_schema(fields),
                                         _CORRUPT_OPTIONS).alias("__typed"))
    row = F.struct(*[F.when(F.col("__whole"), _field(F.col("__typed"), F.col("__value"), f)).alias(f) for f in fields])
    return parsed.select(*keep, F.inline(F.array(row)))


def message_problem(value: str | Column = "value") -> Column:
    """Why a message cannot be decoded into an event, or null when it can.

    `not_object` for anything but one complete JSON object, `no_known_fields`
    for an object without any of the 23 keys, `bad_type` when a music double
    holds something other than a JSON number.
    """
    known = F.array(*[F.lit(f) for f in EVENT_FIELD_NAMES])

    def problem(m: Column) -> Column:
        raw, typed = m["raw"], m["typed"]
        any_raw = reduce(lambda a, b: a | b, [raw[f].isNotNull() for f in EVENT_FIELD_NAMES])
        no_known = F.when(m["keys"].isNotNull(), F.size(F.array_intersect(m["keys"], known)) == 0).otherwise(~any_raw)
        bad_double = reduce(lambda a, b: a | b, [raw[f].isNotNull() & typed[f].isNull() for f in MUSIC_DOUBLE_FIELDS])
        return (F.when(~m["whole"], F.lit("not_object"))
                .when(no_known, F.lit("no_known_fields"))
                .when(bad_double, F.lit("bad_type")))

    # As the item of an array, the parsed message is named once instead of standing in every condition.
    parsed = F.struct(F.from_json(_text(value), _TEXT_SCHEMA, _CORRUPT_OPTIONS).alias("raw"),
                      decoded_struct(value, MUSIC_DOUBLE_FIELDS).alias("typed"),
                      F.json_object_keys(_text(value)).alias("keys"), is_json_object(value).alias("whole"))
    return F.get(F.transform(F.array(parsed), problem), F.lit(0))


def encode_events(df: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELD_NAMES),
                  keep: Sequence[str] = ()) -> DataFrame:
    """Pack the fields into one JSON `value` per row, leaving out null fields."""
    return df.select(*keep, F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"))


def nan_to_null(df: DataFrame, fields: Sequence[str] = tuple(MUSIC_DOUBLE_FIELDS)) -> DataFrame:
    """Replace NaN doubles by null, so a message built from the row leaves them out."""
    return df.withColumns({f: F.when(~F.isnan(f), F.col(f)) for f in fields if f in df.columns})


def stamp_processing_time(df: DataFrame, clock: Column | None = None,
                          name: str = "processing_timestamp_utc") -> DataFrame:
    """Add the processing time, one value per micro-batch (or a fixed clock in tests)."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def dedupe_events(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per distinct event_id with the fields of its earliest-landed copy.

    The copy with the smallest (ingest_ts, log_partition, log_offset) wins;
    `copies` counts every message of the event. `min_by` aggregates map-side
    first, so resent events cost one partial row per task before the shuffle.
    Adds `event_ts` (created_at read in UTC) and `city` (the place's name)
    when `created_at` or `place_geojson` are among the fields.
    """
    carried = [f for f in dict.fromkeys(["log_partition", "log_offset", "ingest_ts", *fields])
               if f != "event_id"]
    chosen = (decoded.where(F.col("event_id").isNotNull())
              .groupBy("event_id")
              .agg(F.min_by(F.struct(*carried),
                            F.struct("ingest_ts", "log_partition", "log_offset")).alias("c"),
                   F.count(F.lit(1)).alias("copies")))
    out = chosen.select("event_id", *[F.col("c")[f].alias(f) for f in carried], "copies")
    if "created_at" in carried:
        out = out.withColumn("event_ts", event_time("created_at"))
    if "place_geojson" in carried:
        out = out.withColumn("city", place("place_geojson")["name"])
    return out


def track_name_dimension(catalog: DataFrame) -> DataFrame:
    """One row per track_id: its smallest non-null name and how many distinct names it has."""
    return (catalog.where(F.col("track_name").isNotNull())
            .groupBy("track_id")
            .agg(F.min("track_name").alias("track_name"),
                 F.count_distinct("track_name").alias("name_count")))


def track_genre_dimension(catalog: DataFrame) -> DataFrame:
    """One row per track_id with its smallest genre (binary order)."""
    return catalog.groupBy("track_id").agg(F.min("track_genre").alias("genre"))


def attach_track_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left lookup of each event's catalog name by exact track_id; never multiplies events."""
    names = track_name_dimension(catalog).select("track_id", "track_name")
    return lookup_join(events, names, "track_id", "left")
