"""Repair of quarantined listen messages whose fault is only one of form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.json import is_json_object
from encore.plans.listens import malformed_message_quarantine
from encore.schemas import EVENT_FIELD_NAMES, MUSIC_DOUBLE_FIELDS
from encore.sources.store import ResultStore, stored_rows
from encore.sources.workspace import default_store_root, discard, materialize

QUARANTINE_TABLE = "message_quarantine"
RECOVERED_TABLE = "recovered_messages"
POSITION = ["log_partition", "log_offset"]

_LONE_ITEM = r"(?s)\A[\x20\t\r\n]*\[(.*)\][\x20\t\r\n]*\z"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
#: How a bare NaN looks among an object's members read as texts; a quoted one has no quotes there.
_BARE_NAN = '"NaN"'


def repaired_members(value: str | Column = "value") -> Column:
    """The event fields of a message after repair, as a list of (key, value) with text values; null if it is beyond repair.

    The only object of an array stands for the array, and a field's key may be
    in any case. No field may occur twice, the event id must be there, and every
    audio feature must be a number, also one written as a text, or NaN.
    """
    text = F.col(value) if isinstance(value, str) else value
    lone = F.when(text.rlike(_LONE_ITEM), F.regexp_extract(text, _LONE_ITEM, 1)).otherwise(text)
    members = F.map_entries(F.from_json(F.when(is_json_object(lone), lone), "map<string,string>"))
    known = F.filter(F.transform(members, lambda m: F.struct(F.lower(m["key"]).alias("key"), m["value"].alias("value"))),
                     lambda m: m["key"].isin(EVENT_FIELD_NAMES))

    def sound(fields: Column) -> Column:
        keys = F.transform(fields, lambda m: m["key"])
        number = lambda m: m["value"].isNull() | m["value"].rlike(_JSON_NUMBER) | (m["value"] == _BARE_NAN)
        return ((F.size(F.array_distinct(keys)) == F.size(keys))
                & F.exists(fields, lambda m: (m["key"] == "event_id") & m["value"].isNotNull())
                & F.forall(fields, lambda m: ~m["key"].isin(MUSIC_DOUBLE_FIELDS) | number(m)))

    return F.get(F.filter(F.array(known), sound), F.lit(0))


def repaired_messages(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined message that can be repaired: its topic position and the decoded event fields."""
    fields = F.map_from_entries("_members")
    columns = [F.replace(fields[f], F.lit('"'), F.lit("")).try_cast("double").alias(f) if f in MUSIC_DOUBLE_FIELDS else fields[f].alias(f)
               for f in EVENT_FIELD_NAMES]
    return (quarantined.withColumn("_members", repaired_members("value")).where(F.col("_members").isNotNull())
            .select(*POSITION, *columns))


def recover_messages(spark: SparkSession, store: ResultStore) -> DataFrame:
    """Move what can be repaired from the stored quarantine to the table of recovered messages, and return that table.

    Recovered messages are stored before the quarantine is replaced by the rest,
    and none is stored again, so a run that broke off can simply be repeated.
    """
    quarantined = materialize(store.read(spark, QUARANTINE_TABLE), "quarantine")
    repaired = repaired_messages(quarantined)
    stored = stored_rows(spark, store.path(RECOVERED_TABLE))
    store.write(repaired if stored is None else repaired.join(stored, POSITION, "left_anti"), RECOVERED_TABLE, mode="append")
    store.write(quarantined.where(repaired_members("value").isNull()), QUARANTINE_TABLE)
    discard(quarantined)
    return store.read(spark, RECOVERED_TABLE)


def recover_quarantined_messages(spark: SparkSession, tables_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Quarantine the topic's unreadable messages, then recover those whose fault is one of form."""
    store = store or ResultStore(default_store_root(spark))
    malformed_message_quarantine(spark, tables_dir, store)
    return recover_messages(spark, store).select(*POSITION, "event_id", "user_id", "track_id", "created_at", "music_energy")
