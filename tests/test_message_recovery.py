"""Recovery of quarantined messages against plain Python, on landed messages and on made-up faults."""

from __future__ import annotations

import json
import math
import re

from encore.plans import listens, message_recovery
from encore.schemas import EVENT_FIELD_NAMES, MUSIC_DOUBLE_FIELDS
from encore.sources.store import ResultStore

# Made up for the test.
FAULTS = [
    '[{"event_id": 1}]', ' [ {"EVENT_ID": "1", "Music_Energy": "-0.5e1"} ]\n', '{"EVENT_ID": 7, "event_id": 8}', '{"event_id": null, "A": 1}',
    '{"event_id": "1", "music_energy": "NaN"}', '{"Event_id": "1", "music_energy": NaN}', '{"event_id": "1", "music_tempo": " 1"}',
    '{"event_id": "1", "music_tempo": "01"}', '{"event_id": "1", "music_tempo": true}', '{"event_id": "1", "music_tempo": [1]}', '[[{"event_id": 1}]]',
    '[{"event_id": 1}, {"event_id": 2}]', '[{"event_id": 1}', '[]', "", "oops", '{"event_id": "1", "music_tempo": "7", "x": {"event_id": 3}}',
    '[{"event_id": 1}] x', '{"event_id": "1", "music_tempo": "1", "MUSIC_TEMPO": null}', None]


class _Object(list):
    pass


def _recovered(value):
    """(event_id, user_id, track_id, created_at, music_energy) of a repaired message, or None."""
    try:
        found = json.loads(value or "", object_pairs_hook=_Object)
    except ValueError:
        return None
    if type(found) is list and len(found) == 1:
        found = found[0]
    if type(found) is not _Object:
        return None
    fields = [(k.lower(), v) for k, v in found if k.lower() in EVENT_FIELD_NAMES]
    event = dict(fields)
    if len(event) < len(fields) or event.get("event_id") is None:
        return None
    for name in MUSIC_DOUBLE_FIELDS:
        v = event.get(name)
        if isinstance(v, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", v):
            event[name] = float(v)
        elif v is not None and type(v) not in (int, float):
            return None
    energy = event.get("music_energy")
    texts = [None if event.get(k) is None else str(event[k]) for k in ("event_id", "user_id", "track_id", "created_at")]
    return (*texts, "NaN" if energy is not None and math.isnan(energy) else energy)


def _plain(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_made_up_faults(spark):
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(FAULTS)], "log_partition int, log_offset bigint, value string")
    got = message_recovery.repaired_messages(rows).select("log_offset", "event_id", "user_id", "track_id", "created_at", "music_energy")
    expected = {i: r for i, v in enumerate(FAULTS) if (r := _recovered(v)) is not None}
    assert {r[0]: _plain(r)[1:] for r in got.collect()} == expected and len(expected) == 4


def test_recovery_moves_messages_once(spark, sf001, scratch_dir):
    store = ResultStore(f"{scratch_dir}/recovery")
    quarantined = listens.malformed_message_quarantine(spark, sf001, store).collect()
    expected = {(r["log_partition"], r["log_offset"]): e for r in quarantined if (e := _recovered(r["value"])) is not None}
    assert expected
    for _ in range(2):
        got = message_recovery.recover_quarantined_messages(spark, sf001, store).collect()
        assert len(got) == len(expected) and {tuple(r[:2]): _plain(r)[2:] for r in got} == expected
        left = store.read(spark, message_recovery.QUARANTINE_TABLE).collect()
        assert {tuple(r[:2]) for r in left} == {tuple(r[:2]) for r in quarantined} - set(expected)
