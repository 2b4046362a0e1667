"""Which fingerprints occur more than once in a corpus, and where.

Fingerprints far outnumber documents, so they travel packed: a task sends one
row of numbers to each bucket instead of one row per fingerprint. What a task
already knows to be common it reports at once and sends on as a single
occurrence, so a passage that a third of all documents share weighs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import slices

#: Fingerprints that a task gathers before it sends them on.
GATHERED = 1 << 19
_FOUND = "owner long, shared array<int>, common array<int>"
_COLUMNS = ("keys", "owners", "slots", "counts")
_TYPES = {"keys": "<u8", "owners": "<i8", "slots": "<i4", "counts": "<i4"}

Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def shared_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Keys], sized_by: str, common: int = 2) -> DataFrame:
    """(owner, shared, common): the slots of each owner whose key occurs at least twice, or `common` times.

    `keys_of` gives (owners, slots, keys) of a batch, equally long; an owner is a
    document's id and a slot any number from 0 that the caller knows a key by; a
    key with slot -1 counts but is not reported.
    An owner may come in several rows, and one without a shared key has none.
    Buckets are four times the session's shuffle partitions, so partitions that
    fit into memory make buckets that do. `sized_by` names the text or binary
    column that batches are cut by.
    """
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(owners: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys, kind="stable")
        owners, slots, keys = owners[order], slots[order], keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
        times = np.diff(np.append(first, len(keys)))
        many = np.repeat(times >= common, times)
        lead = np.zeros(len(keys), dtype=bool)
        lead[first] = True
        counts = np.where(many, np.repeat(times, times), 1).astype(np.int32)
        # Bucket, then: sent on (one of many, or every single one), and known already.
        bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
        out = {"bucket": [], **{c: [] for c in _COLUMNS}, "known_owners": [], "known_slots": []}
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        columns = {"keys": keys, "owners": owners, "slots": np.where(many, -1, slots), "counts": counts}
        for b in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[b]:bounds[b + 1]]
            sent, known = own[lead[own] | ~many[own]], own[many[own]]
            out["bucket"].append(int(b))
            for c in _COLUMNS:
                out[c].append(columns[c][sent].astype(_TYPES[c]).tobytes())
            out["known_owners"].append(owners[known].astype("<i8").tobytes())
            out["known_slots"].append(slots[known].astype("<i4").tobytes())
        return pa.record_batch([pa.array(v, pa.int32() if k == "bucket" else pa.binary()) for k, v in out.items()], list(out))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Keys] = []
        for batch in slices(batches, sized_by):
            held.append(keys_of(batch))
            if sum(len(k) for _, _, k in held) >= GATHERED:
                yield packed(*map(np.concatenate, zip(*held, strict=True)))
                held = []
        if held:
            yield packed(*map(np.concatenate, zip(*held, strict=True)))

    def meet(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)

        keys, owners, slots, counts = (column(c, _TYPES[c]) for c in _COLUMNS)
        _, group = np.unique(keys, return_inverse=True)
        times = np.bincount(group, counts)[group] if len(keys) else np.zeros(0)
        shared = (times >= 2) & (slots >= 0)
        known, known_slots = column("known_owners", "<i8"), column("known_slots", "<i4")
        known, known_slots = known[known_slots >= 0], known_slots[known_slots >= 0]
        owners = np.concatenate([owners[shared], known])
        slots = np.concatenate([slots[shared], known_slots])
        often = np.concatenate([times[shared] >= common, np.ones(len(known), dtype=bool)])
        order = np.argsort(owners, kind="stable")
        owners, slots, often = owners[order], slots[order], often[order]
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.zeros(0, dtype=np.int64)
        ends = np.append(first, len(owners)).astype(np.int32)
        marks = np.concatenate([[0], np.cumsum(often)]).astype(np.int32)
        return pa.table({"owner": pa.array(owners[first]),
                         "shared": pa.ListArray.from_arrays(pa.array(ends), pa.array(slots)),
                         "common": pa.ListArray.from_arrays(pa.array(marks[ends]), pa.array(slots[often]))})

    binary = ", ".join(f"{c} binary" for c in (*_COLUMNS, "known_owners", "known_slots"))
    return rows.mapInArrow(gather, f"bucket int, {binary}").groupBy("bucket").applyInArrow(meet, _FOUND)


def slots_of_owners(found: DataFrame) -> DataFrame:
    """One row per owner of what `shared_keys` found."""
    return found.groupBy("owner").agg(F.flatten(F.collect_list("shared")).alias("shared"),
                                      F.flatten(F.collect_list("common")).alias("common"))
