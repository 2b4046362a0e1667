"""Cutting out passages that occur more than once anywhere in a corpus.

Texts are parsed into phrases: a phrase ends where a rolling hash of eight bytes
is the smallest around, so equal text is parsed equally wherever it stands.
Phrases let whole runs of windows be settled at once; what a window's suffix
order would tell, namely which windows of the wanted length begin alike, is read
from fingerprints of exactly that length:

1. All windows that start in one phrase have a middle part in common. If that
   occurs only once, none of them repeats. This settles most of the corpus.
2. If all the text that these windows cover occurs twice, each of them repeats.
3. What is left, the edges of passages, is compared window by window. Of many
   copies settled in step 2 only one takes part, for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared_keys import shared_keys, slots_of_owners
from encore.llm.texts import prefix_fingerprints, range_fingerprints, slices, text_bytes
from encore.sources.workspace import materialize

#: Bytes of a repeated passage at least.
LENGTH = 400
#: A phrase ends where the hash of the next eight bytes is the smallest so many bytes to either side.
AROUND = 24
HASHED = 8
#: Windows that find no phrase end within so many bytes are compared one by one.
LONGEST = 140


def _smallest_around(values: np.ndarray) -> np.ndarray:
    """The minimum of every value and the AROUND ones on either side, by running minima of blocks."""
    width, n = 2 * AROUND + 1, len(values)
    padded = np.full(-(-(n + 2 * AROUND) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[AROUND:AROUND + n] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


@dataclass
class Parse:
    """Phrases of some texts: the first and last window that belongs to each, and windows that belong to none."""

    sums: np.ndarray
    offsets: np.ndarray
    text_no: np.ndarray
    phrase: np.ndarray  # where the phrase ends in its text
    first: np.ndarray
    last: np.ndarray
    loose: np.ndarray

    def end(self) -> np.ndarray:
        return self.offsets[self.text_no + 1]


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its stop, and the range that each belongs to."""
    sizes = np.maximum(stops - starts, 0)
    owner = np.repeat(np.arange(len(starts)), sizes)
    return starts[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner


def parse(texts: pa.Array) -> Parse:
    data, offsets = text_bytes(texts)
    sums = prefix_fingerprints(data)
    at = np.arange(max(len(data) - HASHED, 0))
    hashes = range_fingerprints(sums, at, at + HASHED)
    ends = np.flatnonzero(hashes <= _smallest_around(hashes)) if len(at) else at
    # A last phrase end far behind each text collects the windows after its true last one.
    far = offsets[1:] + LENGTH + AROUND
    owner = np.concatenate([np.searchsorted(offsets, ends, side="right") - 1, np.arange(len(texts))])
    ends = np.concatenate([ends, far])
    order = np.lexsort((ends, owner))
    ends, owner = ends[order], owner[order]
    start, stop = offsets[owner], offsets[owner + 1] - LENGTH + 1
    follows = np.append(False, owner[1:] == owner[:-1])
    free = np.where(follows, np.append(0, ends[:-1]) - AROUND + 1, start)
    free = np.maximum(free, start)
    first = np.maximum(free, ends - AROUND - LONGEST + 1)
    loose, _ = _ranges(free, np.minimum(first, stop))
    real = (first < stop) & (first <= ends - AROUND) & (ends < offsets[owner + 1])
    return Parse(sums, offsets, owner[real], (ends - start)[real], first[real], (ends - AROUND)[real], loose)


def _middles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of what all windows of a phrase share. Texts with loose windows are reported in any case."""
    p, ids = parse(batch.column("text")), batch.column("doc_id").to_numpy()
    loose = np.unique(np.searchsorted(p.offsets, p.loose, side="right") - 1).repeat(2)
    return (np.concatenate([ids[p.text_no], ids[loose]]),
            np.concatenate([p.phrase, np.full(len(loose), 2**31 - 1)]).astype(np.int32),
            np.concatenate([range_fingerprints(p.sums, p.last, p.last + LENGTH + 1 - LONGEST), np.zeros(len(loose), dtype=np.uint64)]))


def _chosen(p: Parse, slots: pa.Array) -> np.ndarray:
    """Which phrases are among the listed ones of their text."""
    lists = [np.asarray(s or [], dtype=np.int64) for s in slots.to_pylist()]
    listed = np.concatenate([*(x + (i << 32) for i, x in enumerate(lists)), np.zeros(0, dtype=np.int64)])
    return np.isin(p.phrase + (p.text_no.astype(np.int64) << 32), listed)


def _covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cover, doc_id, phrase): fingerprints of all text that the windows of a phrase cover."""
    for batch in slices(batches):
        p = parse(batch.column("text"))
        own = _chosen(p, batch.column("shared"))
        until = np.minimum(p.last + LENGTH, p.end())[own]
        covers = range_fingerprints(p.sums, p.first[own], until)
        yield pa.record_batch([pa.array(covers.view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[p.text_no[own]]),
                               pa.array(p.phrase[own].astype(np.int32))], ["cover", "doc_id", "phrase"])


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of open phrases, the slot telling where it starts, and of those that stand for settled copies."""
    p, ids = parse(batch.column("text")), batch.column("doc_id").to_numpy()
    columns = []
    for name in ("open", "leading"):
        own = _chosen(p, batch.column(name))
        starts, owner = _ranges(p.first[own], np.minimum(p.last + 1, p.end() - LENGTH + 1)[own])
        text_no = p.text_no[own][owner]
        columns.append((ids[text_no], starts - p.offsets[text_no] if name == "open" else np.full(len(starts), -1), starts))
    text_no = np.searchsorted(p.offsets, p.loose, side="right") - 1
    columns.append((ids[text_no], p.loose - p.offsets[text_no], p.loose))
    owners, slots, starts = (np.concatenate(c) for c in zip(*columns, strict=True))
    return owners, slots.astype(np.int32), range_fingerprints(p.sums, starts, starts + LENGTH)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text")
        data, offsets = text_bytes(texts)
        p = parse(texts)
        own = _chosen(p, batch.column("settled"))
        edges = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(edges, p.first[own], 1)
        np.add.at(edges, np.minimum(p.last + LENGTH, p.end())[own], -1)
        for i, starts in enumerate(batch.column("windows").to_pylist()):
            at = np.asarray(starts or [], dtype=np.int64) + offsets[i]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            spans.append([{"start": int(s), "end": int(e)} for s, e in turns.reshape(-1, 2)])
            kept.append(data[a:b][~gone[a:b]].tobytes())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                              ["doc_id", "spans", "kept"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, kept) of documents that hold text repeated anywhere, in themselves included.

    A byte is cut when it lies in 400 bytes that also start elsewhere; overlapping
    occurrences count, and texts are judged as they came. `spans` are the cut runs
    of bytes, `kept` the remaining bytes in a row; a cut may part the bytes of one
    character. Documents that may hold a repeat but don't can appear with no span.
    Needs doc_id, unique, and text; null is empty.
    """
    docs = docs.select("doc_id", "text")
    likely = slots_of_owners(shared_keys(docs, _middles, "text")).select(F.col("owner").alias("doc_id"), "shared")
    likely = materialize(docs.join(likely, "doc_id"), "likely_repeats")
    covers = materialize(likely.mapInArrow(_covers, "cover long, doc_id long, phrase int"), "phrase_covers")
    leaders = (covers.groupBy("cover").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "phrase")).alias("leader"))
               .where("times > 1"))
    state = covers.join(leaders, "cover", "left")
    leads = F.struct("doc_id", "phrase") == F.col("leader")
    state = materialize(state.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("times").isNull(), F.col("phrase"))).alias("open"),
        F.collect_list(F.when(leads, F.col("phrase"))).alias("leading"),
        F.collect_list(F.when(F.col("times").isNotNull(), F.col("phrase"))).alias("settled")), "phrase_states")
    judged = likely.drop("shared").join(state, "doc_id", "left")
    windows = slots_of_owners(shared_keys(judged, _windows, "text")).select(
        F.col("owner").alias("doc_id"), F.col("shared").alias("windows"))
    found = state.select("doc_id", "settled").join(materialize(windows, "repeated_windows"), "doc_id", "full").where(
        "size(settled) > 0 or size(windows) > 0")
    return likely.drop("shared").join(found, "doc_id").mapInArrow(
        _cut, "doc_id long, spans array<struct<start:long,end:long>>, kept binary")
