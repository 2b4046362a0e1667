"""An interpolated Kneser-Ney model of word pairs, with the modified discounts, counted over a whole corpus.

Words and pairs of words are counted in Spark, in buckets of their 64-bit
hashes. Each bucket becomes one file of sorted hashes and counts in the cluster's
shared folder. Tasks that score texts map these files into memory, one at a time,
and look up the sorted hashes of many texts at once, so they hold no more than
one file, whatever the size of the model.

A text is its words and one end. The end of a text is also what stands before
the first word of a text, so every word has a predecessor that was counted.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import mix, slices, word_fingerprints
from encore.sources.workspace import fresh_dir, materialize

#: Words that a task takes together, to count or to score them.
GATHERED = 1 << 21
_END = np.uint64(1)
#: The id of words that the corpus lacks.
_UNKNOWN = 0xFFFFFFFF


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds the shared folder, and the folder's path there."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _store_file(folder: str, name: str, columns: dict[str, np.ndarray]) -> None:
    """One Arrow file in the shared folder. A task that runs again puts the same file in its place."""
    system, root = _place(folder)
    table = pa.table(columns)
    system.create_dir(root, recursive=True)
    draft = f"{root}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    system.move(draft, f"{root}/{name}")


def _store_missing(folder: str, kind: str, buckets: int, columns: list[str]) -> None:
    """Empty files for the buckets that nothing fell into."""
    system, root = _place(folder)
    for b in range(buckets):
        if system.get_file_info(f"{root}/{kind}-{b}").type == fs.FileType.NotFound:
            _store_file(folder, f"{kind}-{b}", {c: np.zeros(0, dtype=np.uint64) for c in columns})


@contextmanager
def _mapped(folder: str, name: str) -> Iterator[dict[str, np.ndarray]]:
    """The columns of a stored file, mapped into memory. A file in a remote store is copied to this machine first."""
    system, root = _place(folder)
    path, copy = f"{root}/{name}", None
    if not isinstance(system, fs.LocalFileSystem):
        copy = tempfile.NamedTemporaryFile(prefix="ngrams-")
        fs.copy_files(path, copy.name, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        path = copy.name
    try:
        with pa.memory_map(path) as source:
            table = pa.ipc.open_file(source).read_all()
            yield {c: table.column(c).chunk(0).to_numpy() if table.num_rows else np.zeros(0, dtype=np.uint64) for c in table.column_names}
    finally:
        if copy is not None:
            copy.close()


@dataclass(frozen=True)
class NgramModel:
    """Where the counts lie, and the few numbers that scoring needs besides them."""

    folder: str
    buckets: int
    starts: np.ndarray
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: What the discounts take off all words together.
    spare: float


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are spans of hashes, so that sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    A corpus too small or too even for the estimate has 0.5, 1 and 1.5.
    """
    one, two, three, four = (float(n) for n in of_counts)
    usual = np.array([0.0, 0.5, 1.0, 1.5])
    if not (one and two and three):
        return usual
    y = one / (one + 2 * two)
    found = np.array([0.0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
    return found if (found[1:] > 0).all() and (found <= [0, 1, 2, 3]).all() else usual


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text, and how many there are per text. A-Z count as a-z; null is empty."""
    found, text_no = word_fingerprints(texts)
    per_text = np.bincount(text_no, minlength=len(texts)) + 1
    tokens = np.full(len(found) + len(texts), _END, dtype=np.uint64)
    tokens[np.arange(len(found)) + text_no] = found
    return tokens, per_text


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows without their text, the tokens of those texts and their number per text."""
    rows, tokens, per_text = [], [], []
    for batch in slices(batches):
        own, sizes = _tokens(batch.column("text"))
        rows.append(batch.drop_columns(["text"]))
        tokens.append(own)
        per_text.append(sizes)
        if sum(map(len, tokens)) >= GATHERED:
            yield pa.Table.from_batches(rows), np.concatenate(tokens), np.concatenate(per_text)
            rows, tokens, per_text = [], [], []
    if rows:
        yield pa.Table.from_batches(rows), np.concatenate(tokens), np.concatenate(per_text)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _packed(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row of numbers per bucket; `bucket` is in order."""
    found, first = np.unique(bucket, return_index=True)
    cuts = list(zip(first, np.append(first[1:], len(bucket)), strict=True))
    return pa.record_batch([pa.array(found.astype(np.int32)), *(pa.array([c[a:b].tobytes() for a, b in cuts], pa.binary()) for c in columns.values())],
                           ["bucket", *columns])


def _unpacked(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def _look_up(folder: str, kind: str, buckets: int, keys: np.ndarray, columns: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Places in their bucket's file of sorted distinct `keys`, -1 for those not there, and the values found; 0 for none."""
    places, out = np.full(len(keys), -1, dtype=np.int64), {c: np.zeros(len(keys), dtype=np.int64) for c in columns}
    own = bucket_of(keys, buckets)
    for b in np.unique(own).tolist():
        start, stop = np.searchsorted(own, [b, b + 1])
        with _mapped(folder, f"{kind}-{b}") as stored:
            if not len(stored["keys"]):
                continue
            at = np.minimum(np.searchsorted(stored["keys"], keys[start:stop]), len(stored["keys"]) - 1)
            there = stored["keys"][at] == keys[start:stop]
            places[start:stop][there] = at[there]
            for c in columns:
                out[c][start:stop][there] = stored[c][at[there]]
    return places, out


def _pairs(tokens: np.ndarray, ids: np.ndarray, end: int) -> np.ndarray:
    """A reversible hash of each word's id with that of its predecessor."""
    before = np.append(np.uint64(end), ids[:-1])
    return mix((before << np.uint64(32)) | ids)


_INVERSE = [np.uint64(pow(f, -1, 2**64)) for f in (0x94D049BB133111EB, 0xBF58476D1CE4E5B9)]


def unmix(x: np.ndarray) -> np.ndarray:
    """Undo `mix`."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * _INVERSE[0]
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * _INVERSE[1]
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _count_in_buckets(rows: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], buckets: int) -> DataFrame:
    """(bucket, keys, counts) of all texts: hashes, each counted within the words that a task takes together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _gathered(batches):
            keys, counts = _summed(keys_of(tokens))
            yield _packed(bucket_of(keys, buckets), keys=keys, counts=counts.astype("<u4"))

    return rows.select("text").mapInArrow(count, "bucket int, keys binary, counts binary")


def train(docs: DataFrame) -> NgramModel:
    """Count the words and word pairs of all `docs` (text) and estimate the discounts."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "ngram_model")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = _summed(_unpacked(table, "keys", "<u8"), _unpacked(table, "counts", "<u4").astype(np.int64))
        bucket = table.column("bucket")[0].as_py()
        _store_file(folder, f"words-{bucket}", {"keys": keys, "count": counts})
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "size": [len(keys)], "tokens": [int(counts.sum())]})

    counted = _count_in_buckets(docs, lambda tokens: tokens, buckets).groupBy("bucket").applyInArrow(store_words, "bucket int, size long, tokens long")
    found = materialize(counted, "word_counts").collect()  # a row per bucket
    sizes = np.zeros(buckets, dtype=np.int64)
    for row in found:
        sizes[row["bucket"]] = row["size"]
    _store_missing(folder, "words", buckets, ["keys", "count"])
    starts = np.append(0, np.cumsum(sizes))
    if starts[-1] >= _UNKNOWN:
        raise OverflowError("pairs of words are numbered for fewer than 2^32 distinct words")

    def pairs_of(tokens: np.ndarray) -> np.ndarray:
        ids, end = _ids(folder, buckets, starts, tokens)
        return _pairs(tokens, ids, end)

    def store_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _summed(_unpacked(table, "keys", "<u8"), _unpacked(table, "counts", "<u4").astype(np.int64))
        _store_file(folder, f"pairs-{table.column('bucket')[0].as_py()}", {"keys": keys, "count": np.minimum(counts, 2**32 - 1).astype(np.uint32)})
        pair = unmix(keys)
        # Per word: how many words follow it once, twice or more often (1 to 3), and how many it follows (0).
        ids = np.concatenate([pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)]).astype(np.int64)
        kinds = np.concatenate([np.minimum(counts, 3), np.zeros(len(keys), dtype=np.int64)])
        facts, times = _summed(4 * ids + kinds)
        bucket = np.searchsorted(starts, facts // 4, side="right") - 1
        rows = _packed(bucket, facts=(facts - 4 * starts[bucket]).astype("<u4"), times=times.astype("<u4"))
        none = [0] * (rows.num_rows - 1)
        return pa.table({**dict(zip(rows.schema.names, rows.columns, strict=True)), "pairs": [len(keys), *none],
                         "of_pairs": pa.array([_of_counts(counts), *[[0] * 4] * len(none)], pa.list_(pa.int64()))})

    def store_facts(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        facts, times = _summed(_unpacked(table, "facts", "<u4").astype(np.int64), _unpacked(table, "times", "<u4").astype(np.int64))
        dense = np.zeros(4 * sizes[bucket], dtype=np.int64)
        dense[facts] = times
        follows, once, twice, often = dense.reshape(-1, 4).T
        with _mapped(folder, f"words-{bucket}") as stored:
            _store_file(folder, f"model-{bucket}", {"keys": stored["keys"], "count": stored["count"], "follows": follows.copy(),
                                                    "once": once.copy(), "twice": twice.copy(), "often": often.copy()})
        of_pairs = np.array(table.column("of_pairs").to_pylist()).sum(axis=0).tolist()
        return pa.table({"pairs": [sum(table.column("pairs").to_pylist())], "of_pairs": pa.array([of_pairs], pa.list_(pa.int64())),
                         "of_words": pa.array([_of_counts(follows)], pa.list_(pa.int64()))})

    facts = (_count_in_buckets(docs, pairs_of, buckets).groupBy("bucket")
             .applyInArrow(store_pairs, "bucket int, facts binary, times binary, pairs long, of_pairs array<long>").groupBy("bucket")
             .applyInArrow(store_facts, "pairs long, of_pairs array<long>, of_words array<long>"))
    rows = materialize(facts, "ngram_totals").collect()  # a row per bucket
    for kind, columns in (("pairs", ["keys", "count"]), ("model", ["keys", "count", "follows", "once", "twice", "often"])):
        _store_missing(folder, kind, buckets, columns)
    of_pairs = np.array([r["of_pairs"] for r in rows] or [[0] * 4]).sum(axis=0)
    of_words = np.array([r["of_words"] for r in rows] or [[0] * 4]).sum(axis=0)
    taken = discounts(of_words)
    spare = taken[1] * of_words[0] + taken[2] * of_words[1] + taken[3] * (starts[-1] - of_words[0] - of_words[1])
    return NgramModel(folder, buckets, starts, sum(r["tokens"] for r in found), int(starts[-1]), sum(r["pairs"] for r in rows),
                      discounts(of_pairs), taken, float(spare) if rows else 1.0)


def _ids(folder: str, buckets: int, starts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, int]:
    """The number of each token among all words of the corpus, in order of their hashes, and that of the end."""
    distinct, where = np.unique(np.append(tokens, _END), return_inverse=True)
    places, _ = _look_up(folder, "words", buckets, distinct, [])
    ids = (places + starts[bucket_of(distinct, buckets).astype(np.int64)]).astype(np.uint64)[where]
    return ids[:-1], int(ids[-1])


def score_texts(docs: DataFrame, model: NgramModel, *keep: str | Column) -> DataFrame:
    """The `keep` columns with n_tokens, n_known, base_score and score of every text of `docs`.

    `score` is the log10 probability of the whole text, its end included.
    `base_score` is that of its tokens one by one, with a tenth added to every
    count. Unknown words share the probability of one more word. A null text is
    empty. Rows that repeat a document are scored one by one.
    """
    rows = docs.select(*keep, "text")
    kept = rows.drop("text")
    pair_taken, word_taken = model.pair_discounts, model.word_discounts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, tokens, per_text in _gathered(batches):
            distinct, where = np.unique(np.append(tokens, _END), return_inverse=True)
            place, facts = _look_up(model.folder, "model", model.buckets, distinct, ["count", "follows", "once", "twice", "often"])
            count = facts["count"].astype(np.float64)
            # How likely a word follows some word not seen before it.
            follows = facts["follows"]
            new = (follows - word_taken[np.minimum(follows, 3)] + model.spare / (model.vocabulary + 1)) / max(model.pairs, 1)
            # What the discounts of its pairs leave to words not seen after this one.
            left = pair_taken[1] * facts["once"] + pair_taken[2] * facts["twice"] + pair_taken[3] * facts["often"]
            left = np.where(count > 0, left / np.maximum(count, 1), 1.0)
            word = where[:-1]
            before = np.append(where[-1], word[:-1])
            ids = np.where(place >= 0, place + model.starts[bucket_of(distinct, model.buckets).astype(np.int64)], _UNKNOWN).astype(np.uint64)
            keys = _pairs(tokens, ids[word], int(ids[where[-1]]))
            pairs, at = np.unique(keys, return_inverse=True)
            times = _look_up(model.folder, "pairs", model.buckets, pairs, ["count"])[1]["count"][at]
            seen = (times - pair_taken[np.minimum(times, 3)]) / np.maximum(count[before], 1)
            likely = np.log10(seen + left[before] * new[word])
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))[word]
            first = np.cumsum(per_text) - per_text
            yield from own.append_column("n_tokens", pa.array(per_text.astype(np.int64))).append_column(
                "n_known", pa.array(np.add.reduceat((count[word] > 0).astype(np.int64), first))).append_column(
                "base_score", pa.array(np.add.reduceat(base, first))).append_column(
                "score", pa.array(np.add.reduceat(likely, first))).combine_chunks().to_batches()

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.mapInArrow(score, f"{types}, n_tokens long, n_known long, base_score double, score double")
