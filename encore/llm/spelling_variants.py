"""Words that differ from a much more frequent word by one character, grouped under it.

Two such words share at least two of three pieces that both are cut into, so
words meet by the pieces they share. Within such a block, an index holds one set
of words for every letter at every position, as bits. Going through a word's
letters, whole sets of candidates are followed at once: those without an
error so far, and those with one, which stand level with the word or are shifted
by a position.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import slices
from encore.sources.workspace import materialize

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A form is at least so many times as frequent as its variant.
TIMES = 5
#: Of so many pairs of document and word, one has a slip of the keyboard put in.
SLIPS = 199
#: Distinct words a task counts before it sends them on, and letters of words it compares at once.
GATHERED = 1 << 19
LETTERS = 1 << 22
#: Pairs of a word and 64 candidates that are followed at once.
ASKED = 1 << 19

#: Latin letters by their Latin-1 code, A-Z as a-z; everything else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _words_of(text: str, doc_id: int | None, slips: int) -> Iterator[tuple[bytes, int]]:
    """(word, times) of a text, as Latin-1. `slips` tells how often a word lacks a letter; 0 is never."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    found = text.encode("latin-1", "replace").translate(_LETTERS).split()
    for word, n in Counter([w for w in found if len(w) >= LEAST_LENGTH]).items():
        if slips:
            h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if h % slips == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1:]
                if len(word) < LEAST_LENGTH:
                    continue
        yield word, n


def count_words(docs: DataFrame, slips: int = 0) -> DataFrame:
    """(word, n) of the words of at least six letters that occur five times or more in all texts together.

    Words are runs of Latin letters, with A-Z in lower case. With `slips`, one in
    so many pairs of document and word loses a letter, the same in all of the
    document: a corpus with known errors to measure by. Needs doc_id and text; a
    null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return pa.record_batch([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for word, n in _words_of(text or "", doc_id, slips):
                    found[word] += n
            if len(found) >= GATHERED:
                yield sent()
                found = Counter()
        yield sent()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _blocks(word: Column) -> Column:
    """The blocks of a word: (size, key) for each piece that it may differ in from a word as long, or one letter longer or shorter.

    `size` is the length of the shorter word of a pair. The key is what stands
    before and after the piece. Only equal keys of equal size can meet; that
    different ones get the same hash does no harm.
    """
    length = F.length(word)
    found = []
    for size in (length, length - 1):
        for piece in range(3):
            start, end = F.floor(size * piece / 3).cast("int"), F.floor(size * (piece + 1) / 3).cast("int")
            key = F.xxhash64(F.lit(piece), F.substring(word, F.lit(1), start), F.lit(0),
                             F.substring(word, length - size + end + 1, size - end))
            found.append(F.when(size >= LEAST_LENGTH, F.struct(size.cast("int").alias("size"), key.alias("key"))))
    return F.array_compact(F.array(*found))


def near_pairs(words: np.ndarray, lengths: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all ordered pairs of words within a block that differ by one letter replaced, inserted or deleted.

    `words` holds one word per row as letter codes, filled up with zeros; rows of a
    block stand together, and their words are distinct.
    """
    n, width = words.shape
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    sizes = np.diff(np.append(first, n))
    # Every 64 words of a block share a lane of bits.
    lanes = (sizes + 63) // 64
    lane_of_block = np.cumsum(lanes) - lanes
    own_block = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(n) - first[own_block]
    lane, bit = lane_of_block[own_block] + place // 64, np.uint64(1) << (place % 64).astype(np.uint64)

    letter = np.flatnonzero(words.ravel())
    row, position = letter // width, letter % width
    slot = (lane[row] * (width + 2) + position + 1) * 256 + words.ravel()[letter]
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    starts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
    index, members = slot[starts], np.bitwise_or.reduceat(bit[row[order]], starts)

    everyone, longer = np.zeros(int(lanes.sum()), dtype=np.uint64), np.zeros(int(lanes.sum()), dtype=np.uint64)
    is_longer = lengths > np.minimum.reduceat(lengths, first)[own_block]
    np.bitwise_or.at(everyone, lane, bit)
    np.bitwise_or.at(longer, lane[is_longer], bit[is_longer])

    def follow(asked: np.ndarray, in_lane: np.ndarray) -> np.ndarray:
        """For each pair of a word and a lane of its block, the words of the lane that are near it."""

        def having(codes: np.ndarray, position: int) -> np.ndarray:
            """Words of each lane with the given letter at a position; none where the code is 0."""
            wanted = (in_lane * (width + 2) + position + 1) * 256 + codes
            at = np.minimum(np.searchsorted(index, wanted), len(index) - 1)
            return np.where((index[at] == wanted) & (codes > 0), members[at], np.uint64(0))

        right = everyone[in_lane]
        replaced, ahead, behind = (np.zeros_like(right) for _ in range(3))
        for i in range(int(lengths[asked].max())):
            codes = words[asked, i].astype(np.int64)
            level = having(codes, i)
            going = i < lengths[asked]
            replaced = np.where(going, (replaced & level) | (right & ~level), replaced)
            ahead = np.where(going, (ahead | right) & having(codes, i + 1), ahead)
            behind = np.where(going, (behind & having(codes, i - 1)) | right, behind)
            right = np.where(going, right & level, right)
        long, short = longer[in_lane], everyone[in_lane] & ~longer[in_lane]
        return np.where(is_longer[asked], (replaced & long) | (behind & short), (replaced & short) | ((ahead | right) & long))

    ones, others = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    ends = np.cumsum(lanes[own_block])
    start = 0
    while start < n:
        stop = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + ASKED, side="right")), start + 1)
        times = lanes[own_block[start:stop]]
        asked = np.repeat(np.arange(start, stop), times)
        turn = np.arange(len(asked)) - np.repeat(np.cumsum(times) - times, times)
        near = follow(asked, turn + lane_of_block[own_block[asked]])
        hit = np.flatnonzero(near)
        for b in range(64):
            found = hit[(near[hit] >> np.uint64(b)) & np.uint64(1) == 1]
            ones.append(asked[found])
            others.append(first[own_block[asked[found]]] + turn[found] * 64 + b)
        start = stop
    return np.concatenate(ones), np.concatenate(others)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words of `words` (word, n) that differ by one letter.

    The words are distinct and have at least six letters.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> pa.RecordBatch:
            own = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
            lengths = np.array([len(w) for w in own])
            codes = np.array(own, dtype=f"S{lengths.max()}").view(np.uint8).reshape(len(own), -1)
            one, other = near_pairs(codes, lengths, rows.column("key").to_numpy())
            return pa.record_batch([rows.column("word").take(one).combine_chunks(), rows.column("word").take(other).combine_chunks(),
                                    rows.column("n").take(other).combine_chunks()], ["word", "near", "near_n"])

        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            # Rows come by size, so the last word is about the longest.
            if held.num_rows * (held.column("size")[-1].as_py() + 1) < LETTERS:
                continue
            keys = held.column("key").to_numpy()
            whole = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
            if whole:
                yield pairs(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield pairs(held)

    placed = words.select("word", "n", F.inline(_blocks(F.col("word"))))
    shared = placed.groupBy("size", "key").agg(F.count(F.lit(1)).alias("words")).where("words > 1").select("size", "key")
    return (placed.join(shared, ["size", "key"]).repartition("size", "key").sortWithinPartitions("size", "key")
            .select("size", "key", "word", "n").mapInArrow(compare, "word string, near string, near_n long").distinct())


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word of `words` (word, n) with its more frequent form: word, form, root, n, n_near, form_n.

    `form` is the most frequent word near it (of several, the first in code-point
    order), if it is at least five times as frequent. `root` is where the forms of
    forms lead to, or the word itself.
    """
    words = materialize(words, "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = F.col("best.near_n") >= TIMES * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.near_n")).alias("form_n")), "forms")
    # Each step doubles how far a root has been followed. A form is more frequent than its variant, so none leads back.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if roots.where("further IS NOT NULL").isEmpty():
            break
        roots = roots.select("word", "root")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
