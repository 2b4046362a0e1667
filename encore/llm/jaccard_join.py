"""Near-duplicate documents: all pairs whose sets of word shingles are at least 75 % alike, as groups.

Shingles are ordered by fingerprint. Two sets that are alike must share several
of their first shingles (the prefix), however the rest differs. The longer the
prefix, the more shingles must be shared, and this does the work:

1. Documents that share too few prefix shingles with all others are done.
2. Equal sets count once from here on.
3. From here on, common shingles, of passages that many documents quote, come
   last in the order, so few prefixes hold any. A rare prefix shingle is a
   signature by itself; common ones are signatures only two by two. A set of
   which less than 3/4 occurs elsewhere is done.
4. Sets with a common signature are compared: first each with one leading set,
   which joins groups of many copies without comparing all their pairs, then
   all pairs that still lie in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared_keys import shared_keys, slots_of_owners
from encore.llm.texts import mix, shingle_sets, slices
from encore.operators.graph import connected_components
from encore.sources.workspace import discard, materialize

#: A shingle is common when so many different sets have it.
COMMON = 48
#: Bits of a set's sketch; a bit is set when some shingle falls on it.
SKETCH = 512
#: So many common signatures of a group are marked in one number; the sign bit stays free.
MARKS = 63
#: Sets of n and m shingles can be alike.
FITS = "4 * least(n, m) >= 3 * greatest(n, m)"


def prefix_size(n: int) -> int:
    """So many first shingles hold at least `1 + n // 12` that any set alike has too."""
    return n - (3 * n + 3) // 4 + 1 + n // 12


def least_shared(n: int) -> int:
    """Prefix shingles that a set of n shares with any set alike, which may have as few as 3/4 n."""
    return 1 + (3 * n + 3) // 4 // 12


def _document_prefixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix shingles of whole texts; the slot tells how many must be shared."""
    whole = shingle_sets(batch.column("text"))
    sets = [s[:prefix_size(len(s))] if len(s) else s for s in whole]
    sizes = [len(s) for s in sets]
    need = np.array([least_shared(len(s)) for s in whole], dtype=np.int32)
    return (np.repeat(batch.column("doc_id").to_numpy(), sizes), np.repeat(need, sizes),
            np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]))


def _stored_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s, dtype="<u8") for s in batch.column("shingles").to_pylist()]


def _set_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of stored sets; the slot is a shingle's place in its set."""
    sets = _stored_sets(batch)
    sizes = [len(s) for s in sets]
    return (np.repeat(batch.column("set_id").to_numpy(), sizes),
            np.concatenate([*(np.arange(n, dtype=np.int32) for n in sizes), np.zeros(0, dtype=np.int32)]),
            np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]))


def signatures(shingles: np.ndarray, shared: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Rare shared prefix shingles, fingerprints of pairs of common ones, and how many common ones the prefix holds.

    Two sets alike share at least m = `least_shared` prefix shingles. A prefix
    with fewer common ones therefore shares a rare one with every set alike and
    needs no pairs. Otherwise, when m common ones are dealt into fewer than m
    classes by fingerprint, two of them meet in one class, so only pairs within a
    class are needed. The number of classes is the power of two below m and the
    next one, as the other set's may be one step higher. With m = 1 a single
    common shingle is a signature too, and all pairs are one class: sets one step
    higher sign common shingles in pairs only.
    """
    kind = np.zeros(len(shingles), dtype=np.int8)
    kind[shared], kind[common] = 1, 2
    prefix = np.argsort(kind == 2, kind="stable")[:prefix_size(len(shingles))]
    rare, often = shingles[prefix[kind[prefix] == 1]], shingles[prefix[kind[prefix] == 2]]
    most = least_shared(len(shingles)) - 1
    if len(often) <= most:
        return rare, often[:0], len(often)
    found = [often[:0] if most else often]
    for step in range(max(most.bit_length() - 1, 0), most.bit_length() + 1):
        classes = 1 << step
        part = mix(often) % np.uint64(classes)
        order = np.argsort(part, kind="stable")
        members, part = often[order], part[order]
        for gap in range(1, len(members)):
            same = part[gap:] == part[:-gap]
            if not same.any():
                break
            found.append(mix(mix(members[:-gap][same]) + members[gap:][same] + np.uint64(classes)))
    return rare, np.unique(np.concatenate(found)), len(often)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Eight numbers whose bits tell where the set's shingles fall."""
    bits = np.zeros(SKETCH, dtype=bool)
    bits[(shingles >> np.uint64(11)) % np.uint64(SKETCH)] = True
    return np.packbits(bits).view(np.int64)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = shingle_sets(batch.column("text"))
        sets = [s.astype("<u8").tobytes() for s in found]
        digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
        yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) // 8 for s in sets], pa.int64()),
                               pa.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], pa.int64()),
                               pa.array(digests, pa.binary()),
                               pa.array([sketch(s) for s in found], pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                              ["doc_id", "n", "set_id", "digest", "sketch", "shingles"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per signature. `rare` is 1 for a single shingle that is not common; `often` counts the set's common prefix
    shingles. `most` is how many shingles the set can share with another that it meets by such a signature only.
    """
    for batch in slices(batches, "shingles"):
        slots = list(zip(*([np.array(s, dtype=np.int64) for s in batch.column(c).to_pylist()] for c in ("shared", "common")), strict=True))
        keys = [signatures(shingles, *own) for shingles, own in zip(_stored_sets(batch), slots, strict=True)]
        sizes = [len(rare) + len(pairs) for rare, pairs, _ in keys]
        rare = np.concatenate([np.arange(n) < len(single) for n, (single, _, _) in zip(sizes, keys, strict=True)])
        shared, common = (np.repeat([len(s[i]) for s in slots], sizes) for i in (0, 1))
        yield pa.record_batch([pa.array(np.concatenate([x for k in keys for x in k[:2]]).view(np.int64)),
                               pa.array(np.repeat(batch.column("doc_id").to_numpy(), sizes)),
                               pa.array(np.repeat(batch.column("n").to_numpy(), sizes)), pa.array(rare.astype(np.int32)),
                               pa.array(np.repeat([often for _, _, often in keys], sizes).astype(np.int32)),
                               pa.array(np.where(rare, shared, common))],
                              ["key", "doc_id", "n", "rare", "often", "most"])


def _differ(a: str, b: str) -> Column:
    """In how many bits two sketches differ; sets alike do in at most a seventh of their summed sizes."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH // 64)), F.lit(0))


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) of `pairs` whose whole sets are alike.

    Sets alike differ in at most a seventh of their summed sizes, and in no more
    bits of their sketches than that. Only pairs that pass this are compared whole.
    """
    one = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("of_a"), F.col("sketch").alias("bits_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("of_b"), F.col("sketch").alias("bits_b"))
    pairs = materialize(pairs.join(one, "a").join(two, "b").where(7 * _differ("bits_a", "bits_b") <= F.col("of_a") + F.col("of_b"))
                        .select("a", "b"), "likely_pairs")
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "x"):
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, dtype="<u8"), np.frombuffer(y, dtype="<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _groups(links: DataFrame) -> DataFrame:
    """(doc_id, group) of every linked set: the smallest id that links lead to."""
    members = links.select(F.col("a").alias("doc_id"), F.col("b").alias("at")).union(links.select("b", "b"))
    return connected_components(members, "doc_id", "at").select("doc_id", F.col("component_id").alias("group"))


def _open_signatures(placed: DataFrame, several: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of `placed` whose signature occurs in more than one group, with that signature's `main` group and three columns more.

    Sets that are much alike have dozens of common signatures in common, but need
    to meet only once. Of the common signatures with the same main group the most
    frequent ones get a place each. `marks` tells at which places a set is found,
    `before` has the places before the row's own, or all if it has none; `sketch`
    comes from `sketches`. Documents in `several` have more than one set, which
    can't share marks, and get none.
    """
    keys = (placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.mode("group", True).alias("main"),
                                      F.max("rare").alias("single"), F.count(F.lit(1)).alias("sets"))
            .where("low < high").drop("low", "high").transform(materialize, "open_keys"))
    places = (keys.where("single = 0").groupBy("main", F.pmod("key", F.lit(MARKS)).alias("place"))
              .agg(F.max(F.struct("sets", "key"))["key"].alias("key")).select("key", F.expr("shiftleft(1L, int(place))").alias("mark")))
    found = placed.join(keys.join(places, "key", "left").select("key", "main", "mark"), "key").transform(materialize, "marked_signatures")
    marks = (found.where("mark is not null").groupBy("doc_id", "main").agg(F.bit_or("mark").alias("marks"))
             .join(several, "doc_id", "left_anti"))
    marked = materialize(found.join(marks, ["doc_id", "main"], "left").withColumns(
        {"marks": F.coalesce("marks", F.lit(0)), "before": F.coalesce(F.col("mark") - 1, F.lit(-1))}).drop("mark")
        .join(sketches, "doc_id"), "open_signatures")
    for used in (keys, found):
        discard(used)
    return marked


def _meetings(placed: DataFrame) -> DataFrame:
    """(a, b, rare, may, n) of sets in different groups that may be alike.

    They meet at each rare signature they share, and of the common ones with the
    same main group at the first marked one only. Most sets of a frequent signature
    lie in its main group; they are compared with the others, not with each other.
    """
    other = placed.select("key", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("often").alias("also"), F.col("group").alias("other"),
                          F.col("most").alias("at_most"), F.col("sketch").alias("bits"), F.col("marks").alias("their_marks"))
    meet = F.expr(f"group != other and (other = main or group < other) and {FITS} and 7 * least(most, at_most) >= 3 * (n + m)"
                  " and (rare = 1 or marks & their_marks & before = 0)") & (7 * _differ("sketch", "bits") <= F.col("n") + F.col("m"))
    return placed.where("group != main").join(other, "key").where(meet).select(
        F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"), "rare",
        F.least("often", "also").alias("may"), F.greatest("n", "m").alias("n"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document that has a near duplicate or shares its id's row with one.

    Needs doc_id and text. `component_id` is the smallest doc_id that links lead
    to, itself included; documents without a link are left out. Texts without
    words are linked with nothing. Long texts are compared whole. Rows that repeat
    a doc_id count as one document with several texts.
    """
    docs = docs.select("doc_id", "text")
    found = shared_keys(docs, _document_prefixes, "text")
    open_docs = (found.groupBy("owner").agg(F.sum(F.size("shared")).alias("times"), F.min(F.array_min("shared")).alias("need"))
                 .where("times >= need").select(F.col("owner").alias("doc_id")).transform(materialize, "open_documents"))
    all_sets = materialize(docs.join(open_docs, "doc_id").mapInArrow(
        _shingles, "doc_id long, n long, set_id long, digest binary, sketch array<long>, shingles binary").where("n > 0"), "shingle_sets")
    copies = materialize(all_sets.select("doc_id", "digest").join(
        all_sets.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest").select("doc_id", "first", "digest"), "equal_sets")
    firsts = copies.where("doc_id = first").select("doc_id", "digest").distinct()
    sets = materialize(all_sets.join(firsts, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]).drop("digest"), "distinct_sets")
    discard(all_sets)

    # Stored first, so that the shuffled shingles are gone before the sets themselves are shuffled.
    slots = materialize(slots_of_owners(shared_keys(sets, _set_shingles, "shingles", COMMON)).withColumnRenamed("owner", "set_id"),
                        "shared_shingles")
    signed = materialize(sets.join(slots, "set_id").where(4 * F.size("shared") >= 3 * F.col("n"))
                         .mapInArrow(_signed, "key long, doc_id long, n long, rare int, often int, most long"), "signatures")
    discard(slots)
    # The set with the fewest shingles of its own is most like the others: of edited copies the original, of texts that
    # quote a passage the one that adds least. Eight orders decide between equals, so that a group does not hang on one.
    lead = F.min_by(F.struct("doc_id", "n"), F.struct(F.col("n") - F.col("most"), F.xxhash64(F.pmod("key", F.lit(8)), "doc_id"))).alias("lead")
    leaders = materialize(signed.groupBy("key").agg(lead, F.count(F.lit(1)).alias("sets"), F.min("n").alias("smallest"))
                          .where("sets > 1").drop("sets"), "leaders")
    pairs = (signed.join(leaders, "key").select(F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b"), "n",
                                                F.col("lead.n").alias("m")).where(f"a != b and {FITS}").select("a", "b").distinct())
    links = materialize(_alike(pairs, sets), "links")
    groups = materialize(_groups(links), "groups")

    # Sets alike share at least 3/7 of their summed sizes. If they share a shingle that is not common they meet by such a one,
    # as a prefix that reaches the common shingles holds all others; so by common ones meet only sets that share no others.
    placed = (signed.join(leaders.select("key", "smallest"), "key").where("7 * most >= 3 * (n + smallest)")
              .join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id")))
    several = firsts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    placed = _open_signatures(placed, several, sets.select("doc_id", "sketch"))
    # Sets alike share enough prefix shingles: the rare ones that met here, and at most all common ones.
    rest = (_meetings(placed).groupBy("a", "b").agg(F.sum("rare").alias("met"), F.first("may").alias("may"), F.first("n").alias("n"))
            .where("met + may >= 1 + floor(ceil(n * 0.75) / 12)").select("a", "b"))
    links = links.union(materialize(_alike(rest, sets), "more_links"))
    same = copies.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = materialize(links.union(same), "all_links")
    for used in (sets, signed, placed):
        discard(used)
    return _groups(links).withColumnRenamed("group", "component_id")


def document_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; one without near duplicates is its own component."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in shingle_sets(batch.column("text"))], pa.int64())],
                                  ["doc_id", "n_shingles"])

    sizes = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_shingles long")
    return sizes.join(near_duplicates(docs), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document left of every group: the one with the smallest id."""
    extra = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(materialize(extra, "near_duplicates"), "doc_id", "left_anti").select(*docs.columns)
