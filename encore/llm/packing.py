"""Packing tokenized documents into training sequences of one fixed capacity.

Documents are cut where they exceed the capacity. What fills no sequence by
itself is packed by multiway differencing (Karmarkar and Karp): every piece
starts as a partition with one filled window, and the two partitions that are
most uneven are merged again and again, the fullest window of one with the
emptiest of the other, until one near-even partition is left. When its fullest
window exceeds the capacity, the piece set is partitioned again with one window
more. Pieces are dealt into blocks of bounded size first, so that each block is
packed by itself on some executor.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import slices
from encore.sources.workspace import materialize

CAPACITY = 4096
END_TOKEN = 2
#: Tokens that one block of pieces holds on average; bounds what one task packs at once.
BLOCK_TOKENS = 1 << 19
#: A sequence's number is made of the pass, the block and the window in the block.
_PASS_BITS, _BLOCK_BITS = 52, 32

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of texts, made from a cache of the ids of single words.

    Valid for tokenizers that drop white space and never join what it parts.
    Words of Latin letters go straight to the tokenizer's merge table, split from
    the punctuation after them; every other word is encoded as a text of its own.
    """

    MOST_WORDS = 300_000
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.merge = self.tokenizer.model.tokenize
        self.forget()

    def forget(self) -> None:
        """Empty the cache: word -> its number, and the ids of all words in a row with each word's start."""
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def _learn(self, word: str) -> int:
        """Cache a word's ids and return its number. A stem in lower case is cached as a word of its own."""
        plain = self._PLAIN.fullmatch(word)
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            stem, rest = plain.groups()
            stem = stem.lower()
            if stem == word:
                ids = [t.id for t in self.merge(stem if stem.isascii() else stem.translate(self.letters))]
            else:
                number = self.numbers.get(stem)
                number = self._learn(stem) if number is None else number
                ids = self.ids[self.starts[number]:self.starts[number + 1]]
                if rest:
                    ids.extend([t.id for t in self.merge(rest)])
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        number = self.numbers[word] = len(self.starts) - 2
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and each text's start in them (one more than texts)."""
        if len(self.numbers) > self.MOST_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = [self._learn(w) if n is None else n for w, n in zip(words, map(self.numbers.get, words), strict=True)]
        numbers = np.array(known, dtype=np.int64)[coded.indices.to_numpy()]
        starts = np.array(self.starts, dtype=np.int32)
        lengths = (starts[1:] - starts[:-1])[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts[numbers] - ends[:-1].astype(np.int32), lengths) + np.arange(ends[-1], dtype=np.int32)
        lists = split.offsets.to_numpy()
        return np.array(self.ids, dtype=np.uint32)[at], ends[lists - lists[0]]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and word cache per Python worker, kept between tasks."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's token ids, ended by the end token, cut into pieces of at most `capacity`.

    Rows are (doc_id, start, length, ids_crc32, doc_tokens), with the piece's
    `ids` too if asked for. A null or empty text is the end token alone. A cut-off
    rest is the document's last piece; every id lies in exactly one piece.
    `tokenizer` is a file that every executor can read.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(tokenizer)
        for batch in slices(batches, most=2 << 20):
            ids, bounds = coder.encode(batch.column("text"))
            rows = []
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = np.append(ids[first:last], np.uint32(END_TOKEN)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(own))
                                + ((piece.astype(np.int32),) if with_ids else ()))
            types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def even_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers of each window; windows are near-even and none exceeds the capacity.

    Starts with the fewest windows that could hold all pieces and adds one
    whenever the fullest window would exceed the capacity.
    """
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        parts = _difference(lengths, windows)
        if max(total for total, _ in parts) <= capacity:
            return [pieces for _, pieces in parts if pieces]
        windows += 1


def _difference(lengths: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Multiway differencing: `windows` (total, piece numbers) with totals as even as it finds.

    A partition keeps only its filled windows, fullest first; the others are
    empty. That keeps early merges, of pieces with pieces, short.
    """
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        overlap = max(0, len(a) + len(b) - windows)  # the fullest of one meet the emptiest of the other
        keep = len(a) - overlap
        met = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[keep:], reversed(b[len(b) - overlap:]), strict=True)]
        merged = sorted([*a[:keep], *met, *b[:len(b) - overlap]], key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], number, merged))
        number += 1
    return heap[0][2] if heap else [(0, [])]


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece, numbered from 0, and where it starts there."""
    windows = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    full = np.flatnonzero(lengths == capacity)
    windows[full] = np.arange(len(full))
    rest = np.flatnonzero(lengths < capacity)
    for n, members in enumerate(even_windows(lengths[rest].tolist(), capacity) if len(rest) else []):
        own = rest[members]
        windows[own] = len(full) + n
        offsets[own] = np.cumsum(lengths[own]) - lengths[own]
    return windows, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block_tokens: int = BLOCK_TOKENS, by_pass: bool = False) -> DataFrame:
    """`pieces` with the sequence each lies in (`sequence_id`) and where it starts there (`offset`).

    Every piece lies in exactly one sequence, offsets are gapless from 0 and no
    sequence exceeds `capacity`. Needs doc_id, start and length; repeated rows are
    packed like any others, and an empty table gives an empty one. With
    `by_pass`, the n-th copy of a document belongs to the n-th pass over the
    corpus: no sequence holds pieces of two passes, and in order of sequence_id
    each pass ends before the next begins. That is meant for documents used a few
    times each; a pass of few pieces leaves its last sequences emptier.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    blocks = max(1, total // block_tokens)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "block")]
    dealt = pieces.select(*own).withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    schema = dealt.drop("block").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "start"], ignore_index=True).drop(columns="block")
        lengths = block["length"].to_numpy()
        copies = block.groupby(["doc_id", "start"], dropna=False).cumcount().to_numpy() if by_pass else np.zeros(len(block), dtype=np.int64)
        order = np.argsort(copies, kind="stable")
        sequences = (copies << _PASS_BITS) + (int(key[0]) << _BLOCK_BITS)
        offsets = np.zeros(len(block), dtype=np.int64)
        for own in np.split(order, np.flatnonzero(np.diff(copies[order])) + 1):
            windows, offsets[own] = _place(lengths[own], capacity)
            sequences[own] += windows
        return block.assign(sequence_id=sequences, offset=offsets)

    return dealt.groupBy("block").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False, by_pass: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences: one row per piece, as `tokenized_pieces` and `pack_pieces` say."""
    return pack_pieces(materialize(tokenized_pieces(docs, tokenizer, capacity, with_ids), "pieces"), capacity, by_pass=by_pass)
