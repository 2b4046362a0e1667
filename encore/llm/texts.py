"""Words and word shingles of many texts at once, as 64-bit fingerprints.

A word is a maximal run of bytes other than space and the control characters
9 to 13; A-Z count as a-z. All functions work on one Arrow string array whose
bytes lie side by side in memory, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_random = np.random.default_rng(7)
_ODD = _random.integers(1, 2**63, size=8, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_EXACT_BYTE_CODE = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the fingerprint base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and each text's start in them (one more offset than texts); null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `most` bytes of text, or a single longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def prefix_fingerprints(data: np.ndarray, codes: np.ndarray = _EXACT_BYTE_CODE) -> np.ndarray:
    """Running sums from which `range_fingerprints` reads the fingerprint of any byte range."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return sums


def range_fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of byte ranges; equal for equal bytes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD[7])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every word."""
    solid = ~_SPACE[data]
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, text number) of every word of every text; A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    starts, ends, text_no = words(data, offsets)
    return range_fingerprints(prefix_fingerprints(data, _BYTE_CODE), starts, ends), text_no


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's set of word shingles as ascending fingerprints.

    A text of fewer than five words has its whole word sequence as its one
    shingle; a text without words, or null, has an empty set.
    """
    data, offsets = text_bytes(texts)
    starts, ends, text_no = words(data, offsets)
    n = len(starts)
    codes = np.zeros(n + SHINGLE_WORDS, dtype=np.uint64)
    codes[:n] = range_fingerprints(prefix_fingerprints(data, _BYTE_CODE), starts, ends)
    owner = np.full(n + SHINGLE_WORDS, -1, dtype=np.int64)
    owner[:n] = text_no
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        same = owner[k:n + k] == text_no
        shingles += np.where(same, codes[k:n + k], np.uint64(k)) * _ODD[k]
    shingles = mix(shingles)
    bounds = np.searchsorted(text_no, np.arange(len(texts) + 1))
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        count = last - first
        own = np.sort(shingles[first:first + max(count - SHINGLE_WORDS + 1, min(count, 1))])
        sets.append(own[np.append(True, own[1:] != own[:-1])] if count else own)
    return sets
