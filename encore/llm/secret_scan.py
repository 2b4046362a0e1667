"""Finding credentials in texts, by their written form and by their randomness.

Known forms come from three patterns. Everything else is found by the Shannon
entropy of a window that slides over each candidate string: the window's
character counts, and with them the entropy, are updated by one character in
and one out. Every character class has its own window, and a threshold that
nearly all random strings of that class and length reach, because sixteen hex
digits can never look as random as sixty-four base-64 characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Every access key, hex string and random-looking string lies in such a run; words of a text seldom do.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_PIECE = re.compile(r"[A-Za-z0-9]{20,}")

#: A run or part of one that is shorter is no random-looking string.
SHORTEST = 20
#: Character class -> (characters, how many a random string draws from, window), from the narrowest class to the widest.
#: Strings of one case may be base 32.
CLASSES = {
    "hex": (re.compile(r"[0-9a-fA-F-]+"), 16, 20),
    "lower_digits": (re.compile(r"[a-z0-9]+"), 32, 24),
    "upper_digits": (re.compile(r"[A-Z0-9]+"), 32, 24),
    "letters_digits": (re.compile(r"[A-Za-z0-9]+"), 62, 24),
    "base64": (re.compile(r"[A-Za-z0-9+/_=-]+"), 64, 28),
}
#: Random-looking strings that are no secrets: UUIDs, plain numbers, words joined by dashes or underscores, paths.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9_=+/-]+",
    r"[A-Za-z]+([_/-]+[A-Za-z]+)*",
    r"/?([a-z0-9]+/)+[a-z0-9_-]*",
)

SPANS = "array<struct<kind:string,start:long,end:long>>"


@cache
def least_entropy(size: int, window: int) -> float:
    """Bits that about 99 of 100 windows of random characters, out of `size`, reach.

    This is the mean less two and a half standard deviations. Character counts are
    taken as Poisson numbers whose sum is the window's length.
    """
    mean = window / size
    n = np.arange(window + 1)
    chance = np.exp(n * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in n]))
    bits = n * np.log2(np.maximum(n, 1))
    expected = chance @ bits
    spread = size * (chance @ bits**2 - expected**2 - (chance @ (bits * n) - expected * mean) ** 2 / mean)
    return math.log2(window) - (size * expected + 2.5 * math.sqrt(spread)) / window


def random_spans(word: str) -> Iterator[tuple[int, int]]:
    """The parts of a candidate string that windows of enough entropy cover."""
    size, window = next((k, w) for chars, k, w in CLASSES.values() if chars.fullmatch(word))
    window = min(window, len(word))
    least = least_entropy(size, window)
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the window's character counts n
    start = end = None
    for i, c in enumerate(word):
        n = counts.get(c, 0)
        total += (n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0)
        counts[c] = n + 1
        if i >= window:
            old = word[i - window]
            n = counts[old]
            total += ((n - 1) * math.log2(n - 1) if n > 1 else 0.0) - n * math.log2(n)
            counts[old] = n - 1
        if i >= window - 1 and math.log2(window) - total / window >= least:
            if start is not None and i - window + 1 > end:
                yield start, end
                start = None
            start, end = (i - window + 1 if start is None else start), i + 1
    if start is not None:
        yield start, end


def random_parts(word: str, known: list[tuple[int, int]], allowed: re.Pattern) -> list[tuple[int, int]]:
    """The random-looking parts of a candidate string outside its `known` spans, by start and apart from each other.

    What lies between two known spans is judged as a whole and, as a key may follow
    a plain prefix, also piece by piece between signs.
    """
    found, at = [], 0
    for start, end in [*sorted(known), (len(word), len(word))]:
        if start - at >= SHORTEST and not allowed.fullmatch(word, at, start):
            pieces = {(at, start), *(m.span() for m in _PIECE.finditer(word, at, start))}
            found += [(a + x, a + y) for a, b in pieces if not allowed.fullmatch(word, a, b) for x, y in random_spans(word[a:b])]
        at = max(at, end)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind; positions count code points."""
    text = text or ""
    named = "=" in text or ":" in text
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 6] if named else []
    covered = np.array([s[1:] for s in spans], dtype=np.int64).reshape(-1, 2)
    for found in _CANDIDATE.finditer(text):
        word, at = found.group(), found.start()
        known = [(kind, at + m.start(), at + m.end())
                 for kind, form in (("access", _ACCESS), ("hex", _HEX)) for m in form.finditer(word)]
        spans += known
        near = covered[(covered[:, 0] < found.end()) & (covered[:, 1] > at)].tolist() + [s[1:] for s in known]
        if not allowed.fullmatch(word):
            inside = [(max(a - at, 0), min(b - at, len(word))) for a, b in near]
            spans += [("entropy", at + start, at + end) for start, end in random_parts(word, inside, allowed)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by one mark; overlapping secrets share it."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """All columns of `docs`, and `secrets`: the (kind, start, end) of every secret in the text.

    Spans count code points, the end excluded, and are sorted by start and then
    by kind. Known forms are always reported; of a random-looking string, what lies
    outside them is, unless it matches an `allowed` pattern as a whole. A null
    or empty text has no secrets. Rows are scanned one by one, so repeated rows
    give repeated results and an empty table an empty one.
    """
    return _with_secrets(docs, text, allowed, False)


def redact_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """`docs` with every secret in the text replaced by `[secret]`; other texts, and null, stay as they are."""
    return _with_secrets(docs, text, allowed, True)


def _with_secrets(docs: DataFrame, text: str, allowed: tuple[str, ...], rewrite: bool) -> DataFrame:
    if not rewrite:
        docs = docs.drop("secrets")
    schema = docs.schema if rewrite else docs.withColumn("secrets", F.lit(None).cast(SPANS)).schema
    at = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(at).to_pylist()
                found = [find_secrets(t, harmless) for t in texts]
                if rewrite:
                    new = pa.array([redact(t, s) for t, s in zip(texts, found, strict=True)], part.column(at).type)
                    yield part.set_column(at, part.schema.field(at), new)
                else:
                    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
                    rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found]
                    yield part.append_column("secrets", pa.array(rows, pa.list_(kind)))

    return docs.mapInArrow(scan, schema)
