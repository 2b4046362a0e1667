"""Document quality from its lines: a linear-chain conditional random field.

Every line is good or bad. What speaks for either are measures of the line and
of the lines before and after it, each put into one of a few bins, and the label
of the neighbouring line. The forward-backward algorithm turns them into the
probability that a line is good; weighted by the lines' lengths these make up
the document's quality. Labels exist for whole documents only, so in training
every line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import _BYTE_CODE, mix, prefix_fingerprints, range_fingerprints, slices, text_bytes, words

#: Documents that score less are bad.
LEAST_SCORE = 0.3
BINS = 10
MEASURES = 7
#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 5_000
#: Longer documents are trained on as several chains of so many lines; scoring always takes whole documents.
CHAIN = 32
#: Bin bounds of measures that are shares; those of the mean word length come from the training lines.
SHARE_BOUNDS = (0.002, 0.01, 0.03, 0.08, 0.15, 0.25, 0.4, 0.6, 0.8)


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_CLASSES = (_flags(b"#*$%&|<>"), _flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags(b"0123456789"), _flags(b"!?"))


def measure_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(measures, length in bytes, text number) of every line; a text without line breaks, even an empty one, is one line."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    text_no = np.concatenate([np.arange(len(texts)), owner])
    order = np.lexsort((starts, text_no))
    starts, text_no = starts[order], text_no[order]
    ends = np.where(np.append(text_no[1:] == text_no[:-1], False), np.append(starts[1:], 0) - 1, offsets[text_no + 1])
    length = (ends - starts).astype(np.float64)
    first, last, word_text = words(data, offsets)
    codes = range_fingerprints(prefix_fingerprints(data, _BYTE_CODE), first, last)
    word_from, word_to = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = np.maximum(word_to - word_from, 1)

    def per_word(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[word_to] - sums[word_from]) / count

    seen = codes + mix(word_text.astype(np.uint64))
    pairs = seen + np.append(codes[1:], np.uint64(0))[:len(codes)] * np.uint64(3) if len(codes) else seen
    again = np.ones(len(codes), dtype=bool)
    again[np.unique(pairs, return_index=True)[1]] = False
    stutter = np.zeros(len(codes), dtype=bool)
    stutter[1:] = seen[1:] == seen[:-1]
    shares = []
    for table in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        shares.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    return np.stack([*shares, per_word(again), per_word(stutter), length / count], axis=1), length, text_no


class LineModel:
    """Bin bounds and weights of the field. State 1 is good, state 0 bad."""

    def __init__(self, bounds: np.ndarray):
        self.bounds = bounds
        self.weights = np.zeros((3, MEASURES, BINS))
        self.bias = 0.0
        self.stay = np.zeros((2, 2))

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.bounds[m], measures[:, m], side="right") for m in range(MEASURES)], axis=1)

    def evidence(self, bins: np.ndarray, chain: np.ndarray) -> np.ndarray:
        """Log-odds of good from each line's own measures and those of the lines beside it."""
        m = np.arange(MEASURES)
        own, before, after = (self.weights[k][m, bins].sum(axis=1) for k in range(3))
        same = chain[1:] == chain[:-1]
        odds = self.bias + own
        odds[1:] += np.where(same, before[:-1], 0.0)
        odds[:-1] += np.where(same, after[1:], 0.0)
        return odds

    def marginals(self, odds: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and the expected counts of label pairs over neighbouring lines.

        `chain` numbers the chains in ascending order. All chains advance together, one line a step.
        """
        starts = np.flatnonzero(np.append(True, chain[1:] != chain[:-1]))
        sizes = np.diff(np.append(starts, len(chain)))
        by_size = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[by_size], sizes[by_size]
        alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        emit = np.stack([1 / (1 + np.exp(np.clip(odds, -30, 30))), 1 / (1 + np.exp(-np.clip(odds, -30, 30)))], axis=1)
        move = np.exp(self.stay)
        forward, backward = emit.copy(), np.ones_like(emit)
        for step in range(1, len(alive)):
            at = starts[:alive[step]] + step
            f = (forward[at - 1] @ move) * emit[at]
            forward[at] = f / f.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for step in range(len(alive) - 1, 0, -1):
            at = starts[:alive[step]] + step
            ahead = emit[at] * backward[at]
            joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = ahead @ move.T
            backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def score(self, measures: np.ndarray, length: np.ndarray, text_no: np.ndarray, texts: int) -> np.ndarray:
        """Length-weighted P(good) of every text."""
        good, _ = self.marginals(self.evidence(self.bins(measures), text_no), text_no)
        weight = np.maximum(length, 1.0)
        return np.bincount(text_no, good * weight, texts) / np.bincount(text_no, weight, texts)


def fit(measures: np.ndarray, chain: np.ndarray, good: np.ndarray, steps: int = 120, shrink: float = 2.0) -> LineModel:
    """Maximise the penalised likelihood of the line labels by gradient ascent with adaptive steps."""
    model = LineModel(np.array([SHARE_BOUNDS] * (MEASURES - 1) + [np.quantile(measures[:, -1], np.linspace(0, 1, BINS + 1)[1:-1])]))
    bins = model.bins(measures)
    same = np.flatnonzero(chain[1:] == chain[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[same].astype(int), good[same + 1].astype(int)), 1)
    shapes = [model.weights.shape, (1,), (2, 2)]
    values = [np.zeros(s) for s in shapes]
    mean, spread = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for t in range(1, steps + 1):
        model.weights, model.bias, model.stay = values[0], values[1][0], values[2]
        p, pairs = model.marginals(model.evidence(bins, chain), chain)
        error = good - p
        slope = np.zeros(shapes[0])
        for m in range(MEASURES):
            slope[0, m] = np.bincount(bins[:, m], error, BINS)
            slope[1, m] = np.bincount(bins[same, m], error[same + 1], BINS)
            slope[2, m] = np.bincount(bins[same + 1, m], error[same], BINS)
        slopes = [slope - shrink * values[0], np.array([error.sum()]), seen - pairs - shrink * len(chain) / 100 * values[2]]
        for k, g in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            values[k] = values[k] + 0.1 * (mean[k] / (1 - 0.9**t)) / (np.sqrt(spread[k] / (1 - 0.99**t)) + 1e-8)
    model.weights, model.bias, model.stay = values[0], float(values[1][0]), values[2]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """A model from at most `most` labelled documents that are not held out, half of them bad if there are enough.

    A hash of the id chooses them; the rarer kind is repeated until both weigh the
    same. The lines are measured on the executors. Without any label every line is
    as likely good as bad.
    """
    marked = (labels.where("quality is not null").where(~held_out()).groupBy("doc_id")
              .agg((F.min("quality") > 0).cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = marked.where("quality = 0").limit(most // 2).union(marked.where("quality = 1").limit(most // 2))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            measures, _, text_no = measure_lines(batch.column("text"))
            bounds = np.searchsorted(text_no, np.arange(batch.num_rows + 1))
            rows = [measures[a:b].astype("<f4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                                  ["doc_id", "quality", "lines"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `most` short rows
            .select("doc_id", "quality", "text").mapInArrow(measure, "doc_id long, quality int, lines binary").collect())
    kinds = [sorted((r for r in rows if r["quality"] == k), key=lambda r: r["doc_id"]) for k in (0, 1)]
    rows = [r for k in (0, 1) for r in kinds[k] * max(1, round(len(kinds[1 - k]) / max(len(kinds[k]), 1)))]
    lines = [np.frombuffer(r["lines"], dtype="<f4").reshape(-1, MEASURES).astype(np.float64) for r in rows]
    if not lines:
        return LineModel(np.array([SHARE_BOUNDS] * MEASURES))
    sizes = [len(x) for x in lines]
    document = np.repeat(np.arange(len(lines)), sizes)
    part = np.concatenate([np.arange(n) // CHAIN for n in sizes])
    chain = np.cumsum(np.append(0, (np.diff(document) != 0) | (np.diff(part) != 0)))
    return fit(np.concatenate(lines), chain, np.repeat([float(r["quality"]) for r in rows], sizes))


def score_documents(docs: DataFrame, model: LineModel, score: str = "score") -> DataFrame:
    """All columns of `docs` and `score`, from 0 to 1: how likely the document is good.

    Whole texts are scored. A null or empty text counts as one empty line, so it
    has a score too. Repeated rows score alike; a column named like the score is
    replaced.
    """
    docs = docs.drop(score)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(*measure_lines(batch.column("text")), batch.num_rows)
            yield batch.append_column(score, pa.array(scores, pa.float64()))

    return docs.mapInArrow(rate, docs.withColumn(score, F.lit(0.0)).schema)
