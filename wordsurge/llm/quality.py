"""Document quality by a factorisation machine.

The inputs are hashed words, statistics of the text's structure and recorded
metadata.  Besides a weight, every input has a short vector, and each pair of
inputs interacts by the product of their vectors.  The sum over all pairs is
half of (the squared sum minus the sum of squares), so a text is scored in
time linear in its distinct words (Rendle, "Factorization machines", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.words import Words, pieces

WORD_INPUTS = 1 << 16
FACTORS = 8
EPOCHS = 12
BATCH = 128
STEP = 0.05
SHRINK = 1e-4

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = (_CODES > 32) & (_CODES < 127) & ~_UPPER & ~_DIGIT & ~((_CODES >= 97) & (_CODES <= 122))
STATISTICS = ("upper-case share", "digit share", "mark share", "doubled mark share", "line break share", "word length",
              "log words", "distinct word share", "repeated neighbour share", "one-byte word share", "log recorded length")


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def scores(self, inputs: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probabilities of good quality; text i has the entries ``bounds[i]:bounds[i + 1]``."""
        parts = values[:, None] * self.vectors[inputs]
        sums = np.add.reduceat(parts, bounds[:-1])
        squares = np.add.reduceat((parts * parts).sum(axis=1), bounds[:-1])
        linear = np.add.reduceat(values * self.weights[inputs], bounds[:-1])
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, -30, 30)))


def _shares(words: Words, hashes: np.ndarray, distinct: np.ndarray, recorded: np.ndarray) -> np.ndarray:
    """The structure statistics of each text; zeros where a text has no words."""
    edges = np.append(words.starts, len(words.data))[words.first]

    def per_text(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

    data, n = words.data, np.maximum(words.counts, 1)
    size = np.maximum(np.diff(edges), 1)
    mark = _MARK[data]
    doubled = mark & np.append(data[1:] == data[:-1], False)
    again = np.append(False, hashes[1:] == hashes[:-1])
    length = words.ends - words.starts
    return np.stack([
        per_text(_UPPER[data], edges) / size, per_text(_DIGIT[data], edges) / size, per_text(mark, edges) / size,
        per_text(doubled, edges) / size, per_text(data == 10, edges) / n, per_text(length, words.first) / n,
        np.log1p(words.counts), distinct / n, per_text(again, words.first) / n,
        per_text(length == 1, words.first) / n, np.log1p(np.maximum(recorded, 0))], axis=1).astype(np.float32)


def _inputs(texts: pa.Array, recorded: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges with their word inputs, values, counts of inputs and statistics."""
    for row, end, words in pieces(texts):
        hashes = words.hashes()
        owner = np.repeat(np.arange(end - row), words.counts)
        both, times = np.unique(owner * WORD_INPUTS + (hashes % np.uint64(WORD_INPUTS)).astype(np.int64), return_counts=True)
        owner, inputs = both // WORD_INPUTS, both % WORD_INPUTS
        distinct = np.bincount(owner, minlength=end - row)
        values = (1 + np.log(times)).astype(np.float32)
        norms = np.sqrt(np.bincount(owner, values * values, minlength=end - row))
        length = recorded[row:end].cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
        yield row, end, inputs, values / norms[owner].astype(np.float32), distinct, _shares(words, hashes, distinct, length)


def _joined(inputs, values, distinct, shares) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word entries and scaled statistics of each text in one list of entries."""
    extra = shares.shape[1]
    bounds = np.concatenate([[0], np.cumsum(distinct + extra)])
    at = np.arange(len(inputs)) + np.repeat(np.arange(len(distinct)) * extra, distinct)
    tail = (bounds[1:, None] - extra + np.arange(extra)).ravel()
    all_inputs, all_values = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.float32)
    all_inputs[at], all_values[at] = inputs, values
    all_inputs[tail], all_values[tail] = np.tile(WORD_INPUTS + np.arange(extra), len(distinct)), shares.ravel()
    return all_inputs, all_values, bounds


def _collect_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, inputs, values, distinct, shares in _inputs(batch.column("text"), batch.column("n_chars")):
            bounds = pa.array(np.concatenate([[0], np.cumsum(distinct)]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("good")[row:end], pa.ListArray.from_arrays(bounds, pa.array(inputs, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(values)),
                pa.array(list(shares), pa.list_(pa.float32()))], names=["good", "inputs", "values", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, *, sample: int = 6000) -> QualityModel:
    """Learns from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text, n_chars).

    At most ``sample`` labelled documents, chosen by a hash of doc_id, are
    used; they fit in memory.  Labels that are null or belong to no document
    are skipped.  Without any label every text scores 0.5.
    """
    chosen = labels.where("quality is not null").select(F.col("doc_id"), F.col("quality").cast("int").alias("good")).orderBy(
        F.xxhash64("doc_id"), "good").limit(sample)
    rows = docs.select("doc_id", "text", F.col("n_chars").cast("long")).join(F.broadcast(chosen), "doc_id")
    table = rows.select("good", "text", "n_chars").mapInArrow(
        _collect_inputs, "good int, inputs array<int>, values array<float>, shares array<float>").toArrow()
    extra = len(STATISTICS)
    model = QualityModel(0.0, np.zeros(WORD_INPUTS + extra, np.float32), np.zeros((WORD_INPUTS + extra, FACTORS), np.float32),
                         np.zeros(extra, np.float32), np.ones(extra, np.float32))
    if not table.num_rows:
        return model
    good = table["good"].to_numpy().astype(np.float32)
    shares = table["shares"].combine_chunks().flatten().to_numpy().reshape(-1, extra)
    model.mean, model.deviation = shares.mean(axis=0), shares.std(axis=0) + 1e-3
    counts = table["inputs"].combine_chunks().value_lengths().to_numpy()
    inputs, values, bounds = _joined(table["inputs"].combine_chunks().flatten().to_numpy(),
                                     table["values"].combine_chunks().flatten().to_numpy(), counts, scaled(model, shares))
    _descend(model, inputs, values, bounds, good)
    return model


def scaled(model: QualityModel, shares: np.ndarray) -> np.ndarray:
    return np.clip((shares - model.mean) / model.deviation, -4, 4) / np.float32(len(STATISTICS) ** 0.5)


def _descend(model: QualityModel, inputs, values, bounds, good) -> None:
    """Logistic loss by stochastic gradients with a step per parameter (AdaGrad)."""
    rng = np.random.default_rng(0)
    model.vectors[:] = rng.normal(0, 0.05, model.vectors.shape)
    share = np.clip(good.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    past_w, past_v = np.full(model.weights.shape, 1e-6, np.float32), np.full(model.vectors.shape, 1e-6, np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(good))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            counts = bounds[batch + 1] - bounds[batch]
            edge = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(edge[-1]) + np.repeat(bounds[batch] - edge[:-1], counts)
            i, x = inputs[at], values[at]
            error = (model.scores(i, x, edge) - good[batch]).astype(np.float32)
            model.bias -= STEP * float(error.mean())
            parts = x[:, None] * model.vectors[i]
            sums = np.repeat(np.add.reduceat(parts, edge[:-1]), counts, axis=0)
            slope = np.repeat(error, counts) * x
            by = np.argsort(i, kind="stable")
            first = np.flatnonzero(np.append(True, i[by][1:] != i[by][:-1]))
            used = i[by][first]
            for target, past, step in ((model.weights, past_w, slope), (model.vectors, past_v, slope[:, None] * (sums - parts))):
                step = np.add.reduceat(step[by], first) / len(batch) + SHRINK * target[used]
                past[used] += step * step
                target[used] -= STEP * step / np.sqrt(past[used])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) for its whole texts.

    Needs ``text`` and ``n_chars``; a column named quality_score is replaced.
    Null and blank texts are scored by their statistics alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text, length = batch.column(len(kept)), batch.column(len(kept) + 1)
            scores = [np.zeros(0)]
            for _, _, inputs, values, distinct, shares in _inputs(text, length):
                scores.append(model.scores(*_joined(inputs, values, distinct, scaled(model, shares))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(np.concatenate(scores), pa.float64())],
                                             names=[str(i) for i in range(len(kept) + 1)])

    types = [docs.schema[c].dataType.simpleString() for c in kept] + ["double"]
    rows = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)], "text", F.col("n_chars").cast("long"))
    return rows.mapInArrow(score, ", ".join(f"`{i}` {t}" for i, t in enumerate(types))).toDF(*kept, "quality_score")
