"""Language of a text by a string kernel.

Two texts are alike when they hold the same byte sequences of two and three
bytes; how often does not matter (a blended spectrum kernel of presence).
Ridge regression, one language against the rest, runs on the likeness to a
few landmark texts (the Nyström approximation).  As the kernel is an inner
product, the landmarks fold into one weight for each sequence and language,
so a block of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsurge.llm.words import pieces
from wordsurge.operators.joins import broadcast_if_small

ORDERS = (2, 3)
BUCKETS = 1 << 14
RIDGE = 1e-2
# How many times the wanted texts pass the first cut, to make up for the estimate of how many there are.
SPARE = 8
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length rows of the byte sequences that each text holds, in blocks of texts."""
    for _, _, words in pieces(texts, lower=True, limit=1 << 20):
        edges = np.append(words.starts, len(words.data))[words.first]
        data = words.data.astype(np.uint32)
        for low in range(0, len(edges) - 1, 128):
            part = edges[low:low + 129]
            owner = np.repeat(np.arange(len(part) - 1), np.diff(part))
            rows = np.zeros((len(part) - 1, len(ORDERS) * BUCKETS), np.float32)
            for nth, order in enumerate(ORDERS):
                if part[-1] - part[0] < order:
                    continue
                code = np.zeros(part[-1] - part[0] - order + 1, np.uint32)
                for k in range(order):
                    code = code << np.uint32(8) | data[part[0] + k:part[-1] - order + 1 + k]
                inside = owner[:len(code)] == owner[order - 1:]
                code = (code * np.uint32(0x9E3779B1)) >> np.uint32(18)
                rows[owner[:len(code)][inside], nth * BUCKETS + code[inside]] = 1
                block = rows[:, nth * BUCKETS:(nth + 1) * BUCKETS]
                block /= np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1) * len(ORDERS))
            yield rows


def fit_languages(docs: DataFrame, *, per_language: int = 500, landmarks: int = 60) -> LanguageModel:
    """Learns from ``docs`` (text, lang).

    At most ``per_language`` different texts of each language are used, those
    of smallest hash, and ``landmarks`` of those serve as landmarks.  Rows
    without a language or a letter teach nothing.
    """
    # A first cut by hash keeps a common language's texts from meeting in one task.  Copies share a hash, so
    # the share that passes depends on the different texts, not on the rows.
    usable = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = usable.groupBy("lang").agg((F.lit(SPARE * per_language) / F.approx_count_distinct("text")).alias("share"))
    rank = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    known = usable.join(broadcast_if_small(sizes), "lang").where(rank <= F.col("share")).select("lang", "text").distinct()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    table = known.select("lang", "text", nth.alias("nth")).where(
        F.col("nth") <= per_language).orderBy("nth", "lang").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((len(ORDERS) * BUCKETS, 0), np.float32), np.zeros(0))
    marks = np.concatenate(list(presence(table.filter(pc.less_equal(table["nth"], landmarks))["text"])))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-6 * values[-1]
    root = vectors[:, use] / np.sqrt(values[use])
    likeness = np.concatenate([rows @ marks.T for rows in presence(table["text"])]).astype(np.float64) @ root
    truth = np.array([[1.0 if lang == each else -1.0 for each in languages] for lang in table["lang"].to_pylist()])
    # Every language weighs the same, however many of its texts there are.
    weight = 1 / (truth > 0).sum(axis=0)[(truth > 0).argmax(axis=1)][:, None]
    weight /= weight.sum()
    centre, level = (weight * likeness).sum(axis=0), (weight * truth).sum(axis=0)
    spread = (likeness - centre) * weight
    ridge = RIDGE * np.trace(spread.T @ likeness) / len(centre) * np.eye(len(centre))
    slopes = np.linalg.solve(spread.T @ (likeness - centre) + ridge, spread.T @ (truth - level))
    return LanguageModel(languages, (marks.T @ (root @ slopes)).astype(np.float32), level - centre @ slopes)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) for its whole texts.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if the model knows no language.  Columns of ``docs`` with these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            known = batch.column(len(kept) + 1).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            if known.any():
                texts = batch.column(len(kept)).filter(pa.array(known))
                values = np.concatenate([rows @ model.weights for rows in presence(texts)]) + model.offset
                odds = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
                best[known], score[known] = values.argmax(axis=1), 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[str(i) for i in range(len(kept) + 2)])

    types = [docs.schema[c].dataType.simpleString() for c in kept] + ["string", "double"]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)], "text", letters)
    return rows.mapInArrow(predict, ", ".join(f"`{i}` {t}" for i, t in enumerate(types))).toDF(*kept, "lang_pred", "lang_score")
