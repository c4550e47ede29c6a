"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, each described by its mean and its deviation
from it.  Two segments' inner product is at most length * mean * mean plus
deviation * deviation, which bounds their distance from below (the larger the
inner product, the smaller the distance).  Few long segments rule out most
candidates, more and shorter ones some of the rest, and only survivors are
compared in full.

Vectors and queries meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 8192
QUERY_BLOCK = 512
SEGMENTS = (4, 16)
# Integers up to here and their sums are exact as doubles.
EXACT = 2.0**53


def quantized(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null unless all are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are upper bounds of those of ``vectors``."""
    parts = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        mean = part.mean(axis=1)
        parts += [mean * part.shape[1] ** 0.5, np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1))]
    return np.stack(parts, axis=1)


def _best(k: int, segments: Sequence[int]):
    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query_id": [], "query_key": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by([("vec_id", "ascending")])
            ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            a, b = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (queries, vectors))
            top = _search(a, b, asked[:, None] == ids, k, segments)
            for q, (found, scores) in enumerate(top):
                out["vec_id"].append(ids[found])
                out["score"].append(scores)
                out["query_id"].append(np.full(len(found), asked[q]))
                out["query_key"].append(np.full(len(found), queries["key"][q].as_py()))
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})

    return best


def _search(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int, segments: Sequence[int]):
    """For each query, positions and scores of its ``k`` best vectors, ties to the first."""
    a, b = queries.astype(np.float64), vectors.astype(np.float64)
    if (np.abs(a).max(initial=0) * np.abs(b).max(initial=0)) * max(1, a.shape[1]) >= EXACT:
        a, b = queries.astype(object), vectors.astype(object)
        segments = ()
    alive, floor, slack = ~own, None, None
    for level in segments if a.shape[1] else ():
        bound = _statistics(a, level) @ _statistics(b, level).T
        if floor is None:
            # The k candidates of highest bound give a score that the answer cannot fall below.
            slack = 1e-9 * (1 + np.abs(bound).max())
            first = np.argpartition(np.where(own, -np.inf, bound), -min(k, len(b)), axis=1)[:, -min(k, len(b)):]
            tried = np.einsum("qd,qkd->qk", a, b[first])
            tried[np.take_along_axis(own, first, axis=1)] = -np.inf
            floor = tried.min(axis=1, keepdims=True) if k <= len(b) else np.full((len(a), 1), -np.inf)
        alive &= bound + slack >= floor
    some = np.flatnonzero(alive.any(axis=0))
    scores = a @ b[some].T if a.shape[1] else np.zeros((len(a), len(some)))
    for q in range(len(a)):
        at = np.flatnonzero(alive[q, some])
        mine = scores[q, at]
        if len(at) > k and mine.dtype != object:
            at = at[mine >= np.partition(mine, -k)[-k]]
        order = sorted(at.tolist(), key=lambda i: -scores[q, i])[:k]
        yield some[order], np.array([int(scores[q, i]) for i in order], np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, *, k: int = 20, segments: Sequence[int] = SEGMENTS) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query.

    Both tables have vec_id and vector (array<long>); rows with a null in
    either take no part.  A query is not compared with rows of its own vec_id,
    nor with vectors of another length.  Ties go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id and score.  Repeated query rows
    are answered once; queries that share an id but differ are each answered.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and vector is not null").select(
            F.col("vec_id").cast("long"), "vector", F.size("vector").alias("length"), F.xxhash64("vector").alias("key"))

    vectors, queries = usable(vectors), usable(queries).distinct()
    vector_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", "key"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    keys = ["length", "query_block", "vector_block"]
    left = blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
    right = blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_best(k, segments), "query_id long, query_key long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
