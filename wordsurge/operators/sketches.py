"""Approximate summaries: distinct counts, heavy words and count quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of buckets of the HyperLogLog sketches: 2^14 buckets give
# a relative standard error near 0.8%.  The sketches keep exact hash lists
# while a group is small, so small groups are counted exactly.
HLL_LG_K = 14


def distinct_sketch(column: str, lg_k: int = HLL_LG_K):
    """A mergeable HyperLogLog sketch of ``column`` (an aggregate expression)."""
    return F.hll_sketch_agg(column, lg_k)


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct count of ``column`` per ``keys``, as a DOUBLE.

    Sketches are built map-side and merged after the shuffle, so each key
    ships one bounded sketch however many rows it has.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(distinct_sketch(column, lg_k)).cast("double").alias(out))


def heavy_words(words: DataFrame, bucket: str, share: float = 0.002, tracked: int = 1 << 14) -> DataFrame:
    """Words whose count in a bucket reaches ``share`` of the bucket's rows.

    Each bucket keeps a sketch of at most ``tracked`` words, built map-side
    and merged, however large the vocabulary.  An estimate ``est`` is at most
    3.5 / ``tracked`` of the bucket's rows away from the true count, so every
    word at or above ``share`` is returned and none far below it.
    """
    slack = 3.5 / tracked
    top = F.expr(f"approx_top_k(word, {int(1 / (share - slack)) + 1}, {tracked})")
    found = words.groupBy(bucket).agg(F.count("word").alias("n"), top.alias("top"))
    return (found.select(bucket, "n", F.inline("top").alias("word", "est"))
            .where(F.col("est") >= F.col("n") * F.lit(share - slack)).select(bucket, "word", "est"))


def count_quantiles(counts: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``count``: one (q, value) row per quantile.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; each value is a count present in the input whose rank is within
    ``n / accuracy`` of ``q * n``.
    """
    est = counts.agg(F.percentile_approx("count", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


