"""Mixing of sources to target weights by systematic sampling.

Every document of a source is expected the same number of times in the mix:
the source's target over its size.  Going through the source in a fixed order,
these expectations are summed up and shifted by one random offset; a document
is taken once for every whole number that the running sum passes.  No document
comes more often than its expectation rounded up.

The order goes by size, so each stretch of alike documents gives its share and
the words taken stay close to the target.  Only the counts of small cells of
documents are summed over a whole source; inside a cell, rows are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells per source: size bands (steps of about 3%) times slices of equal-sized documents.
BANDS_PER_DOUBLING = 24
SLICES = 128


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Targets for sources (source, source_size) that share the total by weight.

    Sources ordered by name, null last, take the weights in turn.  No target
    exceeds ``most`` times its source; what that cuts off is shared among the
    others by weight.  The table has one row per source, so it is small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighted = weighted.withColumn("full", most * F.col("source_size") / F.col("weight"))
    # Sources fill up in the order of ``full``; those before the first that has
    # room at the common level are full, the others take weight times level.
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = weighted.withColumn("level", rest / free)
    level = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything)
    target = F.least(most * F.col("source_size"), F.col("weight") * F.coalesce(level, F.col("full")))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 17) -> DataFrame:
    """How often each document enters a mix that gives its source the target weight.

    ``docs`` has doc_id, source and text; sources take ``weights`` in turn by
    name and share as many words as there are.  Returns the columns of
    ``docs`` with size (words), source_size, target (of its source), copies
    and taken (copies times size); columns with these names are replaced.
    Every row counts, also repeated ones; a null text has no words and, like
    every document of a source without words, is never taken.  Reruns give
    the same mix; another ``seed`` moves the offset.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = [c for c in docs.columns if c not in added]
    size = word_count(F.col("text"))
    # Sizes are counted behind a generator, which keeps the optimizer from counting again for each use.
    # The caller's columns stay in one struct, where no name can clash with those added here.
    rows = docs.select(F.struct(*kept).alias("row"), "source", "doc_id", F.explode(F.array(size)).alias("size")).withColumns({
        "_band": F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING).cast("int"),
        "_slice": F.pmod(F.xxhash64("doc_id", "size"), F.lit(SLICES)).cast("int")})
    cell = ["source", "_band", "_slice"]
    cells = rows.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("_band", "_slice").rowsBetween(Window.unboundedPreceding, -1))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_of")
    cells = cells.withColumn("before", F.coalesce(before, F.lit(0))).join(targets, F.col("source").eqNullSafe(F.col("_of"))).select(
        F.struct(*cell).alias("_cell"), "before", "source_size", "target")
    nth = F.row_number().over(Window.partitionBy("_here").orderBy("size", "doc_id"))
    numbered = rows.withColumn("_here", F.struct(*cell)).withColumn("_nth", nth)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    upto = F.col("before") + F.col("_nth")
    copies = F.when(F.col("size") > 0, F.floor(upto * share + offset) - F.floor((upto - 1) * share + offset)).otherwise(0)
    return numbered.join(cells, F.col("_here") == F.col("_cell")).withColumn("copies", copies.cast("long")).select(
        "row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
