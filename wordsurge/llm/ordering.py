"""Numbering of rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsurge.llm.tables import store


def number_rows(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``, the place (from 0) of each row in its group, by ``order`` with nulls first.

    A window over the groups would sort a group that holds most rows in one
    task.  Here the rows are cut into ranges of equal size, which a large group
    spans, and numbered inside each range.  Only the first group of a range can
    have begun earlier, so what is carried over is at most one row per range.

    Rows equal in ``order`` are numbered as they come in; they may be split too.
    ``rows`` is read twice, so costly ones should be stored first.  A column
    that is already called ``name`` is replaced; null groups are groups too.
    """
    kept = [c for c in rows.columns if c != name]
    # The caller's columns stay inside one struct, where no name can clash with those added here.
    packed = rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("came"))
    keys, places = [f"row.{c}" for c in group], [*[f"row.{c}" for c in order], "came"]
    cut = packed.repartitionByRange(*[F.col(c).asc_nulls_first() for c in [*keys, *places]])
    ranged = store(cut.withColumn("part", F.spark_partition_id()), "ranges")
    of = F.struct(F.lit(0), *keys)
    counts = ranged.groupBy("part", of.alias("of")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begun = counts.select(F.struct("part", "of").alias("at"), before.alias("before")).where("before > 0")
    nth = F.row_number().over(Window.partitionBy("part", *keys).orderBy(*places)) - 1
    numbered = ranged.withColumn("nth", nth).join(F.broadcast(begun), F.struct("part", of) == F.col("at"), "left")
    return numbered.select("row.*", (F.col("nth") + F.coalesce("before", F.lit(0))).cast("long").alias(name))
