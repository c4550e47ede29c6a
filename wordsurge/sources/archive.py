"""The message archive: landed messages with a nested author profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsurge.functions.time import parse_created_at


def archive_messages(posts: DataFrame, *columns: str | Column, where: Column | None = None) -> DataFrame:
    """One row per ``post_id``: the earliest landed copy, with the requested columns.

    The archive lands some messages more than once.  The copy with the
    smallest ``ingested_at`` is the message (ties are broken by a hash of the
    copy, so the choice is deterministic).  Only ``post_id``, the landing
    time and the requested columns enter the de-duplicating shuffle.
    ``where`` applies to the chosen copy and may only use the requested
    columns; a copy that fails it travels without its content.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    copies = posts.select("post_id", F.col("ingested_at").alias("_landed"), *cols)
    copy = F.struct(*copies.columns[2:])
    copies = copies.select("post_id", "_landed", F.xxhash64(copy).alias("_tie"),
                           (copy if where is None else F.when(where, copy)).alias("_copy"))
    # A rank-one window needs one sort after the shuffle, where a min_by
    # aggregate over the copy would sort on both sides of it.
    first = Window.partitionBy("post_id").orderBy("_landed", "_tie")
    chosen = copies.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1)
    return chosen.where(F.col("_copy").isNotNull()).select("post_id", "_copy.*")


def with_ts(df: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Adds ``ts``, the instant named by the creation-time string (or null)."""
    return df.withColumn("ts", parse_created_at(F.col(created_at)))
