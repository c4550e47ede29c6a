"""Counting words: event-time and arrival-time windows, running and all-time counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = "10 seconds"


def window_counts(words: DataFrame, ts: str = "ts", size: str = WINDOW,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Tumbling-window occurrence counts per (``keys``, window, word).

    Windows are half-open, aligned to the epoch in UTC.  Rows with a null
    ``ts`` join no window.  The count is a partial-then-final hash
    aggregate, so a hot word is combined map-side before the shuffle.  On a
    stream with a watermark on ``ts`` the same plan emits closed windows.
    """
    return (
        words.where(F.col(ts).isNotNull())
        .groupBy(*keys, F.window(ts, size).alias("w"), "word")
        .count()
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "word", "count")
    )


def event_window_counts(words: DataFrame, size: str = WINDOW) -> DataFrame:
    """Occurrences per word in tumbling windows of event time ``ts``."""
    return window_counts(words, "ts", size)


def arrival_window_counts(words: DataFrame, size: str = WINDOW) -> DataFrame:
    """Occurrences per word in tumbling windows of processing time.

    Each occurrence is stamped with the wall clock when it is processed, as
    the live job does, so the windows are not reproducible; per word, the
    counts still add up to its number of occurrences.
    """
    stamped = words.withColumn("arrived", F.current_timestamp())
    return window_counts(stamped, "arrived", size)


def _local_ranks(batches):
    """Running count within one range partition, continued across Arrow batches."""
    last_word, last_rank = None, 0
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(local_rank=pd.Series(dtype="int64"))
            continue
        words = pdf["word"]
        run_id = (words != words.shift()).cumsum()
        rank = words.groupby(run_id).cumcount() + 1
        if words.iloc[0] == last_word:
            rank = rank + (run_id == run_id.iloc[0]).astype("int64") * last_rank
        last_word, last_rank = words.iloc[-1], int(rank.iloc[-1])
        yield pdf.assign(local_rank=rank.astype("int64"))


def running_word_counts(words: DataFrame, order: tuple[str, ...] = ("ts", "id", "pos"),
                        partitions: int | None = None) -> DataFrame:
    """Rolling count per word, one output per occurrence.

    ``count`` is the 1-based rank of the occurrence among the word's
    occurrences ordered by ``order`` (nulls first).

    A window partitioned by word would send every occurrence of a hot word to
    one task.  Instead the rows are range-partitioned on (word, order), so a
    hot word spans several partitions, and ranked in three steps:

    1. within each sorted partition (checkpointed, so every pass sees the
       same partitions), a running count per word (Arrow batches);
    2. per partition, its first word and the length of its last word's run;
       this table has one row per partition, so its size is bounded;
    3. a word continued from earlier partitions adds the runs it had there.
    """
    from wordsurge.workspace import ensure_rdd_checkpoint_dir

    spark = words.sparkSession
    keys = [F.col("word")] + [F.col(c).asc_nulls_first() for c in order]
    # As many ranges as the session's shuffle partitions (sized for the data),
    # and at least one per core.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    # Range bounds come from a sample, so two evaluations of the same plan
    # may cut the rows differently.  Both passes below must see the same
    # partitions: checkpoint the sorted ranges once to the shared folder.
    ensure_rdd_checkpoint_dir(spark)
    ranged = words.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    schema = T.StructType(ranged.schema.fields + [T.StructField("local_rank", T.LongType())])
    local = ranged.mapInPandas(_local_ranks, schema)

    runs = ranged.groupBy("_part", "word").count()
    per_part = runs.groupBy("_part").agg(
        F.min("word").alias("first_word"),
        F.max_by(F.struct("word", "count"), F.col("word")).alias("tail"),
    )
    offsets = _continued_offsets(per_part.select(
        "_part", "first_word", F.col("tail.word").alias("_tail_word"),
        F.col("tail.count").alias("_tail_count"),
    ))
    joined = local.join(
        F.broadcast(offsets),
        (local["_part"] == offsets["_p"]) & (local["word"] == offsets["_w"]),
        "left",
    )
    return joined.select(
        *words.columns,
        (F.col("local_rank") + F.coalesce(F.col("_offset"), F.lit(0))).alias("count"),
    )


def _continued_offsets(per_part: DataFrame) -> DataFrame:
    """Occurrences of each partition's first word in the partitions before it.

    ``per_part`` has one row per non-empty partition.  Because rows are
    range-partitioned on word first, a word's occurrences are contiguous, so
    they are the tails of the immediately preceding partitions that end with
    that word.
    """
    w = Window.orderBy("_part")
    marked = per_part.select(
        "_part", "first_word", "_tail_word", "_tail_count",
        F.lag("_tail_word").over(w).alias("_prev_tail"),
    )
    # Group consecutive partitions into runs sharing the same tail word.
    run_id = F.sum(F.when(F.col("_tail_word") == F.col("_prev_tail"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    marked = marked.withColumn("_run", run_id)
    within = Window.partitionBy("_run").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_run_total", F.sum("_tail_count").over(within))
    prev = Window.orderBy("_part")
    return marked.select(
        F.col("_part").alias("_p"),
        F.col("first_word").alias("_w"),
        F.when(F.lag("_tail_word").over(prev) == F.col("first_word"),
               F.lag("_run_total").over(prev)).alias("_offset"),
    )


def word_totals(words: DataFrame) -> DataFrame:
    """All-time occurrences per word."""
    return words.groupBy("word").count()


def new_words_per_window(words: DataFrame, size_seconds: int = 10) -> DataFrame:
    """For each word, the window of its first occurrence and its count there.

    One aggregate finds each word's earliest time and the per-window counts
    are joined on (word, window): both sides are keyed by word, so the join
    reuses the aggregate's partitioning instead of shuffling again.
    """
    from wordsurge.functions.time import floor_to

    timed = words.where(F.col("ts").isNotNull()).select(
        "word", floor_to(F.col("ts"), size_seconds).alias("window_start")
    )
    per_window = timed.groupBy("word", "window_start").count()
    first = per_window.groupBy("word").agg(F.min("window_start").alias("window_start"))
    return first.join(per_window, on=["word", "window_start"]).select("word", "window_start", "count")


def top_words_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each window, ranked 1..k.

    Ties go to the smaller word by code point (binary string order).
    """
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "word", "count")
    )


def episodes(counts: DataFrame) -> DataFrame:
    """Runs of a word's windows that follow each other without a gap, one row each.

    A word has at most one row per window of the input's time span.
    """
    order = Window.partitionBy("word").orderBy("window_start")
    starts = F.when(F.lag("window_end").over(order) == F.col("window_start"), 0).otherwise(1)
    runs = counts.withColumn("_new", starts).withColumn("_run", F.sum("_new").over(order))
    peak = F.max(F.struct("count", (-F.unix_micros("window_start")).alias("before")))
    return runs.groupBy("word", "_run").agg(
        F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"), F.sum("count").alias("total"), peak.alias("peak"),
    ).select("word", "episode_start", "episode_end", "windows", "total", F.col("peak.count").alias("peak_count"),
             F.timestamp_micros(-F.col("peak.before")).alias("peak_start"))
