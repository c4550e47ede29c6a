"""Rising-word patterns over each word's trending windows.

For one word, with its windows in time order:

* every window with count > 15 is a *first* and starts its own attempt;
* *increasing* is the earliest later window with count > 20 (it need not
  exceed the first);
* *End* is the earliest window after increasing whose count is strictly
  greater than increasing's.

Rows in between are skipped, a chosen row is never reconsidered, and matches
may overlap or share rows (skip-till-next-match).  ``match_followed_by``
stops after the second stage.

The matcher is a small per-word state machine.  Attempts waiting for a second
stage share their future: they all take the next row above 20.  Attempts
waiting for an End depend only on their second row, and because a new row
resolves every waiting second row with a lower count, those waiting rows form
a stack with non-increasing counts.  The same step function serves batch
(rows hash-partitioned by word and sorted by window, then one pass per
partition with ``mapInPandas``; a word has at most one row per 10-second
window of the input's time span) and streaming (the same pass over each batch,
going on from the two lists saved per word).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FIRST_ABOVE = 15
INCREASING_ABOVE = 20

PAIR_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("first_start", T.TimestampType()),
    T.StructField("first_count", T.LongType()),
    T.StructField("increasing_start", T.TimestampType()),
    T.StructField("increasing_count", T.LongType()),
])
MATCH_SCHEMA = T.StructType(PAIR_SCHEMA.fields + [
    T.StructField("end_start", T.TimestampType()),
    T.StructField("end_count", T.LongType()),
])


class RisingMatcher:
    """Per-word matcher state: attempts waiting for a second and for a third row.

    Times are kept as integers (microseconds since the epoch) so the state
    serializes to JSON unchanged.
    """

    def __init__(self, first_above: int = FIRST_ABOVE, increasing_above: int = INCREASING_ABOVE,
                 waiting=None, pending=None, last_start=None):
        self.first_above = first_above
        self.increasing_above = increasing_above
        self.waiting: list[list[int]] = waiting or []   # [start, count] of firsts
        self.pending: list[list] = pending or []         # [start, count, [[start, count], ...]]
        self.last_start = last_start

    def step(self, start: int, count: int, pairs: list, matches: list) -> None:
        """Feeds one window; appends completed pairs and matches."""
        while self.pending and self.pending[-1][1] < count:
            inc_start, inc_count, firsts = self.pending.pop()
            for f_start, f_count in firsts:
                matches.append((f_start, f_count, inc_start, inc_count, start, count))
        if count > self.increasing_above and self.waiting:
            for f_start, f_count in self.waiting:
                pairs.append((f_start, f_count, start, count))
            self.pending.append([start, count, self.waiting])
            self.waiting = []
        if count > self.first_above:
            self.waiting.append([start, count])
        self.last_start = start

    def to_json(self) -> str:
        return json.dumps([self.waiting, self.pending, self.last_start])

    @classmethod
    def from_json(cls, text: str, first_above: int, increasing_above: int) -> "RisingMatcher":
        waiting, pending, last_start = json.loads(text)
        return cls(first_above, increasing_above, waiting, pending, last_start)


def _match_partition(batches: Iterator[pd.DataFrame], first_above: int, increasing_above: int,
                     stages: int) -> Iterator[pd.DataFrame]:
    """Matches every word of one partition, rows sorted by (word, window_start).

    One matcher runs per word; its state carries across Arrow batches, so a
    word split over batches is matched as one sequence.
    """
    schema = PAIR_SCHEMA if stages == 2 else MATCH_SCHEMA
    word, matcher = None, None
    for pdf in batches:
        out: list = []
        pairs: list = []
        matches: list = []
        starts = pdf["window_start"].tolist()
        for w, start, count in zip(pdf["word"].tolist(), starts, pdf["count"].astype("int64").tolist()):
            if w != word:
                word, matcher = w, RisingMatcher(first_above, increasing_above)
            found = pairs if stages == 2 else matches
            before = len(found)
            matcher.step(start, count, pairs, matches)
            out.extend((w,) + t for t in found[before:])
        yield _rows_frame(out, schema)


def _rows_frame(rows: list, schema: T.StructType) -> pd.DataFrame:
    names = [f.name for f in schema.fields]
    return pd.DataFrame(rows, columns=names).astype({name: "int64" for name in names[1:]})


def _in_micros(schema: T.StructType) -> T.StructType:
    """``schema`` with times as microseconds: they pass through pandas in any time zone."""
    return T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
                         for f in schema.fields])


def _match(counts: DataFrame, first_above: int, increasing_above: int, stages: int) -> DataFrame:
    """Rows of one word go to one partition, sorted by window; a word holds at
    most one row per window of the input's time span."""
    schema = PAIR_SCHEMA if stages == 2 else MATCH_SCHEMA
    candidates = counts.where(F.col("count") > F.lit(min(first_above, increasing_above))).select(
        "word", F.unix_micros("window_start").alias("window_start"), "count"
    )
    ordered = candidates.repartition("word").sortWithinPartitions("word", "window_start")

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _match_partition(batches, first_above, increasing_above, stages)

    found = ordered.mapInPandas(per_partition, _in_micros(schema))
    return found.select(*[F.timestamp_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                          else F.col(f.name) for f in schema.fields])


def match_followed_by(counts: DataFrame, first_above: int = FIRST_ABOVE,
                      increasing_above: int = INCREASING_ABOVE) -> DataFrame:
    """Each first (count > 15) paired with the next later window above 20."""
    return _match(counts, first_above, increasing_above, 2)


def match_rising(counts: DataFrame, first_above: int = FIRST_ABOVE,
                 increasing_above: int = INCREASING_ABOVE, within_seconds: int | None = None) -> DataFrame:
    """Three-window rising matches; with ``within_seconds``, End must come that soon.

    An attempt whose earliest End is too late expires; no later row replaces
    it, so the time limit is a filter on the unlimited matches.
    """
    out = _match(counts, first_above, increasing_above, 3)
    if within_seconds is not None:
        limit = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
        out = out.where(F.col("end_start") - F.col("first_start") <= limit)
    return out


_FOLLOWED_SCHEMA = T.StructType(_in_micros(MATCH_SCHEMA).fields + [T.StructField("end_close", T.LongType())])


def follow_rising(windows: DataFrame, first_above: int = FIRST_ABOVE, increasing_above: int = INCREASING_ABOVE) -> DataFrame:
    """Rising matches in a stream of windows, with the close of each End window.

    Each word's matcher is kept in keyed state from one batch to the next.  A
    window not later than the word's last one is a repeat and is skipped.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        matcher = RisingMatcher.from_json(state.get[0], first_above, increasing_above) if state.exists else (
            RisingMatcher(first_above, increasing_above))
        found: list = []
        # A word has one row per window at most.
        for start, close, count in sorted(row for pdf in batches for row in zip(*(pdf[c].tolist() for c in ("start", "close", "count")))):
            if matcher.last_start is None or start > matcher.last_start:
                matches: list = []
                matcher.step(start, count, [], matches)
                found.extend((key[0], *match, close) for match in matches)
        state.update((matcher.to_json(),))
        yield _rows_frame(found, _FOLLOWED_SCHEMA)

    rows = windows.select("word", F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("close"), "count")
    found = rows.groupBy("word").applyInPandasWithState(
        run, _FOLLOWED_SCHEMA, T.StructType([T.StructField("matcher", T.StringType())]), "append", GroupStateTimeout.NoTimeout)
    times = ("first_start", "increasing_start", "end_start", "end_close")
    return found.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in found.columns])


def format_alerts(matches: DataFrame) -> DataFrame:
    """One alert line per match: ``word``, ``first_start``, ``value``.

    The line lists the three stages in order, with the word exactly as stored:
    'the word {first=[(w,16)], increasing=[(w,21)], End=[(w,22)]}'.
    """
    value = F.format_string(
        "the word {first=[(%s,%d)], increasing=[(%s,%d)], End=[(%s,%d)]}",
        F.col("word"), F.col("first_count"), F.col("word"), F.col("increasing_count"),
        F.col("word"), F.col("end_count"),
    )
    return matches.select("word", "first_start", value.alias("value"))
