"""Feed hygiene: redelivery, corrupt lines, audits and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_AFTER = "3 hours"


def choose_text(parsed: DataFrame, field: str = "text") -> Column:
    """The string a message's words are taken from.

    For 'text': the top-level text; the word 'null' for a JSON-null text; for
    a missing text, the author's profile text (or 'null' when that is JSON
    null).  For another field, the author's value of it ('null' when JSON
    null).  Missing, object or array values give null.
    """
    def rendered(value: str, kind: str) -> Column:
        return (F.when(F.col(kind) == "value", F.col(value))
                .when(F.col(kind) == "null", F.lit("null")))

    if field == "text":
        return (F.when(F.col("text_kind") == "missing", rendered("user_text", "user_text_kind"))
                .otherwise(rendered("text", "text_kind")))
    if field == "location":
        return rendered("user_location", "user_location_kind")
    raise ValueError(f"unsupported field {field!r}; use 'text' or 'location'")


def earliest_per_message(parsed: DataFrame) -> DataFrame:
    """Message lines with an id, one per id: the earliest arrival, then smallest line_id.

    A hash aggregate with a map-side partial step; redeliveries of one id
    are merged before the shuffle.
    """
    msgs = parsed.where((F.col("kind") == "message") & F.col("id").isNotNull())
    first = F.min(F.struct("arrival_ts", "line_id")).alias("first")
    return msgs.groupBy("id").agg(first).select(
        "id", F.col("first.line_id").alias("line_id"), F.col("first.arrival_ts").alias("arrival_ts")
    )


def dedupe_messages(parsed: DataFrame) -> DataFrame:
    """The full parsed row of the earliest line of every message id.

    One aggregate carries the whole row, so the lines are parsed once.
    """
    msgs = parsed.where((F.col("kind") == "message") & F.col("id").isNotNull())
    others = [c for c in msgs.columns if c != "id"]
    first = F.min_by(F.struct(*others), F.struct("arrival_ts", "line_id")).alias("_first")
    return msgs.groupBy("id").agg(first).select("id", "_first.*").select(*parsed.columns)


def earliest_lines(messages: DataFrame) -> DataFrame:
    """Message lines, one per message id (the earliest), plus every line without an id."""
    with_id = dedupe_messages(messages)
    return with_id.unionByName(messages.where(F.col("id").isNull()).select(*with_id.columns))


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with their metadata."""
    return parsed.where(F.col("corrupt_record").isNotNull()).select(
        "line_id", "feed_partition", "arrival_ts", "value"
    )


def feed_line_audit(parsed: DataFrame) -> DataFrame:
    """Lines and redelivered lines per (feed_partition, status).

    status is 'corrupt' or the line's kind.  A line is a duplicate when an
    earlier-arriving line (by arrival_ts, then line_id) has the same value.
    Both sides are aggregated by the line's digest before they meet, so a
    value sent many times never gathers its lines in one task.
    """
    status = F.when(F.col("corrupt_record").isNotNull(), "corrupt").otherwise(F.col("kind"))
    # Lines are compared by a SHA-256 digest and their length: 40 bytes per
    # line cross the shuffles instead of lines of up to tens of kilobytes.
    digest = F.struct(F.unhex(F.sha2(F.col("value"), 256)).alias("sha"), F.length("value").alias("len"))
    lines = parsed.select(digest.alias("digest"), "feed_partition", "arrival_ts", "line_id",
                          status.alias("status"))
    per_group = lines.groupBy("digest", "feed_partition", "status").agg(F.count(F.lit(1)).alias("n"))
    first = lines.groupBy("digest").agg(
        F.min_by(F.struct("feed_partition", "status"), F.struct("arrival_ts", "line_id")).alias("first")
    )
    joined = per_group.join(first, "digest")
    holds_first = ((F.col("first.feed_partition") == F.col("feed_partition"))
                   & (F.col("first.status") == F.col("status"))).cast("long")
    return (joined.groupBy("feed_partition", "status")
            .agg(F.sum("n").alias("lines"), F.sum(F.col("n") - holds_first).alias("duplicates")))


def late_or_untimed(messages: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Messages a trending stream leaves out: no time, or older than ``late_after`` at arrival."""
    late = F.col("ts") < F.col("arrival_ts") - F.expr(f"INTERVAL {late_after}")
    reason = F.when(F.col("ts").isNull(), "untimed").when(late, "late")
    return messages.select("id", "line_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def in_time(late_after: str = LATE_AFTER) -> Column:
    """True for a timed message at most ``late_after`` older than its arrival."""
    return F.col("ts").isNotNull() & (F.col("ts") >= F.col("arrival_ts") - F.expr(f"INTERVAL {late_after}"))
