"""Time expressions: message timestamps and epoch-aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the service's creation time, e.g. "Mon Mar 04 07:15:02 +0000 2024":
# English weekday, month, day, time, numeric offset and year.
CREATED_AT_SHAPE = (
    "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{1,2} "
    "[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)
CREATED_AT_FORMAT = "MMM d HH:mm:ss Z yyyy"


def parse_created_at(created_at: Column) -> Column:
    """Instant named by a creation-time string, or null if it is not of that form.

    The weekday is required to be an English weekday name but is not checked
    against the date.  Spark's parser rejects weekday patterns, so the weekday
    is cut off before parsing.
    """
    rest = F.substring(created_at, 5, 1 << 20)
    parsed = F.try_to_timestamp(rest, F.lit(CREATED_AT_FORMAT))
    return F.when(created_at.rlike(CREATED_AT_SHAPE), parsed)


def floor_to(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
