"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side that is shipped whole to every task, in rows and in bytes
# (as JSON, which is about what the rows take in memory).  Word lists and
# subscription tables sit far below; anything larger falls back to a shuffle
# join, where adaptive execution can still split skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows and ``byte_limit`` bytes.

    The check reads at most ``limit + 1`` rows, so it stays cheap for the
    small tables it is meant for and bounded for large ones.
    """
    if df.isStreaming:
        return df
    rows, size = df.limit(limit + 1).agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if rows <= limit and (size or 0) <= byte_limit else df
