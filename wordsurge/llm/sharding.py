"""Dealing documents to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone (Lamping and
Veach, 2014).  The key's own random numbers say at which shard counts it moves,
and always to the newest shard: going from n to n + 1 shards moves one row in
n + 1, and none between the old shards.  There is no table of ring positions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.ordering import number_rows
from wordsurge.llm.tables import store

# The key's random numbers: next = last * MULTIPLIER + 1, modulo 2^64.
MULTIPLIER = 2862933555777941757
TWO_64 = Decimal(1 << 64)
# A key jumps about ln(shards) times; the few that jump more often take a second, full walk.
USUAL_JUMPS = 40


def _next(number: Column) -> Column:
    return ((number * F.lit(Decimal(MULTIPLIER)) + 1) % F.lit(TWO_64)).cast("decimal(20,0)")


def _target(at: Column) -> Column:
    """The shard that a key moves to next, given the state of its walk."""
    high = F.call_function("div", at["number"], F.lit(Decimal(1 << 33)))
    return ((at["shard"] + 1) * (F.lit(float(1 << 31)) / (high + 1))).cast("long")


def walk(key: Column, shards: int) -> Column:
    """Follows the jumps of a 64-bit integer key up to ``shards`` shards.

    Returns a struct of its ``shard`` (from 0) and the random ``number`` of its next jump.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def step(at: Column, _: Column) -> Column:
        return F.when(_target(at) < shards, F.struct(_target(at).alias("shard"), _next(at["number"]).alias("number"))).otherwise(at)

    unsigned = (key.cast("decimal(20,0)") + F.when(key < 0, F.lit(TWO_64)).otherwise(F.lit(Decimal(0)))).cast("decimal(20,0)")
    start = F.struct(F.lit(0).cast("long").alias("shard"), _next(unsigned).alias("number"))
    at = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, step)
    if shards <= USUAL_JUMPS:
        return at
    rest = F.sequence(F.lit(1), F.lit(shards))
    return F.get(F.transform(F.array(at), lambda last: F.when(_target(last) < shards, F.aggregate(rest, last, step)).otherwise(last)), F.lit(0))


def with_shard(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Adds ``shard`` and ``grown_shard``, the shard that a row has once there is one more.

    Keys of any type are hashed first, so that runs of ids spread evenly.  A
    null key is a key like others.  Columns with the added names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "grown_shard")]
    # A generator keeps the walk from being followed once for each use.
    found = rows.select(F.struct(*kept).alias("row"), F.explode(F.array(walk(F.xxhash64(key), shards))).alias("at"))
    moved = F.when(_target(F.col("at")) == shards, F.lit(shards)).otherwise(F.col("at.shard"))
    return found.select("row.*", F.col("at.shard").cast("int").alias("shard"), moved.cast("int").alias("grown_shard"))


def number_in_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``with_shard`` and ``slot``, the place of each row in its shard by key, without gaps from 0.

    Repeated rows take a slot each.  Give only the columns needed: all of them are stored and sorted.
    """
    return number_rows(store(with_shard(rows, shards, key), "shards"), ["shard"], [key], "slot")


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id", files: int = 1) -> None:
    """Writes rows as one folder per shard (``shard=0`` and so on), each in ``files`` parts.

    ``path`` must not exist yet.  Parts are dealt by row, so neither a repeated
    key nor a large shard falls to a single task.
    """
    placed = with_shard(rows, shards, key).drop("grown_shard")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(files))
    placed.withColumn("_part", part).repartition(shards * files, "shard", "_part").drop("_part").write.partitionBy("shard").parquet(path)
