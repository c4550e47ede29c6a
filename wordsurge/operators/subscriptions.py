"""Matching messages against a table of stored subscriptions.

Each subscription holds tracked terms, geographic boxes and followed user
ids.  All three become keys of one equi-join with the (small, size-checked
and broadcast) subscription side, so no message is ever paired with every
subscription:

* terms: the word runs of the text; a term needs all of its runs;
* users: the author's id and the id that the message replies to;
* boxes: a coarse grid.  Each box lists the grid cells it overlaps, each point
  names its one cell, and the exact edge test runs on the joined candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.functions.text import term_runs
from wordsurge.operators.filters import term_table
from wordsurge.operators.joins import broadcast_if_small

CELL_DEGREES = 10


def _cell(value: Column, low: float, high: float) -> Column:
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.floor(clamped / CELL_DEGREES).cast("int")


def _box_cells(subs: DataFrame) -> DataFrame:
    boxes = subs.select("sub_id", F.explode("boxes").alias("b")).select(
        "sub_id", "b.west", "b.south", "b.east", "b.north"
    ).where(F.col("west").isNotNull() & F.col("east").isNotNull()
            & F.col("south").isNotNull() & F.col("north").isNotNull())
    lon_lo, lon_hi = _cell(F.col("west"), -180, 180), _cell(F.col("east"), -180, 180)
    lon_cells = F.when(
        F.col("west") <= F.col("east"), F.sequence(lon_lo, lon_hi)
    ).otherwise(F.concat(F.sequence(lon_lo, _cell(F.lit(180.0), -180, 180)),
                         F.sequence(_cell(F.lit(-180.0), -180, 180), lon_hi)))
    lat_cells = F.sequence(_cell(F.col("south"), -90, 90), _cell(F.col("north"), -90, 90))
    return (boxes.withColumn("lon_cell", F.explode(lon_cells))
            .withColumn("lat_cell", F.explode(lat_cells)))


def _in_box(lon: Column, lat: Column) -> Column:
    in_lat = lat.between(F.col("south"), F.col("north"))
    in_lon = F.when(F.col("west") <= F.col("east"), lon.between(F.col("west"), F.col("east"))) \
        .otherwise((lon >= F.col("west")) | (lon <= F.col("east")))
    return in_lat & in_lon


def index_subscriptions(subs: DataFrame) -> DataFrame:
    """Subscriptions as the keys that matching messages carry.

    One row per key: ``sub_id``, the ``part`` (a term, a user or a box), the
    number of its keys that a message ``needs``, and for boxes their edges.
    """
    terms = subs.select("sub_id", F.explode("terms").alias("term")).where(F.col("term").isNotNull())
    no_box = [F.lit(None).cast("double").alias(c) for c in EDGES]
    users = subs.select("sub_id", F.explode("user_ids").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    user = _user_key(F.col("uid"))
    return (
        term_table(terms, keys=("sub_id",)).select(
            "sub_id", F.concat(F.lit("term "), "term").alias("part"), F.col("n_runs").alias("needs"),
            F.concat(F.lit("run "), "run").alias("key"), *no_box)
        .unionByName(users.select("sub_id", user.alias("part"), F.lit(1).alias("needs"), user.alias("key"), *no_box))
        .unionByName(_box_cells(subs).distinct().select(
            "sub_id", F.concat_ws(" ", F.lit("box"), *EDGES).alias("part"), F.lit(1).alias("needs"),
            _cell_key(F.col("lon_cell"), F.col("lat_cell")).alias("key"), *EDGES))
    )


def subscription_matches(messages: DataFrame, index: DataFrame, id_col: str = "post_id",
                         text_col: str = "text", lon: str = "lon", lat: str = "lat",
                         author: str = "author_id", reply_to: str = "in_reply_to_user_id",
                         keep: tuple[str, ...] = (), every: bool = False) -> DataFrame:
    """(sub_id, ``id_col``, ``keep``) for every message matching a part of a subscription.

    ``messages`` holds one row per ``id_col`` and is read once: each message
    lists its distinct keys, and one join with ``index`` (see
    ``index_subscriptions``) finds all parts.  Null or empty lists add
    nothing; a subscription with no parts matches nothing.  A message
    matching several parts appears once per subscription.  With ``every``,
    each message also appears once with a null ``sub_id``.
    """
    point = _cell_key(_cell(F.col(lon), -180, 180), _cell(F.col(lat), -90, 90))
    runs = F.transform(term_runs(F.coalesce(text_col, F.lit(""))), lambda run: F.concat(F.lit("run "), run))
    keys = F.array_distinct(F.concat(runs, F.array(_user_key(F.col(author)), _user_key(F.col(reply_to)), point)))
    if every:
        keys = F.array_append(keys, F.lit("every"))
        index = index.unionByName(index.sparkSession.range(1).select(
            F.lit("every").alias("part"), F.lit(1).alias("needs"), F.lit("every").alias("key")), allowMissingColumns=True)
    carried = messages.select(id_col, *keep, F.col(lon).alias("_lon"), F.col(lat).alias("_lat"), F.explode(keys).alias("key"))
    found = carried.join(broadcast_if_small(index), "key").where(
        F.col("west").isNull() | _in_box(F.col("_lon"), F.col("_lat")))
    return (found.groupBy(id_col, *keep, "sub_id", "part", "needs").count().where("count = needs")
            .select("sub_id", id_col, *keep).distinct())


EDGES = ("west", "south", "east", "north")


def _user_key(user: Column) -> Column:
    return F.concat(F.lit("user "), user.cast("string"))


def _cell_key(lon_cell: Column, lat_cell: Column) -> Column:
    return F.concat(F.lit("cell "), lon_cell.cast("string"), F.lit(" "), lat_cell.cast("string"))
