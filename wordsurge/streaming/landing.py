"""The landed feed: parsed lines in one table, and the changes each batch makes to it.

A stream parses every line once and appends it to the landed table, one
commit per micro-batch, partitioned by kind (``message``, ``delete``,
``limit`` or ``corrupt``).  Landing keeps no state, so a line is never too
late.  A message is the earliest line of its id, chosen when reading.

Jobs that keep totals follow the table.  ``follow_messages`` keeps the
earliest line of every message id in keyed state and hands on the lines that
became the earliest of their message (``sign`` 1) and the lines that they
replace (``sign`` -1), so sums over all changes are exact in whatever order
lines arrive and however much later they are sent again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordsurge.streaming import state as St
from wordsurge.streaming import tables as Tb

LANDED_SCHEMA = (
    "line_id BIGINT, feed_partition INT, arrival_ts TIMESTAMP, id BIGINT, created_at STRING, ts TIMESTAMP, "
    "text STRING, text_kind STRING, reply_to BIGINT, user_id BIGINT, user_lang STRING, user_location STRING, "
    "user_location_kind STRING, user_text STRING, user_text_kind STRING, lon DOUBLE, lat DOUBLE, "
    "deleted_id BIGINT, corrupt_record STRING, kind STRING"
)
COLUMNS = [c.split()[0] for c in LANDED_SCHEMA.split(", ")]
AT = ("arrival_ts", "line_id")

# A step takes the session and the number of the batch that was just landed;
# one that follows messages takes the changes instead of the session.
Step = Callable[[SparkSession, int], None]
ChangeStep = Callable[[DataFrame, int], None]


def landed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines in the columns of the landed table; those missing are null."""
    kind = F.coalesce(F.col("kind"), F.lit("corrupt")).alias("kind")
    types = dict(c.split() for c in LANDED_SCHEMA.split(", "))
    return parsed.select(*[F.col(c) if c in parsed.columns else F.lit(None).cast(types[c]).alias(c)
                           for c in COLUMNS if c != "kind"], kind)


def follow(rows: DataFrame, table: str, steps: list[Step], trigger: str, checkpoint: str) -> StreamingQuery:
    """Starts a stream that lands ``rows`` in ``table`` and then runs ``steps`` for each batch.

    Steps write commits named for the batch and read only commits up to it,
    so a batch that runs again after a failure finds or repeats the same work.
    """
    def write(batch: DataFrame, number: int) -> None:
        Tb.write_commit(batch, table, number, ("kind",))
        for step in steps:
            step(batch.sparkSession, number)

    when = {"availableNow": True} if trigger == "available_now" else {"processingTime": trigger}
    return (rows.writeStream.foreachBatch(write).trigger(**when)
            .option("checkpointLocation", checkpoint).start())


def landed(spark: SparkSession, table: str, kind: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Landed lines of one kind, of all batches or of those from ``first`` to ``last``."""
    rows = Tb.read_commits(spark, table, LANDED_SCHEMA) if first is None else (
        Tb.read_batches(spark, table, LANDED_SCHEMA, first, last).drop("batch"))
    return rows.where(F.col("kind") == kind)


def earliest(messages: DataFrame, without_id: bool = True) -> DataFrame:
    """One row per message id, the line that arrived first; lines without an id all stay.

    ``without_id=False`` leaves those out, and ``messages`` is then read only once.
    """
    with_id = messages.where("id is not null")
    rest = [c for c in messages.columns if c != "id"]
    one = with_id.groupBy("id").agg(F.min_by(F.struct(*rest), F.struct(*AT)).alias("m")).select("id", "m.*")
    one = one.select(*messages.columns)
    return one.unionByName(messages.where("id is null")) if without_id else one


def follow_messages(spark: SparkSession, table: str, steps: list[ChangeStep], trigger: str, checkpoint: str) -> StreamingQuery:
    """Starts a stream that runs ``steps`` on the changes that new landed lines make.

    The state holds, for each message id, the arrival and the batch of its
    earliest line and the batch in which it first appeared.
    """
    lines = Tb.stream_commits(spark, table, LANDED_SCHEMA).where(F.col("kind") == "message")
    state = [F.min(F.struct(*AT, "batch")).alias("first"), F.min("batch").alias("since")]

    def write(known: DataFrame, first: int, last: int, number: int) -> None:
        changed = changes(known, table, first, last).persist()
        try:
            for step in steps:
                step(changed, number)
        finally:
            changed.unpersist()

    return St.follow(lines, ["id"], state, write, trigger, checkpoint)


def changes(known: DataFrame, table: str, first: int, last: int) -> DataFrame:
    """Lines of batches ``first`` to ``last`` that are the earliest of their message, and those they replace.

    ``known`` has the state of every message that these batches mention.
    Earlier lines are read only if one has to be taken back, from the batch on
    in which its message first appeared.
    """
    spark = known.sparkSession
    new = earliest(landed(spark, table, "message", first, last))
    fresh = known.where(F.col("id").isNotNull() & (F.col("first.batch") >= first))
    rows = new.where("id is null").unionByName(new.join(fresh.select("id"), "id", "left_semi")).withColumn("sign", F.lit(1))
    replaced = fresh.where(F.col("since") < first)
    since = replaced.agg(F.min("since")).first()[0]
    if since is None:
        return rows
    old = earliest(landed(spark, table, "message", since, first - 1).join(replaced.select("id"), "id", "left_semi"))
    return rows.unionByName(old.withColumn("sign", F.lit(-1)))
