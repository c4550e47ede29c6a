"""Keyed state of streaming jobs: kept by Spark on disk, followed, and read from outside.

Jobs that need to know what came before keep one small row per key in Spark's
state store (RocksDB), so a batch looks up its own keys and never reads
history.  Spark's state data source reads the stores of a checkpoint as a
table without stopping the query that owns them.  Stateful operators are found
by name in the checkpoint's state metadata.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from wordsurge.streaming import tables as Tb

AGGREGATE = "stateStoreSave"
# State on disk, of which each batch saves only what it changed.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which need not fit in memory."""
    before = {name: spark.conf.get(name, None) for name in ROCKSDB}
    for name, value in ROCKSDB.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start(spark: SparkSession, writer: DataStreamWriter, trigger: str, checkpoint: str) -> StreamingQuery:
    """Starts a stateful query; ``trigger`` is "available_now" or an interval."""
    when = {"availableNow": True} if trigger == "available_now" else {"processingTime": trigger}
    with on_disk(spark):
        return writer.trigger(**when).option("checkpointLocation", checkpoint).start()


# Takes the states that changed, the first and last commit just read, and the batch number.
Write = Callable[[DataFrame, int, int, int], None]


def follow(rows: DataFrame, keys: list[str], state: list[Column], write: Write, trigger: str, checkpoint: str) -> StreamingQuery:
    """Follows a table (``tables.stream_commits``) with an aggregated ``state`` for each key.

    For each batch, ``write`` gets the states of the batch's keys, with all rows
    up to now, and the range of commits that are new.  A batch that runs again
    after a failure gets the same, so what is written should be one commit.
    """
    known = rows.groupBy(*keys).agg(*state, F.max("batch").alias("latest"))
    changed, read = f"{checkpoint}_changed", f"{checkpoint}_read"

    def run(touched: DataFrame, number: int) -> None:
        spark = touched.sparkSession
        done = Tb.read_batches(spark, read, "last BIGINT", number - 1, number - 1).first()
        before = done["last"] if done else -1
        # Written rather than cached: a batch that runs again then still saves its state once.
        Tb.commit_writer(changed)(touched, number)
        touched = spark.read.schema(touched.schema).parquet(Tb.commit_path(changed, number))
        last = touched.agg(F.max("latest")).first()[0]
        if last is not None:
            write(touched, before + 1, last, number)
        Tb.write_commit(spark.range(1).select(F.lit(before if last is None else last).cast("long").alias("last")), read, number)

    return start(rows.sparkSession, known.writeStream.outputMode("update").foreachBatch(run), trigger, checkpoint)


def has_state(spark: SparkSession, checkpoint: str) -> bool:
    """True once the query of ``checkpoint`` has committed a batch with state."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/state")
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def operator_id(spark: SparkSession, checkpoint: str, name: str = AGGREGATE) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    ids = meta.where(F.col("operatorName") == name).select("operatorId").distinct()
    found = [r.operatorId for r in ids.collect()]
    if len(found) != 1:
        raise ValueError(f"expected one {name} operator in {checkpoint}, found {found}")
    return found[0]


def read_state(spark: SparkSession, checkpoint: str, name: str = AGGREGATE) -> DataFrame | None:
    """Key and value rows of the latest committed state of operator ``name``.

    None when the query has not committed any state yet (no input so far).
    """
    if not has_state(spark, checkpoint):
        return None
    op = operator_id(spark, checkpoint, name)
    return spark.read.format("statestore").option("operatorId", op).load(checkpoint)
