"""Tables written by streaming jobs, one folder per commit.

A job's ``foreachBatch`` writes each micro-batch to ``<table>/commit=b<id>``.
A commit appears whole (written aside, then renamed into place), and a batch
replayed after a failure finds its commit already there, so nothing is
written twice.  A bounded job that drains its state at the end of input
writes ``commit=drain``.  Readers see the union of the commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsurge.sources.tables import ANY_AGE

DRAIN = "drain"


def commit_path(table: str, batch_id: int | str) -> str:
    name = batch_id if isinstance(batch_id, str) else f"b{batch_id:012d}"
    return f"{table.rstrip('/')}/commit={name}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_commit(df: DataFrame, table: str, name: int | str, partition_by: tuple[str, ...] = (),
                 format: str = "parquet") -> None:
    """Writes ``df`` as the commit ``name`` of ``table``, all at once.

    The rows go to a hidden in-flight folder first, which is then renamed to
    the commit folder, so readers (a file stream included) see a commit whole
    or not at all.  A commit that already exists was completed by an earlier
    attempt of the same deterministic batch and is left as it is.
    """
    spark = df.sparkSession
    final, fs = _hadoop_path(spark, commit_path(table, name))
    if fs.exists(final):
        return
    inflight = f"{table.rstrip('/')}/_inflight-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(format).save(inflight)
    tmp, _ = _hadoop_path(spark, inflight)
    if not fs.rename(tmp, final) and not fs.exists(final):
        raise OSError(f"could not publish commit {commit_path(table, name)}")


def commit_writer(table: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                  partition_by: tuple[str, ...] = (), persist: bool = True):
    """A ``foreachBatch`` function writing each batch as its own commit folder.

    With a ``transform`` that reads the batch more than once, the batch is
    persisted for the duration of the write, so the micro-batch (and any
    state it updates) is computed once.  ``persist=False`` is for one that
    reads it once.
    """
    persist = persist and transform is not None

    def write(batch: DataFrame, batch_id: int) -> None:
        if exists(batch.sparkSession, commit_path(table, batch_id)):
            # The batch was published before the stream recorded it.  Its rows stay as
            # they are, but it has to run again for the stream to save its state.
            batch.write.format("noop").mode("overwrite").save()
            return
        if persist:
            batch = batch.persist()
        try:
            out = transform(batch) if transform else batch
            write_commit(out, table, batch_id, partition_by)
        finally:
            if persist:
                batch.unpersist()

    return write


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates a table's folder, so that a stream can wait for its first commit."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def has_commits(spark: SparkSession, table: str) -> bool:
    hpath, fs = _hadoop_path(spark, table)
    return bool(fs.exists(hpath)) and any(st.getPath().getName().startswith("commit=") for st in fs.listStatus(hpath))


def read_commits(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed rows of a table, without the commit column.

    ``schema`` lists the table's columns, partition columns included, so that
    an empty table, or one whose commits hold no rows, reads as no rows.
    """
    if not has_commits(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, commit STRING").parquet(table).drop("commit")


def read_batches(spark: SparkSession, table: str, schema: str, first: int, last: int) -> DataFrame:
    """The rows that batches ``first`` to ``last`` committed, with their ``batch``.

    Only the folders of these commits are listed and read, however many there are.
    """
    paths = [path for path in (commit_path(table, n) for n in range(first, last + 1)) if exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch BIGINT")
    rows = spark.read.schema(f"{schema}, commit STRING").option("basePath", table).parquet(*paths)
    return rows.withColumn("batch", batch_number()).drop("commit")


def stream_commits(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table as a stream of new commits, with the ``batch`` of each row."""
    make_folder(spark, table)
    rows = spark.readStream.schema(f"{schema}, commit STRING").options(**ANY_AGE).parquet(table)
    return rows.withColumn("batch", batch_number()).drop("commit")


def batch_number() -> Column:
    """The number of the batch in a commit's name; null for the commit that ends a table."""
    return F.regexp_extract("commit", r"^b(\d+)$", 1).try_cast("long")
