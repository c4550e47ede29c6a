"""Latest-row-per-key state, batch and upsert forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort key for a timestamp where null counts as the earliest time.
NULL_FIRST = -(1 << 63)


def ts_order(ts: Column) -> Column:
    return F.coalesce(F.unix_micros(ts), F.lit(NULL_FIRST))


def latest_by_key(df: DataFrame, key: str, order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row that is largest by ``order``.

    ``max_by`` has a map-side partial step, so a key holding a large share of
    the rows is reduced before the shuffle.
    """
    value = F.struct(*[F.col(c) for c in keep])
    best = F.max_by(value, F.struct(*order)).alias("latest")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"latest.{c}").alias(c) for c in keep])


def latest_word_occurrence(words: DataFrame) -> DataFrame:
    """Latest occurrence per word by ts (null earliest), then id, then pos."""
    order = [ts_order(F.col("ts")), F.col("id"), F.col("pos")]
    return latest_by_key(words, "word", order, ["id", "ts", "pos"])


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: str, order_col: str) -> DataFrame:
    """The merge of ``updates`` into ``current``: per key, the row largest by ``order_col``."""
    rows = updates if current is None else current.unionByName(updates)
    keep = [c for c in rows.columns if c != key]
    return latest_by_key(rows, key, [F.col(order_col)], keep).select(*rows.columns)


def _versions(spark, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))


def read_latest_version(spark, table: str) -> DataFrame | None:
    """The newest version of a versioned table, or None when it has none yet."""
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]}")


def merge_into_versioned(updates: DataFrame, table: str, key: str, order_col: str) -> DataFrame:
    """Upserts ``updates`` into a versioned table keyed by ``key``; returns the new version.

    Rows of the newest version and the updates are merged per key, keeping
    the row largest by ``order_col``, and written as the next version, so
    readers of the current version are never disturbed and a failed merge
    leaves no partial version behind the latest one.
    """
    spark = updates.sparkSession
    current = read_latest_version(spark, table)
    return write_version(upsert_latest(current, updates, key, order_col), table)


def write_version(rows: DataFrame, table: str) -> DataFrame:
    """Writes ``rows`` as the next version of a versioned table and reads it back."""
    versions = _versions(rows.sparkSession, table)
    target = f"{table.rstrip('/')}/version={(versions[-1] + 1) if versions else 0}"
    rows.write.mode("errorifexists").parquet(target)
    return rows.sparkSession.read.parquet(target)
