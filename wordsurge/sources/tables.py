"""Locating the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files): ``posts``, ``feed_lines``, ``word_lists``
and ``subscriptions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# File streams skip files much older than the newest one.  Files moved or copied
# into a folder keep their old time, so streams here accept any age.
ANY_AGE = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    Spark's file stream source wants a folder or a glob; wrapping the last
    character in a class turns a single file into a one-file glob and still
    matches a folder of the same name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
