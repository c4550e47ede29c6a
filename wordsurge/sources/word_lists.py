"""Word lists (stop words, tracked terms) loaded from their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_word_list(lines: DataFrame) -> DataFrame:
    """One row per (list_name, distinct non-empty line), lines kept exactly.

    ``lines`` has ``list_name`` and ``line``, one row per line of the source
    file.  Case and spaces matter: 'The', 'the' and 'of ' are three entries.
    """
    return (
        lines.where(F.col("line") != "")
        .select("list_name", F.col("line").alias("word"))
        .distinct()
    )


def word_list(lines: DataFrame, name: str) -> DataFrame:
    """The entries of one list as a single ``word`` column."""
    return source_word_list(lines.where(F.col("list_name") == name)).select("word")


def read_text_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a UTF-8 text file with one entry per line."""
    return (
        spark.read.text(path)
        .select(F.col("value").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )
