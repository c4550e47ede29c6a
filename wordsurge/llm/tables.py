"""Intermediate tables and row keys shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.workspace import run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    What is built on the result no longer depends on the executors that
    computed it, and is computed once however often it is read.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str) -> Column:
    """Tells apart texts that share a ``doc_id``; null texts have a key too."""
    return F.xxhash64(F.lit(1), F.col(text))
