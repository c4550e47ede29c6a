"""Batch jobs over the raw feed (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsurge.operators import feed_quality as Q
from wordsurge.operators import text as Tx
from wordsurge.sources.feed import parse_lines, parse_messages as parse
from wordsurge.sources.tables import read_table


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(feed_lines(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of every feed line; malformed lines kept as corrupt records."""
    return parse(feed_lines(spark, data_dir))


def select_text_field(spark: SparkSession, data_dir: str, field: str = "text") -> DataFrame:
    """Per message line, the string its words come from."""
    parsed = parsed_feed(spark, data_dir).where(F.col("kind") == "message")
    return parsed.select("line_id", "id", "ts", Q.choose_text(parsed, field).alias("text"))


def feed_words(parsed: DataFrame, field: str = "text", lang: str = "en") -> DataFrame:
    """Exact-mode words of the chosen field of message lines of ``lang`` authors."""
    msgs = parsed.where((F.col("kind") == "message") & (F.col("user_lang") == F.lit(lang)))
    keep = [c for c in ("line_id", "id", "ts", "arrival_ts") if c in msgs.columns]
    return Tx.explode_words(msgs, Q.choose_text(msgs, field), keep, "exact")


def extract_words_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of English feed lines, every line counted."""
    return feed_words(parsed_feed(spark, data_dir)).select("line_id", "id", "ts", "pos", "word")


def dedupe_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: the earliest arrival's line."""
    return Q.earliest_per_message(parsed_feed(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not one JSON object, written to a quarantine table and read back."""
    from wordsurge.workspace import run_dir

    path = run_dir(spark, "quarantine")
    Q.corrupt_lines(parsed_feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each status and redelivered lines, per feed partition."""
    return Q.feed_line_audit(parsed_feed(spark, data_dir))


def late_or_untimed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a trending stream leaves out, written to a side table and read back."""
    from wordsurge.workspace import run_dir

    msgs = Q.dedupe_messages(parsed_feed(spark, data_dir))
    path = run_dir(spark, "late_or_untimed")
    Q.late_or_untimed(msgs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
