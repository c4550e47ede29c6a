"""Output shaping and sinks: JSON records, chart feed, text, CSV and Kafka frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep values exactly: Spark trims by default, which would
# turn ' a ' into 'a' and a word of spaces into null.
CSV_EXACT = {
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def encode_count_records(counts: DataFrame, time_col: str | Column = "window_end") -> DataFrame:
    """JSON record per window count: {"word":…,"count":…,"time":<epoch ms>}.

    Keys come in that order with no white space; ``time`` is ``time_col`` in
    epoch milliseconds.  The default, the window's end, is stable when a
    batch is retried; pass ``F.current_timestamp()`` for the encoding time.
    """
    when = F.col(time_col) if isinstance(time_col, str) else time_col
    record = F.struct(F.col("word"), F.col("count"), F.unix_millis(when).alias("time"))
    return counts.select("window_start", "word", F.to_json(record).alias("value"))


def counts_as_table(counts: DataFrame, name: str | None = None) -> DataFrame:
    """The (word, count) table; registered as a temporary view when ``name`` is given."""
    table = counts.select("word", "count")
    if name:
        table.createOrReplaceTempView(name)
    return table


def chart_feed(counts: DataFrame) -> DataFrame:
    """Each word's peak count and its height relative to the overall peak.

    The overall peak is a scalar subquery, evaluated once and inlined, so the
    per-word rows are never gathered in one partition.
    """
    peaks = counts.groupBy("word").agg(F.max("count").alias("count"))
    overall = counts.select(F.max("count"))
    return peaks.select("word", "count", (F.col("count") / overall.scalar()).cast("double").alias("height"))


# The data source that delivers to a topic.
CONNECTOR = "kafka"


def kafka_string_frame(values: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """The unkeyed (topic, value) rows a Kafka writer publishes."""
    if topic is None:
        raise ValueError("topic must not be null")
    return values.select(F.lit(topic).alias("topic"), F.col(value_col).cast("string").alias("value"))


def kafka_json_rows_frame(table: DataFrame, topic: str, partitions: int | None = None) -> DataFrame:
    """One JSON object per row, all columns in order, nulls written as null.

    With ``partitions``, every row of one writer task goes to the same topic
    partition, chosen from the task's partition id.
    """
    if topic is None:
        raise ValueError("topic must not be null")
    if partitions is not None and partitions <= 0:
        raise ValueError("partitions must be positive")
    value = F.to_json(F.struct(*[F.col(c) for c in table.columns]), {"ignoreNullFields": "false"})
    cols = [F.lit(topic).alias("topic")]
    if partitions is not None:
        cols.append(F.pmod(F.spark_partition_id(), F.lit(partitions)).alias("partition"))
    cols.append(value.alias("value"))
    return table.select(*cols)


def write_kafka(frame: DataFrame, servers: str, checkpoint: str | None = None, trigger: str = "available_now"):
    """Publishes a (topic, [partition,] value) frame to Kafka.

    A batch frame is written once and fails on a send error; a streaming frame
    is started with its checkpoint so that delivery progress survives
    restarts (at least once).  With ``trigger`` "available_now" it stops after
    what has landed; an interval such as "10 seconds" keeps it running.  Needs the Spark Kafka connector on the
    classpath.
    """
    if not servers:
        raise ValueError("bootstrap servers must be given")
    if frame.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint location")
        when = {"availableNow": True} if trigger == "available_now" else {"processingTime": trigger}
        return (
            frame.writeStream.format(CONNECTOR).trigger(**when)
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    frame.write.format(CONNECTOR).mode("append").option("kafka.bootstrap.servers", servers).save()
    return None


def sink_text(lines: DataFrame, path: str, value_col: str = "value") -> None:
    """Writes one UTF-8 line per record, replacing an earlier run at ``path``."""
    lines.select(F.col(value_col).alias("value")).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select("value")


def sink_csv(table: DataFrame, path: str, header: bool = False, single_file: bool = False) -> None:
    """Writes delimited text without trimming, replacing an earlier run."""
    out = table.repartition(1) if single_file else table
    (out.write.mode("overwrite").options(**CSV_EXACT)
        .option("header", str(header).lower()).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    return (spark.read.options(**CSV_EXACT).option("header", str(header).lower())
            .schema(schema).csv(path))


def sink_json_rows(table: DataFrame, path: str) -> None:
    """Writes one JSON object per row, nulls written, replacing an earlier run."""
    value = F.to_json(F.struct(*[F.col(c) for c in table.columns]), {"ignoreNullFields": "false"})
    table.select(value.alias("value")).write.mode("overwrite").text(path)
