"""Streaming jobs run over a data folder as bounded streams.

Each function starts the job on the folder's feed (or archive) in a fresh run
folder under ``spark.checkpoint.dir``, lets it process everything that has
landed (``availableNow``), and returns the job's output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsurge.operators.state import read_latest_version
from wordsurge.sources.tables import read_table, table_path
from wordsurge.sources.word_lists import word_list
from wordsurge.workspace import run_dir
from wordsurge.streaming import jobs as J
from wordsurge.streaming.fields import feed_schema_job as keep_fields, read_fields


def _paths(spark: SparkSession, job: str) -> J.JobPaths:
    return J.JobPaths(run_dir(spark, job))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_list(read_table(spark, data_dir, "word_lists"), "stop")


def tracked_terms(spark: SparkSession, data_dir: str, boxes=(), user_ids=()) -> J.Subscription:
    terms = word_list(read_table(spark, data_dir, "word_lists"), "track").select(F.col("word").alias("term"))
    return J.Subscription(terms, list(boxes), list(user_ids))


def feed_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_lines")


def source_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines captured by a checkpointed stream, unchanged."""
    paths = _paths(spark, "feed_capture")
    table = paths.table("lines")
    J.wait(J.capture_feed(spark, feed_path(data_dir), table, paths.checkpoint("lines")))
    return spark.read.parquet(table)


def trend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending windows of the live feed, each appended once to the trending table."""
    paths = _paths(spark, "trend_stream")
    table = J.trend_stream_job(spark, feed_path(data_dir), stop_words(spark, data_dir), paths)
    return J.read_trending(spark, table)


def stream_window_counts_no_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts of the live feed with zero allowed lateness."""
    paths = _paths(spark, "window_counts")
    table = J.stream_window_counts(spark, feed_path(data_dir), stop_words(spark, data_dir), paths, "0 seconds")
    return J.read_trending(spark, table)


def tracked_trend_stream_job(spark: SparkSession, data_dir: str, boxes=(), user_ids=()) -> DataFrame:
    """Live trending among the messages that mention a tracked term.

    Messages in one of ``boxes`` or of one of ``user_ids`` are followed too.
    """
    paths = _paths(spark, "tracked_trend")
    follow = tracked_terms(spark, data_dir, boxes, user_ids)
    table = J.trend_stream_job(spark, feed_path(data_dir), stop_words(spark, data_dir), paths, follow=follow)
    return J.read_trending(spark, table)


def trending_words_by_feed_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trending window of the live feed broken down by feed partition.

    ``last_arrival_ts`` far behind the window shows a partition with a backlog.
    """
    paths, stop = _paths(spark, "trend_partitions"), stop_words(spark, data_dir)
    windows = J.trend_windows(stop, paths)
    table = J.trend_stream_job(spark, feed_path(data_dir), stop, paths)
    return J.trending_by_partition(spark, windows.landed, table, stop)


def trend_recount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed's trending windows counted again, with late and without deleted messages."""
    paths, stop = _paths(spark, "trend_recount"), stop_words(spark, data_dir)
    windows = J.trend_windows(stop, paths)
    table = J.trend_stream_job(spark, feed_path(data_dir), stop, paths)
    return J.recount_trending(spark, windows.landed, table, stop, paths.table("corrected"))


def trend_table_publish_job(spark: SparkSession, data_dir: str, topic: str = "trend-table",
                            partitions: int = 4) -> DataFrame:
    """The (topic, partition, value) rows published as the trending table grows.

    No broker is configured here, so a table stands in for the topic.
    """
    paths = _paths(spark, "trend_publish")
    table = J.trend_stream_job(spark, feed_path(data_dir), stop_words(spark, data_dir), paths)
    sink = paths.table("published")
    J.wait(J.trend_table_publish_job(spark, table, paths.checkpoint("published"), topic, partitions, sink_path=sink))
    return spark.read.schema("topic STRING, partition INT, value STRING").parquet(sink)


def apply_delete_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message table without the messages that their authors deleted."""
    table = J.land_feed_messages(spark, feed_path(data_dir), _paths(spark, "delete_notices"))
    return J.read_messages(spark, table, deleted=False).select("id", "line_id", "arrival_ts", "ts", "user_id", "text")


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert of the live feed, the delay from the close of its last window to its writing."""
    return J.read_alert_delays(spark, _run_alerts(spark, data_dir))


def alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines of a second stream that follows the trending table."""
    return J.read_alerts(spark, _run_alerts(spark, data_dir))


def _run_alerts(spark: SparkSession, data_dir: str) -> str:
    paths = _paths(spark, "alerts")
    table = J.trend_stream_job(spark, feed_path(data_dir), stop_words(spark, data_dir), paths)
    alerts = paths.table("alerts")
    J.wait(J.alert_stream_job(spark, table, alerts, paths.checkpoint("alerts")))
    return alerts


def count_records_publish_job(spark: SparkSession, data_dir: str, topic: str = "trending-words") -> DataFrame:
    """Distinct JSON records published for the live feed's trending windows.

    No broker is configured here, so the records go to a text sink that
    stands in for the topic.
    """
    paths = _paths(spark, "publish")
    table = J.trend_stream_job(spark, feed_path(data_dir), stop_words(spark, data_dir), paths)
    sink = paths.table("published")
    J.wait(J.count_records_publish_job(spark, table, paths.checkpoint("published"), topic,
                                       sink_path=sink))
    return spark.read.text(sink).select("value").distinct()


def archive_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending windows of the archive replayed as a bounded stream."""
    paths = _paths(spark, "replay")
    table = J.archive_replay_job(spark, table_path(data_dir, "posts"), stop_words(spark, data_dir), paths)
    return read_latest_version(spark, table)


def location_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals of English authors' location words from the live feed."""
    paths = _paths(spark, "location_totals")
    table = J.totals_job(spark, feed_path(data_dir), paths, "location_totals", "location")
    return J.read_totals(spark, table)


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals of English feed words, one line per message id."""
    paths = _paths(spark, "word_totals")
    table = J.totals_job(spark, feed_path(data_dir), paths, "word_totals", "text")
    return J.read_totals(spark, table)


def word_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest occurrence of every English feed word, as a lookup table."""
    paths = _paths(spark, "word_seen")
    table = J.word_seen_job(spark, feed_path(data_dir), paths)
    return J.read_word_seen(spark, table)


def lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked terms looked up in the word-seen job's state store."""
    paths = _paths(spark, "word_seen")
    J.word_seen_job(spark, feed_path(data_dir), paths)
    keys = word_list(read_table(spark, data_dir, "word_lists"), "track")
    return J.lookup_state(spark, paths.checkpoint("word_seen"), keys)


def running_word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling per-word counts of the live feed, one row per occurrence."""
    paths = _paths(spark, "running")
    table = J.running_word_counts_stream(spark, feed_path(data_dir), paths)
    return J.read_running_counts(spark, table)


def land_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message table: one row per message id, earliest arrival."""
    paths = _paths(spark, "landing")
    table = J.land_feed_messages(spark, feed_path(data_dir), paths)
    return J.read_messages(spark, table).select(
        "id", "line_id", "arrival_ts", "created_at", "ts", "text", "text_kind", "reply_to", "user_id", "user_lang",
        "user_location", "user_text", "lon", "lat")


def subscription_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sub_id, id, line_id) for every feed message matching a stored subscription."""
    paths = _paths(spark, "captures")
    subs = read_table(spark, data_dir, "subscriptions")
    table = J.subscription_capture_job(spark, feed_path(data_dir), subs, paths)
    return J.read_captures(spark, table)


def feed_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the live feed's lines by kind and type, with how many lines had them and when."""
    return read_fields(spark, keep_fields(spark, feed_path(data_dir), _paths(spark, "feed_schema")))
