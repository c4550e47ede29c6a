"""The whole live program: one call starts it on a feed, and the same call resumes it.

The feed is parsed once.  From the landed lines the program keeps trending
windows, totals of location words and the latest occurrence of every word;
from the trending table it publishes records and writes alerts.  Everything
lies under one root folder, from which the next call goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordsurge.streaming import jobs as J
from wordsurge.streaming import landing as L


def start(spark: SparkSession, feed: str | DataFrame, stop: DataFrame, paths: J.JobPaths,
          trigger: str = "10 seconds", follow: J.Subscription | None = None,
          topic: str = "trending-words", servers: str | None = None) -> list[StreamingQuery]:
    """Starts or resumes the program and returns its running streams.

    ``follow`` narrows the trending windows to messages that match it.
    Records go to Kafka with ``servers``, else to a text folder.
    """
    streams = [*_feed_streams(spark, feed, stop, paths, trigger, follow), *_output_streams(spark, paths, trigger, topic, servers)]
    return [stream() for stream in streams]


def run_to_end(spark: SparkSession, feed: str | DataFrame, stop: DataFrame, paths: J.JobPaths,
               follow: J.Subscription | None = None, ended: bool = False,
               topic: str = "trending-words", servers: str | None = None) -> None:
    """Processes what has landed and stops; with ``ended``, windows still open close as well."""
    J.run("available_now", *_feed_streams(spark, feed, stop, paths, "available_now", follow))
    if ended:
        J.trend_windows(stop, paths, follow=follow).drain(spark)
    J.wait(*[stream() for stream in _output_streams(spark, paths, "available_now", topic, servers)])


def _feed_streams(spark, feed, stop, paths, trigger, follow) -> list[Callable[[], StreamingQuery]]:
    windows = J.trend_windows(stop, paths, follow=follow)
    windows.refuse_if_drained(spark)
    seen = J.WordsSeen(windows.landed, paths.table("words_seen"))
    totals = J.WordTotals(paths.table("location_totals"), "location")
    return [
        lambda: L.follow(J.landing_rows(spark, feed), windows.landed, [seen], trigger, paths.checkpoint("feed")),
        lambda: L.follow_messages(spark, windows.landed, [windows, totals], trigger, paths.checkpoint("messages")),
        lambda: windows.close(spark, trigger),
    ]


def _output_streams(spark, paths, trigger, topic, servers) -> list[Callable[[], StreamingQuery]]:
    trending = paths.table("trending")
    return [
        lambda: J.count_records_publish_job(spark, trending, paths.checkpoint("records"), topic, servers, paths.table("records"), trigger),
        lambda: J.alert_stream_job(spark, trending, paths.table("alerts"), paths.checkpoint("alerts"), trigger),
    ]


def outputs(spark: SparkSession, paths: J.JobPaths) -> DataFrame:
    """Everything the program has put out so far, as (output, value) rows."""
    totals = J.read_totals(spark, paths.table("location_totals"))
    found = {
        "record": spark.read.schema("value STRING").text(paths.table("records")),
        "alert": J.read_alerts(spark, paths.table("alerts")),
        "location": totals.select(F.to_json(F.struct("word", "count")).alias("value")),
        "seen": J.read_word_seen(spark, paths.table("words_seen")).select(F.col("word").alias("value")),
    }
    rows = [df.select(F.lit(name).alias("output"), "value") for name, df in found.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
