"""Streaming jobs: trending windows, alerts, totals, state lookups and landing.

Each job builds one or more streaming queries from the same DataFrame
operators as the batch jobs.  ``trigger`` is either ``"available_now"``
(process what has landed, then stop) or a processing-time interval such as
``"10 seconds"`` for a job that keeps running.  Every query has its own
checkpoint, so a restart resumes without loss or repeats.

Jobs over messages land the parsed feed first (see ``landing``) and keep
their totals as a log of changes, which any number of tasks can add up.
Bounded runs can *drain*: when the input has ended, every window still open
is closed and appended once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field as dataclass_field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordsurge.operators import counts as C
from wordsurge.operators import feed_quality as Q
from wordsurge.operators import filters as Fl
from wordsurge.operators import patterns as P
from wordsurge.operators import text as Tx
from wordsurge.operators.joins import broadcast_if_small
from wordsurge.operators.outputs import encode_count_records
from wordsurge.sources.feed import parse_lines, source_message_stream
from wordsurge.streaming import landing as L
from wordsurge.streaming import state as St
from wordsurge.streaming import tables as Tb
from wordsurge.streaming.state import read_state

TREND_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT"
# Changes of word counts at a time ``t`` inside their window, and, without a word, the clock.
WINDOW_LOG_SCHEMA = "t TIMESTAMP, word STRING, count BIGINT"


@dataclass
class JobPaths:
    """Folders of one job under a root: its output table and its checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _start(writer, trigger: str, checkpoint: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


def wait(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def run(trigger: str, *streams: Callable[[], StreamingQuery]) -> None:
    """Runs streams that follow each other's tables: bounded ones in turn, others side by side."""
    if trigger == "available_now":
        for stream in streams:
            wait(stream())
    else:
        wait(*[stream() for stream in streams])


def _feed(spark: SparkSession, feed: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed stream: a landing folder path, or a stream of lines already opened
    (e.g. ``source_message_stream(spark, format="kafka", options=...)``)."""
    if isinstance(feed, DataFrame):
        return feed
    return source_message_stream(spark, feed, max_files_per_trigger)


def landing_rows(spark: SparkSession, feed: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The parsed feed stream in the columns of the landed table."""
    return L.landed_rows(parse_lines(_feed(spark, feed, max_files_per_trigger)))


# ---------------------------------------------------------------------------
# Raw feed

def capture_feed(spark: SparkSession, feed_path: str | DataFrame, table: str, checkpoint: str,
                 trigger: str = "available_now", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copies feed lines, unchanged, into a table; progress kept in the checkpoint."""
    lines = _feed(spark, feed_path, max_files_per_trigger).select("line_id", "arrival_ts", "value")
    return _start(lines.writeStream.format("parquet"), trigger, checkpoint, table)


def read_quarantine(spark: SparkSession, landed: str) -> DataFrame:
    """Landed lines that are not one JSON object, with their metadata."""
    return L.landed(spark, landed, "corrupt").select(
        "line_id", "feed_partition", "arrival_ts", F.col("corrupt_record").alias("value"))


# ---------------------------------------------------------------------------
# Trending windows

def content_words(msgs: DataFrame, stop: DataFrame, *keep: str) -> DataFrame:
    """Non-stop words of English messages, one row per occurrence: ``ts``, ``word`` and ``keep``."""
    english = msgs.where(F.col("user_lang") == "en")
    words = Tx.explode_words(english, Q.choose_text(english, "text"), ["ts", *keep], "exact")
    return Tx.remove_stop_words(words.select("ts", "word", *keep), stop)


def trending_batch(parsed: DataFrame, stop: DataFrame, late_after: str = "3 hours", above: int = 10) -> DataFrame:
    """The windows that ``trend_stream_job`` finds, computed over a finished feed."""
    msgs = Q.earliest_lines(parsed.where(F.col("kind") == "message")).where(Q.in_time(late_after))
    return Fl.filter_count_above(C.window_counts(content_words(msgs, stop)), above)


@dataclass
class Subscription:
    """What a live job follows: messages that match any of the parts given."""

    terms: DataFrame | None = None
    boxes: list[tuple[float, float, float, float]] = dataclass_field(default_factory=list)
    user_ids: list[int] = dataclass_field(default_factory=list)

    def keep(self, messages: DataFrame) -> DataFrame:
        return Fl.filter_subscription(messages, self.terms, self.boxes, self.user_ids, "line_id",
                                      author="user_id", reply_to="reply_to")


@dataclass
class WindowCounts:
    """Word counts per window of event time, kept in Spark's keyed state until the window closes.

    As a step, it logs how the changes of a batch alter the counts.  ``close``
    adds up this log in a stream: a window closes once the clock, the latest
    ``clock`` value landed, has passed its end by ``late_after``; it is then
    appended to ``table`` if above ``above``, and later changes to it are left
    out.  Without ``late_after`` windows stay open until the input ends.  The
    clock of arrival times cannot be moved by a message that carries a wrong
    date.
    """

    landed: str
    table: str
    checkpoint: str
    stop: DataFrame
    above: int = 10
    late_after: str | None = "3 hours"
    clock: str = "arrival_ts"
    counted: Column | None = None
    follow: Subscription | None = None

    @property
    def log(self) -> str:
        return f"{self.table}_changes"

    def __call__(self, changed: DataFrame, number: int) -> None:
        msgs = changed if self.counted is None else changed.where(self.counted)
        if self.follow is not None:
            msgs = self.follow.keep(msgs)
        words = content_words(msgs, self.stop, "sign").where("ts is not null")
        counts = words.groupBy(F.window("ts", C.WINDOW).alias("w"), "word").agg(F.sum("sign").alias("count")).where("count != 0")
        last = F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")
        clock = changed.select(F.max(self.clock).alias("t"), F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("count"))
        Tb.write_commit(counts.select(last.alias("t"), "word", "count").unionByName(clock), self.log, number)

    def close(self, spark: SparkSession, trigger: str) -> StreamingQuery:
        """Starts the stream that appends windows to the table as they close."""
        log = Tb.stream_commits(spark, self.log, WINDOW_LOG_SCHEMA).drop("batch")
        # Two watermarks: the slower one counts, so a date ahead of the clock closes nothing.
        words, clock = [log.where(f"word is {kind}").withWatermark("t", self.late_after) for kind in ("not null", "null")]
        counts = words.union(clock).groupBy(F.window("t", C.WINDOW), "word").agg(F.sum("count").alias("count"))
        # Filtered in the batch: the optimizer would take the clock out of the stream.
        writer = Tb.commit_writer(self.table, lambda closed: self._trending(closed, F.col("window")))
        return St.start(spark, counts.writeStream.outputMode("append").foreachBatch(writer), trigger, self.checkpoint)

    def _trending(self, counts: DataFrame, window: Column) -> DataFrame:
        return counts.where(F.col("word").isNotNull() & (F.col("count") > self.above)).select(
            window["start"].alias("window_start"), window["end"].alias("window_end"), "word", "count")

    def totals(self, spark: SparkSession) -> DataFrame:
        """All windows of the log above the threshold, closed or not."""
        log = Tb.read_commits(spark, self.log, WINDOW_LOG_SCHEMA).where("word is not null")
        return self._trending(log.groupBy(F.window("t", C.WINDOW), "word").agg(F.sum("count").alias("count")), F.col("window"))

    def drain(self, spark: SparkSession) -> None:
        """Appends every window still open, once, when the input has ended."""
        state = read_state(spark, self.checkpoint)
        rows = spark.createDataFrame([], TREND_SCHEMA) if state is None else self._trending(
            state.select(F.col("key.window").alias("window"), F.col("key.word").alias("word"), F.col("value.sum").alias("count")), F.col("window"))
        Tb.write_commit(rows, self.table, Tb.DRAIN)

    def refuse_if_drained(self, spark: SparkSession) -> None:
        if Tb.exists(spark, Tb.commit_path(self.table, Tb.DRAIN)):
            raise RuntimeError(f"{self.table} was drained; its input has ended")


def trend_windows(stop: DataFrame, paths: JobPaths, late_after: str = "3 hours", above: int = 10,
                  follow: Subscription | None = None) -> WindowCounts:
    return WindowCounts(paths.table("lines"), paths.table("trending"), paths.checkpoint("trending"), stop, above,
                        late_after, counted=Q.in_time(late_after), follow=follow)


def _count_windows(spark: SparkSession, rows: DataFrame, windows: WindowCounts, trigger: str) -> None:
    """Lands ``rows``, follows their messages and closes windows."""
    run(trigger,
        lambda: L.follow(rows, windows.landed, [], trigger, f"{windows.checkpoint}_lines"),
        lambda: L.follow_messages(spark, windows.landed, [windows], trigger, f"{windows.checkpoint}_messages"),
        *([lambda: windows.close(spark, trigger)] if windows.late_after else []))


def trend_stream_job(spark: SparkSession, feed_path: str | DataFrame, stop: DataFrame, paths: JobPaths,
                     trigger: str = "available_now", late_after: str = "3 hours",
                     above: int = 10, drain: bool = True, follow: Subscription | None = None,
                     max_files_per_trigger: int | None = None) -> str:
    """Live feed to a table of trending windows, each appended once.

    Windows count the non-stop words of English messages that are at most
    ``late_after`` older than their arrival; ``follow`` keeps only messages
    that match its terms, areas or user ids.  Lines that are not one JSON
    object are quarantined in the landed table.  Returns the trending table's
    path.  With ``drain`` (bounded runs), windows still open when the input
    ends are appended as well.
    """
    windows = trend_windows(stop, paths, late_after, above, follow)
    windows.refuse_if_drained(spark)
    _count_windows(spark, landing_rows(spark, feed_path, max_files_per_trigger), windows, trigger)
    if drain:
        windows.drain(spark)
    return windows.table


def archive_replay_job(spark: SparkSession, posts_path: str, stop: DataFrame, paths: JobPaths,
                       above: int = 10, max_files_per_trigger: int | None = None) -> str:
    """The archive replayed through the trending aggregation as a bounded stream.

    Archive rows have no lateness limit: every row counts however late it
    landed, so no window closes before the input ends.  Each run then writes
    the windows of all rows so far as the next version of the trending table.
    Of the rows repeating a post id, the earliest landed is the message.
    """
    from wordsurge.functions.time import parse_created_at
    from wordsurge.operators.state import write_version
    from wordsurge.sources.tables import ANY_AGE, stream_glob

    reader = spark.readStream.schema(spark.read.parquet(posts_path).schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = reader.parquet(stream_glob(posts_path))
    # Copies landed at the same time are told apart as in the batch jobs, by a hash.
    copy = F.struct("created_at", "text", F.col("author.text").alias("author_text"),
                    F.col("author.lang").alias("author_lang"), F.col("author.id").alias("author_id"))
    msgs = posts.select(
        F.lit("message").alias("kind"), F.col("post_id").alias("id"), F.xxhash64(copy).alias("line_id"),
        F.col("ingested_at").alias("arrival_ts"), parse_created_at(F.col("created_at")).alias("ts"),
        F.coalesce("text", "author.text").alias("text"), F.lit("value").alias("text_kind"),
        F.col("author.lang").alias("user_lang"))
    windows = WindowCounts(paths.table("posts"), paths.table("replay"), paths.checkpoint("replay"), stop, above, late_after=None)
    _count_windows(spark, L.landed_rows(msgs), windows, "available_now")
    table = paths.table("replay_trending")
    write_version(windows.totals(spark), table)
    return table


def arrival_window_job(spark: SparkSession, feed_path: str | DataFrame, stop: DataFrame,
                       paths: JobPaths, trigger: str = "available_now", size: str = C.WINDOW,
                       max_files_per_trigger: int | None = None) -> str:
    """Non-stop English words counted in windows of processing time, as they arrive.

    Each occurrence is stamped with the time its micro-batch runs.  The
    windows are not reproducible, but per word the counts add up to its
    occurrences.  A window that several micro-batches fall into has a row for
    each of them; ``read_arrival_windows`` adds them up.
    """
    table = paths.table("arrival_windows")
    parsed = parse_lines(_feed(spark, feed_path, max_files_per_trigger))
    words = content_words(parsed.where(F.col("kind") == "message"), stop).select("word")
    writer = Tb.commit_writer(table, lambda batch: C.arrival_window_counts(batch, size))
    wait(_start(words.writeStream.foreachBatch(writer), trigger, paths.checkpoint("arrival_windows")))
    return table


def read_arrival_windows(spark: SparkSession, table: str) -> DataFrame:
    rows = Tb.read_commits(spark, table, TREND_SCHEMA)
    return rows.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


def read_trending(spark: SparkSession, table: str) -> DataFrame:
    return Tb.read_commits(spark, table, TREND_SCHEMA).select(
        "window_start", "window_end", "word", "count")


def trending_by_partition(spark: SparkSession, landed: str, trending: str, stop: DataFrame,
                          late_after: str = "3 hours") -> DataFrame:
    """Rows of the trending table, with the occurrences that each feed partition brought."""
    msgs = L.earliest(L.landed(spark, landed, "message")).where(Q.in_time(late_after))
    words = content_words(msgs, stop, "feed_partition", "arrival_ts")
    start = F.window("ts", C.WINDOW)["start"].alias("window_start")
    parts = words.groupBy("feed_partition", start, "word").agg(
        F.count(F.lit(1)).alias("count"), F.max("arrival_ts").alias("last_arrival_ts"))
    found = read_trending(spark, trending).select("window_start", "window_end", "word")
    return parts.join(found, ["window_start", "word"]).select(
        "feed_partition", "window_start", "window_end", "word", "count", "last_arrival_ts")


def recount_trending(spark: SparkSession, landed: str, trending: str, stop: DataFrame, corrected: str, above: int = 10) -> DataFrame:
    """Counts the trending windows again, with late messages and without deleted ones.

    A deleted message is one that a delete notice names, before or after it.
    Writes the windows still above the threshold as the next version of the
    ``corrected`` table; the trending table stays as it is, since other streams
    read it.  Returns every window of either table with ``old_count`` and
    ``new_count``, null where a table doesn't have it.
    """
    from wordsurge.operators.state import write_version

    msgs = L.earliest(without_deleted(spark, landed, L.landed(spark, landed, "message")))
    new = write_version(Fl.filter_count_above(C.window_counts(content_words(msgs, stop)), above), corrected)
    new = new.withColumnRenamed("count", "new_count")
    key = ["window_start", "window_end", "word"]
    old = read_trending(spark, trending).withColumnRenamed("count", "old_count")
    return old.join(new, key, "full").select(*key, "old_count", "new_count")


def stream_window_counts(spark: SparkSession, feed_path: str | DataFrame, stop: DataFrame, paths: JobPaths,
                         lateness: str = "0 seconds", max_files_per_trigger: int | None = None) -> str:
    """Event-time window counts of the live feed with a fixed allowed lateness.

    The clock is the latest message time seen.  Rows for windows it has
    already closed are dropped, as a live stream must; the remaining open
    windows are drained at the end.
    """
    windows = WindowCounts(paths.table("lines"), paths.table("window_counts"), paths.checkpoint("window_counts"),
                           stop, 0, lateness, clock="ts")
    windows.refuse_if_drained(spark)
    _count_windows(spark, landing_rows(spark, feed_path, max_files_per_trigger), windows, "available_now")
    windows.drain(spark)
    return windows.table


# ---------------------------------------------------------------------------
# Alerts and published records from the trending table

def read_trending_stream(spark: SparkSession, table: str) -> DataFrame:
    """The trending table as a stream of newly committed windows.

    Files are not capped per trigger, so each micro-batch holds whole
    commits; commits only add windows later than any committed before, so
    every word's windows arrive in time order.
    """
    return Tb.stream_commits(spark, table, TREND_SCHEMA).drop("batch")


def alert_stream_job(spark: SparkSession, trending_table: str, alerts_path: str, checkpoint: str,
                     trigger: str = "available_now") -> StreamingQuery:
    """Matches rising patterns per word across micro-batches and appends alert lines.

    Spark's keyed state holds one matcher per word.  Each batch writes its
    matches with the time of writing, then their lines as a text folder.
    """
    matches = f"{alerts_path}_matches"
    timed = Tb.commit_writer(matches, lambda found: found.withColumn("written_at", F.current_timestamp()))

    def write(batch: DataFrame, number: int) -> None:
        timed(batch, number)
        written = Tb.read_batches(batch.sparkSession, matches, WRITTEN_MATCHES, number, number)
        Tb.write_commit(P.format_alerts(written).select("value"), alerts_path, number, format="text")

    found = P.follow_rising(read_trending_stream(spark, trending_table))
    return St.start(spark, found.writeStream.outputMode("append").foreachBatch(write), trigger, checkpoint)


WRITTEN_MATCHES = (
    "word STRING, first_start TIMESTAMP, first_count BIGINT, increasing_start TIMESTAMP, increasing_count BIGINT, "
    "end_start TIMESTAMP, end_count BIGINT, end_close TIMESTAMP, written_at TIMESTAMP"
)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alert lines written so far."""
    if not Tb.has_commits(spark, alerts_path):
        return spark.createDataFrame([], "value STRING")
    return spark.read.text(alerts_path).select("value")


def read_alert_delays(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Per alert, how long after its End window closed its line was written."""
    rows = Tb.read_commits(spark, f"{alerts_path}_matches", WRITTEN_MATCHES)
    late = F.floor((F.unix_micros("written_at") - F.unix_micros("end_close")) / 1000).cast("bigint")
    return rows.select("word", "first_start", "end_close", "written_at", late.alias("delay_ms"))


def count_records_publish_job(spark: SparkSession, trending_table: str, checkpoint: str,
                              topic: str, servers: str | None = None, sink_path: str | None = None,
                              trigger: str = "available_now") -> StreamingQuery:
    """Publishes one unkeyed JSON record per trending window.

    With ``servers`` the records go to Kafka (at least once: a send error
    fails the batch, progress is in the checkpoint).  Without a broker,
    ``sink_path`` receives the same records as text, exactly once.
    """
    from wordsurge.operators.outputs import kafka_string_frame, write_kafka

    trend = read_trending_stream(spark, trending_table)
    frame = kafka_string_frame(encode_count_records(trend), topic)
    if servers:
        return write_kafka(frame, servers, checkpoint, trigger)
    if not sink_path:
        raise ValueError("give Kafka servers or a sink path")
    return _start(frame.select("value").writeStream.format("text"), trigger, checkpoint, sink_path)


def trend_table_publish_job(spark: SparkSession, trending_table: str, checkpoint: str, topic: str,
                            partitions: int | None = None, servers: str | None = None,
                            sink_path: str | None = None, trigger: str = "available_now") -> StreamingQuery:
    """Publishes the (word, count) rows of the trending table as JSON objects, as it grows.

    Goes to Kafka with ``servers`` (at least once); without a broker, the
    same rows are appended to ``sink_path``.
    """
    from wordsurge.operators.outputs import kafka_json_rows_frame, write_kafka

    frame = kafka_json_rows_frame(read_trending_stream(spark, trending_table).select("word", "count"), topic, partitions)
    if servers:
        return write_kafka(frame, servers, checkpoint, trigger)
    if not sink_path:
        raise ValueError("give Kafka servers or a sink path")
    return _start(frame.writeStream.format("parquet"), trigger, checkpoint, sink_path)


# ---------------------------------------------------------------------------
# Totals and latest occurrences, upserted as change logs

def _english_feed_words(parsed: DataFrame, field: str = "text") -> DataFrame:
    msgs = parsed.where((F.col("kind") == "message") & (F.col("user_lang") == "en"))
    return Tx.explode_words(msgs, Q.choose_text(msgs, field),
                            ["line_id", "id", "ts", "arrival_ts"], "exact")


@dataclass
class WordTotals:
    """All-time word totals of one field of English messages, kept as a log of changes."""

    table: str
    field: str

    def __call__(self, changed: DataFrame, number: int) -> None:
        msgs = changed.where(F.col("user_lang") == "en")
        words = Tx.explode_words(msgs, Q.choose_text(msgs, self.field), ["sign"], "exact")
        Tb.write_commit(words.groupBy("word").agg(F.sum("sign").alias("count")).where("count != 0"), self.table, number)


def totals_job(spark: SparkSession, feed_path: str | DataFrame, paths: JobPaths, name: str, field: str,
               trigger: str = "available_now", max_files_per_trigger: int | None = None) -> str:
    """All-time word totals of one field of English feed messages.

    A message id counts once, with its earliest line however much later it is
    redelivered; lines without an id count each.
    """
    landed, totals = paths.table(f"{name}_lines"), WordTotals(paths.table(name), field)
    rows = landing_rows(spark, feed_path, max_files_per_trigger)
    run(trigger, lambda: L.follow(rows, landed, [], trigger, paths.checkpoint(f"{name}_lines")),
        lambda: L.follow_messages(spark, landed, [totals], trigger, paths.checkpoint(name)))
    return totals.table


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    rows = Tb.read_commits(spark, table, "word STRING, count BIGINT")
    return rows.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")


def _latest_occurrences(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(
        F.max_by(F.struct("id", "line_id", "arrival_ts", "ts"),
                 F.struct("arrival_ts", "line_id", "pos")).alias("latest"),
        F.max(F.struct("arrival_ts", "line_id", "pos")).alias("order"),
    )


@dataclass
class WordsSeen:
    """The latest occurrence of every word of English lines, from the landed feed."""

    landed: str
    table: str

    def __call__(self, spark: SparkSession, number: int) -> None:
        words = _english_feed_words(L.landed(spark, self.landed, "message", number, number))
        Tb.write_commit(_latest_occurrences(words), self.table, number)


def word_seen_job(spark: SparkSession, feed_path: str | DataFrame, paths: JobPaths,
                  trigger: str = "available_now", max_files_per_trigger: int | None = None) -> str:
    """Latest occurrence of every word of English feed lines, stop words kept.

    Latest is by the line's arrival, then line id, then position.  The
    per-word state is readable from outside the job (``lookup_state``) and
    each micro-batch appends the changed rows to a lookup table.
    """
    table, ckpt = paths.table("word_seen"), paths.checkpoint("word_seen")
    latest = _latest_occurrences(_english_feed_words(parse_lines(_feed(spark, feed_path, max_files_per_trigger))))
    wait(_start(latest.writeStream.foreachBatch(Tb.commit_writer(table)).outputMode("update"),
                trigger, ckpt))
    return table


WORD_SEEN_SCHEMA = (
    "word STRING, latest STRUCT<id: BIGINT, line_id: BIGINT, arrival_ts: TIMESTAMP, ts: TIMESTAMP>, "
    "order STRUCT<arrival_ts: TIMESTAMP, line_id: BIGINT, pos: INT>"
)


def read_word_seen(spark: SparkSession, table: str) -> DataFrame:
    rows = Tb.read_commits(spark, table, WORD_SEEN_SCHEMA)
    best = rows.groupBy("word").agg(F.max_by("latest", "order").alias("latest"))
    return best.select("word", "latest.id", "latest.line_id", "latest.arrival_ts", "latest.ts")


def lookup_state(spark: SparkSession, checkpoint: str, keys: DataFrame) -> DataFrame:
    """Bulk lookup of words in the latest-occurrence state of ``word_seen_job``.

    Reads the state store of the job's checkpoint directly; keys are matched
    byte for byte, and a repeated key gives one row.
    """
    state = read_state(spark, checkpoint)
    if state is None:
        return spark.createDataFrame(
            [], "word STRING, id BIGINT, line_id BIGINT, arrival_ts TIMESTAMP, ts TIMESTAMP")
    rows = state.select(
        F.col("key.word").alias("word"),
        F.col("value.valueWithExtremumOrdering.id").alias("id"),
        F.col("value.valueWithExtremumOrdering.line_id").alias("line_id"),
        F.col("value.valueWithExtremumOrdering.arrival_ts").alias("arrival_ts"),
        F.col("value.valueWithExtremumOrdering.ts").alias("ts"),
    )
    return rows.join(keys.select("word").distinct(), "word", "left_semi")


# ---------------------------------------------------------------------------
# Running counts per occurrence

RUNNING_SCHEMA = "line_id BIGINT, arrival_ts TIMESTAMP, pos INT, word STRING, count BIGINT"


def running_word_counts_stream(spark: SparkSession, feed_path: str | DataFrame, paths: JobPaths,
                               trigger: str = "available_now",
                               max_files_per_trigger: int | None = None) -> str:
    """Rolling count per word, one output per occurrence, as the feed arrives.

    Occurrences are ordered by their line's arrival, then line id, then
    position.  Each micro-batch is counted like the archive, a frequent word
    over several tasks.  A second stream keeps the total of every word in
    Spark's keyed state and adds what came before the batch, so the output
    does not depend on how the feed is cut.
    """
    table, parts = paths.table("running"), paths.table("running_parts")

    def count(words: DataFrame, number: int) -> None:
        if not Tb.exists(words.sparkSession, Tb.commit_path(parts, number)):
            Tb.write_commit(C.running_word_counts(words, ("arrival_ts", "line_id", "pos")), parts, number)

    def add(totals: DataFrame, first: int, last: int, number: int) -> None:
        rows = Tb.read_batches(totals.sparkSession, parts, RUNNING_SCHEMA, first, last)
        own = rows.groupBy("word", "batch").agg(F.max("count").alias("n"))
        since = F.sum("n").over(Window.partitionBy("word").orderBy(F.desc("batch")))
        before = own.withColumn("since", since).join(totals.select("word", "total"), "word").select(
            "word", "batch", (F.col("total") - F.col("since")).alias("before"))
        counted = rows.join(broadcast_if_small(before.where("before > 0")), ["word", "batch"], "left")
        Tb.write_commit(counted.withColumn("count", F.col("count") + F.coalesce("before", F.lit(0))).drop("before", "batch"), table, number)

    words = _english_feed_words(parse_lines(_feed(spark, feed_path, max_files_per_trigger))).select("line_id", "arrival_ts", "pos", "word")
    run(trigger, lambda: _start(words.writeStream.foreachBatch(count), trigger, paths.checkpoint("running_parts")),
        lambda: St.follow(Tb.stream_commits(spark, parts, RUNNING_SCHEMA), ["word"], [F.count("*").alias("total")], add,
                          trigger, paths.checkpoint("running")))
    return table


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    return Tb.read_commits(spark, table, RUNNING_SCHEMA).select("line_id", "pos", "word", "count")


# ---------------------------------------------------------------------------
# Landing and subscription capture

def earliest_per_id(messages: DataFrame) -> DataFrame:
    """One row per id: the line that arrived first."""
    return L.earliest(messages, without_id=False)


def land_feed_messages(spark: SparkSession, feed_path: str | DataFrame, paths: JobPaths,
                       trigger: str = "available_now", max_files_per_trigger: int | None = None) -> str:
    """Lands the parsed feed; ``read_messages`` merges it to one row per message id.

    Corrupt lines and delete notices land beside the messages, and landing
    the same lines again changes nothing.
    """
    table = paths.table("lines")
    wait(L.follow(landing_rows(spark, feed_path, max_files_per_trigger), table, [], trigger, paths.checkpoint("lines")))
    return table


def read_messages(spark: SparkSession, table: str, deleted: bool = True) -> DataFrame:
    """The landed messages: one row per id, the earliest arrival.

    ``deleted=False`` leaves out messages that a delete notice names, whether
    it came before or after them.
    """
    msgs = L.landed(spark, table, "message").drop("kind", "deleted_id", "corrupt_record")
    return earliest_per_id(msgs if deleted else without_deleted(spark, table, msgs))


def without_deleted(spark: SparkSession, table: str, messages: DataFrame) -> DataFrame:
    """``messages`` without those that a landed delete notice names."""
    notices = L.landed(spark, table, "delete").where("deleted_id is not null")
    return messages.join(broadcast_if_small(notices.select(F.col("deleted_id").alias("id")).distinct()), "id", "left_anti")


def subscription_capture_job(spark: SparkSession, feed_path: str | DataFrame, subscriptions: DataFrame,
                             paths: JobPaths, trigger: str = "available_now",
                             max_files_per_trigger: int | None = None) -> str:
    """Matches every feed message against all subscriptions and lands the matches.

    Of every id in a micro-batch, the earliest line is matched with the batch
    subscription matcher; matches are written partitioned by subscription.
    The lines themselves are noted under a null subscription, so that reading
    can tell which line of an id was the earliest, however late it came.
    """
    from wordsurge.operators.subscriptions import index_subscriptions

    table, ckpt = paths.table("captures"), paths.checkpoint("captures")
    index = index_subscriptions(subscriptions).persist()
    parsed = parse_lines(_feed(spark, feed_path, max_files_per_trigger))
    msgs = parsed.where(F.col("kind") == "message").select(
        "id", "line_id", "arrival_ts", "text", F.col("user_id").alias("author_id"),
        F.col("reply_to").alias("in_reply_to_user_id"), "lon", "lat")

    # Few files per subscription and batch; the many rows without one are dealt to several tasks.
    writer = Tb.commit_writer(table, lambda batch: captures(batch, index).hint("rebalance", "sub_id"), ("sub_id",), persist=False)
    query = _start(msgs.where("id is not null").writeStream.foreachBatch(writer), trigger, ckpt)
    try:
        wait(query)
    finally:
        index.unpersist()
    return table


def captures(messages: DataFrame, index: DataFrame) -> DataFrame:
    """The earliest line of every id, once for each subscription it matches and once with a null one."""
    from wordsurge.operators.subscriptions import subscription_matches

    return subscription_matches(earliest_per_id(messages), index, id_col="id", keep=("line_id", "arrival_ts"), every=True)


def read_captures(spark: SparkSession, table: str) -> DataFrame:
    """Captured matches, merged on read: one row per (sub_id, id), earliest line."""
    rows = Tb.read_commits(spark, table, "sub_id BIGINT, id BIGINT, line_id BIGINT, arrival_ts TIMESTAMP")
    lines = rows.where("sub_id is null")
    first = lines.groupBy("id").agg(F.min(F.struct("arrival_ts", "line_id")).alias("first")).select("id", "first.line_id")
    return rows.where("sub_id is not null").join(first, ["id", "line_id"]).select("sub_id", "id", "line_id").distinct()
