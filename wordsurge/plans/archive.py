"""Batch jobs over the message archive (``posts``) and the word lists.

Every job reads whole tables from ``data_dir`` and is one lazy plan: the
optimizer prunes the archive to the few columns a job needs, and messages
are de-duplicated by post id on those columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsurge.operators import counts as C
from wordsurge.operators import filters as Fl
from wordsurge.operators import text as Tx
from wordsurge.sources.archive import archive_messages, with_ts
from wordsurge.sources.tables import read_table
from wordsurge.sources.word_lists import word_list

TREND_ABOVE = 10
# Of the words that are paired up with those of their message, about as many go to one task.
WORDS_PER_TASK = 100_000


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_list(read_table(spark, data_dir, "word_lists"), "stop")


def tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_list(read_table(spark, data_dir, "word_lists"), "track").select(
        F.col("word").alias("term")
    )


def english_messages(spark: SparkSession, data_dir: str, lang: str | None = "en") -> DataFrame:
    """English-author archive messages, one per post_id, with the fields words need."""
    where = None if lang is None else (F.col("author_lang") == F.lit(lang))
    msgs = archive_messages(
        posts(spark, data_dir),
        "created_at",
        "text",
        F.col("author.text").alias("author_text"),
        F.col("author.lang").alias("author_lang"),
        F.col("author.id").alias("author_id"),
        where=where,
    )
    return with_ts(msgs)


def english_words(spark: SparkSession, data_dir: str, mode: str = "exact") -> DataFrame:
    return Tx.extract_words(english_messages(spark, data_dir), mode)


def content_words(spark: SparkSession, data_dir: str, mode: str = "exact") -> DataFrame:
    """English words without stop words."""
    return Tx.remove_stop_words(english_words(spark, data_dir, mode), stop_words(spark, data_dir))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-mode word occurrences of English-author archive messages."""
    return english_words(spark, data_dir)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """English word occurrences without exact stop-list entries."""
    return content_words(spark, data_dir)


def event_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-stop English word occurrences per 10-second event-time window."""
    return C.event_window_counts(content_words(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """English non-stop words occurring more than 10 times in a 10-second window."""
    return Fl.filter_count_above(event_window_counts(spark, data_dir), TREND_ABOVE)


def trending_words_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending words with letter-only (clean-mode) words."""
    counts = C.event_window_counts(content_words(spark, data_dir, mode="clean"))
    return Fl.filter_count_above(counts, TREND_ABOVE)


# ---------------------------------------------------------------------------
# Message filters.  Parameters default to an example subscription.

EXAMPLE_BOXES = ((-130.0, 0.0, 30.0, 70.0), (170.0, -50.0, -170.0, 10.0))
EXAMPLE_USERS = (7700000000000002, 7700000000000003, 1000000005)


def archive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages, one per post_id, with the fields subscriptions test."""
    lon, lat = Fl.point_columns(F.col("coordinates.coordinates"))
    return archive_messages(
        posts(spark, data_dir), "text", "in_reply_to_user_id",
        F.col("author.id").alias("author_id"), lon.alias("lon"), lat.alias("lat"),
    )


def filter_language(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """post_id of messages whose author's language is exactly ``lang``."""
    msgs = archive_messages(posts(spark, data_dir), F.col("author.lang").alias("author_lang"))
    return Fl.filter_language(msgs, lang, "author_lang").select("post_id")


def filter_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id of messages mentioning a tracked term as whole words."""
    msgs = archive_messages(posts(spark, data_dir), "text")
    return Fl.track_term_ids(msgs, tracked_terms(spark, data_dir))


def filter_bounding_boxes(spark: SparkSession, data_dir: str, boxes=EXAMPLE_BOXES) -> DataFrame:
    """post_id of messages whose point lies in one of ``boxes``."""
    return Fl.filter_bounding_boxes(archive_points(spark, data_dir), boxes).select("post_id")


def filter_followed_users(spark: SparkSession, data_dir: str, ids=EXAMPLE_USERS) -> DataFrame:
    """post_id of messages written by, or replying to, one of ``ids``."""
    return Fl.filter_followed_users(archive_points(spark, data_dir), ids).select("post_id")


def filter_subscription(spark: SparkSession, data_dir: str, boxes=EXAMPLE_BOXES,
                        ids=EXAMPLE_USERS) -> DataFrame:
    """post_id of messages matching the tracked terms, ``boxes`` or ``ids``."""
    return Fl.subscription_ids(archive_points(spark, data_dir), tracked_terms(spark, data_dir),
                               boxes, ids)


# ---------------------------------------------------------------------------
# Text

def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each message text: post_id, pos, token."""
    msgs = archive_messages(posts(spark, data_dir), "text")
    return Tx.explode_tokens(msgs, "text", ("post_id",)).select(
        "post_id", F.col("pos").cast("int").alias("pos"), "token")


def mask_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text with every non-letter UTF-16 unit turned into a space."""
    msgs = archive_messages(posts(spark, data_dir), "text")
    return Tx.mask_non_letters(msgs, "text", "masked").select("post_id", "masked")


def _location_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_messages(posts(spark, data_dir), F.col("author.location").alias("location"),
                            F.col("author.lang").alias("author_lang"),
                            where=F.col("author_lang") == F.lit("en"))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time counts of exact-mode words of English authors' locations.

    A null location is rendered as the word 'null', as the stream renders it.
    """
    msgs = _location_messages(spark, data_dir)
    source = F.coalesce(F.col("location"), F.lit("null"))
    return C.word_totals(Tx.explode_words(msgs, source, ["post_id"], "exact"))


def location_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time counts of clean-mode location words; a null location gives none."""
    msgs = _location_messages(spark, data_dir)
    return C.word_totals(Tx.explode_words(msgs, F.col("location"), ["post_id"], "clean"))


def trending_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending words computed separately per author language code, as stored."""
    msgs = english_messages(spark, data_dir, lang=None).where(F.col("author_lang").isNotNull())
    words = Tx.explode_words(msgs, F.coalesce(F.col("text"), F.col("author_text")),
                             [F.col("author_lang").alias("lang"), "ts"], "exact")
    words = Tx.remove_stop_words(words, stop_words(spark, data_dir))
    counts = C.window_counts(words, keys=("lang",))
    return Fl.filter_count_above(counts, TREND_ABOVE)


# ---------------------------------------------------------------------------
# Counts and tables

def filter_count_above(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Window counts strictly above ``n``."""
    return Fl.filter_count_above(event_window_counts(spark, data_dir), n)


def counts_as_table(spark: SparkSession, data_dir: str, name: str = "trending") -> DataFrame:
    """Trending (word, count) pairs, registered as the temporary view ``name``."""
    from wordsurge.operators.outputs import counts_as_table as as_table

    return as_table(trending_words(spark, data_dir), name)


def table_where(spark: SparkSession, data_dir: str, predicate: str = "count > 25") -> DataFrame:
    """The (word, count) table filtered by a SQL predicate given as text."""
    return Fl.table_where(counts_as_table(spark, data_dir), predicate)


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling count per word, one row per occurrence, in (ts, id, pos) order."""
    return C.running_word_counts(english_words(spark, data_dir)).select(
        "id", "pos", "ts", "word", "count")


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest occurrence of every word (stop words kept): id, ts and pos."""
    from wordsurge.operators.state import latest_word_occurrence

    return latest_word_occurrence(english_words(spark, data_dir)).select("word", "id", "ts", "pos")


def new_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-second window of each word's first appearance and its count there."""
    return C.new_words_per_window(english_words(spark, data_dir))


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-stop English words of each window."""
    return C.top_words_per_window(event_window_counts(spark, data_dir), 10).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "word", "count")


def arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-stop English words counted in windows of processing time."""
    return C.arrival_window_counts(content_words(spark, data_dir))


def tracked_term_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages mentioning each tracked term, per 10-second window (any language)."""
    from wordsurge.functions.time import floor_to

    msgs = with_ts(archive_messages(posts(spark, data_dir), "text", "created_at"))
    msgs = msgs.where(F.col("ts").isNotNull())
    hits = Fl.term_matches(msgs, Fl.term_table(tracked_terms(spark, data_dir)), "post_id",
                           carry=("ts",))
    return (hits.groupBy("term", floor_to(F.col("ts"), 10).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages")))


def _author_words(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = english_messages(spark, data_dir)
    words = Tx.explode_words(msgs, F.coalesce(F.col("text"), F.col("author_text")),
                             ["author_id", "ts"], "exact")
    return Tx.remove_stop_words(words, stop_words(spark, data_dir))


def distinct_authors_per_trending_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending windows and words with the number of distinct authors who used them.

    Occurrences are first reduced to (window, word, author) counts, so a loud
    author contributes one row per window and word to the final aggregate.
    """
    from wordsurge.functions.time import floor_to

    words = _author_words(spark, data_dir).where(F.col("ts").isNotNull())
    per_author = words.groupBy(floor_to(F.col("ts"), 10).alias("window_start"), "word", "author_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_author.groupBy("window_start", "word")
            .agg(F.sum("n").alias("count"), F.count("author_id").alias("authors"))
            .where(F.col("count") > TREND_ABOVE))


def approx_distinct_authors_per_trending_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """As distinct_authors_per_trending_word, with a HyperLogLog++ author estimate."""
    from wordsurge.functions.time import floor_to
    from wordsurge.operators.sketches import approx_distinct

    # Few words trend, so only those get a sketch.
    words = _author_words(spark, data_dir).where(F.col("ts").isNotNull()).select(
        floor_to(F.col("ts"), 10).alias("window_start"), "word", "author_id")
    trending = Fl.filter_count_above(words.groupBy("window_start", "word").count(), TREND_ABOVE)
    return approx_distinct(words.join(trending, ["window_start", "word"], "left_semi"),
                           ["window_start", "word"], "author_id", "authors")


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-stop English words per 10-second window."""
    from wordsurge.functions.time import floor_to
    from wordsurge.operators.sketches import approx_distinct

    words = content_words(spark, data_dir).where(F.col("ts").isNotNull())
    words = words.withColumn("window_start", floor_to(F.col("ts"), 10))
    return approx_distinct(words, ["window_start"], "word", "distinct_words")


def approx_heavy_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, words with at least 0.2% of the hour's non-stop English occurrences."""
    from wordsurge.functions.time import floor_to
    from wordsurge.operators.sketches import heavy_words

    words = content_words(spark, data_dir).where(F.col("ts").isNotNull())
    words = words.withColumn("hour_start", floor_to(F.col("ts"), 3600))
    return heavy_words(words, "hour_start", share=0.002)


def approx_window_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the window counts."""
    from wordsurge.operators.sketches import count_quantiles

    return count_quantiles(event_window_counts(spark, data_dir), (0.5, 0.9, 0.99))


# ---------------------------------------------------------------------------
# Patterns and outputs

def match_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, each trending count above 15 with the next later count above 20."""
    from wordsurge.operators.patterns import match_followed_by as match

    return match(trending_words(spark, data_dir))


def match_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, rising three-window patterns: >15, then >20, then higher still."""
    from wordsurge.operators.patterns import match_rising as match

    return match(trending_words(spark, data_dir))


def match_rising_within(spark: SparkSession, data_dir: str, within_seconds: int = 60) -> DataFrame:
    """Rising patterns that complete within ``within_seconds`` of their first window."""
    from wordsurge.operators.patterns import match_rising as match

    return match(trending_words(spark, data_dir), within_seconds=within_seconds)


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert line per rising-pattern match."""
    from wordsurge.operators.patterns import format_alerts as fmt

    return fmt(match_rising(spark, data_dir))


def encode_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending window counts as JSON records {"word","count","time"}."""
    from wordsurge.operators.outputs import encode_count_records as encode

    return encode(trending_words(spark, data_dir))


def chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trending word's peak count and its height relative to the overall peak."""
    from wordsurge.operators.outputs import chart_feed as feed

    return feed(trending_words(spark, data_dir))


def sink_kafka_strings(spark: SparkSession, data_dir: str, topic: str = "trending-words") -> DataFrame:
    """The unkeyed (topic, value) frame of encoded trending records."""
    from wordsurge.operators.outputs import kafka_string_frame

    return kafka_string_frame(encode_count_records(spark, data_dir), topic)


def sink_kafka_json_rows(spark: SparkSession, data_dir: str, topic: str = "trend-table",
                         partitions: int = 4) -> DataFrame:
    """The (topic, partition, value) frame of the (word, count) table as JSON rows."""
    from wordsurge.operators.outputs import kafka_json_rows_frame

    return kafka_json_rows_frame(counts_as_table(spark, data_dir), topic, partitions).select(
        "topic", "partition", "value")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the (word, count) table as untrimmed CSV and reads it back."""
    from wordsurge.operators import outputs as O
    from wordsurge.workspace import run_dir

    path = run_dir(spark, "sink_csv")
    O.sink_csv(counts_as_table(spark, data_dir), path)
    return O.read_csv(spark, path, "word STRING, count BIGINT")


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the alert lines as a text folder and reads them back."""
    from wordsurge.operators import outputs as O
    from wordsurge.workspace import run_dir

    path = run_dir(spark, "sink_text")
    O.sink_text(format_alerts(spark, data_dir), path)
    return O.read_text(spark, path)


# ---------------------------------------------------------------------------
# Subscriptions

def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def subscription_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sub_id, post_id) for every archive message matching a stored subscription."""
    from wordsurge.operators.subscriptions import index_subscriptions, subscription_matches as match

    return match(archive_points(spark, data_dir), index_subscriptions(subscriptions(spark, data_dir))).select(
        "sub_id", "post_id")


def subscription_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending words computed within each subscription's matched messages."""
    matches = subscription_matches(spark, data_dir)
    msgs = english_messages(spark, data_dir).join(matches, "post_id")
    words = Tx.explode_words(msgs, F.coalesce(F.col("text"), F.col("author_text")),
                             ["sub_id", "ts"], "exact")
    words = Tx.remove_stop_words(words, stop_words(spark, data_dir))
    return Fl.filter_count_above(C.window_counts(words, keys=("sub_id",)), TREND_ABOVE)


# ---------------------------------------------------------------------------
# Sources

def source_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word list: one row per distinct non-empty line."""
    from wordsurge.sources.word_lists import source_word_list as load

    return load(read_table(spark, data_dir, "word_lists"))


def source_bounded_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as JSON message lines, one per posts row, repeats included."""
    from wordsurge.sources.feed import archive_as_json_lines

    return archive_as_json_lines(posts(spark, data_dir))


def latest_author_profile(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Latest profile of every author, merged into an author table keyed by author_id.

    The profile of an author is the one of their largest post id (the latest
    landed copy of it).  Runs that name the same ``table`` merge into it and
    update changed rows; without it, the run starts a table of its own.
    """
    from wordsurge.operators.state import merge_into_versioned
    from wordsurge.workspace import run_dir

    profiles = posts(spark, data_dir).where(F.col("author.id").isNotNull()).select(
        F.col("author.id").alias("author_id"), F.col("author.screen_name").alias("screen_name"),
        F.col("author.lang").alias("lang"), F.col("author.location").alias("location"),
        F.col("author.text").alias("text"), "post_id",
        F.struct("post_id", "ingested_at").alias("_version"),
    )
    merged = merge_into_versioned(profiles, table or run_dir(spark, "author_table"), "author_id", "_version")
    return merged.drop("_version")


# ---------------------------------------------------------------------------
# Batch jobs writing tables and files

def trend_archive_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trending windows of the archive written as a table, replacing an earlier run."""
    from wordsurge.workspace import run_dir

    path = out or run_dir(spark, "trend_archive")
    trending_words(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trend_alerts_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rising-pattern alert lines of the archive written to a text folder and read back."""
    from wordsurge.operators import outputs as O
    from wordsurge.workspace import run_dir

    path = out or run_dir(spark, "alerts_archive")
    O.sink_text(format_alerts(spark, data_dir), path)
    return O.read_text(spark, path)


def chart_feed_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The chart feed of the archive's trending table, as one CSV file with a header."""
    from wordsurge.operators import outputs as O
    from wordsurge.workspace import run_dir

    root = out or run_dir(spark, "chart_feed")
    table = trend_archive_job(spark, data_dir, f"{root}/trending")
    O.sink_csv(O.chart_feed(table), f"{root}/feed", header=True, single_file=True)
    return O.read_csv(spark, f"{root}/feed", "word STRING, count BIGINT, height DOUBLE", header=True)


def trend_table_export_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The archive's trending (word, count) table exported as CSV and as JSON rows.

    Returns the CSV export read back.
    """
    from wordsurge.operators import outputs as O
    from wordsurge.workspace import run_dir

    root = out or run_dir(spark, "trend_export")
    table = O.counts_as_table(trend_archive_job(spark, data_dir, f"{root}/trending"))
    O.sink_csv(table, f"{root}/csv")
    O.sink_json_rows(table, f"{root}/json")
    return O.read_csv(spark, f"{root}/csv", "word STRING, count BIGINT")


# ---------------------------------------------------------------------------
# Further views of trending activity

def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags (as the service extracted them, lower-cased) used more than 10 times
    in a 10-second window of English-author messages.

    Hashtags are a cleaner signal than words for campaigns: they need no
    tokenizing, and '#Kite' and '#kite' are one tag.
    """
    msgs = english_messages_with(spark, data_dir, "hashtags")
    tags = msgs.select("ts", F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("word"))
    counts = C.window_counts(tags.where(F.col("word") != ""))
    return Fl.filter_count_above(counts, TREND_ABOVE).select(
        "window_start", "window_end", F.col("word").alias("hashtag"), "count")


def english_messages_with(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """English-author archive messages with ``ts`` and extra archive columns."""
    msgs = archive_messages(posts(spark, data_dir), "created_at", *columns,
                            F.col("author.lang").alias("author_lang"),
                            where=F.col("author_lang") == F.lit("en"))
    return with_ts(msgs)


def top_author_share_per_trending_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trending window and word, the author with the most occurrences and their share.

    A share near 1 marks a word pushed by one account rather than a broad
    trend.  Ties go to the smaller author id; occurrences without an author
    id count toward the total only.
    """
    from wordsurge.functions.time import floor_to

    words = _author_words(spark, data_dir).where(F.col("ts").isNotNull())
    per_author = (words.groupBy(floor_to(F.col("ts"), 10).alias("window_start"), "word", "author_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    top = F.max_by(F.struct("author_id", "n"),
                   F.when(F.col("author_id").isNotNull(), F.struct("n", -F.col("author_id"))))
    return (per_author.groupBy("window_start", "word")
            .agg(F.sum("n").alias("count"), top.alias("top"))
            .where(F.col("count") > TREND_ABOVE)
            .select("window_start", "word", "count", F.col("top.author_id").alias("top_author_id"),
                    F.col("top.n").alias("top_author_count"),
                    (F.col("top.n") / F.col("count")).alias("share")))


def word_burst_scores(spark: SparkSession, data_dir: str, trailing_windows: int = 6) -> DataFrame:
    """Trending windows scored against the word's own recent activity.

    For each trending (window, word), ``trailing_mean`` is the word's mean
    count over the ``trailing_windows`` windows before it (a window without
    the word counts 0), and ``score = count / (trailing_mean + 1)``.  A high
    score is a sudden burst; a word that is always busy scores low even when
    it trends.  The frame is per word, ordered by time, and a word has at most
    one row per window of the input's time span.
    """
    from pyspark.sql import Window

    counts = event_window_counts(spark, data_dir).withColumn(
        "_t", F.unix_seconds(F.col("window_start")))
    width = 10
    before = Window.partitionBy("word").orderBy("_t").rangeBetween(-trailing_windows * width, -width)
    scored = counts.withColumn(
        "trailing_mean", F.coalesce(F.sum("count").over(before), F.lit(0)) / F.lit(trailing_windows))
    return (scored.where(F.col("count") > TREND_ABOVE)
            .select("window_start", "word", "count", "trailing_mean",
                    (F.col("count") / (F.col("trailing_mean") + 1)).alias("score")))


def trend_episodes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Adjacent trending windows of a word joined into episodes: a list of trends to read.

    Written as a table that replaces an earlier run's.
    """
    from wordsurge.workspace import run_dir

    root = out or run_dir(spark, "trend_episodes")
    C.episodes(trend_archive_job(spark, data_dir, f"{root}/trending")).write.mode("overwrite").parquet(f"{root}/episodes")
    return spark.read.parquet(f"{root}/episodes")


def words_together(words: DataFrame) -> DataFrame:
    """How many messages use a trending word of a window together with another word: ``messages``.

    ``words`` has ``window_start``, ``id`` and ``word`` of each occurrence.  Each
    window goes to one task, a busy one to as many as its words need, which count
    the messages dealt to them: the counts of a pair still have to be added up.
    So do the uses of a word, given with the word itself as ``context_word``: in a
    busy window, only their sum tells whether the word is trending.
    """
    from pyspark.sql import Window

    from wordsurge.workspace import ensure_rdd_checkpoint_dir

    ensure_rdd_checkpoint_dir(words.sparkSession)
    sizes = words.groupBy("window_start").count().checkpoint()
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, (sizes.agg(F.sum("count")).first()[0] or 0) // WORDS_PER_TASK + 1)
    # There are fewer busy windows than tasks, so their list stays small.
    busy = sizes.where(F.col("count") > WORDS_PER_TASK).select("window_start", F.expr(f"count div {WORDS_PER_TASK} + 1").alias("shares"))
    # The shares of a window go to tasks next to each other, never by chance to the same one.
    share = F.coalesce(F.pmod(F.xxhash64("id"), "shares"), F.lit(0))
    task = ((F.pmod(F.xxhash64("window_start"), F.lit(tasks)) + share) % tasks).cast("int").alias("task")
    dealt = words.join(F.broadcast(busy), "window_start", "left").select(
        task, "window_start", "id", "word").repartitionById(tasks, "task").join(F.broadcast(busy), "window_start", "left")

    uses = F.count(F.lit(1)).over(Window.partitionBy("task", "window_start", "word"))
    hot = F.when(F.col("shares").isNotNull() | (uses > TREND_ABOVE), F.struct("word", uses.alias("uses")))
    messages = dealt.select("task", "window_start", "id", "word", hot.alias("hot")).groupBy("task", "window_start", "id").agg(
        F.collect_set("word").alias("words"), F.collect_set("hot").alias("hot"))
    pairs = messages.select("task", "window_start", "words", F.explode("hot").alias("hot")).select(
        "task", "window_start", "hot.*", F.explode("words").alias("context_word"))
    count = F.when(F.col("word") == F.col("context_word"), F.max("uses")).otherwise(F.count(F.lit(1)))
    return pairs.groupBy("task", "window_start", "word", "context_word").agg(count.alias("messages")).drop("task").repartition(
        tasks, "window_start", "word")


def trend_context_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each trending word and window, the words most used in the same messages.

    The archive is split into words once.  A larger archive or a busier window
    takes more tasks, not larger ones.
    """
    from pyspark.sql import Window

    from wordsurge.functions.time import floor_to
    from wordsurge.workspace import run_dir

    path = run_dir(spark, "trend_context")
    content_words(spark, data_dir, mode="clean").where(F.col("ts").isNotNull()).select(
        floor_to(F.col("ts"), 10).alias("window_start"), "id", "word").write.parquet(path)
    together = words_together(spark.read.parquet(path)).groupBy("window_start", "word", "context_word").agg(F.sum("messages").alias("messages"))
    # The word's own uses come first, then the other words.
    best = Window.partitionBy("window_start", "word").orderBy("other", F.desc("messages"), "context_word")
    ranked = together.withColumn("other", F.expr("word <> context_word")).select(
        "*", F.first("messages").over(best).alias("uses"), F.row_number().over(best).alias("place"))
    return ranked.where(F.col("place").between(2, k + 1) & (F.col("uses") > TREND_ABOVE)).select(
        "window_start", "word", (F.col("place") - 1).alias("rank"), "context_word", "messages")
