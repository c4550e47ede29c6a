"""Batch jobs that help to decide what to follow: topics, new terms and influential authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordsurge.functions.text import term_runs
from wordsurge.functions.time import floor_to
from wordsurge.operators.graphs import influence, linked_groups
from wordsurge.operators.subscriptions import index_subscriptions, subscription_matches
from wordsurge.plans import archive
from wordsurge.sources.archive import archive_messages
from wordsurge.workspace import run_dir


def trend_topics_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trending words joined into topics, so that one event isn't listed as many trends.

    Two words that trend in one window belong together if at least half of the
    messages with either word have both; topics are what such pairs connect.
    A topic is named for its most frequent word.  Replaces an earlier run's table.
    """
    root = out or run_dir(spark, "trend_topics")
    window = ["window_start", "word"]
    used = archive.content_words(spark, data_dir, mode="clean").where("ts is not null").groupBy(
        floor_to(F.col("ts"), 10).alias("window_start"), "word", "id").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*window)
    hot = used.select(*window, "id", F.sum("n").over(whole).alias("count"), F.count(F.lit(1)).over(whole).alias("messages"))
    hot.where(F.col("count") > archive.TREND_ABOVE).write.mode("overwrite").parquet(f"{root}/messages")
    hot = spark.read.parquet(f"{root}/messages")

    other = hot.select("window_start", "id", F.col("word").alias("other"), F.col("messages").alias("other_messages"))
    # Words whose numbers of messages are too far apart can't share half of them.
    pairs = hot.join(other, ["window_start", "id"]).where(
        "word < other and 2 * messages >= other_messages and 2 * other_messages >= messages")
    both = F.count(F.lit(1))
    links = pairs.groupBy(*window, "other", "messages", "other_messages").agg(both.alias("both")).where(
        "3 * both >= messages + other_messages")
    words = hot.select(*window, "count").distinct()
    topics = linked_groups(words, links, ["window_start"], "word", -F.col("count")).withColumnRenamed("group", "topic")

    sizes = topics.groupBy("window_start", "topic").agg(F.count(F.lit(1)).alias("topic_words"))
    reach = hot.join(topics.drop("count"), window).select("window_start", "topic", "id").distinct().groupBy(
        "window_start", "topic").agg(F.count(F.lit(1)).alias("topic_messages"))
    found = topics.join(sizes, ["window_start", "topic"]).join(reach, ["window_start", "topic"])
    found.select(*window, "count", "topic", "topic_words", "topic_messages").write.mode("overwrite").parquet(f"{root}/topics")
    return spark.read.parquet(f"{root}/topics")


def _surprise(matched: Column, total: Column, matching: Column, messages: Column) -> Column:
    """Log-likelihood ratio of the four cells: matching or not, with the word or not."""
    def cell(size: Column, row: Column, column: Column) -> Column:
        return F.when(size > 0, size * F.log(size * messages / (row * column))).otherwise(0.0)

    n, m, t, k = (c.cast("double") for c in (messages, matching, total, matched))
    return 2 * (cell(k, m, t) + cell(m - k, m, n - t) + cell(t - k, n - m, t) + cell(n - m - t + k, n - m, n - t))


def _and_null(items: str, kind: str) -> Column:
    """The entries of a list, which may be null, and a null."""
    return F.concat(F.coalesce(items, F.array().cast(f"array<{kind}>")), F.array(F.lit(None).cast(kind)))


def suggest_track_terms_job(spark: SparkSession, data_dir: str, k: int = 10, at_least: float = 10.83,
                            out: str | None = None) -> DataFrame:
    """The ``k`` words of each subscription that set its messages apart and aren't tracked yet.

    A word counts once per message.  Its score is the log-likelihood ratio
    between the messages that match the subscription and the others; the
    default threshold is a chance of one in a thousand.  Stop words are left out.
    Replaces an earlier run's table.
    """
    path = out or run_dir(spark, "suggested_terms")
    subs, messages = archive.subscriptions(spark, data_dir), archive.archive_points(spark, data_dir)
    matches = subscription_matches(messages, index_subscriptions(subs))
    matches.write.mode("overwrite").parquet(f"{path}/matches")
    matches = spark.read.parquet(f"{path}/matches")
    texts = messages.select("post_id", F.array_distinct(term_runs("text")).alias("words"))
    # Every message also counts for no subscription: that gives the totals in the same pass.
    by_message = matches.groupBy("post_id").agg(F.collect_set("sub_id").alias("subs"))
    counted = texts.join(by_message, "post_id", "left").select("words", F.explode(_and_null("subs", "bigint")).alias("sub_id"))
    # A null word counts the messages themselves.
    words = counted.select("sub_id", F.explode(_and_null("words", "string")).alias("word"))
    words.groupBy("sub_id", "word").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    first = counts.where("sub_id is null and word is null").first()
    everything = F.lit(first["n"] if first else 0)
    matching = counts.where("sub_id is not null and word is null").select("sub_id", F.col("n").alias("matching"))
    total = counts.where("sub_id is null and word is not null").select("word", F.col("n").alias("total"))
    matched = counts.where("sub_id is not null and word is not null").select("sub_id", "word", F.col("n").alias("matched"))
    scored = matched.join(matching, "sub_id").join(total, "word").where(
        F.col("matched") / F.col("matching") > F.col("total") / everything).withColumn(
        "score", _surprise(F.col("matched"), F.col("total"), F.col("matching"), everything))
    own = subs.select("sub_id", F.explode("terms").alias("term")).select("sub_id", F.explode(term_runs("term")).alias("word")).distinct()
    new = scored.where(F.col("score") >= at_least).join(
        archive.stop_words(spark, data_dir), "word", "left_anti").join(own, ["sub_id", "word"], "left_anti")
    best = Window.partitionBy("sub_id").orderBy(F.desc("score"), "word")
    new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "sub_id", "rank", "word", "matched", "total", "score").write.mode("overwrite").parquet(f"{path}/terms")
    return spark.read.parquet(f"{path}/terms")


def author_influence_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Authors ranked by the replies they get, replies of influential authors counting more.

    Repeated replies of one author to another count once, and replies to
    oneself don't count.  Replaces an earlier run's table.
    """
    path = out or run_dir(spark, "author_influence")
    replies = archive_messages(archive.posts(spark, data_dir), F.col("author.id").alias("source"), F.col("in_reply_to_user_id").alias("target"))
    links = replies.where("source <> target").select("source", "target").distinct()
    influence(links).select(F.col("node").alias("author_id"), "score", F.col("links_in").alias("answered_by")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
