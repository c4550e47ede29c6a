"""Archive jobs without reference SQL: estimates within bounds, round trips, replays."""

import collections
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wordsurge.functions.time import floor_to
from wordsurge.plans import archive, streams


def test_approx_distinct_words(spark, sf01):
    words = archive.content_words(spark, sf01).where(F.col("ts").isNotNull())
    exact = {r.w: r.n for r in words.groupBy(floor_to(F.col("ts"), 10).alias("w"))
             .agg(F.count_distinct("word").alias("n")).collect()}
    got = {r.window_start: r.distinct_words for r in archive.approx_distinct_words_per_window(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_distinct_authors(spark, sf01):
    exact = {(r.window_start, r.word): r.authors
             for r in archive.distinct_authors_per_trending_word(spark, sf01).collect()}
    got = {(r.window_start, r.word): r.authors
           for r in archive.approx_distinct_authors_per_trending_word(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_words(spark, sf01):
    words = archive.content_words(spark, sf01).where(F.col("ts").isNotNull()) \
        .withColumn("hour", floor_to(F.col("ts"), 3600))
    counts = {(r.hour, r.word): r.c for r in words.groupBy("hour", "word").agg(F.count("*").alias("c")).collect()}
    totals = collections.Counter()
    for (h, _), c in counts.items():
        totals[h] += c
    got = {(r.hour_start, r.word): r.est for r in archive.approx_heavy_words_per_hour(spark, sf01).collect()}
    for (h, w), c in counts.items():
        if c >= 0.002 * totals[h]:
            assert (h, w) in got
        if c < 0.001 * totals[h]:
            assert (h, w) not in got
    for (h, w), est in got.items():
        assert abs(est - counts[(h, w)]) <= 0.001 * totals[h]


def test_count_quantiles(spark, sf01):
    counts = sorted(r["count"] for r in archive.event_window_counts(spark, sf01).collect())
    n = len(counts)
    for r in archive.approx_window_count_quantiles(spark, sf01).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks, r
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_archive_replay_equals_batch(spark, request, folder):
    data = request.getfixturevalue(folder)
    replay = {(r.window_start, r.word): r["count"] for r in streams.archive_replay_job(spark, data).collect()}
    batch = {(r.window_start, r.word): r["count"] for r in archive.trend_archive_job(spark, data).collect()}
    assert replay == batch


def test_bounded_replay_lines(spark, sf01):
    rows = pq.read_table(f"{sf01}/posts.parquet").to_pylist()
    got = archive.source_bounded_replay(spark, sf01).collect()
    assert len(got) == len(rows)
    by_id = collections.defaultdict(list)
    for r in got:
        by_id[r.post_id].append(json.loads(r.value))
    for row in rows[:500]:
        doc = by_id[row["post_id"]][0]
        assert doc["id"] == row["post_id"] and doc["text"] == row["text"]
        assert "in_reply_to_user_id" in doc and "coordinates" in doc and "user" in doc
        if row["author"] is None:
            assert doc["user"] is None
        else:
            assert doc["user"]["location"] == row["author"]["location"]


def test_alerts_and_exports(spark, sf01):
    alerts = sorted(r.value for r in archive.trend_alerts_archive(spark, sf01).collect())
    assert alerts == sorted(r.value for r in archive.format_alerts(spark, sf01).collect())
    exported = sorted(archive.trend_table_export_job(spark, sf01).collect())
    assert exported == sorted(archive.counts_as_table(spark, sf01).collect())
    feed = {r.word: (r["count"], r.height) for r in archive.chart_feed_job(spark, sf01).collect()}
    assert feed == {r.word: (r["count"], r.height) for r in archive.chart_feed(spark, sf01).collect()}


def test_versioned_merge(spark):
    import tempfile

    from wordsurge.operators.state import merge_into_versioned, read_latest_version

    table = tempfile.mkdtemp(prefix="authors-") + "/t"
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "author_id long, name string, post_id long")
    merge_into_versioned(first, table, "author_id", "post_id")
    later = spark.createDataFrame([(1, "a2", 15), (2, "old", 5), (3, "c", 1)],
                                  "author_id long, name string, post_id long")
    merged = merge_into_versioned(later, table, "author_id", "post_id")
    assert sorted(merged.collect()) == [(1, "a2", 15), (2, "b", 20), (3, "c", 1)]
    assert sorted(read_latest_version(spark, table).collect()) == sorted(merged.collect())
