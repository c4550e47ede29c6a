"""Streaming jobs equal their batch definitions, however the feed is cut.

The sf0.01 feed is landed as four files in arrival order and read one file
per micro-batch; one test also stops after half of the files and restarts
from the checkpoint.
"""

import collections
import datetime
import json
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tests import reference as R
from wordsurge.operators import patterns as P
from wordsurge.sources.feed import FEED_SCHEMA, parse_lines
from wordsurge.sources.word_lists import word_list
from wordsurge.streaming import jobs as J

CHUNKS = 4


def _utc(t):
    return t.astimezone(datetime.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module")
def feed_table(sf01):
    table = pq.read_table(f"{sf01}/feed_lines.parquet")
    return table.sort_by([("arrival_ts", "ascending"), ("line_id", "ascending")])


def land(folder, table, parts):
    """Writes chunks ``parts`` of the arrival-ordered feed as separate files."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // CHUNKS)
    for k in parts:
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"part-{k:04d}.parquet"))
        time.sleep(0.05)


@pytest.fixture(scope="module")
def landing(feed_table):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "feed")
    land(folder, feed_table, range(CHUNKS))
    return folder


@pytest.fixture(scope="module")
def rows(feed_table):
    out = []
    for r in feed_table.to_pylist():
        r["arrival_ts"] = _utc(r["arrival_ts"])
        r["parsed"] = R.parse(r["value"])
        out.append(r)
    return out


@pytest.fixture(scope="module")
def stop_set(sf01):
    lists = pq.read_table(f"{sf01}/word_lists.parquet").to_pylist()
    return {r["line"] for r in lists if r["list_name"] == "stop" and r["line"] != ""}


@pytest.fixture(scope="module")
def stop(spark, sf01):
    return word_list(spark.read.parquet(f"{sf01}/word_lists.parquet"), "stop")


def one_per_message(rows):
    seen, out = set(), []
    for r in rows:
        p = r["parsed"]
        if p["kind"] != "message":
            continue
        key = p["id"] if p["id"] is not None else ("line", r["line_id"])
        if key in seen:
            continue
        seen.add(key)
        out.append(r)
    return out


def occurrences(rows, stop_set):
    """(window start, word, row) for every word that the trending stream counts."""
    for r in one_per_message(rows):
        p = r["parsed"]
        if p["user_lang"] != "en" or p["ts"] is None or p["ts"] < r["arrival_ts"] - datetime.timedelta(hours=3):
            continue
        start = p["ts"].replace(microsecond=0) - datetime.timedelta(seconds=p["ts"].second % 10)
        for w in R.exact_words(R.chosen_text(p)):
            if w not in stop_set:
                yield start, w, r


def reference_trending(rows, stop_set):
    counts = collections.Counter((start, w) for start, w, _ in occurrences(rows, stop_set))
    return {k: v for k, v in counts.items() if v > 10}


def test_trending_by_partition(spark, landing, stop, rows, stop_set):
    job = paths()
    table = J.trend_stream_job(spark, landing, stop, job, max_files_per_trigger=2)
    got = {(r.feed_partition, r.window_start, r.word): (r["count"], r.last_arrival_ts)
           for r in J.trending_by_partition(spark, job.table("lines"), table, stop).collect()}
    trending, want = reference_trending(rows, stop_set), collections.defaultdict(list)
    for start, w, r in occurrences(rows, stop_set):
        if (start, w) in trending:
            want[r["feed_partition"], start, w].append(r["arrival_ts"])
    assert got == {k: (len(v), max(v)) for k, v in want.items()}


def test_trending_among_followed_messages(spark, landing, stop, rows, stop_set):
    terms = ["THE", "#no_such"]
    def follows(r):
        p = r["parsed"]
        runs = regex.findall(r"[\p{L}\p{N}_]+", (p["text"] or "").lower())
        return "the" in runs or p["user_id"] == 7700000000000001
    follow = J.Subscription(spark.createDataFrame([(t,) for t in terms], "term string"), user_ids=[7700000000000001])
    table = J.trend_stream_job(spark, landing, stop, paths(), above=2, follow=follow, max_files_per_trigger=2)
    got = {(r.window_start, r.word): r["count"] for r in J.read_trending(spark, table).collect()}
    counts = collections.Counter((start, w) for start, w, r in occurrences(rows, stop_set) if follows(r))
    assert got and got == {k: v for k, v in counts.items() if v > 2}


def test_published_table_rows(spark, trending_table):
    out = tempfile.mkdtemp(prefix="publish-")
    J.wait(J.trend_table_publish_job(spark, trending_table, f"{out}/ckpt", "trends", 4, sink_path=f"{out}/rows"))
    got = spark.read.parquet(f"{out}/rows").collect()
    want = collections.Counter((r.word, r["count"]) for r in J.read_trending(spark, trending_table).collect())
    assert collections.Counter(tuple(json.loads(r.value).values()) for r in got) == want
    assert all(r.topic == "trends" and 0 <= r.partition < 4 for r in got)


def paths():
    return J.JobPaths(tempfile.mkdtemp(prefix="job-"))


@pytest.fixture(scope="module")
def trending_table(spark, landing, stop):
    return J.trend_stream_job(spark, landing, stop, paths(), max_files_per_trigger=1)


def test_trend_stream_equals_reference(spark, trending_table, rows, stop_set):
    got = {(r.window_start, r.word): r["count"] for r in J.read_trending(spark, trending_table).collect()}
    want = reference_trending(rows, stop_set)
    assert got == want
    assert len(got) == J.read_trending(spark, trending_table).count()


def test_trend_batch_twin(spark, sf01, stop, rows, stop_set):
    parsed = parse_lines(spark.read.parquet(f"{sf01}/feed_lines.parquet"))
    got = {(r.window_start, r.word): r["count"] for r in J.trending_batch(parsed, stop).collect()}
    assert got == reference_trending(rows, stop_set)


def test_trend_stream_restart(spark, feed_table, stop, rows, stop_set):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "feed")
    land(folder, feed_table, range(2))
    job = paths()
    J.trend_stream_job(spark, folder, stop, job, drain=False)
    land(folder, feed_table, range(2, CHUNKS))
    table = J.trend_stream_job(spark, folder, stop, job, max_files_per_trigger=1)
    got = {(r.window_start, r.word): r["count"] for r in J.read_trending(spark, table).collect()}
    assert got == reference_trending(rows, stop_set)
    with pytest.raises(RuntimeError):
        J.trend_stream_job(spark, folder, stop, job)


def test_alert_stream_equals_batch(spark, trending_table):
    out = tempfile.mkdtemp(prefix="alerts-")
    J.wait(J.alert_stream_job(spark, trending_table, f"{out}/alerts", f"{out}/ckpt"))
    got = collections.Counter(r.value for r in spark.read.text(f"{out}/alerts").collect())
    batch = P.format_alerts(P.match_rising(J.read_trending(spark, trending_table)))
    assert got == collections.Counter(r.value for r in batch.collect())


def test_running_counts_stream(spark, landing, rows):
    seen = collections.Counter()
    want = {}
    for r in rows:
        p = r["parsed"]
        if p["kind"] == "message" and p["user_lang"] == "en":
            for pos, w in enumerate(R.exact_words(R.chosen_text(p))):
                seen[w] += 1
                want[(r["line_id"], pos)] = (w, seen[w])
    table = J.running_word_counts_stream(spark, landing, paths(), max_files_per_trigger=1)
    got = {(r.line_id, r.pos): (r.word, r["count"]) for r in J.read_running_counts(spark, table).collect()}
    assert got == want


@pytest.mark.parametrize("field", ["text", "location"])
def test_totals_stream(spark, landing, rows, field):
    want = collections.Counter()
    for r in one_per_message(rows):
        p = r["parsed"]
        if p["user_lang"] == "en":
            want.update(R.exact_words(R.chosen_text(p, field)))
    table = J.totals_job(spark, landing, paths(), "totals", field, max_files_per_trigger=1)
    got = {r.word: r["count"] for r in J.read_totals(spark, table).collect()}
    assert got == dict(want)


def test_word_seen_and_lookup(spark, landing, rows):
    latest = {}
    for r in rows:
        p = r["parsed"]
        if p["kind"] == "message" and p["user_lang"] == "en":
            for pos, w in enumerate(R.exact_words(R.chosen_text(p))):
                key = (r["arrival_ts"], r["line_id"], pos)
                if w not in latest or key > latest[w][0]:
                    latest[w] = (key, (p["id"], r["line_id"], r["arrival_ts"], p["ts"]))
    job = paths()
    table = J.word_seen_job(spark, landing, job, max_files_per_trigger=1)
    got = {r.word: (r.id, r.line_id, r.arrival_ts, r.ts) for r in J.read_word_seen(spark, table).collect()}
    assert got == {w: v[1] for w, v in latest.items()}
    some = sorted(latest)[:5]
    keys = spark.createDataFrame([(w,) for w in some + some[:1] + ["no such word"]], "word string")
    found = {r.word: (r.id, r.line_id, r.arrival_ts, r.ts)
             for r in J.lookup_state(spark, job.checkpoint("word_seen"), keys).collect()}
    assert found == {w: latest[w][1] for w in some}


def test_land_feed_messages(spark, landing, rows):
    first = {}
    for r in rows:
        p = r["parsed"]
        if p["kind"] == "message" and p["id"] is not None and p["id"] not in first:
            first[p["id"]] = (r["line_id"], r["arrival_ts"], p["text"], p["ts"])
    table = J.land_feed_messages(spark, landing, paths(), max_files_per_trigger=1)
    got = {r.id: (r.line_id, r.arrival_ts, r.text, r.ts) for r in J.read_messages(spark, table).collect()}
    assert got == first


def test_subscription_capture(spark, sf01, landing, rows):
    from wordsurge.operators.feed_quality import dedupe_messages
    from wordsurge.operators.subscriptions import index_subscriptions, subscription_matches

    subs = spark.read.parquet(f"{sf01}/subscriptions.parquet")
    parsed = parse_lines(spark.read.parquet(f"{sf01}/feed_lines.parquet"))
    msgs = dedupe_messages(parsed).select(
        "id", "line_id", "text", F.col("user_id").alias("author_id"),
        F.col("reply_to").alias("in_reply_to_user_id"), "lon", "lat")
    want = subscription_matches(msgs, index_subscriptions(subs), id_col="id").join(msgs.select("id", "line_id"), "id")
    want = {(r.sub_id, r.id, r.line_id) for r in want.collect()}
    table = J.subscription_capture_job(spark, landing, subs, paths(), max_files_per_trigger=1)
    got = [(r.sub_id, r.id, r.line_id) for r in J.read_captures(spark, table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_subscription_capture_parses_a_batch_once(spark, monkeypatch):
    # Made-up feed lines: two for message 1, one of them repeated, a message without text and one without an id.
    at = datetime.datetime(2024, 3, 4, 12)
    values = [(11, '{"id": 1, "text": "red kite", "user": {"id": 7}}'), (10, '{"id": 1, "text": "kite", "user": {"id": 8}}'),
              (11, '{"id": 1, "text": "red kite", "user": {"id": 7}}'), (12, '{"id": 2, "text": null, "user": {"id": 7}}'),
              (13, '{"text": "red kite"}'), (14, '{"id": 3, "text": "a kite, red", "user": {"id": 7}}'), (15, None)]
    folder = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([(n, 0, at, value) for n, value in values], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    subs = spark.createDataFrame(
        [(1, ["red kite"], None, [7]), (2, ["kite", "kite"], None, None), (3, None, None, None)],
        "sub_id long, terms array<string>, boxes array<struct<west:double,south:double,east:double,north:double>>, user_ids array<long>")
    scans, write = [], J.Tb.write_commit

    def watched(df, *args, **kwargs):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        scans.append(sum("Scan" in line and "arrival_ts" in line for line in plan.splitlines()))
        write(df, *args, **kwargs)

    monkeypatch.setattr(J.Tb, "write_commit", watched)
    got = J.read_captures(spark, J.subscription_capture_job(spark, folder, subs, paths()))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 12), (1, 3, 14), (2, 1, 10), (2, 3, 14)]
    assert scans == [1]


def test_feed_capture_restart(spark, feed_table):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "feed")
    land(folder, feed_table, range(2))
    job = paths()
    table, ckpt = job.table("lines"), job.checkpoint("lines")
    J.wait(J.capture_feed(spark, folder, table, ckpt))
    land(folder, feed_table, range(2, CHUNKS))
    J.wait(J.capture_feed(spark, folder, table, ckpt, max_files_per_trigger=1))
    got = collections.Counter((r.line_id, r.value) for r in spark.read.parquet(table).collect())
    want = collections.Counter((r["line_id"], r["value"]) for r in feed_table.to_pylist())
    assert got == want


def test_published_records(spark, trending_table):
    out = tempfile.mkdtemp(prefix="publish-")
    J.wait(J.count_records_publish_job(spark, trending_table, f"{out}/ckpt", "trending-words",
                                       sink_path=f"{out}/records"))
    got = collections.Counter(r.value for r in spark.read.text(f"{out}/records").collect())
    from wordsurge.operators.outputs import encode_count_records

    want = collections.Counter(r.value for r in encode_count_records(J.read_trending(spark, trending_table)).collect())
    assert got == want


def test_zero_lateness_counts(spark, landing, stop, rows, stop_set):
    """With zero lateness, a window's count can only miss rows that came after it closed."""
    table = J.stream_window_counts(spark, landing, stop, paths(), "0 seconds", max_files_per_trigger=1)
    got = {(r.window_start, r.word): r["count"] for r in J.read_trending(spark, table).collect()}
    full = collections.Counter()
    for r in one_per_message([r for r in rows if r["parsed"].get("ts") is not None]):
        p = r["parsed"]
        if p["user_lang"] != "en":
            continue
        start = p["ts"].replace(microsecond=0) - datetime.timedelta(seconds=p["ts"].second % 10)
        for w in R.exact_words(R.chosen_text(p)):
            if w not in stop_set:
                full[(start, w)] += 1
    assert got and all(0 < c <= full[k] for k, c in got.items())
    assert sum(got.values()) <= sum(full.values())


def test_arrival_windows_add_up(spark, landing, stop, rows, stop_set):
    table = J.arrival_window_job(spark, landing, stop, paths(), max_files_per_trigger=1)
    got = J.read_arrival_windows(spark, table).collect()
    totals = collections.Counter()
    for r in got:
        assert r["count"] > 0
        assert r.window_end - r.window_start == datetime.timedelta(seconds=10)
        assert r.window_start.timestamp() % 10 == 0
        totals[r.word] += r["count"]
    want = collections.Counter()
    for r in rows:
        p = r["parsed"]
        if p["kind"] == "message" and p["user_lang"] == "en":
            want.update(w for w in R.exact_words(R.chosen_text(p)) if w not in stop_set)
    assert totals == want


def test_empty_feed(spark, feed_table, stop, sf01):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "feed")
    os.makedirs(folder)
    pq.write_table(feed_table.slice(0, 0), os.path.join(folder, "part-0000.parquet"))
    assert J.read_trending(spark, J.trend_stream_job(spark, folder, stop, paths())).count() == 0
    job = paths()
    assert J.read_word_seen(spark, J.word_seen_job(spark, folder, job)).count() == 0
    keys = spark.createDataFrame([("a",)], "word string")
    assert J.lookup_state(spark, job.checkpoint("word_seen"), keys).count() == 0
    assert J.read_messages(spark, J.land_feed_messages(spark, folder, paths())).count() == 0
    assert J.read_totals(spark, J.totals_job(spark, folder, paths(), "t", "text")).count() == 0
    subs = spark.read.parquet(f"{sf01}/subscriptions.parquet")
    assert J.read_captures(spark, J.subscription_capture_job(spark, folder, subs, paths())).count() == 0
