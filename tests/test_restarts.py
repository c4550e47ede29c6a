"""Streams that stop at a bad moment, and feed files that arrive out of order."""

import contextlib
import datetime as dt
import json
import os
import pathlib
import time
from collections import Counter

from wordsurge.operators import patterns as P
from wordsurge.operators.state import read_latest_version
from wordsurge.sources.feed import parse_lines
from wordsurge.streaming import jobs as J
from wordsurge.streaming import tables as Tb

NOON = dt.datetime(2024, 3, 4, 12)


def add_lines(spark, folder, lines):
    """A feed file with invented messages: (line_id, message id, hours after noon, text)."""
    rows = [(line_id, 0, NOON + dt.timedelta(hours=hours), json.dumps(
        {"id": id_, "text": text, "created_at": "Mon Mar 04 12:00:00 +0000 2024", "user": {"id": 1, "lang": "en"}}))
        for line_id, id_, hours, text in lines]
    spark.createDataFrame(rows, "line_id long, feed_partition int, arrival_ts timestamp, value string").coalesce(1).write.mode("append").parquet(
        folder)


def test_lines_with_more_than_one_object_are_corrupt(spark):
    good = ['{"id":1}', ' {"id":1}\r', '{"id":1,"text":"]} {"}', '{"a":[{"b":[1]} , {"c":2}]}']
    bad = ['{"id":1} junk}', '{"id":1} {"id":2}', '{"id":5}}', '{"id":1},{"id":2}', '{"id":1}],[{"id":2}', '{"id":1}]} {"x":[{"id":2}', '[1]', '', '{"id"}']
    lines = spark.createDataFrame([(v,) for v in good + bad], "value string").selectExpr(
        "value", "1L line_id", "timestamp'2024-03-04' arrival_ts", "0 feed_partition")
    assert {r.value for r in parse_lines(lines).where("kind is not null").collect()} == set(good)


def test_late_files_and_late_repeats(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    batches = [[(1, 1, 30, "kite")], [(2, 2, 31, "kite")], [(3, 3, 0, "kite"), (4, 1, 0, "boat")], [(5, 3, 60, "kite")]]
    for lines in batches:
        add_lines(spark, feed, lines)
        messages = J.land_feed_messages(spark, feed, paths)
        totals = J.totals_job(spark, feed, paths, "totals", "text")
    assert {(r.id, r.line_id) for r in J.read_messages(spark, messages).collect()} == {(1, 4), (2, 2), (3, 3)}
    # A message counts once, with its earliest line, however late that line came and was sent again.
    assert {(r.word, r["count"]) for r in J.read_totals(spark, totals).collect()} == {("kite", 2), ("boat", 1)}


def forget_last_batch(checkpoint):
    """Leaves the checkpoint as a crash does that comes before the batch is recorded."""
    recorded = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(recorded) if name.isdigit()), key=int)
    os.remove(os.path.join(recorded, last))
    os.remove(os.path.join(recorded, f".{last}.crc"))


def test_restart_between_publishing_and_recording_a_batch(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    stop = spark.createDataFrame([("the",)], "word string")
    jobs = {
        "totals": lambda: J.totals_job(spark, feed, paths, "totals", "text"),
        "running": lambda: J.running_word_counts_stream(spark, feed, paths),
        "word_seen": lambda: J.word_seen_job(spark, feed, paths),
        "trending": lambda: J.trend_stream_job(spark, feed, stop, paths, above=0, drain=False),
        "lines": lambda: J.land_feed_messages(spark, feed, J.JobPaths(f"{paths.root}/landing")),
    }
    add_lines(spark, feed, [(1, 1, 0, "the kite boat")])
    for name, job in jobs.items():
        job()
        forget_last_batch(paths.checkpoint(name) if name != "lines" else f"{paths.root}/landing/checkpoints/lines")
    add_lines(spark, feed, [(2, 2, 1, "kite")])
    tables = {name: job() for name, job in jobs.items()}
    J.trend_stream_job(spark, feed, stop, paths, above=0)
    counts = lambda df: sorted((r.word, r["count"]) for r in df.collect())
    assert counts(J.read_totals(spark, tables["totals"])) == [("boat", 1), ("kite", 2), ("the", 1)]
    assert counts(J.read_running_counts(spark, tables["running"])) == [("boat", 1), ("kite", 1), ("kite", 2), ("the", 1)]
    assert counts(J.read_trending(spark, tables["trending"])) == [("boat", 1), ("kite", 2)]
    assert {(r.word, r.line_id) for r in J.read_word_seen(spark, tables["word_seen"]).collect()} == {("the", 1), ("boat", 1), ("kite", 2)}
    assert J.read_messages(spark, tables["lines"]).count() == 2


@contextlib.contextmanager
def unreadable(folder):
    """Every Parquet file now in ``folder`` holds junk until the block ends."""
    kept = {path: path.read_bytes() for path in pathlib.Path(folder).rglob("*.parquet")}
    sums = {path: path.read_bytes() for path in pathlib.Path(folder).rglob("*.parquet.crc")}
    for path in kept:
        path.write_bytes(b"junk")
    for path in sums:
        path.unlink()
    yield
    for path, content in (kept | sums).items():
        path.write_bytes(content)


def test_batches_do_not_read_history(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    stop = spark.createDataFrame([], "word string")

    def run(drain=False):
        return (J.trend_stream_job(spark, feed, stop, paths, above=0, drain=drain), J.totals_job(spark, feed, paths, "totals", "text"),
                J.running_word_counts_stream(spark, feed, paths))

    for number in range(3):
        add_lines(spark, feed, [(number, number, number, "kite boat")])
        run()
    add_lines(spark, feed, [(10, 10, 3, "kite"), (11, 1, 4, "kite boat")])
    with unreadable(paths.table("")):
        run()
    add_lines(spark, feed, [(12, 2, 1.5, "sail")])  # an earlier line of message 2 takes the later one back
    trending, totals, running = run(drain=True)
    assert {(r.word, r["count"]) for r in J.read_totals(spark, totals).collect()} == {("kite", 3), ("boat", 2), ("sail", 1)}
    assert {(r.word, r["count"]) for r in J.read_trending(spark, trending).collect()} >= {("sail", 1)}
    assert max(r["count"] for r in J.read_running_counts(spark, running).collect()) == 5


def test_old_files_are_read(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    for line_id, days in ((1, 0), (2, 10), (3, 400)):
        before = set(pathlib.Path(feed).glob("*.parquet"))
        add_lines(spark, feed, [(line_id, line_id, 0, "kite")])
        for path in set(pathlib.Path(feed).glob("*.parquet")) - before:
            os.utime(path, (time.time() - days * 86400,) * 2)
    J.wait(J.capture_feed(spark, feed, paths.table("lines"), paths.checkpoint("lines")))
    assert sorted(r.line_id for r in spark.read.parquet(paths.table("lines")).collect()) == [1, 2, 3]


def test_a_future_date_does_not_close_windows(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    stop = spark.createDataFrame([], "word string")
    add_lines(spark, feed, [(1, 1, -24, "early"), (2, 2, 0, "kite")])
    J.trend_stream_job(spark, feed, stop, paths, above=0, drain=False)
    add_lines(spark, feed, [(3, 3, 1, "kite")])
    table = J.trend_stream_job(spark, feed, stop, paths, above=0)
    assert {(r.word, r["count"]) for r in J.read_trending(spark, table).collect()} == {("early", 1), ("kite", 2)}


def test_alerts_do_not_depend_on_how_windows_arrive(spark, tmp_path):
    counts = [16, 21, 5, 30, 17, 22, 22, 40, 16, 25, 26]
    rows = [(NOON + dt.timedelta(seconds=10 * k), NOON + dt.timedelta(seconds=10 * k + 10), w, c + extra)
            for k, c in enumerate(counts) for w, extra in (("kite", 0), (" boat ", 1))]
    schema = "window_start timestamp, window_end timestamp, word string, count long"
    want = Counter(r.value for r in P.format_alerts(P.match_rising(spark.createDataFrame(rows, schema))).collect())
    table, alerts, checkpoint = (str(tmp_path / name) for name in ("trending", "alerts", "checkpoint"))
    for number, cut in enumerate((0, 6, 8, 16)):
        part = rows[cut:(6, 8, 16, len(rows))[number]]
        Tb.write_commit(spark.createDataFrame(part, schema), table, number)
        J.wait(J.alert_stream_job(spark, table, alerts, checkpoint))
        delays = {(r.word, r.first_start): r.written_at for r in J.read_alert_delays(spark, alerts).collect()}
        if number == 2:
            forget_last_batch(checkpoint)
            before = delays
    assert Counter(r.value for r in J.read_alerts(spark, alerts).collect()) == want and len(delays) == want.total()
    assert before and before.items() <= delays.items()


def test_deleted_messages_stay_away(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    notices = [(10, 0, NOON, json.dumps({"delete": {"status": {"id": id_}}})) for id_ in (2, 3, "1", 99)]
    spark.createDataFrame(notices, "line_id long, feed_partition int, arrival_ts timestamp, value string").write.parquet(feed)
    J.land_feed_messages(spark, feed, paths)
    add_lines(spark, feed, [(1, 1, 0, "a"), (2, 2, 0, "b"), (3, 3, 0, "c"), (4, 2, 5, "b")])
    table = J.land_feed_messages(spark, feed, paths)
    assert [r.id for r in J.read_messages(spark, table, deleted=False).collect()] == [1]
    assert J.read_messages(spark, table).count() == 3


def test_recount_adds_late_and_drops_deleted_messages(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), J.JobPaths(str(tmp_path / "job"))
    stop = spark.createDataFrame([("the",)], "word string")
    notice = [(10, 0, NOON, json.dumps({"delete": {"status": {"id": 2}}}))]
    spark.createDataFrame(notice, "line_id long, feed_partition int, arrival_ts timestamp, value string").write.parquet(feed)
    add_lines(spark, feed, [(1, 1, 0, "the kite kite"), (2, 2, 0, "boat boat kite"), (3, 3, 5, "kite sail sail"), (4, None, 0, "kite")])
    table = J.trend_stream_job(spark, feed, stop, paths, above=1)
    for _ in range(2):
        got = J.recount_trending(spark, paths.table("lines"), table, stop, paths.table("corrected"), above=1).collect()
        assert {(r.word, r.old_count, r.new_count) for r in got} == {("kite", 4, 4), ("boat", 2, None), ("sail", None, 2)}
        assert all(r.window_end - r.window_start == dt.timedelta(seconds=10) for r in got) and len(got) == 3
    assert {(r.word, r["count"]) for r in J.read_trending(spark, table).collect()} == {("kite", 4), ("boat", 2)}
    assert {(r.word, r["count"]) for r in read_latest_version(spark, paths.table("corrected")).collect()} == {("kite", 4), ("sail", 2)}


def test_replay_takes_posts_added_after_a_finished_run(spark, tmp_path):
    posts, paths = str(tmp_path / "posts"), J.JobPaths(str(tmp_path / "job"))
    stop = spark.createDataFrame([], "word string")
    schema = ("post_id long, created_at string, text string, ingested_at timestamp, "
              "author struct<id: long, lang: string, text: string>")
    for ids in ([1, 2], [2, 3]):
        spark.createDataFrame([(i, "Mon Mar 04 12:00:00 +0000 2024", "kite", NOON, (1, "en", None)) for i in ids],
                              schema).write.mode("append").parquet(posts)
        table = J.archive_replay_job(spark, posts, stop, paths, above=0)
    assert [(r.word, r["count"]) for r in read_latest_version(spark, table).collect()] == [("kite", 3)]
